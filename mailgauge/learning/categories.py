"""Message classification, trained on a small manually labelled subset."""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    explode_outer,
    isnotnull,
    lit,
    lower,
    size,
    struct,
    sum_distinct,
    zeroifnull,
    zip_with,
)

from mailgauge.functions.addresses import bare_address
from mailgauge.functions.subjects import subject_words, thread_key
from mailgauge.operators.ordering import first_per_group
from mailgauge.workspace import materialize, cleanup_intermediate_tables

# Log-probabilities are summed as fixed-point integers so results do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000_000


def majority_vote_labels(categories: DataFrame) -> DataFrame:
    """Return each file's ``label``: the category with the most votes, ignoring duplicate rows."""
    votes = (
        categories.filter(isnotnull("category"))
        .groupBy("filename", col("category").alias("label"))
        .agg(coalesce(sum_distinct("votes"), lit(0)).alias("votes"))
    )
    return first_per_group(votes, ["filename"], [desc("votes"), "label"]).drop("votes")


@cleanup_intermediate_tables
def classify_messages(
    messages: DataFrame, categories: DataFrame, held_out: Column
) -> DataFrame:
    """Return each message with its ``label``, if any, and its naive Bayes ``predicted`` category.

    The model is a table with one row per feature and no minimum frequency. Messages matching
    ``held_out`` are excluded from training, so their labels can be used to measure accuracy.
    """
    sender_token = concat(lit("from "), bare_address(col("sender")))
    features = array_append(subject_words(lower(thread_key("subject"))), sender_token)
    examples = messages.join(
        materialize(majority_vote_labels(categories)), "filename", "left"
    ).select("filename", "label", held_out.alias("held_out"), features.alias("clues"))
    training = materialize(examples.filter(isnotnull("label") & ~col("held_out")))
    label_totals = sorted(
        training.groupBy("label").agg(F.count("*"), F.sum(size("clues"))).collect()
    )
    if not label_totals:
        return examples.drop("clues").withColumn("predicted", lit(None).cast("string"))

    weights = _feature_log_probs(
        training, {label: n_features for label, _, n_features in label_totals}
    )
    label_scores = (
        struct(
            zeroifnull(F.sum(col("weights")[i]))
            + round(_FIXED_POINT_SCALE * log(n_files)),
            lit(label).alias("label"),
        )
        for i, (label, n_files, _) in enumerate(label_totals)
    )
    return (
        examples.withColumn("clue", explode_outer("clues"))
        .join(weights, "clue", "left")
        .groupBy("filename", "label", "held_out")
        .agg(array_max(array(*label_scores))["label"].alias("predicted"))
    )


def _feature_log_probs(
    training: DataFrame, feature_totals: dict[str, int]
) -> DataFrame:
    """Return each feature's smoothed log-probability per label, in ``feature_totals`` order."""
    label_counts = array(*(count_if(col("label") == label) for label in feature_totals))
    exploded = training.select("label", explode("clues").alias("clue"))
    counts = materialize(exploded.groupBy("clue").agg(label_counts.alias("counts")))
    vocab_size = counts.count()
    weights = zip_with(
        "counts",
        lit([total + vocab_size for total in feature_totals.values()]),
        lambda count, total: F.round(
            _FIXED_POINT_SCALE * F.log((count + 1) / total)
        ).cast("long"),
    )
    return counts.select("clue", weights.alias("weights"))
