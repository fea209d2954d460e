"""Find senders with similar recipient sets using an exact prefix-filter join (Xiao et al., 2008).

Two sufficiently similar sets must share a recipient in their prefixes (their least frequent
members). Joining only on prefixes keeps very common recipients from generating candidate pairs.
Sets are stored as one row per member throughout, so no set has to fit in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, struct

from mailgauge.operators.audience import explode_recipients
from mailgauge.operators.counts import count_by
from mailgauge.operators.ordering import with_running_count
from mailgauge.operators.skew import skew_join
from mailgauge.workspace import materialize, cleanup_intermediate_tables

_FLOAT_TOLERANCE = 1e-9


@cleanup_intermediate_tables
def similar_correspondents(
    messages: DataFrame, min_similarity: float = 0.6, min_audience: int = 5
) -> DataFrame:
    """Return all sender pairs whose recipient sets meet the Jaccard ``similarity`` threshold."""
    members = materialize(explode_recipients(messages, "sender").distinct())
    frequencies = members.groupBy("recipient").agg(count("*").alias("fame"))
    members = materialize(
        skew_join(members, materialize(frequencies), "recipient", "sender")
    )

    candidates = materialize(
        _find_candidate_pairs(members, min_similarity, min_audience)
    )
    members_a, members_b = (
        members.withColumnRenamed("sender", side) for side in ("sender_a", "sender_b")
    )
    return (
        skew_join(members_a, candidates, "sender_a", "recipient")
        .join(members_b, ["sender_b", "recipient"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(_jaccard(count("*")).alias("similarity"))
        .filter(col("similarity") >= min_similarity)
        .drop("sizes")
    )


def _find_candidate_pairs(
    members: DataFrame, min_similarity: float, min_audience: int
) -> DataFrame:
    """Return the pairs that would meet the threshold if all their non-prefix members matched."""
    histogram = with_running_count(
        count_by(members, "sender", "fame"), "sender", "fame"
    )
    histogram = materialize(histogram.filter(col("n_total") >= min_audience))
    # The smaller set of a pair needs a higher overlap ratio, so its prefix can be shorter.
    smaller_overlap_ratio = 2 * min_similarity / (1 + min_similarity)
    smaller = _select_prefix_members(members, histogram, smaller_overlap_ratio).toDF(
        "recipient", "a"
    )
    larger = _select_prefix_members(members, histogram, min_similarity).toDF(
        "recipient", "b"
    )

    is_ordered = struct("a.size", "a.sender") < struct("b.size", "b.sender")
    min_cutoff = least(
        *(struct(f"{side}.max_fame", f"{side}.n_famous") for side in "ab")
    )
    return (
        smaller.join(larger, "recipient")
        .filter(is_ordered & (col("a.size") / col("b.size") >= min_similarity))
        .groupBy(
            least("a.sender", "b.sender").alias("sender_a"),
            greatest("a.sender", "b.sender").alias("sender_b"),
            (col("a.size") + col("b.size")).alias("sizes"),
        )
        .agg(
            least(count("*") + F.max(min_cutoff["n_famous"]), F.max("a.size")).alias(
                "at_most"
            )
        )
        .filter(_jaccard(col("at_most")) >= min_similarity)
        .drop("at_most")
    )


def _select_prefix_members(
    members: DataFrame, histogram: DataFrame, min_overlap_ratio: float
) -> DataFrame:
    """Select each set's rarest members until the fraction left is below ``min_overlap_ratio``."""
    suffix_size = col("n_total") - col("n_up_to")
    cutoffs = (
        histogram.filter(
            suffix_size / col("n_total") < min_overlap_ratio - _FLOAT_TOLERANCE
        )
        .groupBy("sender", col("n_total").alias("size"))
        .agg(F.min("fame").alias("max_fame"), F.max(suffix_size).alias("n_famous"))
    )
    return (
        skew_join(members, materialize(cutoffs), "sender", "recipient")
        .filter(col("fame").between(2, col("max_fame")))
        .select("recipient", struct(*cutoffs.columns))
    )


def _jaccard(n_shared: Column) -> Column:
    return n_shared / (col("sizes") - n_shared)
