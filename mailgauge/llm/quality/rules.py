"""Decision list training on labelled documents, and quality evaluation of a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from mailgauge.llm.quality.decision_list import DecisionList, fit_decision_list
from mailgauge.llm.quality.statistics import COUNT_FIELDS, features, text_counts
from mailgauge.llm.rows import nest_columns, unnest_columns

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def learn_rules(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules that reject documents whose ``quality`` in ``labels_df`` is 0 rather than 1.

    Rules are fitted on at most ``max_examples`` labelled documents, sampled by a hash of ``doc_id``.
    Multiple labels for a document are resolved by majority vote. Null labels, ties and documents
    that already fail the base rules are excluded. No rules are learned unless both classes occur.
    """
    sample_key = xxhash64("doc_id")
    sampled_labels_df = (
        labels_df.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .where(col("doc_id").isNotNull() & (col("quality") != 0.5))
        .join(docs_df.select("doc_id").distinct(), "doc_id")
        .orderBy(sample_key)
        .limit(max_examples)
    )
    feature_columns = features(col("counts"))
    examples = (
        docs_df.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .withColumns({"bad": col("quality") < 0.5, "counts": text_counts("text")})
        .orderBy(sample_key, "counts")
        .limit(max_examples)
        .where(~_fails_base_rules(col("counts")))
        .withColumns(feature_columns)
        .select("bad", *feature_columns)
        .toArrow()
        .to_pandas()
    )
    return fit_decision_list(examples)


def evaluate_quality(docs_df: DataFrame, rules: DecisionList) -> DataFrame:
    """Add count and quality result columns for each ``text``, without a shuffle.

    ``base_failed`` flags text that is too short (including null or empty) or mostly repetitive.
    ``rejected_by`` is the first learned rule that matches. ``kept`` is true if neither applies.
    """
    counts = col("counts")
    counts_df = nest_columns(docs_df, counts=text_counts("text"))
    return unnest_columns(
        counts_df,
        **{name: counts[name] for name in COUNT_FIELDS},
        **_quality_result_columns(counts, rules),
    )


def drop_low_quality_documents(docs_df: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the input rows that ``evaluate_quality`` marks as ``kept``, unchanged."""
    counts_df = nest_columns(docs_df, counts=text_counts("text"))
    return unnest_columns(
        counts_df.where(_quality_result_columns(col("counts"), rules)["kept"])
    )


def _quality_result_columns(counts: Column, rules: DecisionList) -> dict[str, Column]:
    base_failed = _fails_base_rules(counts)
    matched_rule = rules.first_match(features(counts))
    return {
        "base_failed": base_failed,
        "rejected_by": matched_rule,
        "kept": ~base_failed & matched_rule.isNull(),
    }


def _fails_base_rules(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive
