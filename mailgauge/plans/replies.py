"""Jobs that match replies to their original messages and measure response times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mailgauge.operators.replies import candidates, rules, statistics, tuning
from mailgauge.sources.tables import (
    compact_messages,
    read_messages,
    read_records,
    read_table,
)
from mailgauge.workspace import new_folder_path

CANDIDATE_LAG_LIMITS_MS = (100, 60_000, 1_200_000, 1_800_000, 3_600_000)


def reply_candidates(
    spark: SparkSession, data_dir: str, max_lag_ms: int = candidates.CANDIDATE_LAG_MS
) -> DataFrame:
    """Return all message pairs in which the later message could be a reply to the earlier one."""
    return candidates.reply_candidates(read_records(spark, data_dir), max_lag_ms)


def replies_turn(
    spark: SparkSession, data_dir: str, max_lag_ms: int | None = None
) -> DataFrame:
    """Match each message to the other party's latest unanswered message in the thread."""
    return rules.find_replies(read_records(spark, data_dir), "turn", max_lag_ms)


def replies_first(
    spark: SparkSession, data_dir: str, max_lag_ms: int | None = None
) -> DataFrame:
    """Match each original message to the earliest reply from each responder."""
    return rules.find_replies(read_records(spark, data_dir), "first", max_lag_ms)


def replies_words(
    spark: SparkSession, data_dir: str, max_lag_ms: int | None = None
) -> DataFrame:
    """Match each message to the latest original whose subject words are a subset of its own."""
    return rules.find_replies(read_records(spark, data_dir), "words", max_lag_ms)


def find_fastest_replies_by_turn(
    spark: SparkSession, data_dir: str, k: int = 5, max_lag_ms: int | None = None
) -> DataFrame:
    """Return the ``k`` fastest replies under the turn-based rule."""
    return rules.fastest_replies(read_records(spark, data_dir), "turn", k, max_lag_ms)


def find_fastest_replies_by_first_response(
    spark: SparkSession, data_dir: str, k: int = 5, max_lag_ms: int | None = None
) -> DataFrame:
    """Return the ``k`` fastest replies under the first-response rule."""
    return rules.fastest_replies(read_records(spark, data_dir), "first", k, max_lag_ms)


def find_fastest_replies_by_words(
    spark: SparkSession, data_dir: str, k: int = 5, max_lag_ms: int | None = None
) -> DataFrame:
    """Return the ``k`` fastest replies under the subject-word rule."""
    return rules.fastest_replies(read_records(spark, data_dir), "words", k, max_lag_ms)


def tune_lag_limit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run ``tune_lag_limit_from_table`` on the message table in ``data_dir``."""
    return tune_lag_limit_from_table(
        spark, f"{data_dir}/mail_records.parquet", **options
    )


def tune_lag_limit_from_table(
    spark: SparkSession,
    path: str,
    limits_ms: Sequence[int] = CANDIDATE_LAG_LIMITS_MS,
    cache: bool = True,
    max_files: int = 20,
) -> DataFrame:
    """Check which lag limits still find a saved table's five fastest replies under each rule.

    Messages are compacted once and cached for reuse across rules unless ``cache`` is False.
    """
    compacted_path = new_folder_path(spark, "compacted")
    messages = compact_messages(
        read_messages(spark, path), compacted_path, max_files, cache
    )
    try:
        return tuning.sweep_lag_limits(messages, limits_ms)
    finally:
        messages.unpersist()


def build_reply_records(
    spark: SparkSession, data_dir: str, rule: str = "first"
) -> DataFrame:
    """Return reply pairs with both full messages as struct columns."""
    return rules.reply_records(read_records(spark, data_dir), rule)


def compute_reply_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the three reply matching rules."""
    return statistics.rule_agreement(read_records(spark, data_dir))


def replies_without_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each delivery to its first reply, with no lag limit."""
    return statistics.first_answers(read_records(spark, data_dir))


def compute_reply_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of reply lags to show what each lag limit excludes."""
    return statistics.lag_histogram(read_records(spark, data_dir))


def compute_response_times_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response time statistics per person under the turn-based rule."""
    return statistics.response_times(read_records(spark, data_dir))


def count_unanswered_direct_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count direct messages left unanswered for at least an hour, per recipient."""
    return statistics.unanswered_direct_mail(read_records(spark, data_dir))


def compute_broadcast_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-hour response rate for each sender's broadcast messages."""
    return statistics.broadcast_response_rates(read_records(spark, data_dir))


def compute_reply_speed_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply frequency and response time for each manually labelled category."""
    categories = read_table(spark, data_dir, "mail_categories")
    return statistics.reply_speed_by_category(read_records(spark, data_dir), categories)
