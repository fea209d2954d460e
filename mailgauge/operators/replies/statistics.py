"""Response rate and response time statistics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)

from mailgauge.functions.clock import HOUR_MS, MINUTE_MS
from mailgauge.operators import audience
from mailgauge.operators.counts import count_by
from mailgauge.operators.ordering import (
    exact_quantile,
    value_at_percent,
    with_running_count,
)
from mailgauge.operators.replies.dialogues import dated_deliveries
from mailgauge.operators.replies.nearest import with_first_reply
from mailgauge.operators.replies.rules import RULES, find_replies, shared_rule_inputs
from mailgauge.workspace import materialize, cleanup_intermediate_tables

LAG_BANDS_MINUTES = (0, 1, 5, 20, 30, 60, 1440, 10080)
UNLABELLED = "(unlabelled)"


def first_answers(messages: DataFrame) -> DataFrame:
    """Return each dated delivery with its first reply at any lag, or nulls if it has none."""
    deliveries = with_first_reply(dated_deliveries(messages))
    return deliveries.select("filename", "recipient", "reply_file", "lag_ms")


def first_reply_lags(messages: DataFrame) -> DataFrame:
    """Return only the ``lag_ms`` of ``first_answers``. A filename hash suffices as a message ID."""
    return first_answers(messages.withColumn("filename", xxhash64("filename"))).select(
        "lag_ms"
    )


def answered_within(limit_ms: int) -> Column:
    """Return whether a delivery's first-reply lag is below the limit. Never null."""
    return coalesce(col("lag_ms") < limit_ms, lit(False))


def expects_answer() -> Column:
    """Return whether a message is direct mail to someone other than its sender. Never null."""
    return audience.is_direct() & (audience.sole_recipient() != col("sender"))


@cleanup_intermediate_tables
def rule_agreement(messages: DataFrame) -> DataFrame:
    """For each combination of rules, count the pairs matched by exactly those rules."""
    with shared_rule_inputs(messages, RULES) as inputs:
        matches = [
            find_replies(inputs[rule], rule).withColumn("rule", lit(rule))
            for rule in RULES
        ]
        return materialize(
            reduce(DataFrame.unionByName, matches)
            .groupBy("original_file", "reply_file", "lag_ms")
            .agg(*(bool_or(col("rule") == rule).alias(f"in_{rule}") for rule in RULES))
            .groupBy(*(f"in_{rule}" for rule in RULES))
            .agg(
                count("*").alias("n_pairs"),
                F.min("lag_ms").alias("min_lag_ms"),
                F.max("lag_ms").alias("max_lag_ms"),
            )
        )


def lag_histogram(
    messages: DataFrame, bands: Sequence[int] = LAG_BANDS_MINUTES
) -> DataFrame:
    """Count first-reply lags per band. ``bands`` are ascending lower bounds in minutes, from 0."""
    lag = col("lag_ms")
    tail_counts = [count_if(lag >= minutes * MINUTE_MS) for minutes in bands] + [lit(0)]
    counts = first_reply_lags(messages).agg(array(*tail_counts).alias("at_least"))

    n_from_lower, n_from_upper = (
        col("at_least")[col("band") + offset] for offset in (0, 1)
    )
    n_lags = col("at_least")[0]
    exploded_bands = posexplode(lit(list(bands))).alias("band", "from_minutes")
    return counts.select("*", exploded_bands).select(
        "from_minutes",
        (n_from_lower - n_from_upper).alias("n"),
        try_divide(n_lags - n_from_upper, n_lags).alias("cumulative_share"),
    )


def response_times(messages: DataFrame, rule: str = "turn") -> DataFrame:
    """Compute the minimum, median, 90th percentile and mean reply lag per ``responder``.

    The quantiles are exact. They are computed from counts per distinct lag, whose cardinality is
    bounded by the rule's lag limit regardless of how many replies an address sends.
    """
    pairs = find_replies(messages, rule).withColumnRenamed("reply_sender", "responder")
    lag_counts = with_running_count(
        count_by(pairs, "responder", "lag_ms"), "responder", "lag_ms"
    )
    return lag_counts.groupBy("responder").agg(
        F.sum("n").alias("n_pairs"),
        F.min("lag_ms").alias("min_lag_ms"),
        value_at_percent("lag_ms", 50).alias("median_lag_ms"),
        value_at_percent("lag_ms", 90).alias("p90_lag_ms"),
        (F.sum(col("lag_ms") * col("n")) / F.sum("n")).alias("mean_lag_ms"),
    )


def unanswered_direct_mail(messages: DataFrame, limit_ms: int = HOUR_MS) -> DataFrame:
    """Count each recipient's direct messages from others and those with no reply within the limit.

    ``oldest_file`` identifies the oldest message that was not answered in time.
    """
    deliveries = dated_deliveries(messages, expects_answer().alias("expects_answer"))
    is_unanswered = ~answered_within(limit_ms)
    oldest_unanswered = F.min(when(is_unanswered, struct("sent_ms", "filename")))
    return (
        with_first_reply(deliveries)
        .filter("expects_answer")
        .groupBy("recipient")
        .agg(
            count("*").alias("n_direct"),
            count_if(is_unanswered).alias("n_unanswered"),
            oldest_unanswered["filename"].alias("oldest_file"),
        )
    )


def broadcast_response_rates(messages: DataFrame, limit_ms: int = HOUR_MS) -> DataFrame:
    """Compute each sender's broadcast response rate and count broadcasts with no reply.

    Only replies within ``limit_ms`` are counted.
    """
    deliveries = dated_deliveries(
        messages, audience.is_broadcast().alias("is_broadcast")
    )
    per_broadcast = (
        with_first_reply(deliveries)
        .filter("is_broadcast")
        .groupBy("filename", "sender")
        .agg(
            count("*").alias("reached"),
            count_if(answered_within(limit_ms)).alias("answers"),
        )
    )
    return per_broadcast.groupBy("sender").agg(
        count("*").alias("n_broadcasts"),
        F.sum("reached").alias("n_deliveries"),
        F.sum("answers").alias("n_answered"),
        count_if(col("answers") == 0).alias("n_ignored"),
        (F.sum("answers") / F.sum("reached")).alias("response_rate"),
    )


def reply_speed_by_category(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Count dated and answered messages per category, with the exact median time to first reply."""
    reply_lags = (
        first_answers(messages).filter(isnotnull("lag_ms")).select("filename", "lag_ms")
    )
    dated = messages.filter(isnotnull("sent_ms"))
    per_message = (
        reply_lags.unionByName(dated.select("filename"), allowMissingColumns=True)
        .groupBy("filename")
        .agg(F.min("lag_ms").alias("wait_ms"))
    )
    labels = (
        categories.filter(isnotnull("category"))
        .select("filename", "category")
        .distinct()
    )
    labelled = per_message.join(labels, "filename", "left").fillna(
        {"category": UNLABELLED}
    )
    counts = materialize(count_by(labelled, "category", "wait_ms"))

    is_answered = isnotnull("wait_ms")
    totals = counts.groupBy("category").agg(
        F.sum("n").alias("n_messages"),
        F.sum(when(is_answered, col("n")).otherwise(0)).alias("n_answered"),
    )
    medians = exact_quantile(counts.filter(is_answered), "category", "wait_ms", 50)
    return totals.join(
        medians.withColumnRenamed("wait_ms", "median_wait_ms"), "category", "left"
    )
