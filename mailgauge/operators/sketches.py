"""Approximate aggregations using fixed-size mergeable sketches to avoid shuffling distinct values."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    stack,
    when,
    xxhash64,
)

from mailgauge.functions.clock import format_month
from mailgauge.functions.subjects import thread_key
from mailgauge.operators import audience
from mailgauge.operators.counts import count_by
from mailgauge.operators.replies.statistics import first_reply_lags

LAG_PERCENTILES = (1, 5, 25, 50, 75, 90, 95, 99)

# HyperLogLog sketches of 2**bits registers; their standard errors are about 1.6% and 0.8%.
_PERSON_SKETCH_BITS = 12
_DAY_SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000


def distinct_correspondents(messages: DataFrame) -> DataFrame:
    """Estimate the number of distinct senders and distinct recipients per ``address``."""
    null = lit(None)
    unpivoted = stack(lit(2), "sender", null, "recipient", "recipient", "sender", null)
    contacts = (
        messages.select("sender", explode_outer("recipients").alias("recipient"))
        .select(unpivoted.alias("address", "heard_from", "wrote_to"))
        .filter(isnotnull("address"))
    )
    return contacts.groupBy("address").agg(
        *(
            hll_sketch_estimate(hll_sketch_agg(contact, _PERSON_SKETCH_BITS)).alias(
                name
            )
            for name, contact in {
                "n_senders": "heard_from",
                "n_recipients": "wrote_to",
            }.items()
        )
    )


def daily_summaries(messages: DataFrame) -> DataFrame:
    """Compute each day's exact message count and HLL sketches of addresses and directed pairs."""
    dated = messages.filter(isnotnull("sent_day"))
    participants = audience.explode_participants(dated, "sent_day", "sender")
    pair_hash = when(~col("is_sender"), xxhash64("sender", "address"))
    return participants.groupBy("sent_day").agg(
        count_if("is_sender").alias("n_messages"),
        hll_sketch_agg(xxhash64("address"), _DAY_SKETCH_BITS).alias("addresses"),
        hll_sketch_agg(pair_hash, _DAY_SKETCH_BITS).alias("pairs"),
    )


def active_addresses(
    summaries: DataFrame,
    first_day: datetime.date | None = None,
    last_day: datetime.date | None = None,
) -> DataFrame:
    """Estimate active addresses and pairs per month and for the whole date range (``all``).

    ``summaries`` is the output of ``daily_summaries``.
    """
    if first_day:
        summaries = summaries.filter(col("sent_day") >= first_day)
    if last_day:
        summaries = summaries.filter(col("sent_day") <= last_day)
    periods = array(format_month(col("sent_day")), lit("all"))
    return (
        summaries.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            hll_sketch_estimate(hll_union_agg("addresses")).alias("n_addresses"),
            hll_sketch_estimate(hll_union_agg("pairs")).alias("n_pairs"),
        )
    )


def lag_percentiles(
    messages: DataFrame, percents: Sequence[int] = LAG_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the first-reply lag. Returns no rows if there are no replies."""
    fractions = [percent / 100 for percent in percents]
    summary = first_reply_lags(messages).agg(
        lit(list(percents)).alias("pct"),
        percentile_approx("lag_ms", fractions, _RANK_ACCURACY).alias("lag_ms"),
        count("lag_ms").alias("n_lags"),
    )
    return summary.select(inline(arrays_zip("pct", "lag_ms")), "n_lags")


def common_threads(messages: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Return the thread keys found in at least ``1 / inverse_support`` of messages, with counts.

    A frequent-items sketch yields at most ``2 * inverse_support`` candidates with no false
    negatives. A second pass counts only those, so the long tail of subjects is never shuffled.
    """
    keys = messages.select(thread_key("subject").alias("key"))
    summary = keys.freqItems(["key"], support=1 / (2 * inverse_support))
    candidates = summary.select(explode("key_freqItems").alias("thread_key"))
    joined = keys.join(broadcast(candidates), col("key") == col("thread_key"), "left")
    return (
        count_by(joined, "thread_key")
        .withColumn("n_messages", F.sum("n").over(Window.partitionBy()))
        .filter(
            isnotnull("thread_key") & (col("n") * inverse_support >= col("n_messages"))
        )
        .drop("n_messages")
    )
