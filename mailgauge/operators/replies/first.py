"""The ``first`` rule: match each original to each responder's earliest reply, including ties."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from mailgauge.functions.clock import HOUR_MS
from mailgauge.operators.ordering import top_k_per_group
from mailgauge.operators.replies.dialogues import (
    DIALOGUE_KEY,
    select_pair_columns,
    dated_deliveries,
    aggregate_opposite_direction,
)
from mailgauge.operators.replies.followers import Stretches
from mailgauge.operators.replies.instants import Instants

FIRST_LAG_MS = HOUR_MS


def first_replies(
    messages: DataFrame | Stretches,
    max_lag_ms: int = FIRST_LAG_MS,
    fastest: int | None = None,
) -> DataFrame:
    """Return first-reply pairs with a lag under ``max_lag_ms``.

    One reply may match several originals. Set ``fastest`` if only that many lowest-lag pairs are
    needed, with ties broken by filename. The result still includes those pairs, but large groups
    of duplicates are not fully expanded.
    """
    if isinstance(messages, Stretches):
        segments = messages.within(max_lag_ms)
    else:
        segments = Stretches.of(dated_deliveries(messages), max_lag_ms)
    earliest_replies = segments.with_followers().filter("reply_ms = first_reply_ms")
    pairs = select_pair_columns(earliest_replies).filter(col("lag_ms") < max_lag_ms)
    skewed = segments.crowded
    if skewed is None:
        return pairs
    if fastest is not None:
        duplicate_key = skewed.drop("filename").columns
        skewed = top_k_per_group(skewed, duplicate_key, ["filename"], fastest).drop(
            "rank"
        )
    instants = Instants(skewed)
    return pairs.unionByName(
        instants.pair_up(_link_to_next_reply(instants.rows, max_lag_ms))
    )


def _link_to_next_reply(instants: DataFrame, max_lag_ms: int) -> DataFrame:
    """Link each instant to the next one in the opposite direction, in a single backward pass."""
    window = (
        Window.partitionBy("stretch", *DIALOGUE_KEY)
        .orderBy(desc("sent_ms"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        instants.withColumn(
            "reply", aggregate_opposite_direction(F.min, col("instant"), window)
        )
        .filter(
            ~col("guest") & (col("reply.key.sent_ms") - col("sent_ms") < max_lag_ms)
        )
        .select(col("instant").alias("original"), "reply")
    )
