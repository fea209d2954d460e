"""Helpers for matching replies within a dialogue: one thread's dated mail between two addresses."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    when,
    xxhash64,
)

from mailgauge.functions.clock import floor_div
from mailgauge.functions.subjects import thread_key
from mailgauge.operators.audience import explode_recipients
from mailgauge.schemas import REPLY_PAIRS_SCHEMA
from mailgauge.workspace import materialize

PARTIES = ("party_a", "party_b")
DIALOGUE_KEY = ("thread_key", *PARTIES)
PAIR_COLUMNS = tuple(REPLY_PAIRS_SCHEMA.names)
PAIR_KEY = ("original_file", "reply_file")


def dated_deliveries(messages: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per dated message and recipient, with matching columns and ``extra_cols``."""
    return explode_recipients(
        messages.filter(isnotnull("sent_ms")),
        thread_key("subject").alias("thread_key"),
        "filename",
        "sender",
        "sent_ms",
        *extra_cols,
    )


def deliveries_across_threads(messages: DataFrame) -> DataFrame:
    """Return ``dated_deliveries`` with subjects, treating each address pair as a single thread."""
    return dated_deliveries(messages, "subject").withColumn("thread_key", lit(""))


def to_dialogues(deliveries: DataFrame) -> DataFrame:
    """Replace sender and recipient with the two sorted parties and a direction flag ``from_a``."""
    party_cols = {
        "party_a": least("sender", "recipient"),
        "party_b": greatest("sender", "recipient"),
        "from_a": col("sender") <= col("recipient"),
    }
    return deliveries.withColumns(party_cols).drop("sender", "recipient")


def from_dialogues(df: DataFrame) -> DataFrame:
    """Restore the sender and recipient columns. This is the inverse of ``to_dialogues``."""
    from_a = col("from_a")
    party_a = col("party_a")
    party_b = col("party_b")
    address_cols = {
        "sender": when(from_a, party_a).otherwise(party_b),
        "recipient": when(from_a, party_b).otherwise(party_a),
    }
    return df.withColumns(address_cols).drop("party_a", "party_b", "from_a")


def is_self_addressed() -> Column:
    """Check whether a dialogue is self-addressed, so that each message counts in both directions."""
    return col("party_a") == col("party_b")


def aggregate_opposite_direction(
    agg_func: Callable[[Column], Column], value: Column, window: WindowSpec
) -> Column:
    """Aggregate the rows of a window frame sent in the opposite direction to the current row."""
    from_a = col("from_a")
    agg_a, agg_b = (
        agg_func(when(side, value)).over(window) for side in (from_a, ~from_a)
    )
    return when(from_a & ~is_self_addressed(), agg_b).otherwise(agg_a)


def time_bucket(width_ms: int) -> Column:
    """Return the index of the time bucket that contains ``sent_ms``."""
    return floor_div(col("sent_ms"), width_ms)


def explode_time_buckets(df: DataFrame, width_ms: int, *offsets: int) -> DataFrame:
    """Replicate each row into the time bucket (``slice``) at each given offset from its own."""
    bucket = time_bucket(width_ms)
    return df.withColumn(
        "slice", explode(array(*(bucket + offset for offset in offsets)))
    )


def find_nearby_deliveries(
    deliveries: DataFrame, changed: DataFrame, max_lag_ms: int
) -> DataFrame:
    """Return a superset of the deliveries within ``max_lag_ms`` of a change in their dialogue.

    The affected time buckets are identified by hashes. If there are few enough to broadcast, the
    deliveries are filtered without a shuffle.
    """
    parties = least("sender", "recipient"), greatest("sender", "recipient")
    affected = explode_time_buckets(changed, max_lag_ms, -1, 0, 1).select(
        xxhash64("thread_key", *parties, "slice").alias("touched")
    )
    bucket_hash = xxhash64("thread_key", *parties, time_bucket(max_lag_ms))
    return deliveries.join(
        materialize(affected.distinct()), bucket_hash == col("touched"), "left_semi"
    )


def select_pair_columns(matches: DataFrame) -> DataFrame:
    """Select ``PAIR_COLUMNS`` from deliveries matched with a ``reply_file`` and ``reply_ms``."""
    lag_ms = col("reply_ms") - col("sent_ms")
    pairs = matches.select("filename", "reply_file", "sender", "recipient", lag_ms)
    return pairs.toDF(*PAIR_COLUMNS)
