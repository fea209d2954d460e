"""The ``turn`` rule: a message replies to the previous one if their directions are opposite."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, struct

from mailgauge.functions.clock import MINUTE_MS
from mailgauge.operators.replies import dialogues
from mailgauge.operators.replies.dialogues import DIALOGUE_KEY, PAIR_COLUMNS
from mailgauge.operators.replies.followers import SEGMENT_KEY, Stretches
from mailgauge.operators.replies.nearest import split_skewed_dialogues

TURN_LAG_MS = 20 * MINUTE_MS


def turn_replies(
    messages: DataFrame | Stretches, max_lag_ms: int = TURN_LAG_MS
) -> DataFrame:
    """Pair consecutive messages in a dialogue, by time then filename, with a lag below the limit.

    Only the next message can be a reply, even if it is too late or has the same timestamp and
    therefore produces no pair.
    """
    if isinstance(messages, Stretches):
        return find_turn_pairs(messages.within(max_lag_ms), max_lag_ms)
    return find_turn_pairs(dialogues.dated_deliveries(messages), max_lag_ms)


def find_turn_pairs(deliveries: DataFrame | Stretches, max_lag_ms: int) -> DataFrame:
    """Apply the ``turn`` rule to dated deliveries, or to time segments that cover the lag limit."""
    if isinstance(deliveries, Stretches):
        non_skewed = deliveries.ordinary
        skewed = deliveries.crowded
        # Segments overlap, so keep a pair only in its original's own segment to avoid duplicates.
        key = SEGMENT_KEY
        message = _message_struct("guest")
        keep_pair = ~col("previous.guest")
    else:
        non_skewed, skewed = split_skewed_dialogues(deliveries)
        key = DIALOGUE_KEY
        message = _message_struct()
        keep_pair = lit(True)
    window = Window.partitionBy(*key).orderBy("sent_ms", "filename")
    pairs = _select_reply_pairs(
        _with_previous(non_skewed, message, window).filter(keep_pair), max_lag_ms
    )
    if skewed is None:
        return pairs
    bucketed = _with_previous_by_time_bucket(skewed, key, message, max_lag_ms)
    return pairs.unionByName(
        _select_reply_pairs(bucketed.filter(keep_pair), max_lag_ms)
    )


def _with_previous_by_time_bucket(
    df: DataFrame, key: Sequence[str], message: Column, max_lag_ms: int
) -> DataFrame:
    """Add the previous message and lag, partitioning each key into overlapping time buckets.

    Per timestamp, only the first message can be a reply and only the last can be an original.
    """
    per_timestamp = (
        df.groupBy(*key, "sent_ms")
        .agg(F.min(message).alias("first"), F.max(message).alias("last"))
        .select(*key, "sent_ms", "first.*", "last")
    )
    window = Window.partitionBy(*key, "slice").orderBy("sent_ms")
    bucketed = dialogues.explode_time_buckets(per_timestamp, max_lag_ms, 0, 1)
    in_own_bucket = col("slice") == dialogues.time_bucket(max_lag_ms)
    return _with_previous(bucketed, col("last"), window).filter(in_own_bucket)


def _with_previous(df: DataFrame, message: Column, window: WindowSpec) -> DataFrame:
    lag_ms = col("sent_ms") - lag("sent_ms").over(window)
    return df.withColumns({"previous": lag(message).over(window), "lag_ms": lag_ms})


def _select_reply_pairs(df: DataFrame, max_lag_ms: int) -> DataFrame:
    changes_turn = (
        col("previous.from_a") != col("from_a")
    ) | dialogues.is_self_addressed()
    replies = df.filter(changes_turn & col("lag_ms").between(1, max_lag_ms - 1))
    return (
        dialogues.from_dialogues(replies)
        .select("previous.filename", "filename", "recipient", "sender", "lag_ms")
        .toDF(*PAIR_COLUMNS)
    )


def _message_struct(*extra_cols: str) -> Column:
    return struct("filename", "from_a", *extra_cols)
