"""Summarize, sample and sessionize threads: groups of messages that share a thread key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    conv,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sha2,
    struct,
    substring,
    when,
)

from mailgauge.functions.clock import HOUR_MS, floor_div
from mailgauge.functions.subjects import thread_key
from mailgauge.operators.audience import explode_participants
from mailgauge.operators.skew import (
    join_without_coalescing,
    split_skewed_keys,
    with_salt,
)
from mailgauge.workspace import materialize

SESSION_GAP_MS = HOUR_MS

# Threads well above this row count are treated as skewed and split across tasks.
MAX_THREAD_ROWS = 20_000


def thread_summary(messages: DataFrame) -> DataFrame:
    """Return each thread's message, sender and participant counts, time range and first message.

    Rows are pre-aggregated by thread and address to avoid skew from very common subjects.
    """
    thread_col = thread_key("subject").alias("thread_key")
    participants = explode_participants(messages, thread_col, "filename", "sent_ms")
    is_dated_sender = col("is_sender") & isnotnull("sent_ms")
    per_person = participants.groupBy("thread_key", "address").agg(
        count_if("is_sender").alias("n_sent"),
        F.min(when(is_dated_sender, struct("sent_ms", "filename", "address"))).alias(
            "opening"
        ),
        F.max("sent_ms").alias("last_ms"),
    )
    first_message = F.min("opening")
    return per_person.groupBy("thread_key").agg(
        F.sum("n_sent").alias("n_messages"),
        count_if(col("n_sent") > 0).alias("n_senders"),
        count("*").alias("n_people"),
        first_message["sent_ms"].alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        first_message["filename"].alias("first_file"),
        first_message["address"].alias("starter"),
    )


def sample_threads(messages: DataFrame, below: int = 26) -> DataFrame:
    """Sample about ``below`` out of every 256 threads, keeping all messages of each.

    Sampling uses the first byte of the thread key's SHA-256, so it is stable as new mail arrives.
    """
    first_byte = conv(substring(sha2(thread_key("subject"), 256), 1, 2), 16, 10)
    return messages.filter(first_byte.cast("int") < below)


def thread_sessions(messages: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Return one row per thread session. Inactivity of ``gap_ms`` or more ends a session."""
    return summarize_sessions(merge_spans(message_spans(messages), gap_ms))


def message_spans(messages: DataFrame) -> DataFrame:
    """Convert each timestamped message to a span: one sender's activity interval in a thread."""
    return messages.filter(isnotnull("sent_ms")).select(
        thread_key("subject").alias("thread_key"),
        col("sent_ms").alias("start_ms"),
        col("sent_ms").alias("end_ms"),
        "sender",
        lit(1).cast("long").alias("n_messages"),
    )


def merge_spans(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Merge spans less than ``gap_ms`` apart into one span per session and sender."""
    regular, skewed = split_skewed_keys(spans, ["thread_key"], MAX_THREAD_ROWS)
    sessionized = _with_session_bounds(regular, gap_ms)
    if skewed is not None:
        sessionized = sessionized.unionByName(
            _with_session_bounds_by_time_bucket(skewed, gap_ms)
        )
    return sessionized.groupBy("thread_key", "start_ms", "end_ms", "sender").agg(
        F.sum("n_messages").alias("n_messages")
    )


def summarize_sessions(merged_spans: DataFrame) -> DataFrame:
    """Count the messages and distinct senders in each session."""
    return merged_spans.groupBy("thread_key", "start_ms", "end_ms").agg(
        F.sum("n_messages").alias("n_messages"), count("*").alias("n_senders")
    )


def _with_session_bounds(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Replace each span's start and end with those of its session."""
    thread_window = Window.partitionBy("thread_key").orderBy("start_ms")
    previous_end = F.max("end_ms").over(
        thread_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session = Window.partitionBy("thread_key", "session_no")
    bounds = {
        "start_ms": F.min("start_ms").over(session),
        "end_ms": F.max("end_ms").over(session),
    }
    return (
        spans.withColumn("breaks", col("start_ms") - previous_end >= gap_ms)
        .withColumn("session_no", count_if("breaks").over(thread_window))
        .withColumns(bounds)
        .drop("breaks", "session_no")
    )


def _with_session_bounds_by_time_bucket(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Assign session bounds in skewed threads, sorting only one row per ``gap_ms``-wide bucket.

    All spans that start in the same time bucket belong to the same session.
    """
    bucketed = spans.withColumn("slice", floor_div(col("start_ms"), gap_ms))
    bounds = F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")
    per_sender = bucketed.groupBy("thread_key", "slice", "sender").agg(
        *bounds, F.sum("n_messages").alias("n_messages")
    )
    salted = materialize(with_salt(per_sender, "sender"))
    buckets = salted.groupBy("thread_key", "slice").agg(
        *bounds, collect_set("salt").alias("salt")
    )
    sessions = _with_session_bounds(buckets, gap_ms).withColumn("salt", explode("salt"))
    join_key = ["slice", "salt", "thread_key"]
    return join_without_coalescing(
        salted.drop("start_ms", "end_ms"), sessions, join_key
    ).select(*spans.columns)
