"""Streaming sessionization of mail threads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import IntegerType, LongType, StringType

from mailgauge.functions.clock import DAY_MS
from mailgauge.operators.threads import (
    SESSION_GAP_MS,
    merge_spans,
    message_spans,
    summarize_sessions,
)
from mailgauge.schemas import build_schema
from mailgauge.sources.versioned import diff_by_key
from mailgauge.streaming.job import StreamingJob, deduplicate_feed
from mailgauge.streaming.shelves import (
    build_bucket_filter,
    get_day_bucket,
    get_buckets_near,
)
from mailgauge.workspace import materialize

_SESSION_KEY_SCHEMA = build_schema(
    thread_key=StringType(), start_ms=LongType(), end_ms=LongType()
)
_SESSIONS_SCHEMA = build_schema(
    *_SESSION_KEY_SCHEMA, n_messages=LongType(), n_senders=LongType()
)
_SPANS_SCHEMA = build_schema(
    *_SESSION_KEY_SCHEMA,
    sender=StringType(),
    n_messages=LongType(),
    shelf=IntegerType()
)

# Sessions are bucketed by start day. The few longer than a day go in this bucket, which every batch reads.
_LONG_SESSION_BUCKET = -1


class ThreadSessions(StreamingJob):
    """Sessionize messages per thread, merging two sessions when a late message bridges their gap.

    The job stores one span per session and sender instead of individual messages, so the per-batch
    cost of a long-running session depends only on its number of senders.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_ms: int = SESSION_GAP_MS):
        super().__init__(spark, folder)
        self.gap_ms = gap_ms
        self.spans = self._table(
            "spans", _SPANS_SCHEMA, [*_SESSION_KEY_SCHEMA.names, "sender"], ["shelf"]
        )
        self.sessions = self._table(
            "sessions", _SESSIONS_SCHEMA, _SESSION_KEY_SCHEMA.names
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return message_spans(
            deduplicate_feed(stream_df, "sender", "sent_ms", "subject")
        )

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self._staged(batch_df)
        buckets = get_buckets_near(batch_df, "start_ms", DAY_MS + self.gap_ms) | {
            _LONG_SESSION_BUCKET
        }
        nearby_spans_df = self.spans.read(batch_id - 1, build_bucket_filter(buckets))
        before_df = materialize(
            nearby_spans_df.join(batch_df.select("thread_key").distinct(), "thread_key")
        )

        is_long_session = col("end_ms") - col("start_ms") > DAY_MS
        bucket = when(is_long_session, _LONG_SESSION_BUCKET).otherwise(
            get_day_bucket(col("start_ms"))
        )
        merged_df = merge_spans(
            before_df.drop("shelf").unionByName(batch_df), self.gap_ms
        )
        after_df = materialize(merged_df.withColumn("shelf", bucket))

        self.spans.write_difference(
            batch_id, diff_by_key(before_df, after_df, self.spans.key)
        )
        summary_dfs = summarize_sessions(before_df), summarize_sessions(after_df)
        self.sessions.write_difference(
            batch_id, diff_by_key(*summary_dfs, self.sessions.key)
        )

    def result(self) -> DataFrame:
        return self.sessions.read()
