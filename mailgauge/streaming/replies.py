"""Streaming reply matching.

A late message can invalidate earlier results, and streaming joins do not support retractions.
These jobs store past deliveries in a table partitioned by day. Each batch reads the history near
its own messages, runs the batch operators over that data, and writes only the resulting changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_millis
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType

from mailgauge.functions.clock import HOUR_MS
from mailgauge.operators.replies.candidates import (
    CANDIDATE_LAG_MS,
    find_candidate_pairs,
)
from mailgauge.operators.replies.dialogues import (
    PAIR_KEY,
    dated_deliveries,
    find_nearby_deliveries,
)
from mailgauge.operators.replies.nearest import with_first_reply
from mailgauge.operators.replies.statistics import answered_within, expects_answer
from mailgauge.operators.replies.turn import TURN_LAG_MS, find_turn_pairs
from mailgauge.schemas import REPLY_PAIRS_SCHEMA, build_schema
from mailgauge.sources.versioned import diff_by_key
from mailgauge.streaming.job import StreamingJob, deduplicate_feed
from mailgauge.streaming.shelves import (
    build_bucket_filter,
    get_day_bucket,
    get_buckets_between,
    get_buckets_near,
)
from mailgauge.workspace import materialize

_HISTORY_SCHEMA = build_schema(
    thread_key=StringType(),
    filename=StringType(),
    sender=StringType(),
    sent_ms=LongType(),
    expects_answer=BooleanType(),
    recipient=StringType(),
    shelf=IntegerType(),
)
_CLOCK_SCHEMA = build_schema(now_ms=LongType())
_OVERDUE_SCHEMA = build_schema(
    filename=StringType(),
    sender=StringType(),
    recipient=StringType(),
    due_ms=LongType(),
)


class _DialogueJob(StreamingJob):
    """Base class for jobs that compare deliveries within ``limit_ms`` of each other in a dialogue."""

    def __init__(self, spark: SparkSession, folder: str, limit_ms: int):
        super().__init__(spark, folder)
        self.limit_ms = limit_ms
        self.history = self._table("history", _HISTORY_SCHEMA, partition_by=["shelf"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_feed(
            stream_df, "sender", "recipients", "sent_ms", "subject", "arrived_at"
        )

    def _remember(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append the batch's deliveries to the history table and return them."""
        day_bucket = get_day_bucket(col("sent_ms")).alias("shelf")
        incoming_df = dated_deliveries(
            batch_df, expects_answer().alias("expects_answer"), day_bucket
        )
        self.history.write(batch_id, incoming_df)
        return incoming_df

    def _earlier_around(self, changed_df: DataFrame, batch_id: int) -> DataFrame:
        """Return deliveries from previous batches within ``limit_ms`` of the changed deliveries."""
        if batch_id == 0:
            return changed_df.limit(0)
        buckets = get_buckets_near(changed_df, "sent_ms", self.limit_ms)
        history_df = self.history.read(batch_id - 1, build_bucket_filter(buckets))
        return materialize(
            find_nearby_deliveries(history_df, changed_df, self.limit_ms)
        )


class ReplyCandidates(_DialogueJob):
    """Append each candidate reply pair as soon as both of its messages have arrived."""

    def __init__(
        self, spark: SparkSession, folder: str, max_lag_ms: int = CANDIDATE_LAG_MS
    ):
        super().__init__(spark, folder, max_lag_ms)
        self.pairs = self._table("pairs", REPLY_PAIRS_SCHEMA)

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = self._remember(self._staged(batch_df), batch_id)
        history_df = self._earlier_around(incoming_df, batch_id)
        self.pairs.write(
            batch_id, find_candidate_pairs(incoming_df, self.limit_ms, known=history_df)
        )

    def result(self) -> DataFrame:
        return self.pairs.read()


class TurnReplies(_DialogueJob):
    """Match replies using the ``turn`` rule, retracting a pair if a late message falls in between."""

    def __init__(self, spark: SparkSession, folder: str, max_lag_ms: int = TURN_LAG_MS):
        super().__init__(spark, folder, max_lag_ms)
        self.pairs = self._table("pairs", REPLY_PAIRS_SCHEMA, PAIR_KEY)

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = self._remember(self._staged(batch_df), batch_id)
        history_df = self._earlier_around(incoming_df, batch_id)
        before_df = find_turn_pairs(history_df, self.limit_ms)
        after_df = find_turn_pairs(history_df.unionByName(incoming_df), self.limit_ms)
        self.pairs.write_difference(
            batch_id, diff_by_key(before_df, after_df, PAIR_KEY)
        )

    def result(self) -> DataFrame:
        return self.pairs.read()


class UnansweredMail(_DialogueJob):
    """Track direct messages that are overdue for a reply as of the feed's latest arrival time.

    A row is retracted if a reply that was sent by the deadline arrives late.
    """

    def __init__(self, spark: SparkSession, folder: str, limit_ms: int = HOUR_MS):
        super().__init__(spark, folder, limit_ms)
        self.clock = self._table("clock", _CLOCK_SCHEMA)
        self.overdue = self._table("overdue", _OVERDUE_SCHEMA, key=["filename"])

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self._staged(batch_df)
        previous_ms, now_ms = self._advance_clock(batch_df, batch_id)
        changed_df = incoming_df = self._remember(batch_df, batch_id)
        if previous_ms is not None:
            changed_df = incoming_df.unionByName(
                self._falling_due(previous_ms, now_ms, batch_id)
            )
        history_df = self._earlier_around(changed_df, batch_id)
        before_df = self._overdue_at(history_df, previous_ms)
        after_df = self._overdue_at(history_df.unionByName(incoming_df), now_ms)
        self.overdue.write_difference(
            batch_id, diff_by_key(before_df, after_df, ["filename"])
        )

    def result(self) -> DataFrame:
        return self.overdue.read()

    def _advance_clock(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[int | None, int | None]:
        """Save the latest arrival time and return its values before and after the batch."""
        previous_clock_df = self.clock.read(batch_id - 1)
        arrivals_df = batch_df.select(
            unix_millis("arrived_at").alias("now_ms")
        ).unionByName(previous_clock_df)
        max_arrival = F.max("now_ms").alias("now_ms")
        self.clock.replace(batch_id, arrivals_df.agg(max_arrival))
        return (
            previous_clock_df.agg(max_arrival).first().now_ms,
            self.clock.read(batch_id).first().now_ms,
        )

    def _falling_due(self, previous_ms: int, now_ms: int, batch_id: int) -> DataFrame:
        start_ms = previous_ms - self.limit_ms + 1
        end_ms = now_ms - self.limit_ms
        history_df = self.history.read(
            batch_id - 1, build_bucket_filter(get_buckets_between(start_ms, end_ms))
        )
        return history_df.filter(
            col("expects_answer") & col("sent_ms").between(start_ms, end_ms)
        )

    def _overdue_at(self, deliveries_df: DataFrame, as_of_ms: int | None) -> DataFrame:
        return (
            with_first_reply(deliveries_df)
            .withColumn("due_ms", col("sent_ms") + self.limit_ms)
            .filter(col("expects_answer") & ~answered_within(self.limit_ms))
            .filter(col("due_ms") <= lit(as_of_ms))
            .select(*_OVERDUE_SCHEMA.names)
        )
