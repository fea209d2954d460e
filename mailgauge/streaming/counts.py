"""Streaming counts. Totals live in Spark's state store, and each batch writes only updated rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    size,
    timestamp_millis,
    unix_millis,
    window,
)
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from mailgauge.functions.clock import HOUR_MS, MINUTE_MS, utc_day
from mailgauge.operators import audience
from mailgauge.operators.counts import daily_counts, leader_counts, rank_leaders
from mailgauge.operators.quality import defect_rows
from mailgauge.schemas import DAILY_COUNTS_SCHEMA, build_schema
from mailgauge.streaming.job import SingleTableJob, StreamingJob, deduplicate_feed

BURST_WINDOW_MS = HOUR_MS
BURST_SLIDE_MS = 15 * MINUTE_MS

_LEADERBOARD_SCHEMA = build_schema(
    kind=StringType(), rank=IntegerType(), address=StringType(), n=LongType()
)
_BURSTS_SCHEMA = build_schema(
    sender=StringType(),
    window_start_ms=LongType(),
    n_broadcasts=LongType(),
    n_deliveries=LongType(),
)
_DEFECTS_SCHEMA = build_schema(filename=StringType(), defect=StringType())
_FEED_HEALTH_SCHEMA = build_schema(
    arrival_day=DateType(),
    n_messages=LongType(),
    n_defective=LongType(),
    n_late=LongType(),
    n_future=LongType(),
    n_undated=LongType(),
)


class DailyCounts(SingleTableJob):
    """Count messages received per recipient and day."""

    output_mode = "update"
    schema = DAILY_COUNTS_SCHEMA
    key = ("recipient", "sent_day")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return daily_counts(deduplicate_feed(stream_df, "recipients", "sent_day"))


class Leaderboard(StreamingJob):
    """Track the top ``k`` direct recipients and broadcast senders."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, k: int = 5):
        super().__init__(spark, folder)
        self.k = k
        self.board = self._table("board", _LEADERBOARD_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return leader_counts(deduplicate_feed(stream_df, "sender", "recipients"))

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        # Counts only increase, so the new top k come from the previous top k or this batch's updates.
        candidates_df = self._staged(batch_df).unionByName(
            self.board.read(batch_id - 1).drop("rank")
        )
        latest_counts_df = candidates_df.groupBy("kind", "address").agg(
            F.max("n").alias("n")
        )
        self.board.replace(batch_id, rank_leaders(latest_counts_df, self.k))

    def result(self) -> DataFrame:
        return self.board.read()


class BroadcastBursts(SingleTableJob):
    """Detect senders with at least ``min_broadcasts`` in a 1-hour window sliding every 15 minutes."""

    output_mode = "update"
    schema = _BURSTS_SCHEMA
    key = ("sender", "window_start_ms")

    def __init__(self, spark: SparkSession, folder: str, min_broadcasts: int = 3):
        super().__init__(spark, folder)
        self.min_broadcasts = min_broadcasts

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        broadcasts_df = audience.filter_broadcasts(stream_df).filter(
            isnotnull("sent_ms")
        )
        recipient_counts_df = broadcasts_df.withColumn(
            "n_recipients", audience.n_recipients()
        )
        sliding_window = window(
            timestamp_millis("sent_ms"),
            f"{BURST_WINDOW_MS} milliseconds",
            f"{BURST_SLIDE_MS} milliseconds",
        )
        return (
            deduplicate_feed(recipient_counts_df, "sender", "sent_ms", "n_recipients")
            .groupBy("sender", sliding_window)
            .agg(
                count("*").alias("n_broadcasts"),
                F.sum("n_recipients").alias("n_deliveries"),
            )
            .filter(col("n_broadcasts") >= self.min_broadcasts)
            .withColumn("window_start_ms", unix_millis("window.start"))
            .drop("window")
        )


class DefectMonitor(StreamingJob):
    """Count defective, late, future-dated and undated messages per UTC arrival day.

    Each defect is also appended exactly once to the ``defects`` table.
    """

    def __init__(self, spark: SparkSession, folder: str, late_ms: int = HOUR_MS):
        super().__init__(spark, folder)
        self.late_ms = late_ms
        self.counts = self._table("counts", _FEED_HEALTH_SCHEMA)
        self.defects = self._table("defects", _DEFECTS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_feed(stream_df, "sent_ms", "defects", "arrived_at")

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self._staged(batch_df)
        arrived_ms = unix_millis("arrived_at")
        delay_ms = arrived_ms - col("sent_ms")
        batch_counts_df = batch_df.groupBy(
            utc_day(arrived_ms).alias("arrival_day")
        ).agg(
            count("*").alias("n_messages"),
            count_if(size("defects") > 0).alias("n_defective"),
            count_if(delay_ms > self.late_ms).alias("n_late"),
            count_if(delay_ms < 0).alias("n_future"),
            count_if(isnull("sent_ms")).alias("n_undated"),
        )
        totals_df = (
            batch_counts_df.unionByName(self.counts.read(batch_id - 1))
            .groupBy("arrival_day")
            .agg(*(F.sum(name).alias(name) for name in _FEED_HEALTH_SCHEMA.names[1:]))
        )
        self.defects.write(batch_id, defect_rows(batch_df))
        self.counts.replace(batch_id, totals_df)

    def result(self) -> DataFrame:
        return self.counts.read()
