"""Base classes for streaming jobs: storage layout, exactly-once batch writes and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mailgauge.session import use_default_settings
from mailgauge.sources.versioned import VersionedTable
from mailgauge.workspace import materialize, intermediate_table_scope

# State is unbounded without a watermark, so keep it on disk in RocksDB instead of on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A streaming job that keeps its checkpoint and tables in one folder. Reuse the folder to resume.

    Tables use the batch ID as their version, which makes writes idempotent: a batch that Spark
    replays after a restart completes any missing writes without duplicating data.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[VersionedTable] = []

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with use_default_settings(self.spark, _STATE_SETTINGS):
            return (
                self.prepare(stream_df)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(self._on_batch)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result from the job's tables as of the last completed batch."""

    def _table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> VersionedTable:
        table = VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, key, partition_by
        )
        self._tables.append(table)
        return table

    def _staged(self, batch_df: DataFrame) -> DataFrame:
        """Materialize the batch so it can be reused without rerunning stateful operators.

        The result is read with the job's session, because adaptive query execution is enabled
        there but disabled in the streaming query's session.
        """
        return materialize(batch_df, self.spark)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # If the checkpoint were lost, new batches would be treated as replays and silently dropped.
        if any(table.version() > batch_id for table in self._tables):
            raise RuntimeError(
                f"the tables in {self.folder} are ahead of its checkpoint"
            )
        with intermediate_table_scope():
            self.save(batch_df, batch_id)


class SingleTableJob(StreamingJob):
    """A job that writes each batch directly to one table: upserts if ``key`` is set, else appends."""

    schema: StructType
    key: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self._table("table", self.schema, self.key)

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.version():
            self.table.write(batch_id, batch_df)
        else:
            # This batch was already written, but it must still be evaluated to advance Spark's state.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.table.read()


def deduplicate_feed(feed_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the feed by filename, selecting only ``filename`` and the given columns."""
    return feed_df.select("filename", *columns).dropDuplicates(["filename"])
