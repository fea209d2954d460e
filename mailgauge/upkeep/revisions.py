"""A persistent message table that supports upserts of re-parsed and newly discovered messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct

from mailgauge.operators.ordering import first_per_group
from mailgauge.schemas import REVISIONS_SCHEMA, build_schema
from mailgauge.sources.versioned import VersionedTable

_PRECEDENCE_COLUMNS = ("revised_at", "revision_id")
_FILENAME_SCHEMA = build_schema(REVISIONS_SCHEMA["filename"])


class MessageStore:
    """A table with one row per filename: its latest revision, or the original message if unrevised.

    Revisions are ordered by ``revised_at``, with ties going to the highest ``revision_id``. Both
    columns are stored, so upserts are idempotent and independent of arrival order and batching.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, REVISIONS_SCHEMA, key=["filename"])
        # Store the initial filenames separately, as a retention job may delete the table's first version.
        self._first_saved = VersionedTable(
            spark, f"{path}/first_saved", _FILENAME_SCHEMA
        )

    @classmethod
    def create(cls, messages_df: DataFrame, path: str) -> "MessageStore":
        """Initialize a store with a copy of the messages, unless one already exists at ``path``."""
        store = cls(messages_df.sparkSession, path)
        null_revision_cols = {
            name: lit(None).cast(REVISIONS_SCHEMA[name].dataType)
            for name in _PRECEDENCE_COLUMNS
        }
        store.table.replace(0, messages_df.withColumns(null_revision_cols))
        if store._first_saved.version() < 0:
            store._first_saved.replace(0, store.table.read(0))
        return store

    def apply(self, revisions_df: DataFrame) -> None:
        """Atomically upsert the latest revision of each file if it is newer than the stored row."""
        precedence = struct(*_PRECEDENCE_COLUMNS)
        latest_df = first_per_group(revisions_df, ["filename"], [precedence.desc()])
        stored_df = (
            self._revised().select("filename", precedence).toDF("stored_file", "stored")
        )
        is_stale = (col("filename") == col("stored_file")) & (
            precedence <= col("stored")
        )
        self.table.write(
            self.table.version() + 1, latest_df.join(stored_df, is_stale, "left_anti")
        )

    def messages(self) -> DataFrame:
        """Return all messages, with a null ``revision_id`` for those never revised."""
        return self.table.read().drop("revised_at")

    def revised_messages(self) -> DataFrame:
        """Return revised messages, flagged as ``inserted`` if they were not in the initial load."""
        initial_files_df = self._first_saved.read().select(
            "filename", lit(False).alias("inserted")
        )
        revised_df = self._revised().drop("revised_at")
        return revised_df.join(initial_files_df, "filename", "left").fillna(
            {"inserted": True}
        )

    def _revised(self) -> DataFrame:
        return self.table.read(where=isnotnull("revision_id"))
