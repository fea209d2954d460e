"""Materialized views over a message store, refreshed incrementally from its revisions.

Each view is versioned with the store version it reflects. An interrupted or repeated refresh
therefore never skips or double-counts a revision.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from mailgauge import schemas
from mailgauge.operators.audience import explode_recipients
from mailgauge.operators.counts import daily_counts
from mailgauge.operators.replies.dialogues import (
    PAIR_KEY,
    dated_deliveries,
    find_nearby_deliveries,
)
from mailgauge.operators.replies.turn import TURN_LAG_MS, turn_replies, find_turn_pairs
from mailgauge.sources.versioned import VersionedTable, diff_by_key
from mailgauge.upkeep.revisions import MessageStore
from mailgauge.workspace import materialize


class MaterializedView(ABC):
    """A table at ``path`` that can be incrementally refreshed to match a full recompute over the store."""

    schema: StructType
    key: tuple[str, ...]

    def __init__(self, store: MessageStore, path: str):
        self.source = store.table
        self.table = VersionedTable(store.table.spark, path, self.schema, self.key)

    def build(self) -> None:
        """Compute the full view from the current version of the store."""
        version = self.source.version()
        self.table.replace(version, self._compute(self.source.read(version)))

    def refresh(self) -> DataFrame:
        """Apply the store's new revisions to the view and return the resulting changes."""
        view_version = self.table.version()
        source_version = self.source.version()
        if view_version < 0:
            raise RuntimeError(f"build {self.table.path} before refreshing it")
        revised_df = self.source.written(view_version + 1, source_version)
        return self._update(source_version, self.source.read(view_version), revised_df)

    def read(self) -> DataFrame:
        """Read the saved view."""
        return self.table.read()

    @abstractmethod
    def _compute(self, messages_df: DataFrame) -> DataFrame:
        """Compute the full view from the given messages."""

    @abstractmethod
    def _update(
        self, version: int, messages_df: DataFrame, revised_df: DataFrame
    ) -> DataFrame:
        """Update the view for an upsert of ``revised_df`` into ``messages_df`` and return the changes."""


class DailyCountsView(MaterializedView):
    """A view of daily counts. A refresh returns ``n_before`` and ``n_after`` and deletes zero counts."""

    schema = schemas.DAILY_COUNTS_SCHEMA
    key = ("recipient", "sent_day")

    def _compute(self, messages_df: DataFrame) -> DataFrame:
        return daily_counts(messages_df)

    def _update(
        self, version: int, messages_df: DataFrame, revised_df: DataFrame
    ) -> DataFrame:
        retractions_df = messages_df.join(
            revised_df, "filename", "left_semi"
        ).withColumn("step", lit(-1))
        changelog_df = retractions_df.unionByName(revised_df.withColumn("step", lit(1)))
        # A struct key makes the join null-safe, since sent_day can be null.
        join_key = struct(*self.key).alias("cell")
        deltas_df = materialize(
            explode_recipients(changelog_df, "sent_day", "step")
            .groupBy(*self.key)
            .agg(F.sum("step").alias("step"))
            .filter(col("step") != 0)
            .select(join_key, "step")
        )
        existing_counts_df = (
            self.read().select(join_key, "n").join(deltas_df, "cell", "left_semi")
        )
        n_before = coalesce("n", lit(0))
        changes_df = materialize(
            deltas_df.join(existing_counts_df, "cell", "left").select(
                "cell.*",
                n_before.alias("n_before"),
                (n_before + col("step")).alias("n_after"),
            )
        )
        self.table.write(
            version, changes_df.withColumnRenamed("n_after", "n"), col("n") == 0
        )
        return changes_df


class TurnRepliesView(MaterializedView):
    """A view of ``turn`` reply pairs. A refresh returns added and removed pairs and lag changes."""

    schema = schemas.REPLY_PAIRS_SCHEMA
    key = PAIR_KEY

    def _compute(self, messages_df: DataFrame) -> DataFrame:
        return turn_replies(messages_df)

    def _update(
        self, version: int, messages_df: DataFrame, revised_df: DataFrame
    ) -> DataFrame:
        added_df = dated_deliveries(revised_df)
        removed_df = dated_deliveries(
            messages_df.join(revised_df, "filename", "left_semi")
        )
        before_df = materialize(
            find_nearby_deliveries(
                dated_deliveries(messages_df),
                added_df.unionByName(removed_df),
                TURN_LAG_MS,
            )
        )
        after_df = before_df.join(revised_df, "filename", "left_anti").unionByName(
            added_df
        )
        # Pairs crossing the boundary of the recomputed range are missing on both sides, so the diff ignores them.
        changes_df = materialize(
            diff_by_key(
                find_turn_pairs(before_df, TURN_LAG_MS),
                find_turn_pairs(after_df, TURN_LAG_MS),
                self.key,
            )
        )
        self.table.write_difference(version, changes_df)
        lag_before = col("before.lag_ms")
        lag_after = col("after.lag_ms")
        return changes_df.filter(~lag_before.eqNullSafe(lag_after)).select(
            *self.key,
            lag_before.alias("lag_before_ms"),
            lag_after.alias("lag_after_ms"),
        )
