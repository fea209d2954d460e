"""Versioned Parquet tables with incremental updates that are safe to interrupt.

Plain Parquet has no transactions, so each write goes to a new folder and is committed by an empty
marker file. Write cost scales with the change rather than the table, commits are atomic for
readers, and rewriting a committed version is a no-op. A single writer is assumed.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import BooleanType, StringType, StructType

from mailgauge.filesystem import Location
from mailgauge.operators.ordering import first_per_group
from mailgauge.schemas import build_schema

# Compact this many segments of similar age at a time, keeping the number to read logarithmic.
_MERGE_EVERY = 8


class _Segment(NamedTuple):
    """A committed folder containing the changes from versions ``first`` through ``last``."""

    first: int
    last: int
    name: str


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at ``path``. Writes upsert by ``key``, or append if there is no key."""

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def version(self) -> int:
        """Return the latest committed version, or -1 if the table has no commits."""
        return max((segment.last for segment in self._parts()), default=-1)

    def read(
        self, version: int | None = None, where: Column | bool = True
    ) -> DataFrame:
        """Read the latest or given version. ``where`` must also match a row's later versions."""
        return self._visible(
            self._combine(_get_active_segments(self._parts(), version), where)
        )

    def written(self, first: int, last: int) -> DataFrame:
        """Return the rows inserted or updated in versions ``first`` through ``last``."""
        segments = [
            segment
            for segment in self._parts()
            if first <= segment.first == segment.last <= last
        ]
        return self._visible(self._latest(segments))

    def replace(self, version: int, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        if version > self.version():
            self._commit(df.withColumn("deleted", lit(False)), 0, version)

    def write(
        self, version: int, df: DataFrame, deleted: Column | bool = False
    ) -> None:
        """Upsert rows (append if there is no key), deleting those where ``deleted`` is true."""
        active = _get_active_segments(self._parts())
        if not active or version > active[-1].last:
            segment = self._commit(
                df.withColumn("deleted", lit(deleted)), version, version
            )
            self._merge_recent_parts([*active, segment], version)

    def write_difference(self, version: int, changes: DataFrame) -> None:
        """Apply the changes produced by ``diff_by_key``."""
        df = changes.select(inline(array(coalesce("after", "before"))), "after")
        self.write(version, df, deleted=isnull("after"))

    def unused_folders(self, min_version: int) -> list[str]:
        """List folders not needed by ``min_version`` or later, for a retention job to remove."""
        segments = self._parts()
        active = _get_active_segments(segments, min_version)
        obsolete = [
            segment
            for segment in segments
            if segment.last < min_version and segment not in active
        ]
        return [self._folder(segment.name) for segment in obsolete]

    def _commit(self, df: DataFrame, first: int, last: int) -> _Segment:
        name = f"{first:010d}-{last:010d}-{uuid.uuid4().hex}"
        df = df.select(*self.schema.names, "deleted")
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        df.write.partitionBy(*self.partition_by).parquet(self._folder(name))
        Location(self.spark, f"{self.path}/_commits/{name}").create_empty()
        return _Segment(first, last, name)

    def _merge_recent_parts(self, active: Sequence[_Segment], version: int) -> None:
        span = 1
        while (version + 1) % (span * _MERGE_EVERY) == 0:
            span *= _MERGE_EVERY
        recent = [segment for segment in active if segment.last > version - span]
        # Rewrite a large segment, especially the base, only once newer ones match its row count.
        while len(recent) > 1 and self._n_rows(recent[:1]) > self._n_rows(recent[1:]):
            recent = recent[1:]
        if len(recent) > 1:
            first = recent[0].first
            # Keep tombstones while an older segment may still contain the deleted rows.
            merged = self._combine(recent).filter(~col("deleted") | lit(first > 0))
            self._commit(merged, first, version)

    def _parts(self) -> list[_Segment]:
        names = Location(self.spark, f"{self.path}/_commits").names(
            r"\d+-\d+-[0-9a-f]{32}"
        )
        return [_Segment(*map(int, name.split("-")[:2]), name) for name in names]

    def _n_rows(self, segments: Sequence[_Segment]) -> int:
        return self._scan(segments, where=True).count()

    def _combine(
        self, segments: Sequence[_Segment], where: Column | bool = True
    ) -> DataFrame:
        if not self.key or len(segments) < 2:
            return self._scan(segments, where)
        # The oldest segment is by far the largest, so use an anti-join to avoid shuffling it.
        base = self._scan(segments[:1], where)
        updates = self._latest(segments[1:], where)
        changed_keys = self._scan(segments[1:], where).select(
            struct(*self.key).alias("touched")
        )
        unchanged = base.join(
            changed_keys, struct(*self.key) == col("touched"), "left_anti"
        )
        return unchanged.unionByName(updates)

    def _latest(
        self, segments: Sequence[_Segment], where: Column | bool = True
    ) -> DataFrame:
        df = self._scan(segments, where)
        if not self.key or len(segments) < 2:
            return df
        return first_per_group(df, self.key, [desc("part")])

    def _scan(self, segments: Sequence[_Segment], where: Column | bool) -> DataFrame:
        storage_schema = build_schema(
            *self.schema, deleted=BooleanType(), part=StringType()
        )
        reader = self.spark.read.schema(storage_schema)
        if segments:
            reader = reader.option("basePath", self.path)
        return reader.parquet(
            *(self._folder(segment.name) for segment in segments)
        ).filter(lit(where))

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(~col("deleted")).select(*self.schema.names)

    def _folder(self, name: str) -> str:
        return f"{self.path}/part={name}"


def _get_active_segments(
    segments: Sequence[_Segment], version: int | None = None
) -> list[_Segment]:
    """Return the fewest segments that cover a version (the latest by default), oldest first."""
    active = []
    for segment in sorted(segments, key=lambda s: (-s.last, s.first, s.name)):
        if version is None or segment.last <= version:
            active.append(segment)
            version = segment.first - 1
    return active[::-1]


def diff_by_key(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return changed rows by non-null key, as ``before`` and ``after`` structs (null if absent)."""
    row = struct(*before.columns)
    old = before.select(*key, row.alias("before"))
    new = after.select(*key, row.alias("after"))
    return old.join(new, list(key), "full").filter(
        ~col("before").eqNullSafe(col("after"))
    )
