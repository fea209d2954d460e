"""Find candidate replies (followers): later messages in the opposite direction within a lag limit.

Dialogues are split into time segments that overlap by the lag limit, so each segment contains all
candidate replies to its own messages. A sliding window then finds them in one shuffle, without a
join. This is too expensive for the rare skewed segments, which each rule handles separately.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    inline,
    sequence,
    struct,
)

from mailgauge.functions.clock import floor_div
from mailgauge.functions.subjects import thread_key
from mailgauge.operators.replies.dialogues import (
    DIALOGUE_KEY,
    from_dialogues,
    aggregate_opposite_direction,
    is_self_addressed,
    time_bucket,
)
from mailgauge.operators.replies.nearest import split_skewed_dialogues
from mailgauge.workspace import materialize

SEGMENT_KEY = (*DIALOGUE_KEY, "stretch")

# Segments with many more messages than this are treated as skewed.
MAX_STRETCH_ROWS = 1024

# Segment width in lag limits. About one message in this many is copied into the previous segment.
_LAG_LIMITS_PER_SEGMENT = 8


@dataclass(frozen=True)
class Stretches:
    """Dialogue rows assigned to overlapping time segments, identified by ``stretch``.

    ``guest`` flags overlap rows, which are included only as candidate replies.
    """

    ordinary: DataFrame
    crowded: DataFrame | None
    reach_ms: int

    @classmethod
    def of(cls, deliveries: DataFrame, reach_ms: int) -> "Stretches":
        """Split dated deliveries into segments covering lags up to and including ``reach_ms``."""
        width_ms = _LAG_LIMITS_PER_SEGMENT * reach_ms
        segment = time_bucket(width_ms)
        first_segment = floor_div(col("sent_ms") - reach_ms, width_ms)
        df = deliveries.withColumn("stretch", explode(sequence(first_segment, segment)))
        df = df.withColumn("guest", col("stretch") != segment)
        regular, skewed = split_skewed_dialogues(df, SEGMENT_KEY, MAX_STRETCH_ROWS)
        return cls(regular, None if skewed is None else materialize(skewed), reach_ms)

    @contextmanager
    def shared(self, dialogue_cols: Sequence[str]) -> Iterator["Stretches"]:
        """Shuffle and persist the non-skewed segments once for all rules in a ``with`` block.

        One-way segments contain no replies and are dropped. The rest are persisted on executor
        disks, partitioned by ``dialogue_cols`` and segment. Unlike a saved table, they retain that
        partitioning, so a window over these columns or a superset needs no additional shuffle.
        """
        partition_cols = [*dialogue_cols, "stretch"]
        window = Window.partitionBy(F.hash(*partition_cols), *partition_cols)
        is_bidirectional = F.min("from_a").over(window) != F.max("from_a").over(window)
        persisted_df = (
            self.ordinary.repartition(*partition_cols)
            .withColumn("both_ways", is_bidirectional | is_self_addressed())
            .filter("both_ways")
            .drop("both_ways")
            .persist(StorageLevel.DISK_ONLY)
        )
        try:
            # Populate the cache eagerly so that concurrent rules do not each compute the rows.
            persisted_df.count()
            yield replace(self, ordinary=persisted_df)
        finally:
            persisted_df.unpersist()

    def by_thread(self) -> "Stretches":
        """Restore per-thread dialogues in segments built from ``deliveries_across_threads``."""

        def with_thread_key(df: DataFrame) -> DataFrame:
            return df.withColumn("thread_key", thread_key("subject")).drop("subject")

        skewed = None if self.crowded is None else with_thread_key(self.crowded)
        return replace(self, ordinary=with_thread_key(self.ordinary), crowded=skewed)

    def within(self, reach_ms: int) -> "Stretches":
        """Return the same segments with lag limit ``reach_ms``, which cannot exceed the current."""
        if reach_ms > self.reach_ms:
            raise ValueError(f"the stretches reach {self.reach_ms} ms, not {reach_ms}")
        return replace(self, reach_ms=reach_ms)

    def with_followers(self, *extra_cols: Column) -> DataFrame:
        """Return one row per delivery and candidate reply in the non-skewed segments.

        Each candidate reply contributes ``reply_file``, ``reply_ms`` and ``extra_cols``.
        ``first_reply_ms`` is the timestamp of the delivery's earliest candidate reply.
        """
        # Leading with a hash lets the sort distinguish segments without comparing their strings.
        window = (
            Window.partitionBy(F.hash(*SEGMENT_KEY), *SEGMENT_KEY)
            .orderBy("sent_ms")
            .rangeBetween(1, self.reach_ms)
        )
        reply_cols = col("filename").alias("reply_file"), col("sent_ms").alias(
            "reply_ms"
        )
        candidates = aggregate_opposite_direction(
            collect_list, struct(*reply_cols, *extra_cols), window
        )
        return (
            from_dialogues(self.ordinary.withColumn("followers", candidates))
            .filter(~col("guest"))
            .withColumn("first_reply_ms", get("followers", 0)["reply_ms"])
            .select("*", inline("followers"))
            .drop("followers")
        )
