"""Utilities for handling data skew, where a single key may hold a large share of all rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, xxhash64

from mailgauge.session import get_shuffle_partitions
from mailgauge.workspace import materialize

# A key is skewed if its sampled row count exceeds this. The sampling rate is derived from it.
_SAMPLED_ROWS_PER_KEY = 32

# Maximum number of skewed key hashes in an isin() filter. Larger sets are joined as a table.
MAX_LISTED_KEYS = 1000

# Lookups are salted across tasks for keys with well over this many rows.
MAX_LOOKUP_ROWS = 200_000

# Salts are hash-partitioned, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 16

Key = str | Sequence[str]


@dataclass(frozen=True)
class CrowdedKeys:
    """Hashes of skewed keys (too many rows for one task), stored as a short list or a DataFrame.

    Key sizes are estimated from a sample, but only select between two exact strategies: a cheap
    one, and one that spreads a key across tasks. Iterative jobs sample once for all iterations.
    """

    key: Sequence[Column | str]
    hashes: list[int] | DataFrame

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[Column | str],
        max_rows: int | None = None,
        sample_by: str | None = None,
    ) -> "CrowdedKeys":
        """Find the keys with well over ``max_rows`` rows, by default ``MAX_LOOKUP_ROWS``.

        If ``sample_by`` is set, rows are sampled by a hash of that column. Spark can then push the
        filter down to the scan and compute keys only for the sampled rows.
        """
        max_rows = max_rows or MAX_LOOKUP_ROWS
        hashed = rows.withColumn("key_hash", xxhash64(*key))
        sample_threshold = min(max_rows, _SAMPLED_ROWS_PER_KEY)
        if sample_by is None:
            sample = hashed.sample(sample_threshold / max_rows, seed=0)
        else:
            sample = hashed.filter(salt(sample_by, max_rows) < sample_threshold)
        key_counts = sample.groupBy("key_hash").count()
        skewed = key_counts.filter(col("count") > sample_threshold).select("key_hash")
        hashes = [row.key_hash for row in skewed.take(MAX_LISTED_KEYS + 1)]
        return cls(
            key, hashes if len(hashes) <= MAX_LISTED_KEYS else materialize(skewed)
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split rows into ``(non_skewed, skewed)``. The second is None if no key is skewed."""
        if isinstance(self.hashes, DataFrame):
            hashed = rows.withColumn("key_hash", xxhash64(*self.key))
            return (
                hashed.join(self.hashes, "key_hash", "left_anti").drop("key_hash"),
                hashed.join(self.hashes, "key_hash", "left_semi").drop("key_hash"),
            )
        if not self.hashes:
            return rows, None
        is_skewed = xxhash64(*self.key).isin(self.hashes)
        return rows.filter(~is_skewed), rows.filter(is_skewed)

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        salt_by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Join skewed keys with ``salted_lookup_join`` and all other keys with a regular join.

        An inner join skips shuffling the skewed rows if ``table`` has none of their keys.
        """
        non_skewed, skewed = self.split(rows)
        joined = non_skewed.join(table, list(self.key), how)
        if skewed is None or (how == "inner" and self.split(table)[1].isEmpty()):
            return joined
        return joined.unionByName(
            salted_lookup_join(skewed, table, self.key, salt_by, how)
        )


def split_skewed_keys(
    rows: DataFrame,
    key: Sequence[Column | str],
    max_rows: int,
    sample_by: str | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into ``(non_skewed, skewed)``, where skewed keys have well over ``max_rows`` rows.

    The second DataFrame is None if no key is skewed. Every row appears in exactly one DataFrame,
    together with all other rows of its key.
    """
    return CrowdedKeys.of(rows, key, max_rows, sample_by).split(rows)


def salt(value: Column | str, n_salts: Column | int) -> Column:
    """Return a deterministic salt from 0 to ``n_salts - 1``, so task retries get the same value."""
    return pmod(xxhash64(value), lit(n_salts)).cast("int")


def with_salt(rows: DataFrame, salt_by: Column | str) -> DataFrame:
    """Add a ``salt`` column with enough values to spread one key over all shuffle partitions."""
    n_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    return rows.withColumn("salt", salt(salt_by, n_salts))


def join_without_coalescing(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join across all shuffle partitions, preventing AQE from coalescing them.

    Adaptive query execution coalesces by size in bytes. The rows of a hot key compress so well
    that it would otherwise merge their partitions and undo the salting.
    """
    n_partitions = get_shuffle_partitions(left.sparkSession)
    left, right = (side.repartition(n_partitions, *on) for side in (left, right))
    return left.join(right.hint("merge"), list(on))


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: Key,
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join rows to a lookup ``table`` with one row per key, salting hot keys across tasks.

    ``salt_by`` distinguishes rows that share a key. Lookup rows are replicated only for the salts
    that occur with their key, which requires reading ``rows`` twice.
    """
    salted = with_salt(rows, salt_by)
    key_cols = _key_columns(key)
    salted_lookup = salted.select(*key_cols, "salt").distinct().join(table, key_cols)
    return salted.join(salted_lookup, [*key_cols, "salt"], how).drop("salt")


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    key: Key,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``table``, salting only the skewed keys.

    Suited to inputs with many small keys, where salting every key would shuffle a second table as
    large as ``rows``. The keys are sampled first, so ``rows`` should be materialized.
    """
    return CrowdedKeys.of(rows, _key_columns(key)).join(rows, table, salt_by, how)


def with_group_totals(
    rows: DataFrame, group: str, salt_by: str, **aggs: tuple[Callable, Column | str]
) -> DataFrame:
    """Add group aggregates to each row without moving a group into one task, as a window would.

    Each aggregate is a ``(function, column)`` pair. The function must be able to merge its own
    partial results, like ``F.sum`` or ``F.min``. ``salt_by`` distinguishes rows within a group.
    """
    salted = with_salt(rows, salt_by)
    group_window = Window.partitionBy(group)
    per_salt = (
        salted.groupBy(group, "salt")
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()))
        .withColumns(
            {
                name: agg_fn(name).over(group_window)
                for name, (agg_fn, _) in aggs.items()
            }
        )
    )
    return salted.join(per_salt, [group, "salt"]).drop("salt")


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan that may have too few row groups to use every core.

    Intended for work that costs far more per row than a shuffle. Large scans are left unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < 2 * cores else rows


def _key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)
