"""Dealing rows uniformly, by seeded hashes, into buckets that each fit a task's memory."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from mailgauge.llm.exchange import group_by_range_partition
from mailgauge.llm.rows import nest_columns
from mailgauge.session import get_shuffle_partitions
from mailgauge.workspace import materialize

# What a row takes in memory beyond its values.
_ROW_OVERHEAD_BYTES = 128

# The copies of one row hash alike. They are told apart once they fill this share of a bucket.
_SKEW_FRACTION = 1 / 16

_COPIES_PER_TASK = 4096


@dataclass(frozen=True)
class BucketedRows:
    """Rows (``row``, ``draw``, ``bucket``) before their shuffle, and the ``n`` of each bucket."""

    rows: DataFrame
    bucket_sizes: DataFrame
    n_rows: int
    n_buckets: int

    def deal(self, rows: DataFrame) -> GroupedData:
        """Shuffle rows that have a ``bucket`` into one group per bucket."""
        return group_by_range_partition(rows, "bucket", self.n_buckets)


def assign_buckets(rows: DataFrame, seed: int, bucket_bytes: int) -> BucketedRows:
    """Assign rows to buckets of about ``bucket_bytes``, with built-in functions only.

    A row's ``draw`` is a hash of the seed and all its values. So the buckets depend neither on the
    order nor on the partitions of the input, and a task that is run again deals alike.
    """
    values = [col("row")[name].cast("string") for name in rows.columns]
    size = sum((coalesce(octet_length(v), lit(0)) for v in values), _ROW_OVERHEAD_BYTES)
    drawn = nest_columns(rows).withColumn(
        "draw", xxhash64(lit(seed), *_with_null_markers(values))
    )
    census = materialize(
        drawn.groupBy("draw").agg(count("*").alias("n"), F.sum(size).alias("n_bytes"))
    )
    is_heavy = (col("n") > 1) & (col("n_bytes") > bucket_bytes * _SKEW_FRACTION)
    totals = census.agg(F.sum("n"), F.sum("n_bytes"), count_if(is_heavy))
    n_rows, n_bytes, n_heavy = totals.first()
    counts = census.filter(~is_heavy).select("draw", "n")
    if n_heavy:
        heavy = materialize(census.filter(is_heavy).select("draw"))
        copies = _rehash_duplicates(drawn.join(heavy, "draw", "left_semi"), values)
        drawn = drawn.join(heavy, "draw", "left_anti").unionByName(copies)
        counts = counts.union(copies.select("draw", lit(1)))

    n_buckets = max(1, ceil((n_bytes or 0) / bucket_bytes))
    bucket = pmod("draw", lit(n_buckets)).cast("int")
    return BucketedRows(
        rows=drawn.withColumn("bucket", bucket),
        bucket_sizes=counts.groupBy(bucket.alias("bucket")).agg(F.sum("n").alias("n")),
        n_rows=n_rows or 0,
        n_buckets=n_buckets,
    )


def _with_null_markers(values: list[Column]) -> list[Column]:
    """A hash skips nulls, so it is also told where they are."""
    return [*values, *(value.isNull() for value in values)]


def _rehash_duplicates(copies: DataFrame, values: list[Column]) -> DataFrame:
    """The same rows, each copy with a draw of its own. They are counted, and then made anew."""
    counted = copies.groupBy("draw", array(*values).alias("values")).agg(
        first("row").alias("row"), count("*").alias("n")
    )
    starts = sequence(lit(1), col("n"), lit(_COPIES_PER_TASK))
    numbers = sequence("start", least("n", col("start") + _COPIES_PER_TASK - 1))
    return (
        materialize(counted.drop("values"))
        .withColumn("start", explode(starts))
        .repartition(get_shuffle_partitions(copies.sparkSession), "draw", "start")
        .withColumn("number", explode(numbers))
        .select("row", xxhash64("draw", "number").alias("draw"))
    )
