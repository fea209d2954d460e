"""Ranking, row numbering and exact quantiles that avoid a single-partition sort of the table."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    when,
)

from mailgauge.functions.clock import floor_div
from mailgauge.workspace import checkpoint

# Number of low bits in monotonically_increasing_id() that hold a row's position in its partition.
_POSITION_BITS = 33

# Width of the value bands used to locate a quantile before computing it exactly.
_BAND_WIDTH = 1 << 20


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task emits only its local top ``k``."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark also applies the rank filter before the shuffle, so a large group shuffles at most
    ``k`` rows per input partition.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, group_cols, order_by, 1).drop("rank")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], id_col: str
) -> DataFrame:
    """Sort the rows and number them consecutively from 1. Output partitions are in sort order.

    Uses a distributed range sort, which is checkpointed because its range boundaries are
    sampled. Only one count per partition is collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(id_col, monotonically_increasing_id())
    )
    partition_id = shiftright(id_col, _POSITION_BITS).cast("int")
    position = col(id_col).bitwiseAND((1 << _POSITION_BITS) - 1)
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    return sorted_df.withColumn(
        id_col, partition_offset(partition_id, row_counts) + position + 1
    )


def partition_offset(partition_id: Column, totals: Mapping[int, int]) -> Column:
    """Return the sum of ``totals`` for all partitions before the zero-based ``partition_id``."""
    preceding_totals = (totals.get(index, 0) for index in range(max(totals, default=0)))
    return lit(np.fromiter(accumulate(preceding_totals, initial=0), np.int64))[
        partition_id
    ]


def value_at_percent(value_col: str, percent: int) -> Column:
    """Aggregate to the smallest value whose ``n_up_to`` reaches ``percent`` of ``n_total``."""
    return F.min(when(_reaches_percentile(col("n_up_to"), percent), col(value_col)))


def with_running_count(counts: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Add each group's running sum ``n_up_to`` and total ``n_total`` of the value counts ``n``."""
    window = Window.partitionBy(group_col).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {"n_up_to": F.sum("n").over(window), "n_total": F.sum("n").over(full_window)}
    )


def exact_quantile(
    counts: DataFrame, group_col: str, value_col: str, percent: int
) -> DataFrame:
    """Compute each group's nearest-rank quantile from the counts ``n`` of distinct integer values.

    The quantile is located among coarse bands first, so that only one band per group is sorted.
    """
    banded = counts.withColumn("band", floor_div(col(value_col), _BAND_WIDTH))
    band_counts = banded.groupBy(group_col, "band").agg(F.sum("n").alias("n"))
    n_below = col("n_up_to") - col("n")
    target_bands = (
        with_running_count(band_counts, group_col, "band")
        .filter(
            _reaches_percentile(col("n_up_to"), percent)
            & ~_reaches_percentile(n_below, percent)
        )
        .select(group_col, "band", "n_total", n_below.alias("n_below"))
    )
    running_count = F.sum("n").over(
        Window.partitionBy(group_col, "band").orderBy(value_col)
    )
    return (
        banded.join(target_bands, [group_col, "band"])
        .withColumn("n_up_to", col("n_below") + running_count)
        .groupBy(group_col)
        .agg(value_at_percent(value_col, percent).alias(value_col))
    )


def _reaches_percentile(rank: Column, percent: int) -> Column:
    return rank * 100 >= col("n_total") * percent
