"""Day-based partitioning of streaming state tables, so each batch reads only the days it needs.

Days map to buckets modulo ``N_DAY_BUCKETS``, stored in the ``shelf`` column. This bounds the number
of partitions no matter how many outlier dates incorrect clocks produce.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod

from mailgauge.functions.clock import DAY_MS, floor_div

N_DAY_BUCKETS = 1024


def get_day_bucket(timestamp_ms: Column) -> Column:
    """Return the bucket for a timestamp's UTC day."""
    return pmod(floor_div(timestamp_ms, DAY_MS), lit(N_DAY_BUCKETS)).cast("int")


def get_buckets_near(df: DataFrame, timestamp_col: str, margin_ms: int) -> set[int]:
    """Return the buckets covering all times within ``margin_ms`` of the values in ``timestamp_col``."""
    bucket_rows = df.select(get_day_bucket(col(timestamp_col))).distinct().collect()
    day_ranges = [
        (bucket * DAY_MS, (bucket + 1) * DAY_MS - 1) for (bucket,) in bucket_rows
    ]
    return set().union(
        *(
            get_buckets_between(start - margin_ms, end + margin_ms)
            for start, end in day_ranges
        )
    )


def get_buckets_between(start_ms: int, end_ms: int) -> set[int]:
    """Return the buckets covering an inclusive time range."""
    days = range(start_ms // DAY_MS, end_ms // DAY_MS + 1)
    return {day % N_DAY_BUCKETS for day in days[:N_DAY_BUCKETS]}


def build_bucket_filter(buckets: set[int]) -> Column:
    """Build a partition filter on the ``shelf`` column for the given buckets."""
    return expr(f"shelf IN ({', '.join(map(str, sorted(buckets))) or 'NULL'})")
