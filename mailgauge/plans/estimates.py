"""Jobs that use sketches to approximate expensive exact aggregations."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.operators import sketches
from mailgauge.sources.tables import read_records, save_table
from mailgauge.workspace import new_folder_path


def approx_distinct_correspondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct inbound and outbound contacts per address."""
    return sketches.distinct_correspondents(read_records(spark, data_dir))


def approx_active_addresses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save daily sketches and use them to estimate distinct addresses and pairs per month."""
    summaries = sketches.daily_summaries(read_records(spark, data_dir))
    return sketches.active_addresses(
        save_table(summaries, output or new_folder_path(spark, "days"))
    )


def approx_reply_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reply lag percentiles across the corpus to help choose a lag threshold."""
    return sketches.lag_percentiles(read_records(spark, data_dir))


def approx_common_threads(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Find the high-frequency subjects that cause skew in reply matching."""
    return sketches.common_threads(read_records(spark, data_dir), one_in)
