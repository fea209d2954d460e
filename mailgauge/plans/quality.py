"""Jobs that report data quality issues in the saved messages."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.operators import quality
from mailgauge.sources.tables import read_records


def list_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every parse defect with its source filename."""
    return quality.defect_rows(read_records(spark, data_dir))


def get_defect_sample(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the first ``limit`` parse defects, as shown in the report."""
    return quality.defect_sample(read_records(spark, data_dir), limit)


def find_defective_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages with at least one parse defect for review."""
    return quality.defective_messages(read_records(spark, data_dir))


def compute_defect_rates_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each folder's defect rate and counts by defect type."""
    return quality.defect_rates_by_folder(read_records(spark, data_dir))


def find_duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate messages and how much they inflate the daily counts."""
    return quality.find_duplicate_groups(read_records(spark, data_dir))


def find_redundant_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that deduplication would drop, each with the file it would retain."""
    return quality.find_redundant_copies(read_records(spark, data_dir))


def shifted_copies(
    spark: SparkSession, data_dir: str, max_hours: int = 14
) -> DataFrame:
    """Find duplicates that exact matching misses due to whole-hour time zone errors."""
    return quality.find_time_shifted_duplicates(
        read_records(spark, data_dir), max_hours
    )
