"""Read and write Parquet tables with fixed schemas, and write ordered text output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailgauge import schemas
from mailgauge.functions.headers import strip_body
from mailgauge.operators.parse import filter_mail_files
from mailgauge.operators.skew import repartition_small_scan


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``schemas.TABLE_SCHEMAS`` from ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Like ``read_table``, but return a stream that picks up new data files as they arrive."""
    # A glob is accepted whether the table is one file or a folder; a plain path must be a folder.
    return (
        spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed message table from ``data_dir``."""
    return read_table(spark, data_dir, "mail_records")


def read_raw_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw file table from ``data_dir``, keeping only mail files."""
    return filter_mail_files(read_table(spark, data_dir, "mail_files"))


def read_mail_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw mail without bodies, in enough partitions to parse it on all cores."""
    headers = strip_body(col("raw_text")).alias("raw_text")
    return repartition_small_scan(
        read_raw_mail(spark, data_dir).select("filename", headers)
    )


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved message table so it can be queried without reparsing."""
    return spark.read.schema(schemas.MESSAGES_SCHEMA).parquet(path)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write unpartitioned Parquet and read it back. Fail if the path exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_messages(messages: DataFrame, path: str) -> DataFrame:
    """Save a message table and read it back. Fail if the path exists."""
    messages.select(*schemas.MESSAGE_COLUMNS).write.mode("errorifexists").parquet(path)
    return read_messages(messages.sparkSession, path)


def compact_messages(
    messages: DataFrame, path: str, max_files: int = 20, cache: bool = False
) -> DataFrame:
    """Save a message table as at most ``max_files`` files, without a shuffle, and read it back.

    Each file is written by one task, so increase ``max_files`` for larger tables. If ``cache``
    is set, the result stays cached across queries until the caller unpersists it.
    """
    compacted = save_messages(messages.coalesce(max_files), path)
    return compacted.persist() if cache else compacted


def write_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write the ``line`` column of a sorted DataFrame as text and return the DataFrame.

    Reading the part files in filename order preserves the line order.
    """
    lines.select("line").write.mode("errorifexists").text(path)
    return lines
