"""Incremental ingestion: parse only files that are not yet in the message table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import IntegerType

from mailgauge.functions.headers import strip_body
from mailgauge.operators.parse import MAIL_SUFFIX, filter_mail_files, parse_messages
from mailgauge.schemas import MESSAGES_SCHEMA, RAW_MAIL_SCHEMA, build_schema
from mailgauge.sources.versioned import VersionedTable
from mailgauge.workspace import materialize, intermediate_table_scope

LOADED_MESSAGES_SCHEMA = build_schema(*MESSAGES_SCHEMA, run_no=IntegerType())

_LISTING_SCHEMA = build_schema(
    RAW_MAIL_SCHEMA["filename"], RAW_MAIL_SCHEMA["modified_at"]
)


def read_loaded_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read all loaded messages, each with the ``run_no`` that added it."""
    return VersionedTable(spark, path, LOADED_MESSAGES_SCHEMA).read()


@intermediate_table_scope()
def load_new_mail(files: DataFrame, path: str) -> int:
    """Append messages whose filenames are not in the table at ``path`` and return the run number.

    Runs are atomic, so an interrupted run can safely be retried.
    Empty files are tracked in a separate table and reprocessed only after they are modified.
    """
    table = VersionedTable(files.sparkSession, path, LOADED_MESSAGES_SCHEMA)
    empty_files_table = VersionedTable(
        files.sparkSession, f"{path}/empty_files", _LISTING_SCHEMA
    )
    version = table.version() + 1
    files = files.filter(col("filename").endswith(MAIL_SUFFIX))
    if version > 0:
        files = materialize(
            find_unprocessed_files(files, table.read(), empty_files_table.read())
        )
    run_no = version + 1
    table.write(
        version,
        parse_messages(filter_mail_files(files)).withColumn("run_no", lit(run_no)),
    )
    empty_files_table.write(version, files.filter(col("raw_text") == ""))
    return run_no


def find_unprocessed_files(
    files: DataFrame, loaded_df: DataFrame, empty_files_df: DataFrame
) -> DataFrame:
    """Return files that no previous run has processed, with message bodies stripped.

    The anti joins compare file metadata only. Contents are then read only for the new files'
    ``modified_at`` range, and truncated to their headers before any shuffle.
    """
    file_key = struct(*_LISTING_SCHEMA.names)
    new_files_df = materialize(
        files.select(*_LISTING_SCHEMA.names)
        .join(loaded_df, "filename", "left_anti")
        .join(
            empty_files_df.select(file_key.alias("seen")),
            file_key == col("seen"),
            "left_anti",
        )
    )
    modified_us = unix_micros("modified_at")
    min_us, max_us = new_files_df.agg(F.min(modified_us), F.max(modified_us)).first()
    in_time_range = col("modified_at").between(
        *(timestamp_micros(lit(t)) for t in (min_us, max_us))
    )
    headers_df = files.filter(in_time_range | isnull("modified_at")).select(
        "filename", strip_body(col("raw_text")).alias("head")
    )
    return headers_df.join(new_files_df, "filename").withColumnRenamed(
        "head", "raw_text"
    )
