"""File loads that produce audit records to reconcile their input and output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    sha2,
    size,
    when,
)

from mailgauge.functions.paths import extract_folder
from mailgauge.operators.parse import parse_messages
from mailgauge.operators.skew import with_group_totals
from mailgauge.schemas import MESSAGE_COLUMNS
from mailgauge.sources import bundles
from mailgauge.sources.archives import parse_archives
from mailgauge.sources.tables import save_messages, save_table
from mailgauge.workspace import (
    materialize,
    cleanup_intermediate_tables,
    intermediate_table_scope,
)


@cleanup_intermediate_tables
def load_archives(
    archives: DataFrame, messages_path: str, record_path: str, oversized_path: str
) -> DataFrame:
    """Save the archives' messages and an audit table with each archive's ``status`` and counts.

    The status is ``damaged`` if the archive cannot be fully read, ``repeat`` if it is a byte-for-byte
    duplicate of one whose name sorts earlier, and otherwise ``loaded``. Only ``loaded`` archives
    contribute messages, which are saved with their ``archive_name`` and counted from the saved table.
    Mail files whose headers alone are too large to parse are listed at ``oversized_path``.
    """
    parsed_df = materialize(parse_archives(archives))
    digests_df = materialize(
        archives.select(
            "archive_name",
            length("archive_bytes").cast("long").alias("n_bytes"),
            sha2("archive_bytes", 256).alias("digest"),
        )
    )
    errors_df = parsed_df.filter(isnotnull("problem")).select(
        "archive_name", "member_name", "problem"
    )
    is_duplicate = isnull("problem") & (col("archive_name") != col("first_name"))
    status = (
        when(isnotnull("problem"), "damaged")
        .when(is_duplicate, "repeat")
        .otherwise("loaded")
    )
    archive_status_df = materialize(
        with_group_totals(
            digests_df, "digest", "archive_name", first_name=(F.min, "archive_name")
        )
        .join(errors_df.filter(isnull("member_name")), "archive_name", "left")
        .withColumns(
            {"status": status, "repeat_of": when(is_duplicate, col("first_name"))}
        )
        .select("archive_name", "n_bytes", "status", "repeat_of")
    )
    valid_df = parsed_df.filter(isnull("problem"))
    messages_df = valid_df.join(
        archive_status_df.filter("status <> 'loaded'"), "archive_name", "left_anti"
    )
    saved_df = save_table(
        messages_df.select(*MESSAGE_COLUMNS, "archive_name"), messages_path
    )
    save_table(errors_df.filter(isnotnull("member_name")), oversized_path)
    counts_df = _count_messages(saved_df, col("archive_name")).drop("n_deliveries")
    return save_table(
        archive_status_df.join(counts_df, "archive_name", "left").fillna(0), record_path
    )


def load_through_bundles(
    raw_df: DataFrame,
    bundles_path: str,
    messages_path: str,
    max_bytes: int = bundles.BUNDLE_BYTES,
) -> DataFrame:
    """Bundle raw mail, load messages from the bundles, and return file and message counts per ``folder``."""
    with intermediate_table_scope():
        # Bundling takes two passes, so materialize the input to avoid a second slow scan of small files.
        bundles.write_bundles(materialize(raw_df), bundles_path, max_bytes)
    bundled_df = bundles.read_bundles(raw_df.sparkSession, bundles_path)
    messages_df = save_messages(parse_messages(bundled_df), messages_path)

    folder = extract_folder("filename").alias("folder")
    file_stats_df = bundled_df.select(
        folder, lit(1).alias("n_files"), octet_length("raw_text").alias("n_bytes")
    )
    # Use a union: a join would broadcast one row per folder whenever the message table looks small.
    counts_df = file_stats_df.unionByName(
        _count_messages(messages_df, folder), allowMissingColumns=True
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in counts_df.columns if name != "folder"
    )
    return counts_df.groupBy("folder").agg(*sum_exprs).fillna(0)


def _count_messages(messages_df: DataFrame, group_col: Column) -> DataFrame:
    return messages_df.groupBy(group_col).agg(
        count("*").alias("n_messages"),
        F.sum(size("recipients")).alias("n_deliveries"),
        count_if(size("defects") > 0).alias("n_defective"),
    )
