"""Jobs that ingest mail into tables or compact existing tables."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.filesystem import require_paths_absent
from mailgauge.operators.parse import parse_messages
from mailgauge.operators.skew import repartition_small_scan
from mailgauge.sources import archives, bundles, tables
from mailgauge.sources.files import Paths, find_common_folder, read_mail_files
from mailgauge.upkeep import loads
from mailgauge.workspace import new_folder_path


def ingest_mail_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day_zone: str | None = None,
) -> DataFrame:
    """Parse the raw mail table into the typed message table, save it and read it back."""
    messages = parse_messages(tables.read_mail_headers(spark, data_dir), day_zone)
    return tables.save_messages(messages, output or new_folder_path(spark, "messages"))


def ingest_from_paths(
    spark: SparkSession, paths: Paths, output: str, day_zone: str | None = None
) -> DataFrame:
    """Ingest mail like ``ingest_mail_files``, but from a directory, glob or list of files."""
    return tables.save_messages(
        parse_messages(read_mail_files(spark, paths), day_zone), output
    )


def unpack_mail_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract tar archives into a raw mail table, saving a list of corrupt archives with it."""
    archives_df = repartition_small_scan(
        tables.read_table(spark, data_dir, "mail_archives")
    )
    return archives.unpack_archives(
        archives_df, output or new_folder_path(spark, "unpacked")
    ).mail


def ingest_mail_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest tar archives directly into a message table, also saving a list of corrupt archives."""
    archives_df = repartition_small_scan(
        tables.read_table(spark, data_dir, "mail_archives")
    )
    return archives.ingest_archives(
        archives_df, output or new_folder_path(spark, "ingested")
    ).mail


def load_archives_from_paths(
    spark: SparkSession, paths: Paths, output: str
) -> DataFrame:
    """Load ``.tar.gz`` files from ``paths`` and record each as loaded, duplicate or corrupt.

    Writes ``mail_records``, ``load_record`` and ``oversized_members`` under ``output`` and returns
    ``load_record``. Archive names are relative to the deepest common directory of ``paths``.
    """
    require_paths_absent(spark, output)
    archives_df = archives.read_archive_files(
        spark, paths, find_common_folder(spark, paths)
    )
    table_names = ("mail_records", "load_record", "oversized_members")
    return loads.load_archives(
        archives_df, *(f"{output}/{name}.parquet" for name in table_names)
    )


def load_packed_from_paths(
    spark: SparkSession,
    paths: Paths,
    bundles_path: str,
    output: str,
    max_bytes: int = bundles.BUNDLE_BYTES,
) -> DataFrame:
    """Pack mail files into bundles, ingest messages from the bundles and reconcile each folder.

    Filenames are relative to the deepest common directory of ``paths``. Inputs are not modified.
    """
    require_paths_absent(spark, bundles_path, output)
    raw_mail = read_mail_files(spark, paths, find_common_folder(spark, paths))
    return loads.load_through_bundles(raw_mail, bundles_path, output, max_bytes)


def pack_mail_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_bytes: int = bundles.BUNDLE_BYTES,
) -> DataFrame:
    """Pack mail files into size-limited bundles and return the bundle manifest."""
    output = output or new_folder_path(spark, "bundles")
    bundles.write_bundles(tables.read_raw_mail(spark, data_dir), output, max_bytes)
    return bundles.build_bundle_manifest(bundles.read_bundles(spark, output))


def compact_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int = 20,
    cache: bool = False,
) -> DataFrame:
    """Compact the message table and read it back, caching it in memory if ``cache`` is true."""
    output = output or new_folder_path(spark, "compacted")
    return tables.compact_messages(
        tables.read_records(spark, data_dir), output, max_files, cache
    )
