"""Compact many small mail files into size-bounded bundles stored in large Parquet files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, octet_length, sha2, when

from mailgauge.functions.clock import floor_div
from mailgauge.operators.ordering import partition_offset
from mailgauge.operators.skew import salt
from mailgauge.session import get_shuffle_partitions

BUNDLE_BYTES = 1 << 20

# Maximum number of small boundary-spanning files grouped into one bundle.
_FILES_PER_BOUNDARY = 16

# Approximate minimum number of bundles per task, so that few bundles span two tasks.
_BUNDLES_PER_GROUP = 2


def assign_bundles(raw_mail: DataFrame, max_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Assign each file to a ``bundle`` of at most ``max_bytes``; oversized files get their own.

    Cumulative byte offsets are split into ranges of ``max_bytes``. Files within one range form a
    bundle, and files that span a boundary are bundled separately. The bundle count is less than
    twice the minimum for the total size, and usually only slightly above that minimum.
    """
    with_offsets = _with_end_offsets(raw_mail, max_bytes)
    first_range = floor_div(col("end") - col("n_bytes"), max_bytes)
    last_range = floor_div(col("end") - 1, max_bytes)
    bundle = (
        when(last_range <= first_range, format_string("run-%010d", first_range))
        .when(
            col("n_bytes") <= max_bytes // _FILES_PER_BOUNDARY,
            format_string("seam-%010d", floor_div(first_range, _FILES_PER_BOUNDARY)),
        )
        .otherwise(format_string("single-%010d", first_range))
    )
    return with_offsets.select("filename", "raw_text", bundle.alias("bundle"))


def write_bundles(
    raw_mail: DataFrame, path: str, max_bytes: int = BUNDLE_BYTES
) -> None:
    """Write bundled raw mail to one folder, with one file per task. Fail if the path exists.

    Files are sorted by bundle, so reading one bundle can skip the others using Parquet statistics.
    """
    assign_bundles(raw_mail, max_bytes).sortWithinPartitions(
        "bundle", "filename"
    ).write.parquet(path)


def read_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Read bundles as raw mail, including each file's ``bundle``."""
    return spark.read.schema("filename STRING, raw_text STRING, bundle STRING").parquet(
        path
    )


def build_bundle_manifest(bundled_mail: DataFrame) -> DataFrame:
    """Return each file's bundle, size and SHA-256 checksum for verifying the bundled output."""
    return bundled_mail.select(
        "filename",
        "bundle",
        octet_length("raw_text").cast("long").alias("n_bytes"),
        sha2("raw_text", 256).alias("sha256"),
    )


def _with_end_offsets(raw_mail: DataFrame, max_bytes: int) -> DataFrame:
    """Add each file's ``end`` offset: its hash bucket's offset plus a running sum in the bucket."""
    n_buckets = get_shuffle_partitions(raw_mail.sparkSession)
    bucket = salt("filename", n_buckets)
    bucketed = raw_mail.withColumns(
        {"n_bytes": octet_length("raw_text"), "share": bucket}
    )
    bucket_bytes = dict(bucketed.groupBy("share").sum("n_bytes").collect())

    n_groups = min(
        n_buckets, 1 + sum(bucket_bytes.values()) // (_BUNDLES_PER_GROUP * max_bytes)
    )
    grouped = bucketed.withColumn(
        "lot", (col("share") / n_buckets * n_groups).cast("int")
    )
    running_bytes = F.sum("n_bytes").over(
        Window.partitionBy("lot", "share").orderBy("filename")
    )
    end_offset = partition_offset(col("share"), bucket_bytes) + running_bytes
    return grouped.repartitionById(n_groups, "lot").withColumn("end", end_offset)
