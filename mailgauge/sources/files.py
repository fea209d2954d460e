"""Readers for folders of many small raw mail or plain text files."""

from collections.abc import Sequence
from os.path import commonprefix
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, substr, when

from mailgauge.filesystem import Location
from mailgauge.operators.parse import MAIL_SUFFIX
from mailgauge.session import use_default_settings
from mailgauge.sources.trees import (
    GLOB_CHARACTER,
    read_trees,
    resolve_search_roots,
    tasks_can_open,
)

Paths = str | Sequence[str]

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

# By default, Spark launches one listing task per folder and one read task per 32 small files.
_TASKS_PER_CORE = 4
_SPLITS_PER_TASK = 32

# On local disks, Hadoop looks for sidecar checksum files and fails on names containing colons.
_NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_mail_files(
    spark: SparkSession,
    paths: Paths,
    relative_to: str | None = None,
    suffix: str = MAIL_SUFFIX,
) -> DataFrame:
    """Read raw mail from a folder tree, glob or list of paths, one row per non-empty file.

    The columns are ``filename``, ``raw_text``, ``n_bytes`` and ``modified_at``. Files without the
    suffix are filtered out during listing and never opened. ``filename`` is the unescaped path,
    with any ``relative_to`` prefix removed. Invalid UTF-8 is replaced with U+FFFD. A path that
    exists literally is never treated as a glob.

    Executors list and read the files. Stores they cannot open fall back to Spark's own listing.
    """
    search_roots = resolve_search_roots(spark, _as_list(paths))
    if tasks_can_open(spark, search_roots):
        files = read_trees(spark, search_roots, suffix)
    else:
        files = _scan(spark, paths, suffix)
    return _as_raw_mail(files, relative_to)


def read_whole_files(
    spark: SparkSession, paths: Paths, suffix: str, relative_to: str | None = None
) -> DataFrame:
    """Read the ``filename`` and ``content`` of every file with the suffix, including empty ones."""
    search_roots = resolve_search_roots(spark, _as_list(paths))
    if tasks_can_open(spark, search_roots):
        files = read_trees(spark, search_roots, suffix)
    else:
        files = _with_empty_files(_scan(spark, paths, suffix))
    return files.select(_filename(spark, relative_to).alias("filename"), "content")


def find_common_folder(spark: SparkSession, paths: Paths) -> str:
    """Return the deepest folder that contains all the paths, including any glob matches."""

    def get_folder_components(path: str) -> list[str]:
        location = Location(spark, path)
        while not location.is_folder():
            location = location.parent()
        return location.qualified().split("/")

    return (
        "/".join(
            commonprefix([get_folder_components(path) for path in _as_list(paths)])
        )
        + "/"
    )


def stream_mail_files(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = 100_000,
    suffix: str = MAIL_SUFFIX,
) -> DataFrame:
    """Like ``read_mail_files``, but stream files as they land in a folder, regardless of age."""
    files = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .load(folder, "binaryFile", _BINARY_FILE_SCHEMA, **_listing_options(suffix))
    )
    return _as_raw_mail(files, folder)


def read_text(spark: SparkSession, paths: Paths, whole: bool = False) -> DataFrame:
    """Read plain text into a ``text`` column, one row per line, or per file if ``whole`` is set."""
    globs = _as_globs(spark, paths)
    return spark.read.text(globs, wholetext=whole, recursiveFileLookup=True).toDF(
        "text"
    )


def _scan(spark: SparkSession, paths: Paths, suffix: str) -> DataFrame:
    n_tasks = spark.sparkContext.defaultParallelism * _TASKS_PER_CORE
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_tasks)
    }
    with use_default_settings(spark, listing_conf):
        files = spark.read.load(
            _as_globs(spark, paths), "binaryFile", **_listing_options(suffix)
        )
    if spark.conf.get("spark.sql.files.openCostInBytes", None) is None:
        files = files.coalesce(
            max(n_tasks, files.rdd.getNumPartitions() // _SPLITS_PER_TASK)
        )
    return files


def _with_empty_files(files: DataFrame) -> DataFrame:
    """Use an anti-join to add empty files, which Spark lists but omits from the scan."""
    paths = [unquote(uri).replace(":///", ":/", 1) for uri in files.inputFiles()]
    listed = files.sparkSession.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string())})
    )
    empty = listed.join(files.select("path"), "path", "left_anti").withColumn(
        "content", lit(b"")
    )
    return files.select("path", "content").union(empty)


def _as_raw_mail(files: DataFrame, relative_to: str | None) -> DataFrame:
    return files.filter(col("length") > 0).select(
        _filename(files.sparkSession, relative_to).alias("filename"),
        make_valid_utf8(col("content").cast("string")).alias("raw_text"),
        col("length").alias("n_bytes"),
        col("modificationTime").alias("modified_at"),
    )


def _filename(spark: SparkSession, relative_to: str | None) -> Column:
    path = col("path")
    if relative_to is None:
        return path
    root = Location(spark, relative_to).qualified().rstrip("/") + "/"
    return when(path.startswith(root), substr(path, lit(len(root) + 1))).otherwise(path)


def _listing_options(suffix: str) -> dict[str, str]:
    return {
        "recursiveFileLookup": "true",
        "pathGlobFilter": f"*{suffix}",
        **_NO_LOCAL_CHECKSUMS,
    }


def _as_globs(spark: SparkSession, paths: Paths) -> list[str]:
    """Escape paths that exist literally, because Spark treats every path as a glob."""
    return [
        (
            GLOB_CHARACTER.sub(r"\\\g<0>", path)
            if GLOB_CHARACTER.search(path) and Location(spark, path).exists()
            else path
        )
        for path in _as_list(paths)
    ]


def _as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)
