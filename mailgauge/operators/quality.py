"""Data quality checks for a message table: parse defects and duplicate messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lag,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
)

from mailgauge import schemas
from mailgauge.functions.addresses import distinct_entries
from mailgauge.functions.clock import HOUR_MS, floor_div
from mailgauge.functions.paths import extract_folder
from mailgauge.operators import audience
from mailgauge.operators.skew import with_group_totals
from mailgauge.workspace import materialize

_DEFECT_COUNTS = {
    "n_no_subject": schemas.MISSING_SUBJECT,
    "n_no_recipients": schemas.MISSING_RECIPIENTS,
    "n_no_sender": schemas.MISSING_SENDER,
    "n_no_date": schemas.MISSING_DATE,
}


def defect_rows(messages: DataFrame) -> DataFrame:
    """Return one row per message and distinct ``defect``."""
    return messages.select(
        "filename", explode(distinct_entries("defects")).alias("defect")
    )


def defect_sample(messages: DataFrame, limit: int = 100) -> DataFrame:
    """Return the first ``limit`` defects, ordered by filename and defect."""
    return defect_rows(messages).orderBy("filename", "defect").limit(limit)


def defective_messages(messages: DataFrame) -> DataFrame:
    """Return the filename and full defect list of each message that has a defect."""
    return messages.filter(size("defects") > 0).select("filename", "defects")


def defect_rates_by_folder(messages: DataFrame) -> DataFrame:
    """Compute each folder's message count, defect rate and counts by defect type."""
    folder = extract_folder("filename").alias("folder")
    n_defective = count_if(size("defects") > 0)
    return messages.groupBy(folder).agg(
        count("*").alias("n_messages"),
        n_defective.alias("n_defective"),
        (n_defective / count("*")).alias("defect_rate"),
        *(
            count_if(array_contains("defects", defect)).alias(name)
            for name, defect in _DEFECT_COUNTS.items()
        ),
    )


def find_duplicate_groups(messages: DataFrame) -> DataFrame:
    """Return one row per duplicate group, with its files and its count of redundant deliveries.

    A group's filenames are collected into a single row. If a group may be too large for that,
    use ``find_redundant_copies``, which reports the same duplicates as one row per file.
    """
    hashed = materialize(_with_digest(messages, "sent_ms").drop("sent_ms"))
    duplicate_digests = hashed.groupBy("digest").count().filter(col("count") > 1)
    groups = (
        hashed.join(duplicate_digests, "digest")
        .groupBy("digest", "count", "n_recipients")
        .agg(sort_array(collect_list("filename")).alias("files"))
    )
    return groups.select(
        get("files", 0).alias("first_file"),
        F.slice("files", 2, size("files")).alias("other_files"),
        col("count").alias("n_files"),
        ((col("count") - 1) * col("n_recipients")).alias("surplus_deliveries"),
    )


def find_redundant_copies(messages: DataFrame) -> DataFrame:
    """Return all but the first file of each duplicate group, with ``first_file`` and ``n_files``."""
    hashed = _with_digest(messages, "sent_ms").select("filename", "digest")
    with_totals = with_group_totals(
        hashed,
        "digest",
        "filename",
        first_file=(F.min, "filename"),
        n_files=(F.sum, lit(1)),
    )
    return with_totals.filter("n_files > 1 AND filename <> first_file").drop("digest")


def find_time_shifted_duplicates(messages: DataFrame, max_hours: int = 14) -> DataFrame:
    """Find messages that duplicate an earlier one at an offset of exactly a whole number of hours.

    This suggests one message was exported twice under different time zones. Scheduled mail shows
    the same pattern, so ``recurs`` flags messages whose whole-hour repeats span more than the
    ``max_hours`` that time zones can explain. Each distinct timestamp yields one row: its smallest
    ``filename``, ``n_files``, and the ``earlier_file`` that it follows by ``shift_hours``.
    """
    # A window partition has at most one row per hour, regardless of the number of duplicates.
    series_window = Window.partitionBy(pmod("sent_ms", lit(HOUR_MS)), "digest")
    by_time = series_window.orderBy("sent_ms")
    shift_hours = floor_div(col("sent_ms") - lag("sent_ms").over(by_time), HOUR_MS)
    span_ms = F.max("sent_ms").over(series_window) - F.min("sent_ms").over(
        series_window
    )
    return (
        _with_digest(messages)
        .groupBy("digest", "sent_ms")
        .agg(F.min("filename").alias("filename"), count("*").alias("n_files"))
        .withColumns(
            {"earlier_file": lag("filename").over(by_time), "shift_hours": shift_hours}
        )
        .withColumn("recurs", span_ms > max_hours * HOUR_MS)
        .filter(col("shift_hours") <= max_hours)
        .drop("digest", "sent_ms")
    )


def _with_digest(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Hash each dated message's sender, subject, recipient set and ``extra_cols`` with SHA-256."""
    content = struct(
        "sender", "subject", sort_array(audience.recipients()), *extra_cols
    )
    return messages.filter(isnotnull("sent_ms")).select(
        "filename",
        "sent_ms",
        audience.n_recipients().alias("n_recipients"),
        unhex(sha2(to_json(content), 256)).alias("digest"),
    )
