"""Incremental table maintenance jobs. Rerun a job with the same ``folder`` to resume it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mailgauge.sources.tables import read_records, read_table
from mailgauge.upkeep.ingest import load_new_mail, read_loaded_messages
from mailgauge.upkeep.refresh import DailyCountsView, MaterializedView, TurnRepliesView
from mailgauge.upkeep.revisions import MessageStore
from mailgauge.workspace import new_folder_path


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    landed_before: Sequence[str | None] = ("2024-07-01T00:00:00Z", None, None),
) -> DataFrame:
    """Ingest raw mail incrementally, parsing only new files in each run.

    Each entry of ``landed_before`` is the cutoff for one run; None means no cutoff. The default
    is a backfill of older mail, a catch-up run, and a final run for files that arrived since.
    """
    folder = folder or new_folder_path(spark, "loaded")
    for cutoff in landed_before:
        files = read_table(spark, data_dir, "mail_files")
        if cutoff:
            files = files.filter(col("modified_at") < lit(cutoff).cast("timestamp"))
        load_new_mail(files, folder)
    return read_loaded_messages(spark, folder)


def merge_revisions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the revisions into a saved copy of the message table and return the result."""
    folder = folder or new_folder_path(spark, "merged")
    store = MessageStore.create(read_records(spark, data_dir), folder)
    store.apply(read_table(spark, data_dir, "mail_revisions"))
    return store.messages()


def refresh_daily_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Materialize the daily counts, apply the revisions, and return the changed counts."""
    return _refresh_materialized_view(
        spark, data_dir, DailyCountsView, folder or new_folder_path(spark, "counts")
    )


def refresh_replies(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Materialize turn-by-turn reply pairs, apply the revisions, and return the changed pairs."""
    return _refresh_materialized_view(
        spark, data_dir, TurnRepliesView, folder or new_folder_path(spark, "replies")
    )


def _refresh_materialized_view(
    spark: SparkSession, data_dir: str, view_cls: type[MaterializedView], folder: str
) -> DataFrame:
    store = MessageStore.create(read_records(spark, data_dir), f"{folder}/messages")
    view = view_cls(store, f"{folder}/result")
    if view.table.version() < 0:
        view.build()
    store.apply(read_table(spark, data_dir, "mail_revisions"))
    return view.refresh()
