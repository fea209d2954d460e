"""Jobs that read a table as a stream, process all available data and return the saved result.

Rerun a job with the same ``folder`` to process only the data files added since the last run.
To run indefinitely, call ``start(stream, every=...)`` on one of the job classes in ``streaming``.
"""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.functions.clock import HOUR_MS
from mailgauge.sources.tables import read_records, stream_table
from mailgauge.streaming.counts import (
    BroadcastBursts,
    DailyCounts,
    DefectMonitor,
    Leaderboard,
)
from mailgauge.streaming.ingest import MailIngest, RevisionUpserts
from mailgauge.streaming.replies import ReplyCandidates, TurnReplies, UnansweredMail
from mailgauge.streaming.sessions import ThreadSessions
from mailgauge.upkeep.revisions import MessageStore
from mailgauge.workspace import new_folder_path


def stream_ingest_mail(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse mail files as they land, and append each to the message table exactly once."""
    job = MailIngest(spark, folder or new_folder_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "mail_files"))


def stream_apply_revisions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert revisions into a saved copy of the messages, ignoring stale revisions."""
    folder = folder or new_folder_path(spark, "stream")
    store = MessageStore.create(read_records(spark, data_dir), f"{folder}/messages")
    return RevisionUpserts(store, folder).catch_up(
        stream_table(spark, data_dir, "mail_revisions")
    )


def stream_daily_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain daily counts over a feed with late and duplicate messages."""
    job = DailyCounts(spark, folder or new_folder_path(spark, "stream"))
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_leaders(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of the top direct recipients and broadcast senders."""
    job = Leaderboard(spark, folder or new_folder_path(spark, "stream"))
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_broadcast_bursts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    min_broadcasts: int = 3,
) -> DataFrame:
    """Detect senders with at least ``min_broadcasts`` broadcasts in a one-hour window."""
    job = BroadcastBursts(
        spark, folder or new_folder_path(spark, "stream"), min_broadcasts
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_defect_monitor(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    late_ms: int = HOUR_MS,
) -> DataFrame:
    """Track daily counts of defective messages, late arrivals and bad timestamps in the feed."""
    job = DefectMonitor(spark, folder or new_folder_path(spark, "stream"), late_ms)
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_reply_candidates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit each candidate reply pair as soon as both of its messages have arrived."""
    job = ReplyCandidates(spark, folder or new_folder_path(spark, "stream"))
    return job.catch_up(_read_feed_stream(spark, data_dir)).select(
        "original_file", "reply_file", "lag_ms"
    )


def stream_replies_by_turn(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain turn-based reply pairs, correcting them when messages arrive out of order."""
    job = TurnReplies(spark, folder or new_folder_path(spark, "stream"))
    return job.catch_up(_read_feed_stream(spark, data_dir)).select(
        "original_file", "reply_file", "lag_ms"
    )


def stream_unanswered_mail(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track direct messages that received no reply within an hour."""
    job = UnansweredMail(spark, folder or new_folder_path(spark, "stream"))
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_thread_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize threads in the feed, merging sessions when a late message bridges their gap."""
    job = ThreadSessions(spark, folder or new_folder_path(spark, "stream"))
    return job.catch_up(_read_feed_stream(spark, data_dir))


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "mail_feed")
