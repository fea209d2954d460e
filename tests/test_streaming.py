"""Multi-batch streaming tests covering late data, duplicates and mid-batch failures."""

import pytest
from pyspark.errors import StreamingQueryException

from mailgauge.functions.clock import DAY_MS, MINUTE_MS
from mailgauge.plans import streams, streams_sql, upkeep_sql
from mailgauge.sources.files import stream_mail_files
from mailgauge.sources.tables import stream_table
from mailgauge.streaming.counts import DefectMonitor, Leaderboard
from mailgauge.streaming.ingest import MailIngest
from mailgauge.upkeep.revisions import MessageStore
from tests import awkward_mail
from tests.support import (
    assert_matches_sql,
    message,
    fail_at_commit,
    collect_sorted_tuples,
    write_files,
)

# Maps each job to (reference SQL, source table, commits per micro-batch).
STREAMING_JOBS = {
    streams.stream_ingest_mail: (streams_sql.LANDED_MESSAGES, "mail_files", 1),
    streams.stream_apply_revisions: (streams_sql.REVISED_MESSAGES, "mail_revisions", 1),
    streams.stream_daily_counts: (streams_sql.DAILY_COUNTS, "mail_feed", 1),
    streams.stream_leaders: (streams_sql.LEADERS, "mail_feed", 1),
    streams.stream_broadcast_bursts: (streams_sql.BROADCAST_BURSTS, "mail_feed", 1),
    streams.stream_defect_monitor: (streams_sql.FEED_HEALTH, "mail_feed", 2),
    streams.stream_reply_candidates: (streams_sql.REPLY_CANDIDATES, "mail_feed", 2),
    streams.stream_replies_by_turn: (streams_sql.TURN_REPLIES, "mail_feed", 2),
    streams.stream_unanswered_mail: (streams_sql.UNANSWERED_MAIL, "mail_feed", 3),
    streams.stream_thread_sessions: (streams_sql.THREAD_SESSIONS, "mail_feed", 2),
}


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_matches_batch_result_after_failure_and_restart(spark, tmp_path, job):
    sql, source_table, n_commits = STREAMING_JOBS[job]
    tables = awkward_mail.generate_tables()
    rows = tables.pop(source_table)
    data_dir = awkward_mail.write_tables(tmp_path / "data", tables)
    job_dir = str(tmp_path / "job")

    def write_batch(batch_id: int) -> None:
        awkward_mail.write_tables(
            tmp_path / "data", {source_table: rows[batch_id::3]}, str(batch_id)
        )

    write_batch(0)
    assert_matches_sql(job(spark, data_dir, job_dir), sql, data_dir)
    write_batch(1)
    with fail_at_commit(n_commits), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job(spark, data_dir, job_dir)
    write_batch(2)
    assert_matches_sql(job(spark, data_dir, job_dir), sql, data_dir)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append (filename, sender, recipient, minute) messages to the feed and run a job."""

    def run(job, arrival_minute: int, *messages) -> list[tuple]:
        arrived_at = awkward_mail.instant(arrival_minute * MINUTE_MS)
        rows = [
            message(
                filename, sender, [recipient], minute * MINUTE_MS, arrived_at=arrived_at
            )
            for filename, sender, recipient, minute in messages
        ]
        data_dir = awkward_mail.write_tables(
            tmp_path, {"mail_feed": rows}, str(arrival_minute)
        )
        return collect_sorted_tuples(job(spark, data_dir, f"{tmp_path}/job"))

    return run


def test_late_intervening_message_retracts_reply_pair(deliver):
    job = streams.stream_replies_by_turn
    assert deliver(job, 10, ("1", "a", "b", -5), ("3", "b", "a", 5)) == [
        ("1", "3", 600_000)
    ]
    assert deliver(job, 9000, ("2", "a", "b", 4)) == [("2", "3", 60_000)]


def test_unanswered_mail_becomes_overdue_and_late_reply_clears_it(deliver):
    job = streams.stream_unanswered_mail
    assert deliver(job, 59, ("1", "a", "b", 0)) == []
    assert deliver(job, 60, ("2", "c", "c", 90_000)) == [("1", "a", "b", 3_600_000)]
    assert deliver(job, 9000, ("3", "b", "b", 0), ("4", "b", "a", 59)) == [
        ("4", "b", "a", 119 * MINUTE_MS)
    ]


def test_late_message_merges_session_into_multi_day_session(deliver):
    job = streams.stream_thread_sessions
    last_minute = 5 * DAY_MS // MINUTE_MS
    messages = [
        (f"m{minute}", "a", "b", minute) for minute in range(0, last_minute + 1, 30)
    ]
    assert len(deliver(job, 1, *messages, ("apart", "b", "a", last_minute + 100))) == 2
    assert deliver(job, 2, ("bridge", "c", "a", last_minute + 50)) == [
        ("x", 0, (last_minute + 100) * MINUTE_MS, len(messages) + 2, 3)
    ]


def test_batch_replay_after_missing_checkpoint_commit_is_idempotent(
    spark, awkward_tables, tmp_path
):
    job = DefectMonitor(spark, str(tmp_path))
    job.catch_up(stream_table(spark, awkward_tables, "mail_feed"))
    for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    counts = job.catch_up(stream_table(spark, awkward_tables, "mail_feed"))

    assert_matches_sql(counts, streams_sql.FEED_HEALTH, awkward_tables)
    assert_matches_sql(job.defects.read(), streams_sql.FEED_DEFECTS, awkward_tables)


def test_stream_fails_when_table_is_ahead_of_checkpoint(
    spark, awkward_tables, tmp_path
):
    job = Leaderboard(spark, str(tmp_path))
    job.board.replace(5, job.result())
    with pytest.raises(StreamingQueryException, match="ahead of its checkpoint"):
        job.catch_up(stream_table(spark, awkward_tables, "mail_feed"))


def test_streamed_revisions_preserve_unrevised_rows(spark, awkward_tables, tmp_path):
    streams.stream_apply_revisions(spark, awkward_tables, str(tmp_path))
    store = MessageStore(spark, f"{tmp_path}/messages")
    assert_matches_sql(store.messages(), upkeep_sql.MERGED_MESSAGES, awkward_tables)


def test_running_query_publishes_after_every_batch(spark, tmp_path):
    rows = awkward_mail.feed(60)
    data_dir = awkward_mail.write_tables(tmp_path, {"mail_feed": rows[:30]})
    job = Leaderboard(spark, f"{tmp_path}/job")
    query = job.start(
        stream_table(spark, data_dir, "mail_feed"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_matches_sql(job.result(), streams_sql.LEADERS, data_dir)
        # Write to a hidden file and rename it so the stream never reads a partial file.
        awkward_mail.write_tables(tmp_path, {"mail_feed": rows[30:]}, "_1")
        (tmp_path / "mail_feed.parquet/_1.parquet").rename(
            tmp_path / "mail_feed.parquet/1.parquet"
        )
        query.processAllAvailable()
        assert_matches_sql(job.result(), streams_sql.LEADERS, data_dir)
    finally:
        query.stop()


def test_file_stream_ingests_each_new_file_exactly_once(spark, tmp_path):
    job = MailIngest(spark, f"{tmp_path}/job")
    for files in (
        {"a/1.txt": "From: a", "a/1.cat": "x"},
        {"b c/2.txt": "From: b", "3.txt": ""},
    ):
        messages = job.catch_up(
            stream_mail_files(spark, write_files(tmp_path / "drop", files))
        )
    assert collect_sorted_tuples(messages, "filename", "sender") == [
        ("a/1.txt", "a"),
        ("b c/2.txt", "b"),
    ]
