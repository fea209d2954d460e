"""Table maintenance tests covering incremental updates, idempotency and failure recovery."""

import random
import re

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StringType

from mailgauge import schemas
from mailgauge.operators.counts import daily_counts
from mailgauge.operators.replies.turn import turn_replies
from mailgauge.plans import upkeep
from mailgauge.session import use_default_settings
from mailgauge.sources.tables import read_table
from mailgauge.sources.versioned import VersionedTable
from mailgauge.upkeep.ingest import (
    load_new_mail,
    read_loaded_messages,
    find_unprocessed_files,
)
from mailgauge.upkeep.refresh import DailyCountsView, TurnRepliesView
from mailgauge.upkeep.revisions import MessageStore
from tests import awkward_mail
from tests.support import (
    Stopped,
    frame,
    make_raw_mail,
    fail_at_commit,
    collect_sorted_tuples,
)

KEY_VALUE_SCHEMA = schemas.build_schema(key=StringType(), value=IntegerType())


def test_upserts_and_deletes_match_dict_reference_across_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["key"])
    rng = random.Random(0)
    snapshots = [{}]
    for version in range(18):
        changes = {key: rng.randrange(3) for key in rng.sample([None, *"abcdefgh"], 3)}
        rows = [{"key": key, "value": value} for key, value in changes.items()]
        table.write(
            version, frame(spark, rows, KEY_VALUE_SCHEMA), deleted=col("value") == 0
        )
        snapshots.append(
            {key: value for key, value in (snapshots[-1] | changes).items() if value}
        )

    for version in (-1, 0, 6, 7, 8, 15, 17):
        rows = collect_sorted_tuples(table.read(version))
        assert dict(rows) == snapshots[version + 1] and len(rows) == len(dict(rows))
    active_dirs = {
        path.rpartition("/")[0].rpartition("/")[2] for path in table.read().inputFiles()
    }
    unused_dirs = {path.rpartition("/")[2] for path in table.unused_folders(17)}
    assert len(active_dirs) == 4
    assert unused_dirs == {path.name for path in tmp_path.glob("part=*")} - active_dirs


def test_partitioned_table_compaction_preserves_rows(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, partition_by=["value"]
    )
    for version in range(9):
        table.write(
            version,
            frame(spark, [{"key": "a", "value": version % 2}], KEY_VALUE_SCHEMA),
        )
    assert collect_sorted_tuples(table.read(where=col("value") == 0)) == [("a", 0)] * 5
    assert len(table.read().inputFiles()) == 3


def test_small_upserts_do_not_rewrite_base_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["key"])
    table.replace(0, spark.range(1000).selectExpr("string(id) AS key", "0 AS value"))
    base_files = set(table.read().inputFiles())
    for version in range(1, 71):
        table.write(
            version, frame(spark, [{"key": str(version), "value": 1}], KEY_VALUE_SCHEMA)
        )
    assert base_files < set(table.read().inputFiles())
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) <= 10
    assert collect_sorted_tuples(table.read().groupBy("value").count()) == [
        (0, 930),
        (1, 70),
    ]


def test_revised_messages_do_not_read_unused_folders(spark, tmp_path):
    messages = awkward_mail.messages(35)
    store = MessageStore.create(frame(spark, messages[:3]), str(tmp_path))
    revisions = awkward_mail.generate_revisions(messages, 70)
    for batch_id in range(7):
        store.apply(frame(spark, revisions[batch_id::7], schemas.REVISIONS_SCHEMA))
    unused_dirs = store.table.unused_folders(7)
    assert len(unused_dirs) == 7
    assert not [
        f
        for f in store.revised_messages().inputFiles()
        if any(d in f for d in unused_dirs)
    ]
    initial_filenames = {row["filename"] for row in messages[:3]}
    for filename, inserted in collect_sorted_tuples(
        store.revised_messages(), "filename", "inserted"
    ):
        assert inserted == (filename not in initial_filenames)


def test_incremental_load_pushes_down_filter_and_does_not_shuffle_text(
    spark, small_tables, capsys
):
    files = read_table(spark, small_tables, "mail_files")
    with use_default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        loaded_df = files.filter("modified_at < '2024-07-01'")
        find_unprocessed_files(files, loaded_df, files.limit(0)).explain("formatted")
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\n(Input.*)", plan)
    assert shuffle_inputs and "raw_text" not in str(shuffle_inputs)
    assert "GreaterThanOrEqual(modified_at,2024-0" in plan


def test_empty_file_is_loaded_once_it_has_content(spark, tmp_path):
    for text, modified_at in (("", 1), ("", 1), ("From: a", 2)):
        row = {"filename": "1.txt", "raw_text": text, "modified_at": modified_at}
        load_new_mail(frame(spark, [row], schemas.RAW_MAIL_SCHEMA), str(tmp_path))
    assert collect_sorted_tuples(
        read_loaded_messages(spark, str(tmp_path)), "sender", "run_no"
    ) == [("a", 3)]


def test_writing_existing_version_is_noop(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for value in (1, 2):
        table.write(0, frame(spark, [{"key": "a", "value": value}], KEY_VALUE_SCHEMA))
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_failed_load_recovers_without_data_loss_or_duplicates(spark, tmp_path):
    path = str(tmp_path)
    assert load_new_mail(make_raw_mail(spark, {"1.txt": "From: a"}), path) == 1
    next_batch = make_raw_mail(
        spark, {"1.txt": "From: changed", "2.txt": "From: b", "3.cat": "From: c"}
    )
    with fail_at_commit(1), pytest.raises(Stopped):
        load_new_mail(next_batch, path)
    assert read_loaded_messages(spark, path).count() == 1

    assert [load_new_mail(next_batch, path), load_new_mail(next_batch, path)] == [2, 3]
    loaded_rows = collect_sorted_tuples(
        read_loaded_messages(spark, path), "filename", "sender", "run_no"
    )
    assert loaded_rows == [("1.txt", "a", 1), ("2.txt", "b", 2)]


def test_batched_revisions_match_single_merge(spark, awkward_tables, tmp_path):
    tables = awkward_mail.generate_tables()
    store = MessageStore.create(frame(spark, tables["mail_records"]), str(tmp_path))
    initial_rows = collect_sorted_tuples(store.messages())
    batches = [
        frame(spark, tables["mail_revisions"][n::3], schemas.REVISIONS_SCHEMA)
        for n in range(3)
    ]
    with fail_at_commit(1), pytest.raises(Stopped):
        store.apply(batches[0])
    assert collect_sorted_tuples(store.messages()) == initial_rows

    for batch in [*batches, batches[0]]:
        store.apply(batch)
    assert collect_sorted_tuples(store.messages()) == collect_sorted_tuples(
        upkeep.merge_revisions(spark, awkward_tables)
    )


@pytest.mark.parametrize(
    ("kind", "recompute"),
    [(DailyCountsView, daily_counts), (TurnRepliesView, turn_replies)],
)
def test_incremental_refresh_matches_full_recomputation(
    spark, tmp_path, kind, recompute
):
    messages = awkward_mail.messages(300)
    revisions = awkward_mail.generate_revisions(messages, 90)
    batches = [
        frame(spark, revisions[n::3], schemas.REVISIONS_SCHEMA) for n in range(3)
    ]
    store = MessageStore.create(frame(spark, messages), f"{tmp_path}/messages")
    view = kind(store, f"{tmp_path}/result")
    view.build()

    store.apply(batches[0])
    assert not view.refresh().isEmpty()
    store.apply(batches[1])
    with fail_at_commit(1), pytest.raises(Stopped):
        view.refresh()
    store.apply(batches[2])
    view.refresh()
    assert collect_sorted_tuples(view.read()) == collect_sorted_tuples(
        recompute(store.messages())
    )

    store.apply(batches[0])
    assert view.refresh().isEmpty()
    assert collect_sorted_tuples(view.read()) == collect_sorted_tuples(
        recompute(store.messages())
    )


def test_rerunning_refresh_job_reports_no_changes(spark, awkward_tables, tmp_path):
    assert not upkeep.refresh_daily_counts(
        spark, awkward_tables, str(tmp_path)
    ).isEmpty()
    assert upkeep.refresh_daily_counts(spark, awkward_tables, str(tmp_path)).isEmpty()
