"""Test distributed directory listing and reading against Spark's built-in file source."""

import os

import pytest
from pyspark.errors import AnalysisException

from mailgauge.plans.ingest import load_packed_from_paths
from mailgauge.session import use_default_settings
from mailgauge.sources import files, stores, trees
from mailgauge.sources.files import read_mail_files
from mailgauge.upkeep.loads import load_through_bundles
from tests.support import (
    max_partition_fraction,
    make_raw_mail,
    capture_written_dataframes,
    collect_sorted_tuples,
    write_files,
)

NAMES = [
    "1.txt",
    "a/2.txt",
    "a/b/c/3.txt",
    "a/é 1+%41/4.txt",
    "b/5.txt",
    "b/6.cat",
    "c/[7].txt",
]
NAMES += [
    "a/.8.txt",
    "a/_9.txt",
    "_d/10.txt",
    "a/.e/11.txt",
    "a/_f=1/12.txt",
    "g.txt/13.txt",
]
TREE = {name: name for name in NAMES} | {"b/empty.txt": ""}


@pytest.fixture
def no_room_for_broadcasts(spark):
    """Allow Spark to plan a broadcast, but fail any job that executes one."""
    with use_default_settings(spark, {"spark.sql.maxBroadcastTableSize": "1"}):
        yield


def test_read_plan_does_not_list_individual_files(spark, tmp_path):
    texts = {f"flat/{number}.txt": f"{number}" for number in range(200)}
    root = write_files(tmp_path, texts)
    mail = read_mail_files(spark, root, relative_to=root)
    assert not [path for path in mail.inputFiles() if path.endswith(".txt")]
    assert collect_sorted_tuples(mail, "filename", "raw_text") == sorted(texts.items())
    assert max_partition_fraction(mail) < 0.6


def test_packed_load_plans_do_not_list_individual_files(spark, tmp_path):
    root = write_files(tmp_path / "in", {f"{n % 2}/{n}.txt": "To: a" for n in range(6)})
    with capture_written_dataframes() as written_dfs:
        folder_stats = load_packed_from_paths(
            spark, root, f"{tmp_path}/bundles", f"{tmp_path}/out"
        )
    assert not [
        path for df in written_dfs for path in df.inputFiles() if path.endswith(".txt")
    ]
    assert collect_sorted_tuples(folder_stats) == [
        ("0", 3, 15, 3, 3, 3),
        ("1", 3, 15, 3, 3, 3),
    ]


def test_folder_reconciliation_does_not_broadcast(
    spark, tmp_path, no_room_for_broadcasts
):
    # Synthetic test message.
    valid_text = "From: a@x\nTo: b@x, c@x\nSubject: é\nDate: 1 Jan 2024 10:00 +0000"
    raw_mail = make_raw_mail(
        spark,
        {
            "1.txt": "To: a",
            "a/2.txt": valid_text,
            "a/3.txt": valid_text,
            "A/4.txt": "x",
        },
    )
    folder_stats = load_through_bundles(
        raw_mail, f"{tmp_path}/bundles", f"{tmp_path}/out"
    )
    assert collect_sorted_tuples(folder_stats) == [
        ("", 1, 5, 1, 1, 1),
        ("A", 1, 1, 1, 0, 1),
        ("a", 2, 126, 2, 4, 0),
    ]


def test_directory_tree_load_does_not_broadcast(
    spark, tmp_path, no_room_for_broadcasts
):
    root = write_files(tmp_path / "in", {f"{n}/1.txt": "To: a" for n in range(6)})
    folder_stats = load_packed_from_paths(
        spark, root, f"{tmp_path}/bundles", f"{tmp_path}/out"
    )
    assert collect_sorted_tuples(folder_stats) == [
        (f"{n}", 1, 5, 1, 1, 1) for n in range(6)
    ]


@pytest.mark.parametrize(
    "ends",
    [
        [""],
        ["*"],
        ["{a/b,b}", "?/[^2-4]*", "a/../1.txt"],
        [r"c/\[7\].*", "*/*/*/3.txt"],
    ],
)
def test_distributed_read_matches_spark_file_source(spark, tmp_path, monkeypatch, ends):
    monkeypatch.setattr(trees, "FOLDERS_PER_TASK", 2)
    root = write_files(tmp_path, TREE)
    root_variants = [root, f"file://{root}", os.path.relpath(root)]
    paths = [f"{prefix}/{suffix}" for prefix, suffix in zip(root_variants, ends)]
    actual = collect_sorted_tuples(read_mail_files(spark, paths))
    monkeypatch.setattr(files, "tasks_can_open", lambda *_: False)
    assert actual and actual == collect_sorted_tuples(read_mail_files(spark, paths))


def test_missing_path_raises_and_folder_without_mail_returns_no_rows(spark, tmp_path):
    root = write_files(tmp_path, {"a/1.cat": "x"})
    assert collect_sorted_tuples(read_mail_files(spark, [root, f"{root}/*"])) == []
    for missing_path in (f"{root}/b", f"{root}/*/*.txt"):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            read_mail_files(spark, [root, missing_path])


def test_arrow_filesystem_read_matches_local_read(spark, tmp_path):
    [local_root] = trees.resolve_search_roots(spark, [write_files(tmp_path, TREE)])
    arrow_root = local_root._replace(store="file://")
    assert local_root.store == stores.LOCAL_SCHEME
    assert trees.tasks_can_open(spark, [arrow_root])
    assert not trees.tasks_can_open(
        spark, [arrow_root, local_root._replace(store="unknown://host")]
    )
    actual, expected = (
        collect_sorted_tuples(trees.read_trees(spark, [root], ".txt"))
        for root in (arrow_root, local_root)
    )
    assert [(path.replace(":///", ":/"), *rest) for path, *rest in actual] == expected
