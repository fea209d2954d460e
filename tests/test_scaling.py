"""Scalability tests for skew handling, ordering utilities and query plans."""

import math
import random
import re
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from mailgauge import workspace
from mailgauge.filesystem import Location
from mailgauge.functions import encoded_words
from mailgauge.graph import components, reach, trees
from mailgauge.operators import ordering, skew
from mailgauge.operators.counts import count_by
from mailgauge.operators.replies.candidates import reply_candidates
from mailgauge.operators.replies.dialogues import dated_deliveries
from mailgauge.operators.replies.first import first_replies
from mailgauge.operators.replies.nearest import with_first_reply
from mailgauge.operators.replies.statistics import first_reply_lags
from mailgauge.plans import counts, parsing, quality, replies
from mailgauge.session import use_default_settings
from mailgauge.sources import archives
from tests.support import frame, max_partition_fraction, message, collect_sorted_tuples


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("max_listed_keys", [0, 1])
def test_split_skewed_keys_isolates_all_rows_of_hot_key(
    spark, monkeypatch, max_listed_keys
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", max_listed_keys)
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id div 50) AS key")
    regular_df, skewed_df = skew.split_skewed_keys(df, ["key"], max_rows=1000)
    assert collect_sorted_tuples(count_by(skewed_df, "key")) == [(-1, 10_000)]
    assert regular_df.filter("key >= 0").count() == regular_df.count() == 20_000
    assert skew.split_skewed_keys(df, ["key"], max_rows=100_000)[1] is None


def test_group_totals(spark):
    df = spark.range(1000).selectExpr("id", "least(id div 10, 3) AS group")
    totals = skew.with_group_totals(
        df, "group", "id", size=(F.sum, lit(1)), low=(F.min, "id")
    )
    assert collect_sorted_tuples(count_by(totals, "group", "size", "low")) == [
        (0, 10, 0, 10),
        (1, 10, 10, 10),
        (2, 10, 20, 10),
        (3, 970, 30, 970),
    ]


@pytest.mark.parametrize("step_ms", [0, 60_000], ids=["copies", "a loop"])
def test_skewed_conversation_is_spread_across_partitions(spark, step_ms):
    n_rows = 30_000
    rows = [message(f"{n}", "a", ["b"], n * step_ms) for n in range(n_rows)]
    messages = frame(
        spark, [*rows, message("answer", "b", ["a"], n_rows * step_ms + 1)]
    )
    matched_df = with_first_reply(dated_deliveries(messages))
    assert matched_df.filter("reply_file = 'answer'").count() == n_rows
    assert max_partition_fraction(matched_df) < 0.3
    assert max_partition_fraction(first_reply_lags(messages)) < 0.3


@pytest.mark.parametrize("match", [first_replies, reply_candidates])
@pytest.mark.parametrize("copies_ms", [-1, 1], ids=["of the original", "of the reply"])
def test_pairs_from_duplicate_messages_are_spread_across_partitions(
    spark, match, copies_ms
):
    copies = [message(f"{n}", "a", ["a"], copies_ms) for n in range(50_000)]
    pairs = workspace.checkpoint(
        match(frame(spark, [message("single", "a", ["a"], 0), *copies]))
    )
    assert pairs.distinct().count() == pairs.count() == len(copies)
    assert max_partition_fraction(pairs) < 0.3


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    df = spark.range(5000).selectExpr("(id * 7919) % 5000 AS value")
    with use_default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = ordering.number_rows(df, ["value"], "place")
    assert [tuple(row) for row in numbered_df.collect()] == [
        (n, n + 1) for n in range(5000)
    ]
    assert max_partition_fraction(numbered_df) < 0.3


@pytest.mark.parametrize("percent", [1, 50, 90, 100])
def test_exact_quantile_matches_nearest_rank_reference(spark, percent):
    rng = random.Random(percent)
    groups = {
        size: sorted(
            rng.choice([7, rng.randrange(-(2**23), 2**23)]) for _ in range(size)
        )
        for size in (1, 2, 3, 10, 501)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    value_counts = count_by(
        spark.createDataFrame(rows, "size INT, value BIGINT"), "size", "value"
    )
    assert collect_sorted_tuples(
        ordering.exact_quantile(value_counts, "size", "value", percent)
    ) == [
        (size, values[math.ceil(size * percent / 100) - 1])
        for size, values in groups.items()
    ]


def test_materialize_writes_to_configured_shared_folder(spark):
    (part_file,) = workspace.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert workspace.get_shared_folder(spark).removeprefix("file:") in part_file


def test_scope_deletes_only_its_own_intermediate_tables(spark):
    def materialize_table() -> Location:
        return Location(spark, workspace.materialize(spark.range(1)).inputFiles()[0])

    outer_file = materialize_table()
    with workspace.intermediate_table_scope():
        scoped_file = materialize_table()
    assert (
        outer_file.exists(),
        scoped_file.exists(),
        materialize_table().exists(),
    ) == (True, False, True)


def test_cleanup_deletes_intermediate_tables_unused_by_result(spark):
    intermediate_dfs = [workspace.materialize(spark.range(1))]

    @workspace.cleanup_intermediate_tables
    def job(depth: int) -> DataFrame:
        source_df = job(depth - 1) if depth else intermediate_dfs[0]
        intermediate_dfs.append(workspace.materialize(source_df))
        return intermediate_dfs[-1]

    assert job(2).count() == 1
    files_exist = [
        Location(spark, df.inputFiles()[0]).exists() for df in intermediate_dfs
    ]
    assert files_exist == [True, False, False, True]


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_executor_functions_unpickle_without_package():
    executor_funcs = [
        archives._extract_batches,
        components._label_edge_chunks,
        encoded_words._decode_batch,
        reach._sweep_batches,
        trees._resolve_local_ancestors,
    ]
    script = "import pickle, sys; sys.modules['mailgauge'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_funcs),
        check=True,
    )


@pytest.mark.parametrize(
    "job",
    [
        replies.reply_candidates,
        replies.replies_turn,
        replies.replies_first,
        replies.replies_without_limit,
    ],
)
def test_reply_matching_uses_one_shuffle_and_no_join_or_udf(
    spark, small_tables, capsys, job
):
    plan = get_query_plan(job(spark, small_tables), capsys)
    assert count_shuffles(plan) == 1
    assert not re.search("Join|Python", plan)
    assert "IsNotNull(sent_ms)" in plan


def test_daily_counts_use_column_pruning_and_partial_aggregation(
    spark, small_tables, capsys
):
    plan = get_query_plan(counts.daily_counts(spark, small_tables), capsys)
    assert "ReadSchema: struct<recipients:array<string>,sent_day:date>" in plan
    assert "partial_count" in plan


def test_leaders_and_samples_apply_limit_before_shuffle(spark, small_tables, capsys):
    assert "Partial" in get_query_plan(
        counts.monthly_leaders(spark, small_tables), capsys
    )
    assert "TakeOrderedAndProject" in get_query_plan(
        quality.get_defect_sample(spark, small_tables), capsys
    )


def test_sent_time_parsing_extracts_headers_once_without_shuffle_or_udf(
    spark, small_tables, capsys
):
    plan = get_query_plan(parsing.extract_sent_time(spark, small_tables), capsys)
    assert count_shuffles(plan) == 0
    assert "Python" not in plan
    assert plan.count("substring_index(substring_index(") == 1
