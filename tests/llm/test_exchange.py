"""Test that running many groups per task gives the same results as one task per group."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from mailgauge.llm import exchange, queries, sharding
from mailgauge.llm.repeats import dedup
from mailgauge.llm.tokens.packing import pack_documents
from mailgauge.llm.tokens.tokenizer_file import read_tokenizer
from mailgauge.session import use_default_settings, get_shuffle_partitions
from tests.llm import corpus
from tests.llm.corpus import to_multiset, generate_text


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (n, f"{generate_text(60, n)} {generate_text(30, 1000 + n % 70)}")
        for n in range(100)
    ]
    return corpus.table(spark, [*rows, (None, None), rows[0]]).coalesce(2)


@pytest.mark.parametrize("n_groups", [1, 8, 9, 1000])
def test_groups_are_partitioned_into_equal_ranges(spark, monkeypatch, n_groups):
    monkeypatch.setattr(exchange, "MAX_TASKS", 1)
    grouped = exchange.group_by_range_partition(
        spark.range(n_groups), "id", n_groups
    ).count()
    assignments = sorted(grouped.select("id", spark_partition_id()).collect())
    groups_per_task = -(-n_groups // get_shuffle_partitions(spark))
    assert list(map(tuple, assignments)) == [
        (n, n // groups_per_task) for n in range(n_groups)
    ]


def test_task_limit_preserves_shard_assignment_and_row_order(
    docs, monkeypatch, tmp_path
):
    expected = to_multiset(
        sharding.assign_shards(docs, 3, bucket_bytes=2000)["doc_id", "shard", "slot"]
    )
    monkeypatch.setattr(exchange, "MAX_TASKS", 1)
    written = sharding.write_shards(
        docs, str(tmp_path / "shards"), 3, bucket_bytes=2000
    )
    assert to_multiset(written["doc_id", "shard", "slot"]) == expected
    files = list(tmp_path.glob("shards/*/*.parquet"))
    assert 3 <= len(files) <= get_shuffle_partitions(docs.sparkSession) + 2
    for file in files:
        slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[-1] + 1))


def test_sharding_uses_sort_aggregate_after_passthrough_shuffle(spark, docs):
    with use_default_settings(spark, sharding.SORT_AGGREGATE_CONF):
        plan = corpus.plan(sharding.assign_shards(docs, 3, bucket_bytes=2000))
    assert "SortAggregate" in plan and "ObjectHashAggregate" not in plan
    assert "passthrough" in re.search(r"Exchange .*", plan)[0].lower()


def test_task_limit_does_not_change_packing(docs, monkeypatch):
    tokenizer = read_tokenizer(queries.tokenizer_path(queries.PACKING_TOKENIZER))
    expected = pack_documents(docs, tokenizer, 1, capacity=256, pool_bytes=6000)
    monkeypatch.setattr(exchange, "MAX_TASKS", 1)
    actual = pack_documents(docs, tokenizer, 1, capacity=256, pool_bytes=6000)
    assert actual.rdd.getNumPartitions() < expected.rdd.getNumPartitions()
    assert to_multiset(actual) == to_multiset(expected)


def test_task_limit_does_not_change_detected_repeats(docs, monkeypatch):
    expected = to_multiset(dedup.find_repeats(docs, 100))
    assert any(repeats for *_, repeats in expected)
    monkeypatch.setattr(exchange, "MAX_TASKS", 1)
    monkeypatch.setattr(dedup, "RANGE_TEXT_BYTES", 1000)
    monkeypatch.setattr(dedup, "MAX_FAN_OUT", 8)
    assert to_multiset(dedup.find_repeats(docs, 100)) == expected
