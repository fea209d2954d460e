"""Test that sharding produces balanced shards in a reproducible, uniformly random order."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from mailgauge.llm import queries, sharding
from mailgauge.llm.scatter import assign_buckets
from tests.llm import corpus
from tests.llm.corpus import to_multiset, table


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], n_shards: int
) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1
    assert sorted(assignments) == [
        (n, slot) for n in range(n_shards) for slot in range(sizes[n])
    ]


def test_fisher_yates_matches_sequential_swaps(spark):
    rng = random.Random(0)
    cases = [[rng.randint(0, i) for i in range(n)] for n in [*range(1, 40), 3000]]
    cases += [[0] * 50, list(range(50)), [0, *range(49)]]
    df = table(spark, zip(cases), "targets ARRAY<INT>")
    for targets, shuffled in df.select(
        "*", sharding.fisher_yates(col("targets"))
    ).collect():
        expected = list(range(len(targets)))
        for step, target in enumerate(targets):
            expected[step], expected[target] = expected[target], expected[step]
        assert shuffled == expected


def test_written_shards_contain_each_row_exactly_once(spark, tmp_path):
    rows = [
        *corpus.make_edge_case_documents(),
        *((n, f"text {n % 7}") for n in range(1000, 1100)),
    ]
    data_dir = corpus.write_tables(
        tmp_path, documents=corpus.arrow(rows, corpus.DOCUMENTS_SCHEMA)
    )
    manifest = queries.shuffled_shards(spark, data_dir, str(tmp_path / "out")).collect()
    payloads = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = ((doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in payloads)
    assert to_multiset(row[:3] for row in manifest) == to_multiset(expected)
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in manifest], 40)
    assert len(list(tmp_path.glob("out/shard=*"))) == 40


def test_random_order_depends_on_seed_but_not_partitioning(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_BUCKETS_PER_BAND", 3)

    def collect_shuffled_ids(df, seed: int) -> list[int]:
        sharded_rows = sharding.assign_shards(
            df, 7, seed, bucket_bytes=40_000
        ).collect()
        assert_balanced_and_contiguous([row[1:] for row in sharded_rows], 7)
        return [row.id for row in sorted(sharded_rows, key=lambda row: row[1:])]

    baseline = collect_shuffled_ids(spark.range(3000), seed=1)
    assert baseline == collect_shuffled_ids(spark.range(3000).repartition(5), seed=1)
    for other in (
        range(3000),
        collect_shuffled_ids(spark.range(3000), seed=2),
        np.roll(baseline, 1),
    ):
        assert abs(np.corrcoef(baseline, other)[0, 1]) < 0.06


def test_duplicate_rows_do_not_skew_buckets(spark):
    df = table(spark, [(None, "same")] * 9000 + [(n, "other") for n in range(9000)])
    bucketed = assign_buckets(df, seed=0, bucket_bytes=250_000)
    sizes = dict(bucketed.rows.groupBy("bucket").count().collect())
    assert sizes == dict(bucketed.bucket_sizes.collect())
    assert max(sizes.values()) < 1.2 * 18_000 / bucketed.n_buckets
    assert to_multiset(bucketed.rows.select("row.*")) == to_multiset(df)


def test_sharding_preserves_columns_with_one_shuffle_and_no_python_udfs(spark):
    docs = table(spark, [(1, "a"), (2, None)]).withColumn(
        "tags", expr("map('k', doc_id)")
    )
    docs = corpus.with_conflicting_columns(docs, "draw", "Shard")
    sharded = sharding.assign_shards(docs, 40, bucket_bytes=100)
    assert sharded.columns == [*docs.columns[:-1], "shard", "slot"]
    assert sorted(row[:-2] for row in sharded.collect()) == [
        row[:-1] for row in docs.collect()
    ]
    final_plan = corpus.plan(sharded).partition("Initial Plan")[0]
    assert "Python" not in final_plan and "Arrow" not in final_plan
    assert final_plan.partition("Union")[0].count("Exchange") == 1


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        sharding.assign_shards(spark.range(1), 0)
