"""Test that skew joins distribute hot keys across partitions without changing job results."""

from itertools import pairwise

import pytest

from mailgauge.graph import communities, components
from mailgauge.operators import recipient_groups, skew
from mailgauge.operators.replies.rules import reply_records
from mailgauge.plans import (
    graphs,
    graphs_sql,
    models,
    people,
    people_sql,
    replies,
    replies_sql,
)
from mailgauge.session import use_default_settings
from tests.support import (
    assert_matches_sql,
    frame,
    max_partition_fraction,
    message,
    collect_sorted_tuples,
)

NO_JOIN_OPTIMIZATION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_distributes_hot_key_across_partitions(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", 500)
    skewed_df = spark.range(9000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id div 9, 7)) AS key"
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS value")
    with use_default_settings(spark, NO_JOIN_OPTIMIZATION_SETTINGS):
        baseline = skewed_df.join(lookup_df, "key", how)
        salted = skew.skew_join(skewed_df, lookup_df, "key", "id", how)
        assert (
            max_partition_fraction(salted)
            < 0.2
            < 0.5
            < max_partition_fraction(baseline)
        )
    assert collect_sorted_tuples(salted, "id", "key", "value") == collect_sorted_tuples(
        baseline, "id", "key", "value"
    )


@pytest.mark.usefixtures("tiny_batches")
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (graphs.reply_trees, graphs_sql.REPLY_TREES),
        (graphs.address_rank, graphs_sql.ADDRESS_RANK),
        (people.find_frequent_recipient_groups, people_sql.FREQUENT_RECIPIENT_GROUPS),
        (people.find_similar_correspondents, people_sql.SIMILAR_CORRESPONDENTS),
        (graphs.earliest_reach, graphs_sql.EARLIEST_REACH),
        (replies.build_reply_records, replies_sql.REPLY_RECORDS),
    ],
    ids=[
        "trees",
        "rank",
        "recipient groups",
        "similar correspondents",
        "reach",
        "reply records",
    ],
)
def test_jobs_match_reference_sql_with_hot_keys(
    spark, small_tables, monkeypatch, job, sql
):
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", 3)
    monkeypatch.setattr(recipient_groups, "MEMBERS_PER_LANE", 5)
    assert_matches_sql(job(spark, small_tables), sql, small_tables)


def test_connected_components_of_star_and_chain_with_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", 3)
    monkeypatch.setattr(components, "MAX_TASK_LINKS", 30)
    star = [(0, n) if n % 2 else (n, 0) for n in range(1, 60)]
    edges = spark.createDataFrame([*star, *pairwise(range(100, 120))])
    members = {}
    for node, component_id in collect_sorted_tuples(
        components.connected_components(edges), "node", "name"
    ):
        members.setdefault(component_id, set()).add(node)
    assert sorted(members.values(), key=min) == [set(range(60)), set(range(100, 120))]


@pytest.mark.parametrize("max_listed_keys", [0, 1])
def test_unmatched_hot_keys_are_not_salted(spark, monkeypatch, capsys, max_listed_keys):
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", 500)
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", max_listed_keys)
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    joined = skew.skew_join(skewed_df, spark.range(1, 6).toDF("key"), "key", "id")
    assert collect_sorted_tuples(joined, "id") == [(1,), (3,), (5,)]
    joined.explain()
    assert "salt" not in capsys.readouterr().out


@pytest.mark.parametrize("copies_ms", [-1, 1], ids=["of the original", "of the reply"])
def test_duplicate_messages_do_not_skew_reply_record_join(
    spark, monkeypatch, copies_ms
):
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", 100)
    duplicates = [message(f"{n}", "a", ["b"], copies_ms) for n in range(600)]
    messages = frame(spark, [message("single", "b", ["a"], 0), *duplicates])
    with use_default_settings(spark, NO_JOIN_OPTIMIZATION_SETTINGS):
        records = reply_records(messages, "first")
        assert max_partition_fraction(records) < 0.3
    filename_pairs = [
        sorted([row.original.filename, row.reply.filename]) for row in records.collect()
    ]
    assert sorted(filename_pairs) == sorted([f"{n}", "single"] for n in range(600))


def test_linked_stars_form_two_communities_with_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", 3)
    spokes = [(hub, f"{hub}{n}") for hub in "ab" for n in range(6)]
    directed_edges = [
        pair for edge in [("a", "b"), *spokes] for pair in (edge, edge[::-1])
    ]
    messages = frame(
        spark, [message(f"{src}-{dst}", src, [dst], 0) for src, dst in directed_edges]
    )
    expected = [
        ("a", "a", 7),
        ("b", "b", 7),
        *((member, hub, 1) for hub, member in spokes),
    ]
    assert collect_sorted_tuples(communities.detect_communities(messages)) == sorted(
        expected
    )


def test_salting_preserves_daily_counts_by_person(spark, small_tables, monkeypatch):
    baseline = collect_sorted_tuples(
        people.compute_daily_counts_by_person(spark, small_tables)
    )
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", 3)
    assert (
        collect_sorted_tuples(
            people.compute_daily_counts_by_person(spark, small_tables)
        )
        == baseline
    )


def test_salting_preserves_reply_lag_predictions(spark, small_tables, monkeypatch):
    def collect_predictions() -> dict:
        rows = models.predict_reply_lag(spark, small_tables).collect()
        return {(row.filename, row.recipient): row.predicted_ms for row in rows}

    baseline = collect_predictions()
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", 3)
    assert baseline and collect_predictions() == pytest.approx(baseline)
