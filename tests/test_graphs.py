"""Test iterative graph algorithms on worst-case topologies: long chains and stars."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from mailgauge.graph import components, rank
from mailgauge.graph.communities import detect_communities
from mailgauge.graph.components import contact_components
from mailgauge.graph.reach import compute_earliest_arrival
from mailgauge.graph.trees import build_reply_trees
from mailgauge.plans import graphs, graphs_sql, scores_sql
from tests.support import (
    assert_matches_sql,
    frame,
    message,
    capture_written_dataframes,
    score,
    collect_sorted_tuples,
)


def both_ways(spark, edges):
    rows = [
        message(f"{a}>{b}", a, [b], None)
        for edge in edges
        for a, b in (edge, edge[::-1])
    ]
    return frame(spark, rows)


@pytest.mark.usefixtures("tiny_batches")
def test_long_reply_chain_resolves_to_root(spark):
    names = [f"{number}.txt" for number in random.Random(0).sample(range(600), 600)]
    rows = [
        message(name, "ab"[n % 2], ["ba"[n % 2]], n) for n, name in enumerate(names)
    ]
    parents = [None, *names]
    expected = [
        (name, parents[n], names[0], n, len(names)) for n, name in enumerate(names)
    ]
    assert collect_sorted_tuples(build_reply_trees(frame(spark, rows))) == sorted(
        expected
    )


@pytest.mark.usefixtures("tiny_batches")
def test_connected_components_of_chain_star_and_pair(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_TASK_LINKS", 8)
    chain = [f"c{number:03d}" for number in range(200)]
    star = [("hub", f"s{number}") for number in range(50)]
    components_df = contact_components(
        both_ways(spark, [*pairwise(chain), *star, ("y", "x")])
    )
    sizes = components_df.groupBy("component", "component_size").count()
    assert collect_sorted_tuples(sizes) == [
        ("c000", 200, 200),
        ("hub", 51, 51),
        ("x", 2, 2),
    ]


def test_pagerank_with_sharded_edges_matches_sql(spark, awkward_tables, monkeypatch):
    monkeypatch.setattr(rank, "EDGES_PER_SHARD", 2)
    ranks = graphs.address_rank(spark, awkward_tables)
    assert_matches_sql(ranks, graphs_sql.ADDRESS_RANK, awkward_tables)


@pytest.mark.usefixtures("tiny_batches")
def test_earliest_arrival_minimizes_time_not_hop_count(spark):
    people = [f"p{number:02d}" for number in range(12)]
    relay_messages = [
        message(f"relay{n}", a, [b], 101 + n)
        for n, (a, b) in enumerate(pairwise(people))
    ]
    other_messages = [
        message("slow", "p00", ["p11"], 999),
        message("at the start", "p00", ["never"], 100),
        message("as it arrives", "p11", ["never"], 111),
        message("b tie", "p11", ["last", "p00"], 112),
        message("a tie", "p03", ["last"], 112),
        message("0 from an outsider", "never", ["last"], 112),
    ]
    arrivals = collect_sorted_tuples(
        compute_earliest_arrival(
            frame(spark, relay_messages + other_messages), 100, source="p00"
        )
    )
    assert arrivals == [
        ("last", 112, "a tie"),
        ("p00", 100, None),
        *((person, 101 + n, f"relay{n}") for n, person in enumerate(people[1:])),
    ]


def test_earliest_arrival_traverses_very_long_chain(spark):
    rows = [message(f"{n}.txt", f"p{n - 1}", [f"p{n}"], n) for n in range(1, 25_000)]
    arrivals = collect_sorted_tuples(
        compute_earliest_arrival(frame(spark, rows), 0, source="p0")
    )
    expected_arrivals = [
        (*row["recipients"], row["sent_ms"], row["filename"]) for row in rows
    ]
    assert arrivals == sorted([("p0", 0, None), *expected_arrivals])


def test_communities_have_high_modularity_and_correct_degrees(spark, medium_tables):
    communities = graphs.contact_communities(spark, medium_tables)
    assert score(scores_sql.MODULARITY, communities, medium_tables) >= 0.7
    degrees_sql = f"SELECT sender AS address, count(*) AS n_links FROM ({scores_sql.RECIPROCAL_EDGES}) GROUP BY 1"
    assert_matches_sql(communities.drop("community"), degrees_sql, medium_tables)


def test_disconnected_components_form_separate_communities(spark):
    edges = [("b", "a"), ("b", "c"), ("a", "c"), ("y", "x")]
    communities = collect_sorted_tuples(
        detect_communities(both_ways(spark, edges)), "address", "community"
    )
    assert communities == list(zip("abcxy", "aaaxx", strict=True))


def test_community_detection_does_not_broadcast(spark, capsys):
    with capture_written_dataframes() as written_dfs:
        communities = detect_communities(both_ways(spark, [("a", "b"), ("b", "c")]))
    for df in [*written_dfs, communities]:
        df.collect()
        df.explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


def test_communities_converge_to_local_modularity_maximum(spark):
    rng = random.Random(0)
    pairs = [(a, b) for a in range(40) for b in range(a)]
    sampled_pairs = [
        (a, b) for a, b in pairs if rng.random() < (0.6 if a % 4 == b % 4 else 0.05)
    ]
    edges = [(f"{a}", f"{b}") for a, b in sampled_pairs]
    membership = dict(
        collect_sorted_tuples(
            detect_communities(both_ways(spark, edges)), "address", "community"
        )
    )

    def compute_scaled_modularity(labels: dict[str, str]) -> int:
        volumes = Counter(labels[node] for edge in edges for node in edge)
        n_internal_edges = sum(labels[a] == labels[b] for a, b in edges)
        return 4 * len(edges) * n_internal_edges - sum(
            volume**2 for volume in volumes.values()
        )

    candidates = (
        {**membership, a: membership[b]}
        for edge in edges
        for a, b in (edge, edge[::-1])
    )
    assert max(map(compute_scaled_modularity, candidates)) == compute_scaled_modularity(
        membership
    )
    with pytest.raises(RuntimeError, match="still want to move"):
        detect_communities(both_ways(spark, edges), max_steps=1)
