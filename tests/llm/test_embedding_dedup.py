"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import re

import numpy as np
import pytest

from mailgauge.llm import embedding_dedup
from mailgauge.llm.embedding_dedup import TILE_ROWS, find_near_duplicate_groups
from mailgauge.session import use_default_settings
from mailgauge.workspace import materialize
from tests.llm import corpus
from tests.llm.corpus import to_multiset, table

VECTORS_SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>, label INT"


def generate_clustered_vectors(n_dimensions: int, min_cosine: float) -> np.ndarray:
    """Generate clusters (one large) of unnormalized vectors, with many pairs near the threshold."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(80, n_dimensions))[
        np.maximum(0, rng.integers(-60, 80, 600))
    ]
    vectors = (
        centroids + rng.normal(size=centroids.shape) * (1.1 / min_cosine - 1.1) ** 0.5
    )
    vectors *= rng.uniform(0.1, 10, (600, 1))
    return np.concatenate([vectors, vectors[:30], vectors[:10]])


@pytest.mark.parametrize(
    "n_dimensions, min_cosine, tile_rows",
    [(64, 0.98, TILE_ROWS), (64, 0.98, 40), (13, 0.9, 25)],
)
def test_groups_match_brute_force(spark, n_dimensions, min_cosine, tile_rows):
    vectors = generate_clustered_vectors(n_dimensions, min_cosine)
    ids = list(range(len(vectors), 0, -1))
    labels = np.arange(len(vectors)) % 5 // 4
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        labels[:, None] == labels
    )
    component_ids = corpus.compute_component_ids(ids, adjacency)
    expected = zip(
        ids, adjacency.sum(1) - 1, component_ids, np.equal(ids, component_ids)
    )
    df = table(spark, zip(ids, vectors.tolist(), labels.tolist()), VECTORS_SCHEMA)
    assert to_multiset(
        find_near_duplicate_groups(df, min_cosine, tile_rows=tile_rows)
    ) == to_multiset(expected)
    assert adjacency.sum() > 5000


def test_isolates_invalid_vectors_and_groups_duplicate_rows(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid * 2, 20)]
    singletons += [(40, [1.0, 0.0], None), (41, [1.0, 0.0], None), (42, [1.0, 0.0], 2)]
    singletons += [(43, [1.0, 0.0, 0.0], 1), (44, [-1.0, 0.0], 1)]
    group = [
        (5, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (None, [1e-200, 0.0], 1),
        (7, [1e200, 1.0], 1),
    ]
    df = corpus.with_conflicting_columns(
        table(spark, [*singletons, *group, [None] * 3], VECTORS_SCHEMA)
    )
    expected = [(5, 3, 5, True), (5, 3, 5, True), (7, 3, 5, False)]
    expected += [(None, 3, 5, False), (None, 0, None, False)]
    assert to_multiset(find_near_duplicate_groups(df)) == to_multiset(
        [*expected, *((n, 0, n, True) for n, _, _ in singletons)]
    )


def test_single_label_is_partitioned_by_tile_without_broadcast_joins(
    spark, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(corpus.plan(df))
        return materialize(df)

    monkeypatch.setattr(embedding_dedup, "materialize", materialize_spy)
    with use_default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        find_near_duplicate_groups(table(spark, [(1, [1.0], 1)], VECTORS_SCHEMA))
    exchange = re.search(
        r"(?s)FlatMapGroupsInArrow.*?(Exchange [^\n]*)", "".join(plans)
    )[1]
    assert "high_tile" in exchange
