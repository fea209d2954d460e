"""Test SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from mailgauge.llm import queries, simhash
from tests.llm import corpus
from tests.llm.corpus import to_multiset, table


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(1, len(words) - 3)) if words else []
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints: list[int], max_distance: int) -> np.ndarray:
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits) <= max_distance


def test_groups_match_brute_force(spark, medium_tables, tmp_path):
    rows = corpus.read_sample_rows(medium_tables, "documents", "doc_id", "text")[:400]
    rows += [
        *corpus.make_edge_case_documents(),
        (7000, corpus.generate_text(60_000, 4) + " and more"),
    ]
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    component_ids = corpus.compute_component_ids(
        ids, find_near_duplicate_pairs(fingerprints, 4)
    )
    data_dir = corpus.write_tables(
        tmp_path, documents=corpus.arrow(rows, corpus.DOCUMENTS_SCHEMA)
    )
    expected = zip(ids, (f"{value:016x}" for value in fingerprints), component_ids)
    assert to_multiset(queries.simhash_groups(spark, data_dir)) == to_multiset(expected)
    assert component_ids[-1] == -5


@pytest.mark.parametrize(
    "max_distance, bucket_variants", [(4, 60_000), (3, 10**7), (0, 10**7)]
)
def test_hamming_edge_components_match_brute_force(
    spark, monkeypatch, max_distance, bucket_variants
):
    monkeypatch.setattr(simhash, "MAX_BUCKET_VARIANTS", bucket_variants)
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(60)] + [0, 2**64 - 1] * 15
    perturbed = (
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for centre in centres * 5
    )
    fingerprints = sorted({value - (value >> 63 << 64) for value in perturbed})
    expected_adjacency = find_near_duplicate_pairs(fingerprints, max_distance)
    adjacency = np.eye(len(fingerprints), dtype=bool)
    for edge in simhash.find_hamming_edges(
        table(spark, zip(fingerprints), "node LONG"), max_distance
    ).collect():
        src, dst = map(fingerprints.index, edge)
        adjacency[src, dst] = adjacency[dst, src] = True
    assert corpus.compute_component_ids(
        fingerprints, adjacency
    ) == corpus.compute_component_ids(fingerprints, expected_adjacency)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    first, second, third = (corpus.generate_text(3000, seed) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (9, first + " x"),
        (None, first),
        (None, second),
        (5, third),
    ]
    docs = corpus.with_conflicting_columns(table(spark, [*rows, (2, None), (1, " ")]))
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(deduplicated["doc_id", "text"]) == to_multiset(
        [(5, first), (None, second), (5, third), (1, " ")]
    )
