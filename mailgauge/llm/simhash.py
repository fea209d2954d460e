"""Near-duplicate detection with SimHash (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints within a given Hamming distance share a variant within half that distance of
both. Each distinct fingerprint therefore emits all such variants (2,081 for a distance of 4), and
fingerprints that collide on a variant are verified and linked.

The shuffle key is a bit prefix of the variant. All variants of a fingerprint with the same prefix
are shuffled as one row and expanded by the receiving task. Oversized buckets are split on a longer
prefix, so that a large cluster of near duplicates cannot overload a single task.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    explode,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from mailgauge.graph.components import merge_components
from mailgauge.llm.batches import bind_group_function
from mailgauge.llm.groups import min_value_per_component
from mailgauge.llm.rows import (
    DOCUMENT_KEY,
    nest_columns,
    document_key,
    unnest_columns,
    utf8,
)
from mailgauge.operators.ordering import first_per_group
from mailgauge.operators.skew import salted_lookup_join
from mailgauge.session import register_module_by_value
from mailgauge.workspace import materialize, cleanup_intermediate_tables

register_module_by_value(__name__)

# Maximum number of variants a task sorts at a time, at 8 bytes each.
MAX_BUCKET_VARIANTS = 4_000_000

_BITS = 64
_BITS_PER_SPLIT = 8
_SHINGLE_SEED = 42

# Long texts are hashed in chunks that end on word boundaries.
_CHUNK_PATTERN = re.compile(rb"(?s).{1,262144}\S*")


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash, the bitwise strict majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Null text or text with no words hashes to zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return simhash(utf8(text))


@cleanup_intermediate_tables
def near_copy_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. The component id
    is the minimum ``doc_id`` in the connected component. Rows with a null id are linked like any
    other, and ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    components = _cluster_fingerprints(fingerprints, max_distance).select(
        "node", col("least.doc_id").alias("leader")
    )
    return salted_lookup_join(fingerprints, components, "node", "doc_id").select(
        "doc_id", col("node").alias("fingerprint"), col("leader").alias("component_id")
    )


@cleanup_intermediate_tables
def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row with the minimum id per near-duplicate group, preserving all columns."""
    components = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    canonical_keys = (
        components.filter(col("value") == col("least"))
        .select("value.*")
        .select(*DOCUMENT_KEY)
    )
    unique_docs = first_per_group(
        nest_columns(docs, **document_key()), DOCUMENT_KEY, DOCUMENT_KEY
    )
    return unnest_columns(unique_docs.join(canonical_keys, DOCUMENT_KEY, "left_semi"))


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges between the distinct fingerprints in the ``node`` column.

    The edges give the same connected components as all pairs within ``max_distance``. Instead of
    every verified pair, a task emits one edge per fingerprint, linking it to its local component.
    """
    radius = (max_distance + 1) // 2
    n_buckets = (
        fingerprints.count() * _hamming_ball_size(_BITS, radius) // MAX_BUCKET_VARIANTS
    )
    n_key_bits = max(_BITS_PER_SPLIT, n_buckets.bit_length() + 1)
    pending = fingerprints.selectExpr("node", "node AS variant")
    n_free = _BITS
    edges = []
    while pending is not None:
        key_bits = range(max(0, n_free - n_key_bits), n_free)
        n_free = key_bits.start
        n_key_bits = _BITS_PER_SPLIT
        ready, pending = _split_oversized_buckets(
            _expand_variants(pending, key_bits, radius), n_free, radius
        )
        find_edges = bind_group_function(
            _find_bucket_edges, n_free=n_free, radius=radius, max_distance=max_distance
        )
        edges.append(
            ready.groupBy("bucket").applyInArrow(find_edges, "one LONG, other LONG")
        )
    return reduce(DataFrame.union, edges).distinct()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    columns = {**document_key(), "node": fingerprint("text", shingle_words)}
    return materialize(docs.select("doc_id", "text").withColumns(columns).drop("text"))


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    min_doc_key = F.min(
        struct(isnull("doc_id").alias("nameless"), "doc_id", *DOCUMENT_KEY)
    )
    nodes = materialize(fingerprints.groupBy("node").agg(min_doc_key.alias("value")))
    return min_value_per_component(nodes, find_hamming_edges(nodes, max_distance))


def _simhash(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, _BITS).sum(0, np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    words, is_short = [], True
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = words + chunk[0].lower().split()
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
            words, is_short = words[len(words) - size + 1 :], False
    if is_short and words:
        yield iter([b" ".join(words)])


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(comb(n_bits, n_flips) for n_flips in range(radius + 1))


def _flip_masks(bits: range, radius: int) -> np.ndarray:
    values = [1 << bit for bit in bits]
    masks = (sum(flips) for n in range(radius + 1) for flips in combinations(values, n))
    return np.fromiter(masks, np.uint64)


def _flipped_bit_count() -> Column:
    return bit_count(col("variant").bitwiseXOR(col("node")))


def _expand_variants(rows: DataFrame, bits: range, radius: int) -> DataFrame:
    """Generate all flips of ``bits`` that stay within ``radius``, bucketed by the extended prefix."""
    masks = lit(_flip_masks(bits, radius).view(np.int64))
    return (
        rows.select("node", "variant", explode(masks).alias("mask"))
        .select("node", col("variant").bitwiseXOR(col("mask")).alias("variant"))
        .filter(_flipped_bit_count() <= radius)
        .withColumn("bucket", shiftrightunsigned("variant", bits.start))
    )


def _split_oversized_buckets(
    rows: DataFrame, n_free: int, radius: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows in buckets within the size limit, and those in oversized buckets (or None).

    A bucket keyed on all bits always fits, as its size is bounded by that of the Hamming ball.
    """
    if n_free == 0:
        return rows, None
    variant_counts = lit(
        np.array([_hamming_ball_size(n_free, radius - n) for n in range(radius + 1)])
    )
    bucket_sizes = rows.groupBy("bucket").agg(
        F.sum(variant_counts[_flipped_bit_count()]).alias("load")
    )
    oversized = materialize(
        bucket_sizes.filter(col("load") > MAX_BUCKET_VARIANTS).select("bucket")
    )
    if oversized.isEmpty():
        return rows, None
    within_limit = rows.join(oversized, "bucket", "left_anti")
    return materialize(within_limit), materialize(
        rows.join(oversized, "bucket", "left_semi")
    )


def _find_bucket_edges(
    bucket: pa.Table, n_free: int, radius: int, max_distance: int
) -> pa.Table:
    """Expand a bucket's variants and return edges connecting the verified collisions."""
    fingerprints, variants = (
        bucket[name].to_numpy().view(np.uint64) for name in ("node", "variant")
    )
    remaining_flips = radius - np.bitwise_count(fingerprints ^ variants)

    # The prefix is constant within a bucket, so shift it out to pack the row index in the low bits.
    # If the index is wider than the prefix, verification filters out the extra false positives.
    index_bits = np.uint64(len(fingerprints).bit_length())
    base_entries = variants << index_bits | np.arange(
        len(fingerprints), dtype=np.uint64
    )
    entries = np.concatenate(
        [
            (
                base_entries[remaining_flips == n, None]
                ^ (_flip_masks(range(n_free), n) << index_bits)
            ).ravel()
            for n in range(radius + 1)
        ]
    )
    entries.sort()

    roots = np.arange(len(fingerprints))
    for left, right in _verified_pairs(entries, index_bits, fingerprints, max_distance):
        roots = merge_components(roots, left, right)
    is_non_root = roots != np.arange(len(fingerprints))
    nodes = fingerprints.view(np.int64)
    return pa.table({"one": nodes[roots[is_non_root]], "other": nodes[is_non_root]})


def _verified_pairs(
    entries: np.ndarray,
    index_bits: np.uint64,
    fingerprints: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of fingerprints that share a variant and are within ``max_distance``.

    Adjacent pairs in sort order are enough to connect a variant's fingerprints if they all pass
    verification. Non-adjacent entries are only compared for variants where a pair fails, which can
    happen when ``max_distance`` is odd.
    """
    index_mask = (np.uint64(1) << index_bits) - np.uint64(1)
    gap = 1
    while len(
        collisions := np.flatnonzero((entries[gap:] ^ entries[:-gap]) <= index_mask)
    ):
        left = entries[collisions] & index_mask
        right = entries[collisions + gap] & index_mask
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield np.divmod(
            np.unique(left[is_match] * len(fingerprints) + right[is_match]),
            len(fingerprints),
        )
        if gap == 1:
            if is_match.all():
                return
            unresolved_variants = entries[collisions[~is_match]] >> index_bits
            entries = entries[np.isin(entries >> index_bits, unresolved_variants)]
        gap += 1
