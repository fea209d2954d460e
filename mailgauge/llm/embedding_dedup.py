"""Near-duplicate detection for embeddings using an exact subspace pigeonhole join.

Unit vectors with cosine similarity of at least ``t`` are within a squared distance of ``2 - 2t``.
When split into ``m`` equal blocks, they are within ``(2 - 2t) / m`` in at least one block. The
union of ``m`` low-dimensional range joins therefore contains every similar pair, and candidates
are then verified with the exact cosine similarity. Vectors are randomly rotated first so that all
blocks are about equally selective.

Each range join is partitioned on a grid, and oversized cells are split into tiles. Each pair is
assigned to exactly one block, cell and tile pair. Pairs are never shuffled: each task emits only
a neighbor count and one edge per vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from mailgauge.graph.components import merge_components
from mailgauge.llm.batches import bind_group_function
from mailgauge.llm.groups import min_value_per_component
from mailgauge.operators.skew import salted_lookup_join, salt
from mailgauge.session import register_module_by_value, get_shuffle_partitions
from mailgauge.workspace import materialize, cleanup_intermediate_tables

register_module_by_value(__name__)

BLOCK_SIZE = 8
TILE_ROWS = 4096

# Rotated coordinates are quantized to multiples of 1 / _QUANTIZATION_SCALE. This makes their
# distances exact, so all tasks agree on which block a pair belongs to.
_QUANTIZATION_SCALE = 1 << 14

_STRIP_ROWS = 256
_CELL_KEY = ["space", "block", "cell"]
_TILE_PAIR_KEY = [*_CELL_KEY, "low_tile", "high_tile"]


@cleanup_intermediate_tables
def find_near_duplicate_groups(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    seed: int = 0,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they share a non-null ``label`` and their ``embedding`` values have the
    same length and a cosine similarity of at least ``min_cosine`` in double precision. Vectors that
    are null, empty or zero, or contain a null or non-finite element, are never linked.

    ``n_links`` counts the other directly linked rows, including exact duplicates. ``component_id``
    is the minimum ``vec_id`` in the connected component, and the row with that ID is kept. Rows
    with a null ID are linked as usual but never kept.
    """
    keyed_df = vectors.select("vec_id", "label", "embedding").withColumn(
        "key", _content_key()
    )
    points_df = _distinct_points(keyed_df.filter(col("key").isNotNull()), seed)
    tile_pairs_df = _build_tile_pairs(
        _assign_grid_cells(points_df, min_cosine, tile_rows), tile_rows
    )
    matches_df = materialize(
        tile_pairs_df.groupBy(*_TILE_PAIR_KEY).applyInArrow(
            bind_group_function(_join_tiles, min_cosine=min_cosine),
            "node LONG, n_near LONG, root LONG",
        )
    )
    edges_df = (
        matches_df.filter(col("node") != col("root")).select("node", "root").distinct()
    )
    neighbor_counts_df = matches_df.groupBy("node").agg(F.sum("n_near").alias("n_near"))
    components_df = (
        points_df.join(
            min_value_per_component(points_df, edges_df).drop("value"), "node"
        )
        .join(neighbor_counts_df, "node", "left")
        .selectExpr("key", "least", "copies - 1 + coalesce(n_near, 0) AS n_links")
    )
    component_id = coalesce("least", "vec_id")
    return salted_lookup_join(
        keyed_df.select("vec_id", "key"), components_df, "key", "vec_id"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _content_key() -> Column:
    """Return a 128-bit hash for exact deduplication, or null if the vector cannot be linked."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return when(
        is_valid, array(*(xxhash64(lit(n), "label", "embedding") for n in (0, 1)))
    )


def _distinct_points(keyed_df: DataFrame, seed: int) -> DataFrame:
    @arrow_udf("array<short>")
    def rotate(embeddings: pa.Array) -> pa.Array:
        return _rotate_and_quantize(embeddings, seed)

    distinct_df = keyed_df.groupBy("key", "label", "embedding").agg(
        F.min("vec_id").alias("value"), count("*").alias("copies")
    )
    columns = {
        "node": monotonically_increasing_id(),
        "space": concat_ws(" ", size("embedding"), col("label").cast("string")),
        "rotated": rotate("embedding"),
    }
    return materialize(distinct_df.withColumns(columns).drop("label"))


def _rotate_and_quantize(embeddings: pa.ListArray, seed: int) -> pa.Array:
    """Normalize the vectors, pad them to whole blocks, rotate them and quantize to int16."""
    dims = pc.list_value_length(embeddings).to_numpy()
    results = np.empty(len(embeddings), object)
    for dim in np.unique(dims):
        padded_dim = dim + -dim % BLOCK_SIZE
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(padded_dim, dim))
        )
        rows = np.flatnonzero(dims == dim)
        matrix = _rescale_rows(_to_matrix(embeddings.take(rows)))
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        for row, rotated in zip(
            rows,
            np.rint(unit_vectors @ rotation.T * _QUANTIZATION_SCALE).astype(np.int16),
        ):
            results[row] = rotated
    return pa.array(results, pa.list_(pa.int16()))


def _assign_grid_cells(
    points_df: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    """For each block, assign each point to its own cell and to higher cells within the radius.

    A pair is matched in the cell with the higher of its two indices on every axis. This is the only
    shared cell where the points' ``moved`` bitmasks do not overlap. Labels with more points are
    partitioned along more axes and into narrower cells.
    """
    n_blocks = (size("rotated") / BLOCK_SIZE).cast("int")
    radius = (
        ceil(
            sqrt((2 - 2 * min_cosine) / n_blocks) * _QUANTIZATION_SCALE
            + BLOCK_SIZE**0.5
        )
        + 1
    )
    n_splits = greatest(ceil(log2(col("count") / tile_rows)), lit(0))
    n_axes = least(n_splits, lit(BLOCK_SIZE)).cast("int")
    cell_width = col("radius") * when(n_splits > 2 * BLOCK_SIZE, 2).otherwise(6)

    def expand_along_axis(cells: Column, x: Column) -> Column:
        def extend_cell(cell: Column, offset: int, distance: Column) -> Column:
            index = floor(x / cell_width) + offset
            return struct(
                concat_ws(" ", cell["cell"], index).alias("cell"),
                (2 * cell["moved"] + offset).alias("moved"),
                (cell["spent"] + distance * distance).alias("spent"),
            )

        same_cells = transform(cells, lambda cell: extend_cell(cell, 0, lit(0)))
        next_cells = transform(
            cells, lambda cell: extend_cell(cell, 1, cell_width - pmod(x, cell_width))
        )
        return F.filter(
            concat(same_cells, next_cells),
            lambda cell: cell["spent"] <= col("radius") ** 2,
        )

    coordinates = F.slice("rotated", col("block") * BLOCK_SIZE + 1, n_axes)
    initial_cells = expr("array(named_struct('cell', '', 'moved', 0, 'spent', 0L))")
    return (
        salted_lookup_join(
            points_df, points_df.groupBy("space").count(), "space", "node"
        )
        .withColumn("radius", radius)
        .withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
        .select("*", inline(aggregate(coordinates, initial_cells, expand_along_axis)))
        .drop("key", "value", "count", "spent")
    )


def _build_tile_pairs(cells_df: DataFrame, tile_rows: int) -> DataFrame:
    """Split oversized cells into tiles and replicate each tile to every tile pair it is part of."""
    required_tiles = ceil(count("*") / tile_rows).cast("int")
    tile_counts_df = cells_df.groupBy(*_CELL_KEY).agg(required_tiles.alias("n_tiles"))
    oversized_cells_df = materialize(tile_counts_df.filter(col("n_tiles") > 1))
    n_tiles = coalesce("n_tiles", lit(1))
    return (
        cells_df.join(oversized_cells_df, _CELL_KEY, "left")
        .withColumn("tile", salt("node", n_tiles))
        .withColumn("partner", explode(sequence(lit(0), n_tiles - 1)))
        .withColumn("low_tile", least("tile", "partner"))
        .withColumn("high_tile", greatest("tile", "partner"))
        .drop("n_tiles", "partner")
        # Otherwise Spark would reuse the join's partitioning and process a whole cell in one task.
        .repartition(get_shuffle_partitions(cells_df.sparkSession), *_TILE_PAIR_KEY)
    )


@dataclass(frozen=True)
class _TilePair:
    """The points of one or two tiles, sorted along the last axis of the block being joined."""

    blocks: np.ndarray
    moved: np.ndarray
    vectors: np.ndarray
    radius: int

    def candidates(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that are in range in this block and belong to this cell."""
        return self._in_range(-1, left_idx, right_idx) & (
            self.moved[left_idx, None] & self.moved[right_idx] == 0
        )

    def confirmed(
        self, left_idx: np.ndarray, right_idx: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Return a mask of the pairs that meet ``min_cosine`` and match in no earlier block."""
        a = self.vectors[left_idx]
        b = self.vectors[right_idx]
        is_match = (
            a @ b.T / np.outer(*(np.linalg.norm(side, axis=1) for side in (a, b)))
            >= min_cosine
        )
        for block in range(self.blocks.shape[1] - 1):
            if is_match.any():
                is_match &= ~self._in_range(block, left_idx, right_idx)
        return is_match

    def _in_range(
        self, block: int, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        a = self.blocks[left_idx, block]
        b = self.blocks[right_idx, block]
        return (2 * a) @ b.T - (b * b).sum(1) >= ((a * a).sum(1) - self.radius**2)[
            :, None
        ]


def _join_tiles(group: pa.Table, min_cosine: float) -> pa.Table:
    """Return the linked row count and local component root of each matched point in a tile pair."""
    block = group["block"][0].as_py()
    radius = group["radius"][0].as_py()
    blocks = _to_matrix(group["rotated"]).reshape(len(group), -1, BLOCK_SIZE)[
        :, : block + 1
    ]
    order = np.argsort(blocks[:, -1, -1])
    nodes, copies, tiles, moved = (
        group[name].to_numpy()[order] for name in ("node", "copies", "tile", "moved")
    )
    tile_pair = _TilePair(
        blocks[order],
        moved,
        _rescale_rows(_to_matrix(group["embedding"]))[order],
        radius,
    )
    tile_indices = (
        np.flatnonzero(tiles == group[side][0].as_py())
        for side in ("low_tile", "high_tile")
    )

    neighbor_counts = np.zeros(len(group), np.int64)
    roots = np.arange(len(group))
    for left_idx, right_idx in _find_similar_pairs(
        tile_pair, *tile_indices, min_cosine
    ):
        np.add.at(neighbor_counts, left_idx, copies[right_idx])
        np.add.at(neighbor_counts, right_idx, copies[left_idx])
        roots = merge_components(roots, left_idx, right_idx)
    return pa.table(
        {"node": nodes, "n_near": neighbor_counts, "root": nodes[roots]}
    ).filter(neighbor_counts > 0)


def _find_similar_pairs(
    tile_pair: _TilePair,
    left_tile: np.ndarray,
    right_tile: np.ndarray,
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of similar pairs by band-joining left-tile strips with the right tile."""
    sort_keys = tile_pair.blocks[:, -1, -1]
    is_self_join = np.array_equal(left_tile, right_tile)
    for start in range(0, len(left_tile), _STRIP_ROWS):
        left_idx = left_tile[start : start + _STRIP_ROWS]
        bounds = [
            sort_keys[left_idx[0]] - tile_pair.radius,
            sort_keys[left_idx[-1]] + tile_pair.radius + 1,
        ]
        band_start, band_end = sort_keys[right_tile].searchsorted(bounds)
        right_idx = right_tile[start if is_self_join else band_start : band_end]
        is_candidate = tile_pair.candidates(left_idx, right_idx)
        if is_self_join:
            is_candidate &= left_idx[:, None] < right_idx
        rows = is_candidate.any(1)
        columns = is_candidate.any(0)
        left_idx = left_idx[rows]
        right_idx = right_idx[columns]
        is_candidate = is_candidate[np.ix_(rows, columns)]
        i, j = np.nonzero(
            is_candidate & tile_pair.confirmed(left_idx, right_idx, min_cosine)
        )
        yield left_idx[i], right_idx[j]


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists), np.float64).reshape(len(lists), -1)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two, preserving cosines, to avoid overflow and underflow in norms."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
