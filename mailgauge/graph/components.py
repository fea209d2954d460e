"""Connected components by randomised contraction (Bögeholz et al., 2020).

Each iteration assigns every node a random hash and labels it with the lowest-hash node that it is
known to be connected to. Nodes with the same label are then contracted into one. The graph shrinks
geometrically, so the number of iterations is logarithmic even for a long chain.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, xxhash64

from mailgauge.graph.links import reciprocal_edges
from mailgauge.operators.skew import skew_join, with_group_totals
from mailgauge.session import register_module_by_value
from mailgauge.workspace import materialize, cleanup_intermediate_tables

register_module_by_value(__name__)

# Edges processed per chunk in a task. A graph this small is finished in a single final pass.
MAX_TASK_LINKS = 500_000


@cleanup_intermediate_tables
def contact_components(messages: DataFrame) -> DataFrame:
    """Return each linked ``address`` with its ``component`` (minimum address) and component size."""
    labels = connected_components(reciprocal_edges(messages)).withColumnRenamed(
        "node", "address"
    )
    return with_group_totals(
        labels,
        "name",
        "address",
        component=(F.min, "address"),
        component_size=(F.sum, lit(1)),
    ).drop("name")


@cleanup_intermediate_tables
def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its component's representative node, as ``name``.

    ``links`` must have two non-null columns of the same type.
    """
    links = materialize(links.toDF("node_a", "node_b"))
    label_maps = []
    while links.count() > MAX_TASK_LINKS:
        min_label = F.min(struct("draw", "name"))["name"].alias("name")
        label_maps.append(
            materialize(
                _propose_labels(links, len(label_maps)).groupBy("node").agg(min_label)
            )
        )
        links = materialize(_contract_graph(links, label_maps[-1]))

    labels = materialize(
        _propose_labels(links.coalesce(1), len(label_maps)).drop("draw")
    )
    for label_map in reversed(label_maps):
        joined = skew_join(
            label_map, labels.toDF("name", "final_name"), "name", "node", "left"
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(final_name, name) AS name")
        )
    return labels


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's root (its component's minimum index) after adding ``src``-``dst`` edges."""
    roots = roots.copy()
    while ((a := roots[src]) != (b := roots[dst])).any():
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _propose_labels(links: DataFrame, seed: int) -> DataFrame:
    node_type = links.dtypes[0][1]
    hashed = links.select(
        "*", *(xxhash64(lit(seed), column) for column in links.columns)
    )
    return hashed.mapInArrow(
        partial(_label_edge_chunks, load_links=MAX_TASK_LINKS),
        f"node {node_type}, draw BIGINT, name {node_type}",
    )


def _label_edge_chunks(
    batches: Iterable[pa.RecordBatch], load_links: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= load_links:
            yield _find_local_min_labels(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _find_local_min_labels(pa.concat_batches(buffer))


def _find_local_min_labels(links: pa.RecordBatch) -> pa.RecordBatch:
    """Label each node with the lowest-hash node reachable within this batch of edges."""
    endpoints = pa.concat_arrays(links.columns[:2]).dictionary_encode()
    nodes = endpoints.dictionary
    indices = endpoints.indices.to_numpy()
    hashes = np.empty(len(nodes), np.int64)
    hashes[indices] = np.concatenate(links.columns[2:])
    order = np.argsort(hashes)
    ranks = np.argsort(order)
    roots = order[
        merge_components(np.arange(len(nodes)), *np.split(ranks[indices], 2))[ranks]
    ]
    return pa.record_batch(
        {"node": nodes, "draw": hashes[roots], "name": nodes.take(roots)}
    )


def _contract_graph(links: DataFrame, label_map: DataFrame) -> DataFrame:
    with_label_a = skew_join(
        links, label_map.toDF("node_a", "name_a"), "node_a", "node_b"
    )
    return (
        skew_join(
            materialize(with_label_a),
            label_map.toDF("node_b", "name_b"),
            "node_b",
            "node_a",
        )
        .filter(col("name_a") != col("name_b"))
        .select(least("name_a", "name_b"), greatest("name_a", "name_b"))
        .toDF(*links.columns)
        .distinct()
    )
