"""PageRank over the sender-to-recipient graph (Brin and Page, 1998).

Dangling nodes (no outgoing edges) distribute their score uniformly. They are lumped into one extra
pool node, which receives the same contributions and has an edge to every address (Ipsen and Selee,
2007). Each iteration is then one join and one aggregation, with no total to collect in between.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    stack,
    struct,
    when,
)

from mailgauge.operators.counts import flow_counts
from mailgauge.operators.skew import skew_join, salt
from mailgauge.session import get_shuffle_partitions
from mailgauge.workspace import checkpoint, materialize, cleanup_intermediate_tables

# Salt each node's edges into shards of about this size to avoid skew from high-degree nodes.
EDGES_PER_SHARD = 5_000

# Below this many edges, task startup overhead outweighs the work.
_EDGES_PER_TASK = 20_000

_POOL_NODE_ID = -1


@cleanup_intermediate_tables
def compute_pagerank(
    messages: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank ``score`` of every ``address``. The scores sum to 1.

    Edges are weighted by message count, excluding self-loops. They are partitioned once, so only
    scores are shuffled in each iteration.
    """
    weights = materialize(flow_counts(messages))
    addresses = materialize(_build_nodes(weights))
    n_addresses, n_dangling = addresses.agg(
        count("*"), count_if(col("n_shards") == 0)
    ).first()
    uniform_prob = 1 / max(n_addresses, 1)
    pool_node = _node_struct(
        lit(_POOL_NODE_ID), _n_shards(lit(n_addresses)), n_dangling
    )

    nodes = addresses.select(_address_node_struct()).union(
        messages.sparkSession.range(1).select(pool_node)
    )
    scores = nodes.toDF("n").select(
        "n.*", (col("n.n_people") * uniform_prob).alias("score")
    )
    edges = _build_edges(weights, addresses, pool_node, uniform_prob)
    n_partitions = min(
        get_shuffle_partitions(edges.sparkSession), 1 + edges.count() // _EDGES_PER_TASK
    )
    edges = edges.repartition(n_partitions, "node", "shard").persist()
    try:
        edges.count()
        for _ in range(iterations):
            scores = checkpoint(
                _propagate_scores(scores, edges, (1 - damping) * uniform_prob, damping)
            )
    finally:
        edges.unpersist()
    return addresses.join(scores, "node").select("address", "score")


def _build_nodes(weights: DataFrame) -> DataFrame:
    out_weight = when(col("sender") != col("recipient"), col("n"))
    endpoints = stack(lit(2), "sender", out_weight, "recipient", lit(None))
    return (
        weights.select(endpoints.alias("address", "weight"))
        .filter(isnotnull("address"))
        .groupBy("address")
        .agg(
            F.sum("weight").alias("out_weight"),
            _n_shards(count("weight")).alias("n_shards"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _build_edges(
    weights: DataFrame, addresses: DataFrame, pool_node: Column, uniform_prob: float
) -> DataFrame:
    targets = addresses.select(
        col("address").alias("recipient"), _address_node_struct().alias("target")
    )
    non_self_edges = weights.filter(col("sender") != col("recipient"))
    with_targets = materialize(
        skew_join(non_self_edges, targets, "recipient", "sender").drop("recipient")
    )
    senders = addresses.withColumnRenamed("address", "sender")
    message_edges = skew_join(with_targets, senders, "sender", "target").select(
        _address_node_struct(), "target", col("n") / col("out_weight")
    )
    edges = message_edges.union(targets.select(pool_node, "target", lit(uniform_prob)))
    target_and_pool = array_compact(
        array("target", when(col("target.n_shards") == 0, pool_node))
    )
    return materialize(
        edges.toDF("source", "target", "share").select(
            "source.node",
            salt("target.node", col("source.n_shards")).alias("shard"),
            inline(target_and_pool).alias("target", "target_shards", "target_people"),
            "share",
        )
    )


def _propagate_scores(
    scores: DataFrame, edges: DataFrame, teleport_score: float, damping: float
) -> DataFrame:
    shard_scores = scores.filter("n_shards > 0").selectExpr(
        "node", "explode(sequence(0, n_shards - 1)) AS shard", "score"
    )
    incoming_score = F.sum(col("score") * col("share"))
    return (
        edges.join(shard_scores.hint("shuffle_hash"), ["node", "shard"])
        .groupBy("target", "target_shards", "target_people")
        .agg(col("target_people") * teleport_score + incoming_score * damping)
        .toDF(*scores.columns)
    )


def _node_struct(node: Column, n_shards: Column, n_addresses: int) -> Column:
    fields = struct(node, n_shards, lit(n_addresses))
    return fields.cast("STRUCT<node: BIGINT, n_shards: INT, n_people: BIGINT>")


def _address_node_struct() -> Column:
    return _node_struct(col("node"), col("n_shards"), 1)


def _n_shards(n_edges: Column) -> Column:
    return ceil(n_edges / EDGES_PER_SHARD).cast("int")
