"""Link prediction: recommend recipients that each sender has not yet written to.

Addresses are grouped into communities (the ``circle`` column), and each community scores candidates
by its members' edge weights. Every edge contributes, and the cost stays linear in the number of
edges even with very high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    least,
    lit,
    sequence,
    sqrt,
    stack,
)

from mailgauge.graph.components import connected_components
from mailgauge.operators import audience
from mailgauge.operators.counts import count_by
from mailgauge.operators.ordering import first_per_group, number_rows, top_k_per_group
from mailgauge.session import get_shuffle_partitions
from mailgauge.workspace import materialize, cleanup_intermediate_tables

# Weights are fixed-point integers so their sums do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000_000

# Each round merges every community with its closest one. Two rounds give roughly team-sized groups.
_LABEL_PROPAGATION_ROUNDS = 2

_POSITIONS_PER_BLOCK = 1000


@cleanup_intermediate_tables
def suggest_recipients(messages: DataFrame, cutoff_ms: int, k: int = 5) -> DataFrame:
    """Return the top ``k`` new recipients (``suggested``, ``rank``) per sender before the cut-off.

    Any recipient from before the cut-off is a candidate. Candidates are ranked by their share of
    the sender's edge weight plus their mean share in the sender's community. Those with neither
    follow by popularity, so a sender gets fewer than ``k`` only if no candidates are left.
    """
    history = messages.filter(col("sent_ms") < cutoff_ms)
    # Split each message's weight evenly among its recipients.
    known_pairs = materialize(
        audience.explode_recipients(
            history, "sender", audience.n_recipients().alias("size")
        )
        .filter(col("sender") != col("recipient"))
        .groupBy("sender", col("recipient").alias("suggested"))
        .agg(F.sum(ceil(_FIXED_POINT_SCALE / col("size"))).alias("attention"))
    )
    popularity = materialize(
        number_rows(
            count_by(known_pairs, "suggested"), [desc("n"), "suggested"], "popularity"
        )
    ).drop("n")
    edges = _build_weighted_edges(known_pairs)
    communities = _assign_communities(edges)
    community_candidates = _rank_community_candidates(edges, communities, popularity)

    # Take enough of each ranking to leave k candidates after excluding the sender and its contacts.
    senders = materialize(count_by(known_pairs, "sender").join(communities, "sender"))
    position_bounds = community_candidates.groupBy("circle").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    last_position = least("last", col("first") + col("n") + k)
    community_ranges = senders.join(position_bounds, "circle").withColumn(
        "last", last_position
    )
    global_ranges = senders.withColumns({"first": lit(1), "last": col("n") + k + 1})
    candidate_dfs = [
        edges.join(senders, "sender").join(
            community_candidates, ["circle", "suggested"]
        ),
        _build_position_blocks(community_ranges).join(community_candidates, "place"),
        _build_position_blocks(global_ranges).join(
            popularity, col("place") == col("popularity")
        ),
    ]
    all_pairs = known_pairs
    for candidate_df in candidate_dfs:
        all_pairs = all_pairs.unionByName(candidate_df, allowMissingColumns=True)
    scored = (
        all_pairs.filter(col("sender") != col("suggested"))
        .groupBy("sender", "suggested")
        .agg(
            expr("max(mean_share) + coalesce(max(share), 0) AS score"),
            F.min("popularity").alias("popularity"),
            count("attention").alias("n_known"),
        )
        .filter(col("n_known") == 0)
    )
    top_k = top_k_per_group(
        scored, ["sender"], [desc_nulls_last("score"), "popularity"], k
    )
    return top_k.select("sender", "rank", "suggested")


def _build_weighted_edges(known_pairs: DataFrame) -> DataFrame:
    """Return edges in both directions, with ``strength`` and its ``share`` of the sender's total."""
    both_directions = stack(lit(2), "sender", "suggested", "suggested", "sender")
    edges = materialize(
        known_pairs.select(both_directions.alias("sender", "suggested"), "attention")
        .groupBy("sender", "suggested")
        .agg(ceil(sqrt(F.sum("attention"))).alias("strength"))
    )
    totals = edges.groupBy("sender").agg(F.sum("strength").alias("total"))
    share = ceil(col("strength") / col("total") * _FIXED_POINT_SCALE)
    return materialize(
        edges.join(materialize(totals), "sender").withColumn("share", share)
    )


def _assign_communities(edges: DataFrame) -> DataFrame:
    """Assign each address a community, normalising by weighted degree so hubs do not dominate."""
    communities = edges.select("sender", col("sender").alias("circle")).distinct()
    community_edges = edges.select("sender", "suggested", "strength").toDF(
        "circle", "other", "strength"
    )
    for _ in range(_LABEL_PROPAGATION_ROUNDS):
        degrees = materialize(
            community_edges.groupBy("other").agg(F.sum("strength").alias("size"))
        )
        affinity = col("strength") / sqrt("size")
        order = [col("circle") == col("other"), affinity.desc(), "other"]
        closest = first_per_group(
            community_edges.join(degrees, "other"), ["circle"], order
        )
        labels = connected_components(closest.select("circle", "other")).toDF(
            "circle", "name"
        )
        communities = communities.join(labels, "circle").select(
            "sender", col("name").alias("circle")
        )
        community_edges = (
            community_edges.join(labels, "circle")
            .join(labels.toDF("other", "other_name"), "other")
            .groupBy("name", "other_name")
            .agg(F.sum("strength"))
            .toDF(*community_edges.columns)
        )
    return materialize(communities)


def _rank_community_candidates(
    edges: DataFrame, communities: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Rank each community's candidates by ``mean_share``, with ``place`` as a global row number."""
    scores = materialize(
        edges.join(communities, "sender")
        .groupBy("circle", "suggested")
        .agg(F.sum("share").alias("shares"))
        .join(count_by(communities, "circle"), "circle")
        .join(popularity, "suggested")
        .selectExpr("circle", "suggested", "popularity", "shares / n AS mean_share")
    )
    return materialize(
        number_rows(scores, ["circle", desc("mean_share"), "popularity"], "place")
    )


def _build_position_blocks(senders: DataFrame) -> DataFrame:
    """Explode each sender's ``first`` to ``last`` range, in blocks as large ranges cause skew."""
    block_starts = sequence("first", "last", lit(_POSITIONS_PER_BLOCK))
    block_end = least(col("block") + _POSITIONS_PER_BLOCK - 1, "last")
    return (
        senders.withColumn("block", explode(block_starts))
        .repartition(get_shuffle_partitions(senders.sparkSession), "sender", "block")
        .select("sender", explode(sequence("block", block_end)).alias("place"))
    )
