"""Community detection using the local moving phase of the Louvain method (Blondel et al., 2008).

Every join has a sort-merge hint: the vertex table compresses so well that Spark would otherwise
collect and broadcast it in each iteration. Edges use numeric ids instead of addresses to reduce
shuffle size.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from mailgauge.graph.components import connected_components
from mailgauge.graph.links import reciprocal_edges
from mailgauge.operators.ordering import number_rows
from mailgauge.operators.skew import CrowdedKeys, salt, with_group_totals
from mailgauge.workspace import materialize, cleanup_intermediate_tables

# Maximum fraction of candidate moves applied per iteration, so neighbours do not keep swapping.
_MOVE_FRACTION = 0.75

_N_TURNS = 1 << 30


class _ContactGraph(NamedTuple):
    """Edges in both directions: each row has a ``person``, degree ``n_links`` and ``contact``."""

    ends: DataFrame
    n_ends: int
    hubs: CrowdedKeys

    def with_contacts(self, vertices: DataFrame) -> DataFrame:
        """Join each edge to its contact's row in ``vertices``, spreading hot keys across tasks."""
        contacts = vertices.withColumnRenamed("person", "contact")
        return self.hubs.join(self.ends, contacts.hint("merge"), "person")


class _CommunityAssignment(NamedTuple):
    """Each vertex's current (``group``) and best (``option``) community, with quality metrics."""

    people: DataFrame
    modularity: int
    n_restless: int


@cleanup_intermediate_tables
def detect_communities(messages: DataFrame, max_steps: int = 500) -> DataFrame:
    """Return each linked ``address`` with its ``community`` and degree ``n_links``.

    Vertices move to the neighbouring community with the largest modularity gain until no move
    improves modularity. An iteration with no improvement is discarded and retried with a smaller
    move fraction. Raises ``RuntimeError`` if it does not converge within ``max_steps``. Every
    community is connected and is labelled with its smallest address.
    """
    vertices, graph = _build_indexed_graph(reciprocal_edges(messages))
    singletons = vertices.withColumn("group", col("person"))
    best = _evaluate_assignment(singletons, graph)
    move_fraction = _MOVE_FRACTION
    step = 0
    while best.n_restless:
        if (step := step + 1) > max_steps:
            raise RuntimeError(
                f"{best.n_restless} still want to move after {max_steps} steps"
            )
        should_move = (
            salt(xxhash64("address", lit(step)), _N_TURNS) < move_fraction * _N_TURNS
        )
        new_community = when(should_move, col("option")).otherwise(col("group"))
        reassigned = best.people.withColumn("group", new_community)
        candidate = _evaluate_assignment(reassigned.select(*singletons.columns), graph)
        if candidate.modularity > best.modularity:
            best = candidate
            move_fraction = min(_MOVE_FRACTION, 2 * move_fraction)
        else:
            move_fraction = max(move_fraction / 2, 1 / best.n_restless)
    return _split_and_label_communities(best.people, graph)


def _build_indexed_graph(edges: DataFrame) -> tuple[DataFrame, _ContactGraph]:
    """Return the vertices (``address``, degree ``n_links``, id ``person``) and the contact graph.

    Ids are assigned in address hash order, so tie-breaking between communities is not biased by
    how addresses sort.
    """
    both_directions = stack(lit(2), "address_a", "address_b", "address_b", "address_a")
    edges = materialize(edges.select(both_directions.alias("address", "other")))
    degrees = edges.groupBy("address").agg(count("*").alias("n_links"))
    vertices = number_rows(degrees, [xxhash64("address"), "address"], "person")
    hot_keys = CrowdedKeys.of(edges, ["address"])
    src_indexed_edges = hot_keys.join(edges, vertices.hint("merge"), "other")
    src_indexed_edges = materialize(
        src_indexed_edges.select("person", "n_links", col("other").alias("address"))
    )
    contacts = vertices.select("address", col("person").alias("contact"))
    indexed_edges = materialize(
        hot_keys.join(src_indexed_edges, contacts.hint("merge"), "person").drop(
            "address"
        )
    )
    return vertices, _ContactGraph(
        indexed_edges, indexed_edges.count(), CrowdedKeys.of(indexed_edges, ["contact"])
    )


def _evaluate_assignment(
    vertices: DataFrame, graph: _ContactGraph
) -> _CommunityAssignment:
    """Compute the assignment's modularity and the best community for each vertex.

    Modularity and gains are scaled to integers so that rounding cannot affect the result. Each
    membership row includes its community's volume, so the edges are joined only once.
    """
    members = with_group_totals(
        vertices.hint("merge"), "group", "person", volume=(F.sum, "n_links")
    )
    memberships = materialize(members.withColumnRenamed("group", "option"))
    candidates = (
        graph.with_contacts(memberships.drop("address", "n_links"))
        .drop("contact")
        .withColumn("is_own", lit(False))
        .unionByName(memberships.drop("address").withColumn("is_own", lit(True)))
        .groupBy("person", "n_links", "option", "volume")
        .agg(
            count_if(~col("is_own")).alias("n_inside"), bool_or("is_own").alias("stays")
        )
        .unionByName(
            memberships.select("person", "n_links", "address"), allowMissingColumns=True
        )
    )

    def compute_modularity_term(volume: Column) -> Column:
        return _to_decimal("n_inside") * graph.n_ends - _to_decimal("n_links") * volume

    is_current = col("stays")
    gain = compute_modularity_term(
        col("volume") - when(is_current, col("n_links")).otherwise(0)
    )
    scored_vertices = materialize(
        candidates.groupBy("person", "n_links").agg(
            F.max("address").alias("address"),
            F.max(when(is_current, col("option"))).alias("group"),
            F.max(struct(gain, is_current, "option"))["option"].alias("option"),
            F.max(when(is_current, compute_modularity_term(col("volume")))).alias(
                "worth"
            ),
        )
    )
    n_pending_moves = count_if(col("option") != col("group"))
    return _CommunityAssignment(
        scored_vertices, *scored_vertices.agg(F.sum("worth"), n_pending_moves).first()
    )


def _split_and_label_communities(
    vertices: DataFrame, graph: _ContactGraph
) -> DataFrame:
    """Split communities into labelled connected components, which can only increase modularity."""
    edge_key = least("person", "contact").alias("a"), greatest(
        "person", "contact"
    ).alias("b")
    edges = graph.with_contacts(vertices.select("person", "group"))
    internal_edges = edges.groupBy(*edge_key, "group").count().filter(col("count") == 2)
    components = connected_components(internal_edges.select("a", "b")).toDF(
        "person", "piece"
    )
    component_id = coalesce("piece", "person")
    assignments = vertices.join(components.hint("merge"), "person", "left").withColumn(
        "piece", component_id
    )
    labelled = with_group_totals(
        assignments.hint("merge"), "piece", "person", community=(F.min, "address")
    )
    return labelled.select("address", "community", "n_links")


def _to_decimal(col_name: str) -> Column:
    return col(col_name).cast("decimal(17, 0)")
