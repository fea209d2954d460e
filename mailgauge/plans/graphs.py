"""Jobs that run iterative graph algorithms on the reply and contact graphs."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.functions.clock import epoch_ms
from mailgauge.graph import communities, components, rank, reach, trees
from mailgauge.sources.tables import read_records


def reply_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct conversation trees by tracing each reply to its root message."""
    return trees.build_reply_trees(read_records(spark, data_dir))


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of addresses linked by mail in both directions."""
    return components.contact_components(read_records(spark, data_dir))


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities whose members mostly write to each other."""
    return communities.detect_communities(read_records(spark, data_dir))


def address_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score addresses with PageRank, so mail from highly ranked senders carries more weight."""
    return rank.compute_pagerank(read_records(spark, data_dir))


def earliest_reach(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-07-01T00:00:00Z",
    source: str | None = None,
) -> DataFrame:
    """Compute the earliest arrival time per address from ``source`` (default: top broadcaster)."""
    return reach.compute_earliest_arrival(
        read_records(spark, data_dir), epoch_ms(start), source
    )
