"""Jobs that count messages by address, day and audience type."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.operators import audience, counts, views
from mailgauge.sources.tables import read_records


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily message counts per recipient, ordered by recipient and day."""
    return counts.daily_counts(read_records(spark, data_dir), ordered=True)


def daily_counts_in_zone(
    spark: SparkSession, data_dir: str, zone: str = "America/Los_Angeles"
) -> DataFrame:
    """Return daily counts with all dates computed in the given time zone."""
    return counts.daily_counts_in_zone(read_records(spark, data_dir), zone)


def daily_count_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts with rolling totals and a flag for surges in a recipient's volume."""
    return counts.daily_count_trends(read_records(spark, data_dir))


def top_direct_and_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top direct recipient and the top broadcast sender."""
    return counts.top_direct_and_broadcast(read_records(spark, data_dir))


def monthly_leaders(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` direct recipients and broadcast senders for each month."""
    return counts.monthly_leaders(read_records(spark, data_dir), k)


def direct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count direct messages per recipient."""
    return counts.direct_counts(read_records(spark, data_dir))


def broadcast_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count broadcast messages per sender."""
    return counts.broadcast_counts(read_records(spark, data_dir))


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus size and the totals used to reconcile the other results."""
    return counts.corpus_totals(read_records(spark, data_dir))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode messages into directed, timestamped edges, one per message and recipient."""
    return audience.deliveries(read_records(spark, data_dir))


def split_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each message as direct, broadcast or unaddressed."""
    return audience.split_by_audience(read_records(spark, data_dir))


def sql_views(spark: SparkSession, data_dir: str, prefix: str = "mail") -> DataFrame:
    """Register message, delivery and reply candidate views, and return their counts per sender."""
    views.register_views(read_records(spark, data_dir), prefix)
    return views.sender_totals(spark, prefix)
