"""Jobs that profile people and the mail traffic between them."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.operators import aliases, recipient_groups, similarity, traffic
from mailgauge.sources.tables import read_raw_mail, read_records
from mailgauge.workspace import materialize, cleanup_intermediate_tables


def compute_person_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sent, received and contact counts and the active time range for each address."""
    return traffic.person_activity(read_records(spark, data_dir))


def compute_pair_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message counts in each direction and the time range for each address pair."""
    return traffic.pair_traffic(read_records(spark, data_dir))


def compute_domain_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic between domains, with sender domain subtotals and a grand total."""
    return traffic.domain_traffic(read_records(spark, data_dir))


def compute_weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent messages by weekday and hour in the sender's local time."""
    return traffic.weekday_hour_activity(read_records(spark, data_dir))


def find_frequent_recipient_groups(
    spark: SparkSession, data_dir: str, min_messages: int = 10
) -> DataFrame:
    """Find frequently co-occurring recipient pairs and triples (informal mailing lists)."""
    return recipient_groups.frequent_recipient_groups(
        read_records(spark, data_dir), min_messages
    )


def find_similar_correspondents(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.6
) -> DataFrame:
    """Find pairs of senders whose recipient sets have a high Jaccard similarity."""
    return similarity.similar_correspondents(
        read_records(spark, data_dir), min_similarity
    )


def resolve_address_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each address to a person and add that person's mail totals across all aliases."""
    alias_mapping = _build_alias_mapping(spark, data_dir)
    totals = aliases.person_totals(read_records(spark, data_dir), alias_mapping)
    return alias_mapping.join(totals, "person").select(
        *alias_mapping.columns, *totals.columns[1:]
    )


def compute_daily_counts_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily message counts per person, combining their address aliases."""
    return aliases.daily_counts_by_person(
        read_records(spark, data_dir), _build_alias_mapping(spark, data_dir)
    )


@cleanup_intermediate_tables
def _build_alias_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_records(spark, data_dir)
    raw_mail = read_raw_mail(spark, data_dir)
    return materialize(aliases.resolve_aliases(messages, raw_mail))
