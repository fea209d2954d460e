"""Email traffic aggregated by address, address pair, domain and hour of the week.

Distinct counts use two-stage aggregation, first by the counted value and then by the group, so no
task ever holds all the contacts of one address.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    sort_array,
    transform,
    weekday,
    when,
)

from mailgauge.functions import clock
from mailgauge.functions.addresses import extract_domain
from mailgauge.operators import audience


def person_activity(messages: DataFrame) -> DataFrame:
    """Return sent, received and distinct contact counts and the time range per ``address``."""
    position = col("position")
    n_recipients = col("n_recipients")
    # Count a sent message only on its first exploded row, which exists even without recipients.
    is_first_row = coalesce(position, lit(0)) == 0
    edges = (
        messages.withColumn("n_recipients", audience.n_recipients())
        .select(
            "*", posexplode_outer(audience.recipients()).alias("position", "recipient")
        )
        .groupBy("sender", "recipient")
        .agg(
            count_if(is_first_row).alias("n_sent"),
            count_if(is_first_row & (n_recipients > 1)).alias("n_broadcasts_sent"),
            count("*").alias("n_received"),
            count_if(n_recipients == 1).alias("n_direct_received"),
            *_time_range_aggregates("sent_ms", "sent_ms"),
        )
    )
    endpoints = expr("stack(2, sender, recipient, true, recipient, sender, false)")
    outgoing = col("outgoing")
    metric_filters = {
        "n_sent": outgoing,
        "n_broadcasts_sent": outgoing,
        "n_received": ~outgoing,
        "n_direct_received": ~outgoing,
    }
    per_contact = (
        edges.select("*", endpoints.alias("address", "contact", "outgoing"))
        .filter(isnotnull("address"))
        .groupBy("address", "contact")
        .agg(
            *(
                F.sum(when(cond, col(name)).otherwise(0)).alias(name)
                for name, cond in metric_filters.items()
            ),
            *_time_range_aggregates(),
        )
    )
    return per_contact.groupBy("address").agg(
        *(F.sum(name).alias(name) for name in metric_filters),
        count_if(col("contact") != col("address")).alias("n_contacts"),
        *_time_range_aggregates(),
    )


def pair_traffic(messages: DataFrame) -> DataFrame:
    """Return message counts in each direction and the time range per pair of distinct addresses."""
    sender = col("sender")
    recipient = col("recipient")
    return (
        audience.explode_recipients(messages, "sender", "sent_ms")
        .filter(sender != recipient)
        .groupBy(
            least(sender, recipient).alias("address_a"),
            greatest(sender, recipient).alias("address_b"),
        )
        .agg(
            count_if(sender < recipient).alias("n_a_to_b"),
            count_if(sender > recipient).alias("n_b_to_a"),
            *_time_range_aggregates("sent_ms", "sent_ms"),
        )
    )


def domain_traffic(messages: DataFrame) -> DataFrame:
    """Roll up delivery and message counts by domain pair, by sender domain, and overall.

    A message's first delivery, and its first to each domain, are flagged from its own recipient
    array, so counting distinct messages does not require shuffling filenames.
    """
    domains = sort_array(transform(audience.recipients(), extract_domain))
    position = col("position")
    is_first_in_domain = ~get("domains", position - 1).eqNullSafe(
        col("recipient_domain")
    )
    pairs = (
        messages.select(
            extract_domain(col("sender")).alias("sender_domain"),
            domains.alias("domains"),
        )
        .select("*", posexplode_outer("domains").alias("position", "recipient_domain"))
        .filter(position.isNotNull())
        .groupBy("sender_domain", "recipient_domain")
        .agg(
            count("*").alias("n_deliveries"),
            count_if(is_first_in_domain).alias("n_to_domain"),
            count_if(position == 0).alias("n_opened"),
        )
    )
    grouping_id = F.grouping_id().cast("int")
    totals = pairs.rollup("sender_domain", "recipient_domain").agg(
        lit(["pair", "sender", "all"])[bit_count(grouping_id)].alias("level"),
        F.sum("n_deliveries").alias("n_deliveries"),
        when(grouping_id == 0, F.sum("n_to_domain"))
        .otherwise(F.sum("n_opened"))
        .alias("n_messages"),
    )
    return totals.select(
        "level", "sender_domain", "recipient_domain", "n_deliveries", "n_messages"
    )


def weekday_hour_activity(messages: DataFrame) -> DataFrame:
    """Count messages, broadcasts and senders for all 168 weekly hours, in sender local time."""
    local_ms = clock.wall_clock_ms(col("sent_ms"), col("tz_offset_min"))
    per_sender = (
        messages.filter(local_ms.isNotNull())
        .groupBy(*_hour_of_week(local_ms), "sender")
        .agg(
            count("*").alias("n_messages"),
            count_if(audience.is_broadcast()).alias("n_broadcasts"),
        )
    )
    hour_spine = messages.sparkSession.range(
        0, 7 * clock.DAY_MS, clock.HOUR_MS, numPartitions=1
    )
    return (
        per_sender.unionByName(
            hour_spine.select(*_hour_of_week(col("id"))), allowMissingColumns=True
        )
        .fillna(0)
        .groupBy("local_weekday", "local_hour")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.sum("n_broadcasts").alias("n_broadcasts"),
            count("sender").alias("n_senders"),
        )
    )


def _hour_of_week(ms: Column) -> tuple[Column, Column]:
    return (
        (weekday(clock.utc_day(ms)) + 1).alias("local_weekday"),
        clock.hour_of_day(ms).cast("int").alias("local_hour"),
    )


def _time_range_aggregates(
    start_col: str = "first_ms", end_col: str = "last_ms"
) -> tuple[Column, Column]:
    return F.min(start_col).alias("first_ms"), F.max(end_col).alias("last_ms")
