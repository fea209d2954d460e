"""Counts of messages sent and received per person.

All counts use map-side partial aggregation before the shuffle, so high-volume addresses do not
cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    size,
    unix_date,
)

from mailgauge.functions.clock import day_in_zone, format_month
from mailgauge.operators import audience
from mailgauge.operators.ordering import top_k_per_group

# A surge day has at least this many messages and exceeds this multiple of the baseline daily mean.
SURGE_MIN_MESSAGES = 5
SURGE_FACTOR = 3
SURGE_BASELINE_DAYS = 28


def count_by(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the rows in each group as ``n``."""
    return df.groupBy(*group_cols).agg(count("*").alias("n"))


def daily_counts(messages: DataFrame, ordered: bool = False) -> DataFrame:
    """Count messages per ``recipient`` and ``sent_day``. Undated messages have a null day."""
    counts = count_by(
        audience.explode_recipients(messages, "sent_day"), "recipient", "sent_day"
    )
    return counts.orderBy("recipient", "sent_day") if ordered else counts


def daily_counts_in_zone(messages: DataFrame, time_zone: str) -> DataFrame:
    """Count messages per ``recipient`` and ``zone_day``, the date in the given time zone."""
    zone_day = day_in_zone(col("sent_ms"), time_zone).alias("zone_day")
    return count_by(
        audience.explode_recipients(messages, zone_day), "recipient", "zone_day"
    )


def daily_count_trends(messages: DataFrame) -> DataFrame:
    """Return daily counts with a rolling 7-day total, the prior 28-day total and a surge flag.

    Undated messages are excluded.
    """
    recipient_window = Window.partitionBy("recipient").orderBy(unix_date("sent_day"))
    week_total = F.sum("n").over(recipient_window.rangeBetween(-6, 0))
    baseline_total = F.sum("n").over(
        recipient_window.rangeBetween(-SURGE_BASELINE_DAYS, -1)
    )
    above_baseline = col("n") * SURGE_BASELINE_DAYS > col("n_prior") * SURGE_FACTOR
    return (
        daily_counts(messages.filter(isnotnull("sent_day")))
        .withColumns(
            {"n_week": week_total, "n_prior": coalesce(baseline_total, lit(0))}
        )
        .withColumn("surge", (col("n") >= SURGE_MIN_MESSAGES) & above_baseline)
    )


def direct_counts(messages: DataFrame) -> DataFrame:
    """Count direct messages received per ``recipient``."""
    recipient = audience.sole_recipient().alias("recipient")
    return count_by(audience.filter_direct_messages(messages), recipient)


def broadcast_counts(messages: DataFrame) -> DataFrame:
    """Count broadcasts sent per ``sender``, once per message regardless of recipient count."""
    return count_by(audience.filter_broadcasts(messages), "sender")


def flow_counts(messages: DataFrame) -> DataFrame:
    """Count messages per ``sender`` and ``recipient``. Unaddressed messages have a null recipient."""
    flows = messages.select(
        "sender", explode_outer(audience.recipients()).alias("recipient")
    )
    return count_by(flows, "sender", "recipient")


def leader_counts(messages: DataFrame, *group_cols: Column) -> DataFrame:
    """Count direct messages received and broadcasts sent in a single pass.

    The result has the grouping columns plus ``kind``, ``address`` and ``n``.
    """
    return count_by(
        messages.filter(audience.n_recipients() > 0),
        *group_cols,
        audience.audience_kind().alias("kind"),
        coalesce(audience.sole_recipient(), "sender").alias("address"),
    )


def rank_leaders(counts: DataFrame, k: int, *group_cols: str) -> DataFrame:
    """Return the top ``k`` rows of ``leader_counts`` per kind, breaking ties by ascending address."""
    ranked = top_k_per_group(counts, [*group_cols, "kind"], [desc("n"), "address"], k)
    return ranked.select(*group_cols, "kind", "rank", "address", "n")


def top_direct_and_broadcast(messages: DataFrame) -> DataFrame:
    """Return the top direct message recipient and the top broadcast sender."""
    return rank_leaders(leader_counts(messages), 1).drop("rank")


def top_direct_recipient(messages: DataFrame) -> DataFrame:
    """Return the recipient of the most direct messages, or no rows if there are none."""
    return direct_counts(messages).orderBy(desc("n"), "recipient").limit(1)


def top_broadcaster(messages: DataFrame) -> DataFrame:
    """Return the sender of the most broadcasts, or no rows if there are none."""
    return broadcast_counts(messages).orderBy(desc("n"), "sender").limit(1)


def monthly_leaders(messages: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` direct recipients and broadcast senders per ``sent_month``."""
    dated_messages = messages.filter(isnotnull("sent_day"))
    counts = leader_counts(
        dated_messages, format_month(col("sent_day")).alias("sent_month")
    )
    return rank_leaders(counts, k, "sent_month")


def message_count(messages: DataFrame) -> DataFrame:
    """Return a single row with the total message count as ``n``."""
    return count_by(messages)


def corpus_totals(messages: DataFrame) -> DataFrame:
    """Return a single row of control totals for reconciling the other results."""
    n_recipients = col("n_recipients")
    return messages.withColumn("n_recipients", audience.n_recipients()).agg(
        count("*").alias("n_messages"),
        count_if(n_recipients == 1).alias("n_direct"),
        count_if(n_recipients > 1).alias("n_broadcast"),
        count_if(n_recipients == 0).alias("n_unaddressed"),
        coalesce(F.sum(n_recipients), lit(0)).alias("n_deliveries"),
        count_if(isnull("sent_ms")).alias("n_undated"),
        count_if(size("defects") > 0).alias("n_defective"),
    )
