"""Message audiences, based on distinct non-null recipients compared by exact match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_prepend,
    col,
    explode,
    get,
    posexplode_outer,
    size,
    when,
)

from mailgauge.functions.addresses import distinct_entries
from mailgauge.functions.subjects import thread_key

DIRECT = "direct"
BROADCAST = "broadcast"
UNADDRESSED = "none"


def recipients() -> Column:
    """Return the distinct non-null recipients of a message."""
    return distinct_entries("recipients")


def n_recipients() -> Column:
    """Count the distinct non-null recipients of a message."""
    return size(recipients())


def is_direct() -> Column:
    """Check whether a message has exactly one recipient."""
    return n_recipients() == 1


def is_broadcast() -> Column:
    """Check whether a message has two or more recipients."""
    return n_recipients() > 1


def sole_recipient() -> Column:
    """Return the recipient of a direct message, or null for any other message."""
    return when(is_direct(), get(recipients(), 0))


def audience_kind() -> Column:
    """Classify a message's audience as ``direct``, ``broadcast`` or ``none``."""
    return (
        when(is_direct(), DIRECT).when(is_broadcast(), BROADCAST).otherwise(UNADDRESSED)
    )


def filter_direct_messages(messages: DataFrame) -> DataFrame:
    """Filter to direct messages, preserving the schema."""
    return messages.filter(is_direct())


def filter_broadcasts(messages: DataFrame) -> DataFrame:
    """Filter to broadcast messages, preserving the schema."""
    return messages.filter(is_broadcast())


def split_by_audience(messages: DataFrame) -> DataFrame:
    """Label each message with its audience type, recipient count and sole recipient, if any."""
    return messages.select(
        "filename",
        "sender",
        audience_kind().alias("audience"),
        n_recipients().alias("n_recipients"),
        sole_recipient().alias("sole_recipient"),
    )


def explode_recipients(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode to one row per message and ``recipient``, evaluating ``columns`` once per message."""
    return (
        messages.select(*columns, "recipients")
        .withColumn("recipient", explode(recipients()))
        .drop("recipients")
    )


def explode_participants(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode messages into ``address`` rows for the sender (``is_sender``) and each recipient."""
    participants = array_prepend(recipients(), col("sender"))
    return (
        messages.select(*columns, participants.alias("everyone"))
        .select("*", posexplode_outer("everyone").alias("position", "address"))
        .withColumn("is_sender", col("position") == 0)
        .drop("everyone", "position")
    )


def deliveries(messages: DataFrame) -> DataFrame:
    """Convert messages to directed, timestamped edges, with one row per message and recipient."""
    message_cols = ("sender", "sent_ms", "sent_day", "subject")
    edges = explode_recipients(
        messages, "filename", *message_cols, thread_key("subject").alias("thread_key")
    )
    return edges.select("filename", "recipient", *message_cols, "thread_key")
