"""Temporary views for querying a message table with SQL."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.operators.audience import deliveries
from mailgauge.operators.replies.candidates import reply_candidates

_VIEWS = ("messages", "deliveries", "reply_candidates")

_SENDER_TOTALS_SQL = """
    SELECT sender,
           count_if(kind = 'message') AS n_messages,
           count_if(kind = 'delivery') AS n_deliveries,
           count_if(kind = 'candidate') AS n_candidates
    FROM (
        SELECT sender, 'message' AS kind FROM IDENTIFIER(:messages)
        UNION ALL
        SELECT sender, 'delivery' FROM IDENTIFIER(:deliveries)
        UNION ALL
        SELECT original_sender, 'candidate' FROM IDENTIFIER(:reply_candidates)
    )
    GROUP BY sender
"""


def register_views(messages: DataFrame, prefix: str) -> None:
    """Create or replace the views ``<prefix>_messages``, ``_deliveries``, ``_reply_candidates``."""
    view_names = _view_names(prefix)
    messages.createOrReplaceTempView(view_names["messages"])
    deliveries(messages).createOrReplaceTempView(view_names["deliveries"])
    reply_candidates(messages).createOrReplaceTempView(view_names["reply_candidates"])


def sender_totals(spark: SparkSession, prefix: str) -> DataFrame:
    """Count each sender's messages, deliveries and candidate replies received, using the views."""
    return spark.sql(_SENDER_TOTALS_SQL, args=_view_names(prefix))


def _view_names(prefix: str) -> dict[str, str]:
    return {view: f"{prefix}_{view}" for view in _VIEWS}
