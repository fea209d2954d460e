"""Generate all candidate (original, reply) message pairs within each dialogue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from mailgauge.functions.clock import HOUR_MS
from mailgauge.operators.replies.dialogues import (
    DIALOGUE_KEY,
    select_pair_columns,
    dated_deliveries,
    explode_time_buckets,
    is_self_addressed,
    time_bucket,
)
from mailgauge.operators.replies.followers import Stretches
from mailgauge.operators.replies.instants import Instants
from mailgauge.operators.skew import join_without_coalescing, salt

CANDIDATE_LAG_MS = HOUR_MS

# Number of salt values used to spread the join for a skewed time bucket across tasks.
_N_SALTS = 32


def reply_candidates(
    messages: DataFrame, max_lag_ms: int = CANDIDATE_LAG_MS
) -> DataFrame:
    """Return all candidate pairs with ``0 < lag_ms < max_lag_ms``."""
    return find_candidate_pairs(dated_deliveries(messages), max_lag_ms)


def find_candidate_pairs(
    deliveries: DataFrame, max_lag_ms: int, known: DataFrame | None = None
) -> DataFrame:
    """Pair dated deliveries with each other and with any previously ``known`` deliveries."""
    df = deliveries.withColumn("is_new", lit(True))
    if known is not None:
        df = df.unionByName(known.withColumn("is_new", lit(False)))

    segments = Stretches.of(df, max_lag_ms)
    matches = segments.with_followers(col("is_new").alias("reply_is_new"))
    pairs = select_pair_columns(matches.filter("is_new OR reply_is_new")).filter(
        col("lag_ms") < max_lag_ms
    )
    if segments.crowded is None:
        return pairs
    instants = Instants(segments.crowded)
    return pairs.unionByName(
        instants.pair_up(_join_by_time_bucket(instants.rows, max_lag_ms))
    )


def _join_by_time_bucket(instants: DataFrame, max_lag_ms: int) -> DataFrame:
    """Match instants using a salted range join on time buckets of width ``max_lag_ms``."""
    join_keys = ["slice", "lane", "stretch", "from_a", *DIALOGUE_KEY]
    originals = explode_time_buckets(
        instants.filter(~col("guest")), max_lag_ms, 0, 1
    ).withColumns({"lane": salt("sent_ms", _N_SALTS), "original": col("instant")})
    replies = instants.withColumns(
        {
            "slice": time_bucket(max_lag_ms),
            "lane": explode(lit(list(range(_N_SALTS)))),
            "from_a": ~col("from_a") | is_self_addressed(),
            "reply": col("instant"),
        }
    )
    lag_ms = col("reply.key.sent_ms") - col("original.key.sent_ms")
    return (
        join_without_coalescing(
            originals.select(*join_keys, "original"),
            replies.select(*join_keys, "reply"),
            join_keys,
        )
        .filter(lag_ms.between(1, max_lag_ms - 1))
        .filter("original.key.is_new OR reply.key.is_new")
        .select("original", "reply")
    )
