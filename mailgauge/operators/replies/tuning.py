"""Parameter sweep to find the lowest lag limit that still retains the fastest replies."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    flatten,
    isnotnull,
    least,
    lit,
    sort_array,
    when,
)

from mailgauge.operators.counts import count_by
from mailgauge.operators.ordering import top_k_per_group
from mailgauge.operators.replies.rules import RULES, find_replies, shared_rule_inputs
from mailgauge.workspace import materialize, cleanup_intermediate_tables


@cleanup_intermediate_tables
def sweep_lag_limits(
    messages: DataFrame, limits_ms: Sequence[int], k: int = 5
) -> DataFrame:
    """Return the pair count, distinct reply count and ``k`` smallest lags per rule and limit.

    For every rule, lowering the limit only filters out the pairs beyond it, so each rule is matched
    once at the highest limit, in one shared pass. ``messages`` is not read after this returns.
    """
    limits_ms = sorted(set(limits_ms))
    if not limits_ms or limits_ms[0] <= 0:
        raise ValueError(f"give one or more positive lag limits, not {limits_ms}")

    max_limit_ms = limits_ms[-1]
    with shared_rule_inputs(messages, RULES, max_limit_ms) as inputs:
        matches = [
            find_replies(inputs[rule], rule, max_limit_ms).withColumn("rule", lit(rule))
            for rule in RULES
        ]
        lag_counts = materialize(_count_by_lag(reduce(DataFrame.union, matches)))

    exploded_limits = explode(lit(limits_ms).cast("array<long>")).alias("max_lag_ms")
    excludes_limit = col("rule").isin(
        [rule for rule in RULES if not RULES[rule].includes_limit]
    )
    min_limit = col("lag_ms") + excludes_limit.cast("int")
    group_cols = ["rule", "max_lag_ms"]
    within_limit = lag_counts.select("*", exploded_limits).filter(
        col("max_lag_ms") >= min_limit
    )
    counts = within_limit.groupBy(*group_cols).agg(
        F.sum("n").alias("n_pairs"), F.sum("n_replies").alias("n_replies")
    )
    repeated_lag = array_repeat("lag_ms", least("n", lit(k)).cast("int"))
    all_lags = array_compact(flatten(collect_list(repeated_lag)))
    rules = messages.sparkSession.tvf.explode(lit(list(RULES))).toDF("rule")
    fastest = (
        top_k_per_group(within_limit, group_cols, ["lag_ms"], k)
        .unionByName(rules.select("rule", exploded_limits), allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(F.slice(sort_array(all_lags), 1, k).alias("fastest_lags_ms"))
    )
    results = counts.join(fastest, group_cols, "right").fillna(0)
    return results.withColumn("enough", col("n_pairs") >= k)


def _count_by_lag(pairs: DataFrame) -> DataFrame:
    """Per rule and lag, count the pairs (``n``) and replies with that minimum lag (``n_replies``).

    A reply is within a limit if its lowest-lag pair is, so both counts are additive across lags.
    The output has at most one row per rule and millisecond of the limit, regardless of input size.
    """
    by_lag = ["rule", "lag_ms"]
    by_reply = ["rule", "reply_file"]
    totals = (
        count_by(pairs, "rule", "reply_file", "lag_ms")
        .groupingSets([by_lag, by_reply], "rule", "reply_file", "lag_ms")
        .agg(F.min("lag_ms").alias("least_ms"), F.sum("n").alias("n"))
    )
    is_by_lag = isnotnull("lag_ms")
    return totals.groupBy("rule", col("least_ms").alias("lag_ms")).agg(
        F.sum(when(is_by_lag, col("n"))).alias("n"),
        count("reply_file").alias("n_replies"),
    )
