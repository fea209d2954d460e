"""A common interface to the three reply-matching rules, and top-k queries by reply lag."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, max_by, min_by, struct

from mailgauge.operators.ordering import top_k
from mailgauge.operators.replies.dialogues import (
    DIALOGUE_KEY,
    PAIR_KEY,
    PARTIES,
    dated_deliveries,
    deliveries_across_threads,
)
from mailgauge.operators.replies.first import FIRST_LAG_MS, first_replies
from mailgauge.operators.replies.followers import Stretches
from mailgauge.operators.replies.turn import TURN_LAG_MS, turn_replies
from mailgauge.operators.replies.words import WORDS_LAG_MS, word_replies
from mailgauge.operators.skew import CrowdedKeys
from mailgauge.schemas import MESSAGE_COLUMNS
from mailgauge.workspace import materialize

FASTEST_FIRST_ORDER = ("lag_ms", *PAIR_KEY)


class ReplyRule(NamedTuple):
    """A rule's matching function, its default lag limit, and whether the limit is inclusive."""

    match: Callable[[DataFrame | Stretches, int], DataFrame]
    default_lag_ms: int
    includes_limit: bool = False
    same_thread: bool = True


RULES = {
    "turn": ReplyRule(turn_replies, TURN_LAG_MS),
    "first": ReplyRule(first_replies, FIRST_LAG_MS),
    "words": ReplyRule(
        word_replies, WORDS_LAG_MS, includes_limit=True, same_thread=False
    ),
}


def find_replies(
    messages: DataFrame | Stretches, rule: str, max_lag_ms: int | None = None
) -> DataFrame:
    """Return the reply pairs matched by a rule: both filenames, both senders and ``lag_ms``.

    Accepts a message table, or the input that ``shared_rule_inputs`` prepared for the rule.
    """
    limit_ms = _resolve_max_lag(rule, max_lag_ms)
    return RULES[rule].match(messages, limit_ms)


@contextmanager
def shared_rule_inputs(
    messages: DataFrame, rules: Iterable[str], max_lag_ms: int | None = None
) -> Iterator[dict[str, Stretches]]:
    """Yield each rule's input to ``find_replies``, sharing one skew check, scan and shuffle.

    Materialize results inside the ``with`` block. After it exits, every action repeats that work.
    """
    limits = {rule: _resolve_max_lag(rule, max_lag_ms) for rule in rules}
    max_limit_ms = max(limits.values())
    if all(RULES[rule].same_thread for rule in limits):
        with Stretches.of(dated_deliveries(messages), max_limit_ms).shared(
            DIALOGUE_KEY
        ) as segments:
            yield dict.fromkeys(limits, segments)
    else:
        with Stretches.of(deliveries_across_threads(messages), max_limit_ms).shared(
            PARTIES
        ) as segments:
            yield {
                rule: segments.by_thread() if RULES[rule].same_thread else segments
                for rule in limits
            }


def fastest_pairs(
    messages: DataFrame, rule: str, k: int = 5, max_lag_ms: int | None = None
) -> DataFrame:
    """Return the ``k`` lowest-lag pairs with their ``rank``, breaking ties by both filenames.

    The ``original`` and ``reply`` structs hold each message's filename, subject, timestamp and
    time zone offset.
    """
    if rule == "first":
        pairs = first_replies(messages, _resolve_max_lag(rule, max_lag_ms), fastest=k)
    else:
        pairs = find_replies(messages, rule, max_lag_ms)
    fastest = top_k(pairs, FASTEST_FIRST_ORDER, k)
    # At most 2k messages are needed, so a broadcast join fetches them in one scan with no shuffle.
    pair_files = fastest.withColumn("filename", explode(array(*PAIR_KEY)))
    record = struct("filename", "subject", "sent_ms", "tz_offset_min")
    earlier = min_by(record, "sent_ms")
    later = max_by(record, "sent_ms")
    return (
        messages.join(broadcast(pair_files), "filename")
        .groupBy(*fastest.columns)
        .agg(earlier.alias("original"), later.alias("reply"))
    )


def fastest_replies(
    messages: DataFrame, rule: str, k: int = 5, max_lag_ms: int | None = None
) -> DataFrame:
    """Return ``fastest_pairs`` by rank, flattened to both subjects and the original's timestamp."""
    flattened = fastest_pairs(messages, rule, k, max_lag_ms).select(
        "rank",
        *PAIR_KEY,
        col("original.subject").alias("original_subject"),
        col("reply.subject").alias("reply_subject"),
        col("original.sent_ms").alias("original_ms"),
        "lag_ms",
    )
    return flattened.orderBy("rank").limit(k)


def reply_records(
    messages: DataFrame, rule: str, max_lag_ms: int | None = None
) -> DataFrame:
    """Match a rule's reply pairs, then join in the full record of both messages.

    The joins are salted so that a message with many matches is spread across tasks.
    """
    pairs = materialize(
        find_replies(messages, rule, max_lag_ms).select(*PAIR_KEY, "lag_ms")
    )
    enriched = pairs
    records = messages.select("filename", struct(*MESSAGE_COLUMNS))
    # Join originals last to avoid shuffling a broadcast message's recipient list once per reply.
    for side in ("reply", "original"):
        skewed_keys = CrowdedKeys.of(pairs, [f"{side}_file"])
        enriched = skewed_keys.join(
            enriched, records.toDF(f"{side}_file", side), struct(*PAIR_KEY)
        )
    return enriched.select(*PAIR_KEY, "original", "reply", "lag_ms")


def _resolve_max_lag(rule: str, max_lag_ms: int | None) -> int:
    if rule not in RULES:
        raise ValueError(f"unknown reply rule {rule!r}; choose from {', '.join(RULES)}")
    if max_lag_ms is None:
        return RULES[rule].default_lag_ms
    if max_lag_ms <= 0:
        raise ValueError(f"max_lag_ms must be positive, not {max_lag_ms}")
    return max_lag_ms
