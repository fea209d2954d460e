"""The ``words`` rule: match a reply to the latest original with a subset of its subject words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    col,
    collect_set,
    desc,
    explode,
    isnotnull,
    sort_array,
)

from mailgauge.functions.clock import MINUTE_MS
from mailgauge.functions.subjects import contains_subject_words, subject_words
from mailgauge.operators.ordering import first_per_group
from mailgauge.operators.replies.dialogues import (
    PAIR_COLUMNS,
    select_pair_columns,
    deliveries_across_threads,
    from_dialogues,
    to_dialogues,
)
from mailgauge.operators.replies.followers import Stretches
from mailgauge.operators.replies.nearest import find_nearest_by_time_bucket
from mailgauge.operators.skew import join_without_coalescing, with_salt
from mailgauge.workspace import materialize

WORDS_LAG_MS = 30 * MINUTE_MS

# Identifies the messages from one sender to one recipient within a time segment.
_FLOW_KEY = ("stretch", "sender", "recipient")


def word_replies(
    messages: DataFrame | Stretches, max_lag_ms: int = WORDS_LAG_MS
) -> DataFrame:
    """Return at most one pair per reply, with a lag up to and including the limit.

    Ties between originals are broken by the greatest filename. Set containment cannot be a join
    key, so all messages between two addresses form one dialogue. Skewed dialogues, which would need
    too many comparisons, are matched through an inverted index of subject words instead.
    """
    if isinstance(messages, Stretches):
        segments = messages.within(max_lag_ms)
    else:
        segments = Stretches.of(deliveries_across_threads(messages), max_lag_ms)
    candidates = select_pair_columns(
        segments.with_followers(_reply_subject()).filter(_contains_subject_words())
    )
    if segments.crowded is not None:
        skewed_pairs = _match_by_inverted_index(from_dialogues(segments.crowded))
        candidates = candidates.unionByName(
            skewed_pairs.filter(col("lag_ms") <= max_lag_ms)
        )
    return first_per_group(
        candidates, ["reply_file"], ["lag_ms", desc("original_file")]
    )


def _match_by_inverted_index(crowded: DataFrame) -> DataFrame:
    """Find a reply's latest original for each word set it contains, using the sets as thread keys."""
    word_set = array_join(sort_array(subject_words("subject")), " ")
    originals = crowded.filter(~col("guest")).withColumn("subject", word_set)
    replies = with_salt(crowded, "filename").select(
        "stretch",
        col("recipient").alias("sender"),
        col("sender").alias("recipient"),
        col("filename").alias("reply_file"),
        _reply_subject(),
        "sent_ms",
        "salt",
    )
    subjects = replies.groupBy(*_FLOW_KEY, "reply_subject").agg(
        collect_set("salt").alias("salts")
    )
    matches = _join_by_containment(
        originals.select(*_FLOW_KEY, "subject").distinct(), subjects
    )

    thread_key = col("subject").alias("thread_key")
    lookups = join_without_coalescing(
        replies, matches, [*_FLOW_KEY, "reply_subject", "salt"]
    ).select(
        thread_key,
        col("recipient").alias("sender"),
        col("sender").alias("recipient"),
        "sent_ms",
        "reply_file",
    )
    threads = originals.select(thread_key, "sender", "recipient", "sent_ms", "filename")
    combined = materialize(
        to_dialogues(threads.unionByName(lookups, allowMissingColumns=True))
    )
    lag_ms = col("sent_ms") - col("nearest.sent_ms")
    return (
        from_dialogues(find_nearest_by_time_bucket(combined, later=False))
        .filter(isnotnull("reply_file"))
        .select("nearest.filename", "reply_file", "recipient", "sender", lag_ms)
        .toDF(*PAIR_COLUMNS)
    )


def _join_by_containment(word_sets: DataFrame, subjects: DataFrame) -> DataFrame:
    """Join word sets to the reply subjects containing them, looking each up by its rarest word."""
    index_key = [*_FLOW_KEY, "word"]
    inverted_index = subjects.withColumn(
        "word", explode(subject_words("reply_subject"))
    )
    frequencies = inverted_index.groupBy(*index_key).count()
    query_words = word_sets.withColumn("word", explode(subject_words("subject")))
    word_counts = query_words.join(frequencies, index_key, "left")
    rarest = first_per_group(
        word_counts, word_sets.columns, [asc_nulls_first("count"), "word"]
    )
    return (
        rarest.join(inverted_index, index_key)
        .filter(_contains_subject_words())
        .select(*_FLOW_KEY, "reply_subject", "subject", explode("salts").alias("salt"))
    )


def _reply_subject() -> Column:
    return col("subject").alias("reply_subject")


def _contains_subject_words() -> Column:
    return contains_subject_words(col("subject"), col("reply_subject"))
