"""Normalize and tokenize subjects for reply matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
)

# One or more leading, case-insensitive "re:" prefixes, each followed by optional ASCII whitespace.
_REPLY_PREFIXES = r"^(?i:re:\s*+)++"


def thread_key(subject: Column | str) -> Column:
    """Strip reply prefixes from a subject. ``Fw:``, ``Re :`` and ``Re[2]:`` are preserved."""
    return regexp_replace(subject, _REPLY_PREFIXES, "")


def subject_words(subject: Column | str) -> Column:
    """Split a subject on ASCII whitespace into distinct tokens, preserving case and punctuation."""
    return array_distinct(_pieces(subject))


def contains_subject_words(original: Column, reply: Column) -> Column:
    """Return whether the original subject has words and the reply subject contains all of them."""
    # Fast path: most replies repeat the whole subject, which can be checked without tokenizing.
    ends_with_original = (reply == original) | reply.endswith(
        concat(lit(" "), original)
    )
    missing_words = array_except(_pieces(original), _pieces(reply))
    return original.rlike(r"\S") & (ends_with_original | (size(missing_words) == 0))


def _pieces(subject: Column | str) -> Column:
    return regexp_extract_all(subject, lit(r"\S+"), 0)
