"""Score randomness with character-level Markov chains of random strings and normal identifiers."""

import json
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    explode,
    from_json,
    get,
    instr,
    lit,
    regexp_extract_all,
    split,
    transform,
)

from mailgauge.functions.arrays import let

_CHAR_CLASSES = [string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_=-"]
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
ALPHABET = "".join(_CHAR_CLASSES)

# Interpolation weight of the character-class chain. This smoothing stops a letter bigram that is
# absent from the samples from making a word look random.
_CLASS_WEIGHT = 0.3

# Very long strings are scored in chunks that overlap by one character, to keep the arrays small.
_CHUNK_PATTERN = "(?=(.{2,4097})).{1,4096}"


@dataclass(frozen=True)
class RandomnessModel:
    """Per-bigram log-likelihood ratios of random strings versus normal identifiers."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in nats, of a string over the alphabet.

        A positive score means the string is more likely to be random.
        """
        lookup = from_json(lit(json.dumps(self.log_ratios)), "ARRAY<DOUBLE>")

        def sum_log_ratios(codes: Column) -> Column:
            bigram_ids = transform(
                codes, lambda code, i: get(codes, i - 1) * len(ALPHABET) + code
            )
            return aggregate(
                array_compact(bigram_ids), lit(0.0), lambda acc, i: acc + lookup[i]
            )

        def add_chunk_score(acc: Column, chunk: Column) -> Column:
            codes = transform(split(chunk, ""), lambda c: instr(lit(ALPHABET), c) - 1)
            return acc + let(codes, sum_log_ratios)

        return aggregate(
            regexp_extract_all(token, lit(_CHUNK_PATTERN), 1), lit(0.0), add_chunk_score
        )


def train_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains to labelled samples with ``token`` and ``is_random`` columns.

    Spark counts the character bigrams, and only those counts, up to two per bigram, are collected.
    Nulls and characters outside the alphabet are ignored. Without samples every score is zero.
    """
    bigrams = regexp_extract_all("token", lit(f"(?=([{ALPHABET}]{{2}}))"), 1)
    rows = (
        samples.select("is_random", explode(bigrams).alias("pair"))
        .groupBy("is_random", "pair")
        .count()
        .collect()
    )
    random_probs, identifier_probs = (
        _transition_probabilities(
            {bigram: n for label, bigram, n in rows if label is is_random}
        )
        for is_random in (True, False)
    )
    return RandomnessModel(
        tuple(round(log(p / q), 4) for p, q in zip(random_probs, identifier_probs))
    )


def _transition_probabilities(bigram_counts: Mapping[str, int]) -> list[float]:
    """Return the smoothed probability of each bigram's second character given its first."""
    counts = {
        (a, b): bigram_counts.get(a + b, 0) + 0.5
        for a, b in product(ALPHABET, repeat=2)
    }
    char_totals = Counter()
    class_totals = Counter()
    class_transitions = Counter()
    for (a, b), n in counts.items():
        char_totals[a] += n
        class_totals[_CHAR_TO_CLASS[a]] += n
        class_transitions[_CHAR_TO_CLASS[a], _CHAR_TO_CLASS[b]] += n

    def estimate_from_classes(a: str, b: str) -> float:
        from_class = _CHAR_TO_CLASS[a]
        to_class = _CHAR_TO_CLASS[b]
        return (
            class_transitions[from_class, to_class]
            / class_totals[from_class]
            / len(to_class)
        )

    return [
        (1 - _CLASS_WEIGHT) * n / char_totals[a]
        + _CLASS_WEIGHT * estimate_from_classes(a, b)
        for (a, b), n in counts.items()
    ]
