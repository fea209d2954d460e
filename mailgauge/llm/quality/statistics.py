"""Exact full-text counts and the ratio features used by quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, greatest, lit

from mailgauge.llm.batches import flatten_bytes, slices_by_size
from mailgauge.session import register_module_by_value

register_module_by_value(__name__)

_SYMBOLS = "#*$%&|<>"
_CHARACTER_CLASSES = {
    "n_symbols": _SYMBOLS,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": "".join(
        char for char in string.punctuation if char not in _SYMBOLS
    ),
}

COUNT_FIELDS = [
    "n_words",
    "word_chars",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
]

_SLICE_BYTES = 1 << 18


def text_counts(text: Column | str) -> Column:
    """Return a struct of ``COUNT_FIELDS`` for a text, with all zeros for null.

    Words are split on ASCII whitespace. ``word_chars`` counts the code points in words, and
    ``n_repeat_words`` counts the words in trigrams that occur more than once in the text.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier
    line. The remaining fields count ASCII characters.
    """

    @arrow_udf(", ".join(f"{name} LONG" for name in COUNT_FIELDS))
    def compute_batch_counts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_counts(texts[i]) for i in slices_by_size(texts, _SLICE_BYTES)]
        )

    return compute_batch_counts(coalesce(text, lit("")))


def features(counts: Column) -> dict[str, Column]:
    """Return the feature columns available to rules, keyed by name. Values are never null."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_per_word": ratio("n_punctuation", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "words": counts["n_words"].cast("double"),
    }


def _compute_counts(texts: pa.Array) -> pa.StructArray:
    counts = _word_counts(texts) | _line_counts(texts) | _character_counts(texts)
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, text_idx = _drop_blank_parts(pc.ascii_split_whitespace(texts))
    word_ids, n_distinct = _factorize(words)

    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    unigram_keys = text_idx[starts] * n_distinct + word_ids[starts]
    bigram_ids, _ = _factorize(
        pa.array(unigram_keys * n_distinct + word_ids[starts + 1])
    )
    trigram_ids, _ = _factorize(
        pa.array(bigram_ids * n_distinct + word_ids[starts + 2])
    )
    in_repeated_trigram = np.zeros(len(words), bool)
    in_repeated_trigram[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return {
        "n_words": np.bincount(text_idx, minlength=len(texts)),
        "word_chars": np.bincount(
            text_idx, pc.utf8_length(words).to_numpy(), len(texts)
        ),
        "n_repeat_words": np.bincount(
            text_idx[in_repeated_trigram], minlength=len(texts)
        ),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, text_idx = _drop_blank_parts(pc.split_pattern(texts, "\n"))
    line_ids, n_distinct = _factorize(lines)
    _, first_occurrences = np.unique(
        text_idx * n_distinct + line_ids, return_index=True
    )
    n_lines = np.bincount(text_idx, minlength=len(texts))
    n_unique_lines = np.bincount(text_idx[first_occurrences], minlength=len(texts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_unique_lines}


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    class_ids = byte_to_class[data]
    return {
        name: np.diff(np.flatnonzero(class_ids == class_id).searchsorted(offsets))
        for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
    }


def _drop_blank_parts(split_texts: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the non-blank parts and the index of the text each one came from."""
    parts = split_texts.flatten()
    is_non_blank = pc.and_not(pc.not_equal(parts, ""), pc.ascii_is_space(parts))
    return (
        parts.filter(is_non_blank),
        split_texts.value_parent_indices().filter(is_non_blank).to_numpy(),
    )


def _factorize(values: pa.Array) -> tuple[np.ndarray, int]:
    """Dictionary-encode the values and return their integer codes and the distinct count."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)
