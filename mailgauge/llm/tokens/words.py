"""Batch tokenization that deduplicates words before encoding them.

A word is a match of the split pattern. A match never crosses from a visible character into
whitespace, or from a letter into punctuation or digits, so texts are first split into chunks at
those boundaries. Most chunks are a single word. The pattern runs once per remaining distinct chunk,
and the encoder runs once per distinct word.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from mailgauge.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    concat_runs,
    slices_by_size,
)
from mailgauge.session import register_module_by_value

register_module_by_value(__name__)

# The GPT-2 pre-tokenization pattern, which byte-level vocabularies are trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 1 << 19

# Fast path that skips SPLIT_PATTERN: one alphabetic word. A leading newline is a separate word.
_SINGLE_WORD_PATTERN = r"^[ \n]?\pL+$"

Encoder = Callable[[pa.Array], pa.Array]
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def encode_by_words(
    texts: pa.Array | pa.ChunkedArray, encode_words: Encoder
) -> Iterator[pa.Array]:
    """Encode UTF-8 texts into batches of packed token IDs using the given word encoder."""

    def encode_word_batches(words: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [encode_words(batch) for batch in _split_into_batches(words)]
        )

    def encode_chunks(chunks: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(_encode_distinct_parts(chunks, _split_words, encode_word_batches))
        )

    return _encode_distinct_parts(texts, _split_chunks, encode_chunks)


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the token IDs between each pair of consecutive offsets into one binary value."""
    return unflatten_bytes(
        ids.astype(TOKEN_ID_DTYPE).view(np.uint8),
        TOKEN_ID_DTYPE.itemsize * offsets.astype(int),
    )


def pack_lists(id_lists: list[list[int]]) -> pa.Array:
    """Pack each list of token IDs into one binary value."""
    list_array = pa.array(id_lists, pa.list_(pa.uint32()))
    return pack_ids(list_array.values.to_numpy(), list_array.offsets.to_numpy())


def _split_into_batches(values: pa.Array) -> list[pa.Array]:
    return [values[row_slice] for row_slice in slices_by_size(values, _SLICE_BYTES)]


def _encode_distinct_parts(
    values: pa.Array, split: Splitter, encode: Encoder
) -> Iterator[pa.Array]:
    parts, offsets = zip(*map(split, _split_into_batches(values)))
    parts = pa.chunked_array(parts).dictionary_encode().chunks
    pa.default_memory_pool().release_unused()
    ids = encode(parts[0].dictionary)
    for dict_array, value_offsets in zip(parts, offsets, strict=True):
        yield concat_runs(ids.take(dict_array.indices), value_offsets)


def _split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _in_char_range(prev_bytes, "!~") & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= _in_char_range(prev_bytes, "az") & _in_char_range(
        next_bytes, "!@"
    )
    return _split_at_boundaries(data, offsets, is_boundary)


def _split_words(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = flatten_bytes(chunks)
    split = regex.compile(SPLIT_PATTERN).findall
    is_boundary = np.zeros(len(data) + 1, bool)
    is_simple = pc.match_substring_regex(chunks.view(pa.string()), _SINGLE_WORD_PATTERN)
    is_boundary[
        offsets[np.flatnonzero(pc.and_(is_simple, pc.starts_with(chunks, "\n")))] + 1
    ] = True
    complex_indices = np.flatnonzero(pc.invert(is_simple))
    for offset, chunk in zip(
        offsets[complex_indices].tolist(),
        chunks.take(complex_indices).to_pylist(),
        strict=True,
    ):
        for word in split(chunk.decode(errors="surrogateescape")):
            offset += len(word.encode(errors="surrogateescape"))
            is_boundary[offset] = True
    return _split_at_boundaries(data, offsets, is_boundary)


def _in_char_range(data: np.ndarray, char_range: str) -> np.ndarray:
    return (data >= ord(char_range[0])) & (data <= ord(char_range[1]))


def _split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the split parts, including a trailing empty one, and each value's offsets into them."""
    is_boundary[offsets] = True
    split_offsets = np.append(np.flatnonzero(is_boundary), len(data))
    return unflatten_bytes(data, split_offsets).cast(
        pa.binary()
    ), split_offsets.searchsorted(offsets)
