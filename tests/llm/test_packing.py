"""Tests for sequence packing: token preservation, packing efficiency and subset-sum optimality."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mailgauge.llm import queries
from mailgauge.llm.tokens.bin_slack import pack_windows, solve_subset_sum
from mailgauge.llm.tokens.packing import assemble_sequences, pack_documents
from mailgauge.llm.tokens.tokenizer_file import read_tokenizer
from tests.llm import corpus
from tests.llm.corpus import table


def reference_token_ids(texts: list[str | None]) -> list[bytes]:
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.PACKING_TOKENIZER))
    tokenizer.encode_special_tokens = True
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [np.array([*encoding.ids, 1], "<u4").tobytes() for encoding in encodings]


def reassemble_token_ids(
    pieces: list, key_col: str, offset_col: str
) -> dict[int, bytes]:
    """Concatenate token IDs per document or sequence, asserting that its pieces are contiguous."""
    ids = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert (
            len(ids[piece[key_col]]) == 4 * piece[offset_col]
            and len(piece.ids) == 4 * piece.length > 0
        )
        ids[piece[key_col]] += piece.ids
    return ids


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 7), max_size=4),
    st.integers(0, 90),
)
def test_subset_sum_is_optimal(counts, capacity):
    candidates = product(
        *(range(0, length * n + 1, length) for length, n in counts.items())
    )
    subset = solve_subset_sum(counts.items(), capacity)
    assert sum(subset) == max(
        total for total in map(sum, candidates) if total <= capacity
    )
    assert Counter(subset) <= Counter(counts)


@settings(deadline=None)
@given(st.lists(st.integers(1, 70)), st.sampled_from([0, 2, 32]))
def test_windows_contain_every_token_exactly_once(lengths, max_slack):
    windows = list(pack_windows(lengths, 32, max_slack))
    pieces = [piece for window in windows for piece in window]
    tokens = [
        (document, start + i)
        for document, start, length in pieces
        for i in range(length)
    ]
    assert sorted(tokens) == [
        (n, i) for n, length in enumerate(lengths) for i in range(length)
    ]
    sizes = [sum(piece.length for piece in window) for window in windows]
    assert all(size <= 32 for size in sizes) and all(
        size >= 32 - max_slack for size in sizes[:-1]
    )
    if max_slack == 32:
        assert sum(map(len, windows)) == sum(-(-length // 32) for length in lengths)


def test_pieces_reconstruct_documents_and_fill_sequences(spark, medium_tables):
    rng = random.Random(0)
    texts = [
        text for [text] in corpus.read_sample_rows(medium_tables, "documents", "text")
    ]
    texts += [
        "".join(rng.choices(" \n\t\u00a0\xad'stlé9!語\x7f", k=n % 40))
        for n in range(300)
    ]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        corpus.generate_text(60_000, 0),
        " a" * 2047,
        "a" * 20_000,
    ]
    docs = corpus.with_conflicting_columns(
        table(spark, enumerate(texts)), "ids", "draw"
    )
    pieces = queries.training_pieces(docs).collect()
    expected = reference_token_ids(texts)
    assert reassemble_token_ids(pieces, "doc_id", "start") == dict(enumerate(expected))
    assert all(4 * piece.doc_tokens == len(expected[piece.doc_id]) for piece in pieces)
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    sequence_lengths = [
        len(ids) // 4
        for ids in reassemble_token_ids(pieces, "sequence_id", "offset").values()
    ]
    assert max(sequence_lengths) == 2048 and sum(sequence_lengths) > 0.997 * 2048 * len(
        sequence_lengths
    )
    assert len(pieces) < 1.01 * sum(-(-len(ids) // 8192) for ids in expected)


def test_multiple_pools_with_duplicate_rows_assemble_into_padded_sequences(spark):
    rows = [(None, "the same few words")] * 150 + [
        (n % 9, corpus.generate_text(n, n)) for n in range(60)
    ]
    tokenizer = read_tokenizer(queries.tokenizer_path(queries.PACKING_TOKENIZER))
    packed = pack_documents(
        table(spark, rows), tokenizer, 1, capacity=64, pool_bytes=12_000
    )
    pieces = packed.collect()
    sequences = reassemble_token_ids(pieces, "sequence_id", "offset")
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 2
    all_ids = (
        b"".join(ids)
        for ids in (sequences.values(), reference_token_ids([t for _, t in rows]))
    )
    assert np.array_equal(*(np.sort(np.frombuffer(ids, "<u4")) for ids in all_ids))
    for sequence_id, ids, lengths in assemble_sequences(
        packed, pad_id=7, capacity=64
    ).collect():
        assert ids == (sequences.pop(sequence_id) + b"\7\0\0\0" * 64)[:256]
        offsets = sorted(
            piece.offset for piece in pieces if piece.sequence_id == sequence_id
        )
        assert offsets == [0, *accumulate(lengths[:-1])]
    assert not sequences
