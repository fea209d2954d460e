"""Tests for byte-level BPE: parity with tiktoken and round-trip decoding."""

import base64
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from mailgauge.llm import queries
from mailgauge.llm.tokens import bpe
from mailgauge.llm.tokens.words import SPLIT_PATTERN, encode_by_words
from tests.llm import corpus
from tests.llm.corpus import to_multiset, table

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def encode_with_tiktoken(
    ranks: dict[bytes, int], texts: list[str | None]
) -> list[bytes]:
    encoding = tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [
        np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()
        for text in texts
    ]


def test_round_trip_matches_tiktoken_and_restores_text(spark, small_tables, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(" \n\t\u00a0'stlé9!語\x7f", k=n % 40)) for n in range(500)
    ]
    texts += [
        "a" * 60,
        "a" * 20_001,
        " " * 3000 + "x",
        "".join(corpus.generate_text(900, 0).split(" ")),
    ]
    rows = corpus.read_sample_rows(small_tables, "documents", "doc_id", "text")
    rows += [*corpus.make_edge_case_documents(), *enumerate(texts, 1000)]
    lines = (
        Path(queries.tokenizer_path(queries.MULTILINGUAL_RANKS))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    expected = (
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256((text or "").encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(
            rows, encode_with_tiktoken(ranks, [text for _, text in rows])
        )
    )
    data_dir = corpus.write_tables(
        tmp_path, documents=corpus.arrow(rows, corpus.DOCUMENTS_SCHEMA)
    )
    assert to_multiset(queries.token_round_trip(spark, data_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("max_query_word_bytes", [0, 512])
@pytest.mark.parametrize("seed", range(3))
def test_query_and_heap_encoders_support_any_rank_order(
    monkeypatch, seed, max_query_word_bytes
):
    monkeypatch.setattr(bpe, "MAX_QUERY_WORD_BYTES", max_query_word_bytes)
    monkeypatch.setattr(bpe, "_IDS_PER_QUERY", 700)
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)
    )
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 300)}
    texts = ["".join(rng.choices("aaaabbb ", k=rng.randrange(40))) for _ in range(300)]
    codec = bpe._Codec(bpe.Vocabulary.from_ranks(ranks))
    [ids] = encode_by_words(pa.array(texts, pa.binary()), codec.encode_words)
    assert ids.to_pylist() == encode_with_tiktoken(ranks, texts)
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_ids_decode_in_separate_step_with_conflicting_columns(spark):
    vocabulary = bpe.Vocabulary.from_ranks(BYTE_RANKS | {b"on": 256})
    docs = corpus.with_conflicting_columns(
        table(spark, enumerate(corpus.EDGE_CASE_TEXTS)), "ids", "source"
    )
    decoded = bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary)
    expected = (
        (text, (text or "").encode(), "mine") for text in corpus.EDGE_CASE_TEXTS
    )
    assert to_multiset(decoded["text", "decoded", "source"]) == to_multiset(expected)


def test_rejects_unknown_ids_and_incomplete_vocabularies():
    with pytest.raises(ValueError):
        bpe._Codec(bpe.Vocabulary.from_ranks(BYTE_RANKS)).decode(
            pa.array([b"\0\1\0\0"])
        )
    with pytest.raises(ValueError):
        bpe.Vocabulary.from_ranks({b"a": 0})
