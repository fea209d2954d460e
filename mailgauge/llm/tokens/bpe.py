"""Byte-level BPE using recursive DuckDB queries, with one in-process database per partition.

Each distinct word starts as one row per byte. Every iteration joins the rows to the merge table
and merges each word's leftmost lowest-rank pair, until no mergeable pairs remain. Decoding joins
ids to the vocabulary and concatenates the bytes in order. Token ids match those of tiktoken.
"""

import base64
import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from mailgauge.llm.batches import (
    flatten_bytes,
    coalesce_batches,
    concat_runs,
    slices_by_size,
)
from mailgauge.llm.rows import nest_columns, unnest_columns, utf8
from mailgauge.llm.tokens.words import (
    TOKEN_ID_DTYPE,
    encode_by_words,
    pack_ids,
    pack_lists,
)
from mailgauge.session import register_module_by_value

register_module_by_value(__name__)

# The query runs one iteration per merge, so its cost is quadratic in word length. Longer words,
# such as a page of one repeated letter, use an equivalent heap-based implementation.
MAX_QUERY_WORD_BYTES = 512

# Rows are encoded in chunks of this size. Each distinct word is merged only once per chunk.
_LOAD_BYTES = 32 << 20

_IDS_PER_QUERY = 1 << 18

# A pair's sort key packs its rank in the high bits and its position in the low bits. The merged
# token reuses the row of the pair's right token, which already has the correct next_id.
ENCODE_WORDS_SQL = """
WITH RECURSIVE tokens(word, position, id, next_id, settled) AS (
    SELECT word, position, id, next_id, false FROM letters
    UNION ALL (
        WITH best AS (
            SELECT word, min(rank::BIGINT << 32 | position) AS pair
            FROM tokens JOIN merges USING (id, next_id)
            WHERE NOT settled
            GROUP BY word
        ), chosen AS (
            SELECT word, (pair >> 32)::INTEGER AS rank, (pair & 4294967295)::INTEGER AS place
            FROM best
        )
        SELECT word,
               CASE WHEN position > place THEN position - 1 ELSE position END,
               CASE WHEN position = place + 1 THEN rank ELSE id END,
               CASE WHEN position = place - 1 THEN rank ELSE next_id END,
               place IS NULL
        FROM tokens LEFT JOIN chosen USING (word)
        WHERE NOT settled AND position IS DISTINCT FROM place
    )
)
SELECT word, id FROM tokens WHERE settled ORDER BY word, position
"""

DECODE_IDS_SQL = """
SELECT part, unhex(string_agg(hex, '' ORDER BY position)) AS bytes
FROM ids JOIN vocabulary USING (id)
GROUP BY part
"""


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: ``tokens`` (token, id) and the ``merges`` (id, next_id, rank) forming them."""

    tokens: pa.Table
    merges: pa.Table

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a vocabulary using each token's rank as its id. All 256 bytes must be tokens."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        return cls(
            pa.table(
                {"token": list(ranks), "id": pa.array(ranks.values(), pa.int32())}
            ),
            pa.table(
                list(np.array(merges, np.int32).reshape(-1, 3).T),
                ["id", "next_id", "rank"],
            ),
        )


def read_ranks(path: str) -> Vocabulary:
    """Load a vocabulary from a ``.tiktoken`` file with one Base64 token and its rank per line."""
    fields = Path(path).read_bytes().split()
    tokens = map(base64.b64decode, fields[::2])
    ranks = map(int, fields[1::2])
    return Vocabulary.from_ranks(dict(zip(tokens, ranks)))


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Encode ``text`` into a packed ``ids`` column, without special tokens or a shuffle.

    Null or empty text produces no ids. If ``decode`` is set, ``decoded`` is added in the same pass.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))
    output_cols = ["ids", "decoded"] if decode else ["ids"]

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(Vocabulary(**broadcast_vocab.value))
        for chunk in coalesce_batches(batches, _LOAD_BYTES):
            offset = 0
            for ids in encode_by_words(chunk["source"], codec.encode_words):
                rows = chunk["row"].slice(offset, len(ids)).combine_chunks()
                yield _build_result_batch(
                    rows, output_cols, [ids, codec.decode(ids)] if decode else [ids]
                )
                offset += len(ids)

    return _map_wrapped_rows(
        nest_columns(docs, source=utf8("text")), encode_partition, output_cols
    )


def decode_ids(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the packed ``ids`` into a binary ``decoded`` column. Null ids decode to empty bytes.

    Raises an error if an id is not in the vocabulary.
    """
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(Vocabulary(**broadcast_vocab.value))
        for batch in batches:
            for row_slice in slices_by_size(
                batch["source"], _IDS_PER_QUERY * TOKEN_ID_DTYPE.itemsize
            ):
                decoded = codec.decode(batch["source"][row_slice])
                yield _build_result_batch(
                    batch["row"][row_slice], ["decoded"], [decoded]
                )

    nested = nest_columns(rows, source=coalesce("ids", lit(b"")))
    return _map_wrapped_rows(nested, decode_partition, ["decoded"])


def _map_wrapped_rows(
    rows: DataFrame, partition_func, output_cols: list[str]
) -> DataFrame:
    schema = StructType([rows.schema["row"]])
    for name in output_cols:
        schema.add(name, "binary")
    return unnest_columns(
        rows.mapInArrow(partition_func, schema),
        **{name: col(name) for name in output_cols},
    )


def _build_result_batch(
    rows: pa.Array, names: list[str], results: list[pa.Array]
) -> pa.RecordBatch:
    columns = [rows, *(result.cast(pa.binary()) for result in results)]
    return pa.record_batch(columns, ["row", *names])


class _Codec:
    """Per-partition BPE codec. Its database opens lazily, uses one thread and writes no files."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokens = vocabulary.tokens["token"].combine_chunks()
        self._ids = vocabulary.tokens["id"].to_numpy()

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as packed ids. In-vocabulary words skip merging, as in tiktoken."""
        single_ids = pack_ids(self._ids, np.arange(len(self._ids) + 1))
        ids = single_ids.take(pc.index_in(words, self._tokens))
        is_long = pc.greater(pc.binary_length(words), MAX_QUERY_WORD_BYTES)
        for mask, merge in (
            (pc.and_not(ids.is_null(), is_long), self._merge_by_query),
            (pc.and_(ids.is_null(), is_long), self._merge_by_heap),
        ):
            if mask.true_count:
                ids = pc.replace_with_mask(ids, mask, merge(words.filter(mask)))
        return ids

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each packed value to bytes. Very long values are decoded in parts."""
        data, bounds = flatten_bytes(packed)
        is_aligned = not (bounds % TOKEN_ID_DTYPE.itemsize).any()
        if not is_aligned or not np.isin(data.view(TOKEN_ID_DTYPE), self._ids).all():
            raise ValueError("the ids are not packed ids of this vocabulary")
        ids = data.view(TOKEN_ID_DTYPE).astype(np.int32)
        bounds = bounds // TOKEN_ID_DTYPE.itemsize
        query_bounds = [*range(0, len(ids), _IDS_PER_QUERY), len(ids)]
        part_bounds = np.union1d(bounds, query_bounds)
        parts = np.repeat(
            np.arange(len(part_bounds) - 1, dtype=np.int32), np.diff(part_bounds)
        )
        decoded = [pa.array([], pa.binary())]
        for start, end in pairwise(query_bounds):
            positions = np.arange(end - start, dtype=np.int32)
            rows = pa.table(
                {"part": parts[start:end], "position": positions, "id": ids[start:end]}
            )
            decoded += (
                self._query(DECODE_IDS_SQL, "ids", rows).sort_by("part")["bytes"].chunks
            )
        return concat_runs(pa.concat_arrays(decoded), part_bounds.searchsorted(bounds))

    def _merge_by_query(self, words: pa.Array) -> pa.Array:
        data, bounds = flatten_bytes(words)
        word_indices = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(bounds))
        positions = (np.arange(len(data)) - bounds[word_indices]).astype(np.int32)
        ids = self._byte_ids[data]
        next_ids = pa.array(np.roll(ids, -1), mask=np.roll(positions, -1) == 0)
        byte_tokens = pa.table(
            {
                "word": word_indices,
                "position": positions,
                "id": ids,
                "next_id": next_ids,
            }
        )
        merged = self._query(ENCODE_WORDS_SQL, "letters", byte_tokens)
        word_bounds = merged["word"].to_numpy().searchsorted(np.arange(len(words) + 1))
        return pack_ids(merged["id"].to_numpy(), word_bounds)

    def _merge_by_heap(self, words: pa.Array) -> pa.Array:
        return pack_lists(
            [_merge_long_word(word, self._ranks) for word in words.to_pylist()]
        )

    def _query(self, sql: str, name: str, rows: pa.Table) -> pa.Table:
        return self._database.register(name, rows).sql(sql).to_arrow_table()

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        database.from_arrow(self._vocabulary.merges).create("merges")
        tokens = database.from_arrow(self._vocabulary.tokens)
        tokens.select("id, hex(token) AS hex").create("vocabulary")
        return database

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        all_bytes = pa.array([bytes([byte]) for byte in range(256)])
        return self._ids[pc.index_in(all_bytes, self._tokens).to_numpy()]

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return dict(zip(self._tokens.to_pylist(), self._ids.tolist()))


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the leftmost lowest-rank pair until no mergeable pairs remain, in O(n log n)."""
    token_end = list(range(1, len(word) + 2))
    prev_start = list(range(-1, len(word)))
    heap = []

    def push_pair(start: int) -> None:
        end = token_end[token_end[start]]
        if end <= len(word) and (rank := ranks.get(word[start:end])) is not None:
            heapq.heappush(heap, (rank, start, end))

    for start in range(len(word)):
        push_pair(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = token_end[start]
        if middle and token_end[middle] == end:
            token_end[start], token_end[middle], prev_start[end] = end, 0, start
            push_pair(start)
            if start:
                push_pair(prev_start[start])
    return [ranks[word[start:end]] for start, end in enumerate(token_end[:-1]) if end]
