"""Pack documents into training sequences with little padding and few document splits.

Documents are randomly partitioned into pools that fit in memory, which is the only shuffle of
their text. Each task tokenises one pool at a time and packs it using minimum bin slack.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from mailgauge.llm.rows import utf8
from mailgauge.llm.scatter import assign_buckets
from mailgauge.llm.tokens.bin_slack import pack_windows
from mailgauge.llm.tokens.tokenizer_file import encode_with_tokenizer
from mailgauge.llm.tokens.words import TOKEN_ID_DTYPE
from mailgauge.session import register_module_by_value
from mailgauge.workspace import cleanup_intermediate_tables

register_module_by_value(__name__)

POOL_BYTES = 24 << 20

_NUMERIC_COLUMNS = ["start", "length", "doc_tokens", "sequence_id", "offset"]
_SEGMENTS_PER_BATCH = 512

# Low bits of a sequence id that hold its index within the pool. The high bits hold the pool id.
_SEQUENCE_BITS = 32


@cleanup_intermediate_tables
def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    max_slack: int = 16,
    seed: int = 0,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per segment.

    Each ``text`` is encoded with ``tokenizer`` (the JSON from ``read_tokenizer``) and terminated
    with ``end_id``, so null or empty text yields one token. Duplicate rows are packed separately.

    Each segment has its ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, and its packed
    ``ids``. At most one sequence per pool is more than ``max_slack`` tokens short of capacity. With
    ``max_slack=capacity``, documents that fit in one sequence are never split.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end_token = np.array(end_id, TOKEN_ID_DTYPE).tobytes()

    def pack_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool = pa.Table.from_batches(batches)
        encoded = encode_with_tokenizer(broadcast_tokenizer.value, pool["text"])
        ids = [
            text_ids + end_token for batch in encoded for text_ids in batch.to_pylist()
        ]
        pa.default_memory_pool().release_unused()
        yield from _pieces(pool, ids, capacity, max_slack)

    bucketed = assign_buckets(docs.select("doc_id", "text"), seed, pool_bytes)
    texts = bucketed.rows.select(
        "row.doc_id", utf8("row.text").alias("text"), "draw", "bucket"
    )
    schema = StructType([texts.schema["doc_id"]])
    for name in _NUMERIC_COLUMNS:
        schema.add(name, "long")
    return bucketed.deal(texts).applyInArrow(pack_pool, schema.add("ids", "binary"))


def assemble_sequences(
    segments: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded, packed ``ids`` and segment ``lengths``."""
    sorted_segments = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated = aggregate(
        sorted_segments["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    padded = call_function(
        "rpad", concatenated, lit(capacity * TOKEN_ID_DTYPE.itemsize), padding
    )
    lengths = sorted_segments["length"]
    return segments.groupBy("sequence_id").agg(
        padded.alias("ids"), lengths.alias("lengths")
    )


def _pieces(
    pool: pa.Table, ids: list[bytes], capacity: int, max_slack: int
) -> Iterator[pa.RecordBatch]:
    # Input order is nondeterministic, so sort to ensure task retries produce the same packing.
    order = np.argsort(pool["draw"].to_numpy())
    doc_ids, ids = pool["doc_id"].take(order).combine_chunks(), [ids[i] for i in order]
    id_size = TOKEN_ID_DTYPE.itemsize
    n_tokens = [len(packed) // id_size for packed in ids]
    windows = pack_windows(n_tokens, capacity, max_slack)
    segments = []
    for sequence_id, window in enumerate(
        windows, pool["bucket"][0].as_py() << _SEQUENCE_BITS
    ):
        offset = 0
        for document, start, length in window:
            segments.append(
                (document, start, length, n_tokens[document], sequence_id, offset)
            )
            offset += length

    for batch_start in range(0, len(segments), _SEGMENTS_PER_BATCH):
        batch = segments[batch_start : batch_start + _SEGMENTS_PER_BATCH]
        doc_indices, *numeric_columns = map(pa.array, zip(*batch))
        token_ids = [
            ids[doc][id_size * start : id_size * (start + n)]
            for doc, start, n, *_ in batch
        ]
        columns = [doc_ids.take(doc_indices), *numeric_columns, pa.array(token_ids)]
        yield pa.record_batch(columns, ["doc_id", *_NUMERIC_COLUMNS, "ids"])
