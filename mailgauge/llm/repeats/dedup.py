"""Find and remove every passage that occurs more than once in a corpus (Lee et al., 2022).

Each task sorts the suffixes of its documents into one front-coded run per range, the runs are
shuffled, and a loser tree merges each range's runs. Suffixes are partitioned into ranges by core
hash. With many ranges the shuffle has several levels, which keeps trees small and runs long.

Two measures limit skew however repetitive the corpus is. Chunks are deduplicated within each task
before the shuffle, and hot cores, shared by many distinct chunks, are found by sampling and
extended.
"""

from collections.abc import Callable, Iterable, Iterator, Set
from functools import partial
from math import ceil, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    floor,
    get,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from mailgauge.functions.arrays import let
from mailgauge.llm.batches import bind_group_function, slices_by_size
from mailgauge.llm.exchange import group_by_range_partition
from mailgauge.llm.repeats.anchors import iter_anchored_chunks
from mailgauge.llm.repeats.runs import (
    Run,
    Suffix,
    decode_run,
    encode_run,
    merge_runs,
    sorted_runs,
    split_run,
)
from mailgauge.llm.repeats.windows import Span, repeated_spans
from mailgauge.llm.rows import (
    DOCUMENT_KEY,
    nest_columns,
    document_key,
    unnest_columns,
    utf8,
)
from mailgauge.operators.skew import salt
from mailgauge.session import (
    use_default_settings,
    register_module_by_value,
    get_shuffle_partitions,
)
from mailgauge.workspace import materialize, cleanup_intermediate_tables

register_module_by_value(__name__)

# Approximate text size per local sort and per range. Its suffixes take three times as much space.
RANGE_TEXT_BYTES = 8 << 20

# Each shuffle level splits a run into at most this many runs, and merges about as many.
MAX_FAN_OUT = 256

_MAX_WINDOW = 1 << 16
_WORD_BYTES = 4

# A core is hot if it has more distinct chunks than this in the sample. The sampling rate is chosen
# so that an average range would have several times as many.
_SAMPLES_PER_HOT_CORE = 12
_SAMPLES_PER_RANGE = 36

# At Spark's 64 MB default, the buffers for Python use hundreds of megabytes off-heap per executor.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_RUN_SCHEMA = "range INT, run BINARY"
_SPAN_COLUMNS = ["id_hash", "text_hash", "start", "end"]

_TextEncoder = Callable[[bytes], bytes]


@cleanup_intermediate_tables
def find_repeats(
    docs: DataFrame, window: int = 400, word_window: int | None = None
) -> DataFrame:
    """Add ``repeats``: the maximal spans (``start``, ``end``) of repeated bytes in each ``text``.

    A byte is repeated if it lies in ``window`` bytes of UTF-8 that also occur at another position,
    in the same text or another. Every occurrence counts, including the first, and so do duplicate
    rows. A null text or one shorter than the window has no spans.

    With ``word_window``, also add ``word_repeats``: the spans, in word offsets, covered by repeated
    windows of that many words, regardless of their byte length or the ASCII whitespace between
    them. Words are compared by CRC-32, so no repeat is missed, but two different words collide
    with a probability of about one in four billion.
    """
    if not 1 <= window <= _MAX_WINDOW:
        raise ValueError(f"the window must have 1 to {_MAX_WINDOW} bytes")
    if word_window is not None and not 1 <= word_window <= _MAX_WINDOW // _WORD_BYTES:
        raise ValueError(
            f"the word window must have 1 to {_MAX_WINDOW // _WORD_BYTES} words"
        )
    with use_default_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        span_dfs = {
            "repeats": _materialize_merged_spans(
                _find_repeated_spans(_select_texts(docs, window), window)
            )
        }
        if word_window is not None:
            span_dfs["word_repeats"] = _materialize_merged_spans(
                _find_repeated_word_spans(docs, word_window)
            )
    joined = nest_columns(docs, **document_key())
    for name, spans in span_dfs.items():
        joined = joined.join(
            spans.withColumnRenamed("runs", name), DOCUMENT_KEY, "left"
        )
    return unnest_columns(
        joined, **{name: coalesce(name, array()) for name in span_dfs}
    )


def remove_repeats(
    docs: DataFrame, window: int = 400, only: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each ``text``, keeping the same columns.

    ``only`` is an optional predicate on a span's bytes that selects the spans to remove. Partially
    covered characters are removed too, and a row is dropped if the removal leaves nothing but
    whitespace. Texts without spans are unchanged.
    """
    nested = nest_columns(docs, doc_id=col("doc_id"), text=col("text"))
    with_repeats = find_repeats(
        nested.withColumn("row", col("row").withField("text", lit(""))), window
    )
    if only is not None:
        with_repeats = with_repeats.withColumn(
            "repeats",
            let(utf8("text"), lambda text_bytes: _filter_repeats(text_bytes, only)),
        )
    stripped = with_repeats.withColumn(
        "row", col("row").withField("text", _strip_repeated_text("text", "repeats"))
    )
    return unnest_columns(
        stripped.filter((size("repeats") == 0) | col("row.text").rlike(r"\S"))
    )


def strip_repeated_bytes(text: Column | str, repeats: Column | str) -> Column:
    """Return the text's bytes with the repeated spans removed. A span may end mid-character."""

    @arrow_udf("binary")
    def strip_spans(texts: pa.Array, bounds: pa.Array) -> pa.Array:
        return pa.array(
            [b"".join(segments) for segments in _iter_retained_segments(texts, bounds)],
            pa.binary(),
        )

    return _apply_if_repeated(strip_spans, text, repeats).otherwise(utf8(text))


def _filter_repeats(text_bytes: Column, only: Callable[[Column], Column]) -> Column:
    def matches_predicate(span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        return only(substring(text_bytes, start + 1, end - start))

    return F.filter("repeats", matches_predicate)


def _strip_repeated_text(text: str, repeats: str) -> Column:
    @arrow_udf("string")
    def strip_spans(texts: pa.Array, bounds: pa.Array) -> pa.Array:
        decoded = (
            [segment.decode(errors="ignore") for segment in segments]
            for segments in _iter_retained_segments(texts, bounds)
        )
        return pa.array(list(map("".join, decoded)), pa.string())

    # Marked nondeterministic so Spark does not evaluate it for both a filter and the projection.
    return _apply_if_repeated(
        strip_spans.asNondeterministic(), text, repeats
    ).otherwise(col(text))


def _apply_if_repeated(strip_udf, text: Column | str, repeats: Column | str) -> Column:
    """Apply the UDF, sending only texts with repeated spans to Python."""
    has_repeats = size(repeats) > 0
    bounds = flatten(transform(repeats, lambda span: array(span["start"], span["end"])))
    return when(
        has_repeats,
        strip_udf(when(has_repeats, utf8(text)).otherwise(lit(b"")), bounds),
    )


def _iter_retained_segments(texts: pa.Array, bounds: pa.Array) -> Iterator[list[bytes]]:
    for text, span_bounds in zip(texts, bounds.to_pylist()):
        text_bytes, offsets = text.as_py(), [0, *(span_bounds or ()), None]
        yield [text_bytes[start:end] for start, end in zip(offsets[::2], offsets[1::2])]


def _select_texts(docs: DataFrame, min_bytes: int) -> DataFrame:
    texts = docs.select("doc_id", "text").withColumns(document_key())
    texts = texts.filter(octet_length("text") >= min_bytes)
    return texts.select(*DOCUMENT_KEY, utf8("text").alias("text"))


def _find_repeated_word_spans(docs: DataFrame, n_words: int) -> DataFrame:
    """Find spans trimmed to whole words, as a match may include part of an adjacent word's hash."""
    spans = _find_repeated_spans(
        _select_texts(docs, 2 * n_words - 1), n_words * _WORD_BYTES, _hash_words
    )
    start = col("start") / _WORD_BYTES
    end = col("end") / _WORD_BYTES
    word_spans = spans.withColumns({"start": F.ceil(start), "end": floor(end)})
    return word_spans.filter(col("end") - col("start") >= n_words)


def _hash_words(text: bytes) -> bytes:
    return np.fromiter(map(crc32, text.split()), f"<u{_WORD_BYTES}").tobytes()


def _materialize_merged_spans(spans: DataFrame) -> DataFrame:
    all_spans = collect_set(struct("start", "end"))
    doc_spans = spans.groupBy(*DOCUMENT_KEY).agg(all_spans.alias("all"))
    return materialize(
        doc_spans.select(*DOCUMENT_KEY, _merge_spans(col("all")).alias("runs"))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted separately. An end closes a merged span if the next start exceeds it.
    """

    def merge_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (get(ends, i - 1) < start)
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: struct(a.alias("start"), b.alias("end")),
        )

    return let(
        sort_array(spans["start"]),
        lambda starts: let(
            sort_array(spans["end"]), lambda ends: merge_bounds(starts, ends)
        ),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, coding: _TextEncoder = bytes
) -> DataFrame:
    """Find the spans covered by repeated windows after encoding each text with ``coding``."""
    spark = texts.sparkSession
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 1
    min_ranges = max(
        ceil(n_bytes / RANGE_TEXT_BYTES),
        min(get_shuffle_partitions(spark), MAX_FAN_OUT),
    )
    n_levels = max(1, ceil(log(min_ranges, MAX_FAN_OUT)))
    fan_out = ceil(min_ranges ** (1 / n_levels))
    n_ranges = fan_out**n_levels
    hot_routes = _find_hot_routes(texts, window, n_bytes / n_ranges, coding)
    hot_routes_broadcast = spark.sparkContext.broadcast(hot_routes)

    # Sorting makes duplicates adjacent and ensures that a retried task produces identical runs.
    sort_partition = partial(
        _sort_locally,
        window=window,
        coding=coding,
        crowded=hot_routes_broadcast,
        fan_out=fan_out,
        n_ranges=n_ranges,
    )
    runs = texts.sortWithinPartitions("text_hash", "id_hash").mapInArrow(
        sort_partition, _RUN_SCHEMA
    )
    for level in range(1, n_levels):
        run_salt = salt("run", n_ranges // fan_out**level)
        repartition_runs = bind_group_function(
            _merge_and_repartition, n_ranges=fan_out ** (level + 1)
        )
        runs = _group_runs_for_merge(
            runs, run_salt * fan_out**level, n_ranges
        ).applyInArrow(repartition_runs, _RUN_SCHEMA)
    find_spans = bind_group_function(_merge_and_find_spans, window=window)
    schema = ", ".join(f"{name} LONG" for name in _SPAN_COLUMNS)
    return _group_runs_for_merge(runs, lit(0), n_ranges).applyInArrow(
        find_spans, schema
    )


def _group_runs_for_merge(
    runs: DataFrame, salt_offset: Column, n_groups: int
) -> GroupedData:
    """Group the runs by range and salt."""
    keyed_runs = runs.withColumn("merge", col("range") + salt_offset)
    return group_by_range_partition(keyed_runs, "merge", n_groups)


def _find_hot_routes(
    texts: DataFrame, window: int, range_bytes: float, coding: _TextEncoder = bytes
) -> Set[int]:
    """Sample the texts to find hot routes, whose cores should be extended to reduce skew.

    They never affect the result, and there are at most a few per range and core length.
    """
    chunks_per_range = 2 * range_bytes / window
    sample_rate = min(1, _SAMPLES_PER_RANGE / chunks_per_range)
    sample = materialize(
        texts.filter(salt("text_hash", 1 << 30) < sample_rate * (1 << 30))
    )
    sample = sample.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    hot_routes = frozenset()
    while True:
        extract_routes = partial(_extract_routes, window, coding, hot_routes)
        routes = sample.mapInArrow(extract_routes, "route LONG, content LONG")
        chunk_counts = routes.groupBy("route").agg(
            approx_count_distinct("content").alias("n")
        )
        detected_routes = {
            row.route
            for row in chunk_counts.filter(col("n") > _SAMPLES_PER_HOT_CORE).collect()
        }
        if detected_routes <= hot_routes:
            return hot_routes
        hot_routes |= detected_routes


def _extract_routes(
    window: int,
    coding: _TextEncoder,
    crowded: Set[int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct_chunks = {
            (route, xxh3_64_intdigest(text[start:end]) >> 1)
            for text in map(coding, batch["text"].to_pylist())
            for start, _, end, route in iter_anchored_chunks(text, window, crowded)
        }
        if distinct_chunks:
            yield pa.record_batch(
                list(np.array(list(distinct_chunks)).T), ["route", "content"]
            )


def _sort_locally(
    batches: Iterable[pa.RecordBatch],
    window: int,
    coding: _TextEncoder,
    crowded: Broadcast,
    fan_out: int,
    n_ranges: int,
) -> Iterator[pa.RecordBatch]:
    buffer = _SortBuffer(n_ranges)
    for batch in batches:
        for row_slice in slices_by_size(batch["text"], 1 << 20):
            for id_hash, text_hash, text in zip(*batch[row_slice].to_pydict().values()):
                text = coding(text)
                for start, anchor, end, route in iter_anchored_chunks(
                    text, window, crowded.value
                ):
                    span = id_hash, text_hash, start, end
                    buffer.add(text[anchor:end], text[start:anchor], route, span)
                    if buffer.n_bytes > 4 * RANGE_TEXT_BYTES:
                        yield _encode_run_batch(sorted_runs(buffer.suffixes(), fan_out))
                        buffer = _SortBuffer(n_ranges)
    yield _encode_run_batch(sorted_runs(buffer.suffixes(), fan_out))


class _SortBuffer:
    """A buffer of deduplicated chunks that a task sorts together."""

    _OVERHEAD_BYTES = 200

    def __init__(self, n_ranges: int):
        self._n_ranges = n_ranges
        self._first_places: dict[tuple[bytes, bytes, int], Span] = {}
        self._repeated_firsts: set[Span] = set()
        self._repeats: list[Span] = []
        self.n_bytes = 0

    def add(self, text: bytes, before: bytes, route: int, span: Span) -> None:
        """Add a chunk. Overlapping repeats are merged, as periodic text yields one per period."""
        first = self._first_places.setdefault(
            (text, before, route % self._n_ranges), span
        )
        if first is span:
            self.n_bytes += len(text) + len(before) + self._OVERHEAD_BYTES
            return
        self._repeated_firsts.add(first)
        last = self._repeats[-1] if self._repeats else None
        if last and last[:2] == span[:2] and last[2] <= span[2] <= last[3] <= span[3]:
            self._repeats[-1] = (*last[:3], span[3])
        else:
            self._repeats.append(span)
            self.n_bytes += self._OVERHEAD_BYTES

    def suffixes(self) -> Iterator[Suffix]:
        """Yield the distinct chunks, then markers for duplicates, routed to arbitrary ranges."""
        for content, span in self._first_places.items():
            yield Suffix(*content, *span)
        for span in (*self._repeated_firsts, *self._repeats):
            yield Suffix(b"", b"", sum(span) % self._n_ranges, *span)


def _merge_group_runs(group: pa.Table) -> Run:
    return merge_runs(map(decode_run, sorted(group["run"].to_pylist())))


def _merge_and_repartition(group: pa.Table, n_ranges: int) -> pa.Table:
    return pa.table(_encode_run_batch(split_run(_merge_group_runs(group), n_ranges)))


def _merge_and_find_spans(group: pa.Table, window: int) -> pa.Table:
    spans = np.array(list(repeated_spans(_merge_group_runs(group), window)), np.int64)
    return pa.table(list(spans.reshape(-1, len(_SPAN_COLUMNS)).T), _SPAN_COLUMNS)


def _encode_run_batch(runs_by_range: dict[int, Run]) -> pa.RecordBatch:
    encoded = pa.array([encode_run(run) for run in runs_by_range.values()], pa.binary())
    return pa.record_batch(
        {"range": pa.array(list(runs_by_range), pa.int32()), "run": encoded}
    )
