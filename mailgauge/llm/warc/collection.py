"""Write pages to a WARC collection and fetch them by URL."""

from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    floor,
    least,
    length,
    lit,
    sequence,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailgauge.filesystem import Location, require_paths_absent
from mailgauge.llm.rows import utf8
from mailgauge.llm.warc.index import BLOCK_LINES, search_index, url_key, write_index
from mailgauge.llm.warc.members import EXTENT_COLUMNS, Extent, MemberFolder
from mailgauge.llm.warc.records import (
    Capture,
    resolve_record,
    build_response_record,
    build_revisit_record,
)
from mailgauge.operators.ordering import first_per_group
from mailgauge.operators.skew import salted_lookup_join
from mailgauge.session import register_module_by_value, get_shuffle_partitions
from mailgauge.workspace import materialize, intermediate_table_scope

register_module_by_value(__name__)

_PAGE_COLUMNS = ["page_id", "url", "sha1"]
_FETCH_SCHEMA = (
    "page_id LONG, url STRING, record_type STRING, refers_to LONG, payload_digest STRING, "
    "payload BINARY"
)

_BATCH_ROWS = 256
_BATCH_BYTES = 4 << 20
_DUPLICATES_PER_TASK = 4096

# Records in the same file region of this size are read by one task, in offset order.
_READ_REGION_BYTES = 1 << 20

Row = dict[str, Any]


def write_collection(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write and index one WARC record per row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the highest ``page_id`` (nulls rank lowest)
    becomes the response record, and all others, including duplicates of that row, become revisit
    records. A null URL is stored as ``about:blank`` and can be fetched by looking up null. Raises
    an error if ``path`` already exists.
    """
    spark = pages.sparkSession
    require_paths_absent(spark, path)
    collection_uri = Location(spark, path).qualified()
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build_capture(row: Row, copy_number: int) -> Capture:
        return Capture(row["page_id"], row["url"], row["sha1"], copy_number, warc_date)

    def serialize(row: Row) -> bytes:
        if row["payload"] is not None:
            return build_response_record(
                build_capture(row, row["copy"]), row["payload"]
            )
        return build_revisit_record(
            build_capture(row, row["copy"]),
            build_capture(row["response"], 0),
            row["size"],
        )

    payload = utf8("html")
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        length(payload).alias("size"),
        unhex(sha1(payload)).alias("sha1"),
        # WARC digests use SHA-1, which is open to collision attacks, so deduplicate on SHA-256.
        unhex(sha2(payload, 256)).alias("content"),
    )
    with intermediate_table_scope():
        unique_pages = first_per_group(
            hashed_pages, ["content"], [desc("page_id"), desc("url")]
        )
        responses = _write_records(
            unique_pages.withColumn("copy", lit(0)), collection_uri, serialize
        )
        duplicates = _write_records(
            _duplicate_payload_rows(hashed_pages, responses, min_revisit_bytes),
            collection_uri,
            serialize,
        )
        captures = duplicates.unionByName(responses, allowMissingColumns=True)
        write_index(captures, collection_uri, block_lines)


def fetch_urls(urls: DataFrame, path: str) -> DataFrame:
    """Fetch all captures with the same URL key as any ``url``, returning each capture once.

    Each row contains ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` and
    the full ``payload``, all read from the archives. URLs with no captures produce no rows.
    """
    return _fetch(urls.select(concat(url_key("url"), lit(" ")).alias("prefix")), path)


def fetch_by_url_prefix(urls: DataFrame, path: str) -> DataFrame:
    """Fetch captures like ``fetch_urls``, matching each ``url`` by host and path prefix."""
    return _fetch(urls.select(url_key("url").alias("prefix")), path)


def _duplicate_payload_rows(
    hashed_pages: DataFrame, responses: DataFrame, min_revisit_bytes: int
) -> DataFrame:
    """Return all but the first row per payload, numbering repeats. Revisits have a null payload."""
    is_small = col("size") < min_revisit_bytes
    page_counts = materialize(
        hashed_pages.withColumn("payload", when(is_small, col("payload")))
        .groupBy(*hashed_pages.columns)
        .count()
    )
    response_lookup = responses.select(
        "content",
        struct(*_PAGE_COLUMNS).alias("response"),
        struct(*Extent._fields).alias("original"),
    )
    n_remaining = col("count") - (struct(*_PAGE_COLUMNS) == col("response")).cast("int")
    last_copy = least("count", col("start") + _DUPLICATES_PER_TASK - 1)
    return (
        salted_lookup_join(
            page_counts, response_lookup, "content", struct("page_id", "url")
        )
        .withColumns(
            {"count": n_remaining, "original": when(~is_small, col("original"))}
        )
        .where(col("count") > 0)
        .withColumn(
            "start", explode(sequence(lit(1), "count", lit(_DUPLICATES_PER_TASK)))
        )
        .repartition(*_PAGE_COLUMNS, "start")
        .withColumn("copy", explode(sequence("start", last_copy)))
    )


def _write_records(
    df: DataFrame, collection_uri: str, serialize: Callable[[Row], bytes]
) -> DataFrame:
    """Write one record per row and return the rows with extents in place of payloads.

    The result is materialized so that later actions do not repeat the write.
    """
    schema = StructType(
        [*df.drop("payload").schema, *StructType.fromDDL(EXTENT_COLUMNS)]
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, Row]]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                for row in batch.slice(start, _BATCH_ROWS).to_pylist():
                    yield serialize(row), {**row, "payload": None}

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in MemberFolder(f"{collection_uri}/archives").write(
            iter_records(batches), ".warc.gz"
        ):
            yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    return materialize(df.mapInArrow(write_partition, schema))


def _fetch(prefixes: DataFrame, path: str) -> DataFrame:
    spark = prefixes.sparkSession
    collection_uri = Location(spark, path).qualified()
    schema = to_arrow_schema(StructType.fromDDL(_FETCH_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = MemberFolder(f"{collection_uri}/archives")
        for batch in batches:
            original_extents = batch["original"].to_pylist()
            records = archives.read(
                zip(*batch.select(Extent._fields).to_pydict().values())
            )
            originals = archives.read(
                Extent(**extent) for extent in original_extents if extent
            )
            rows, n_bytes = [], 0
            for record, original_extent in zip(records, original_extents):
                rows.append(
                    resolve_record(record, next(originals) if original_extent else None)
                )
                n_bytes += len(rows[-1]["payload"])
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    region = floor(col("offset") / _READ_REGION_BYTES)
    extents = search_index(prefixes, collection_uri)
    partitioned_extents = extents.repartition(
        get_shuffle_partitions(spark), "filename", region
    )
    return partitioned_extents.sortWithinPartitions("filename", "offset").mapInArrow(
        read_partition, _FETCH_SCHEMA
    )
