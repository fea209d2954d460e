"""Two-level capture index: compressed blocks of sorted lines, plus a sparse block directory.

Each line holds a URL key and the record's location as JSON. A lookup does a binary search of the
directory, one range read per block, and a binary search within the block. Long keys that the
truncated directory keys cannot distinguish are resolved by sorting them together with the blocks'
full boundary lines.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import islice
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    split,
    struct,
    to_json,
    trim,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailgauge.llm.warc.members import EXTENT_COLUMNS, Extent, MemberFolder
from mailgauge.operators.ordering import number_rows
from mailgauge.session import register_module_by_value
from mailgauge.workspace import materialize

register_module_by_value(__name__)

BLOCK_LINES = 1000

# The directory is broadcast, so its size must be bounded. The block size grows to keep the block
# count within this limit (plus one per file), and each block's first and last lines are truncated.
MAX_BLOCKS = 1 << 19
_DIRECTORY_KEY_CHARS = 80

_CAPTURE_SCHEMA = f"{EXTENT_COLUMNS}, original STRUCT<{EXTENT_COLUMNS}>"
_DIRECTORY_SCHEMA = f"first_key STRING, last_key STRING, {EXTENT_COLUMNS}"
_SAVED_DIRECTORY_SCHEMA = f"{_DIRECTORY_SCHEMA}, first_line STRING, last_line STRING"

# Keys omit the scheme, user info and "www.". Capture groups: host, port, and path with query.
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^:/?#]*)(:\d+)?([^#]*)"


def url_key(url: Column | str) -> Column:
    """Build a SURT-style key so that URLs from the same site sort together.

    For example, ``https://blog.Example.com/a?b#c`` becomes ``com,example,blog)/a?b``. Any string is
    accepted, and null is treated as an empty string. Keys never contain whitespace.
    """
    lowercase_url = lower(trim(coalesce(url, lit(""))))
    escaped_url = regexp_replace(lowercase_url, r"[\x00-\x20]", "%20")
    host, port, path_and_query = (
        regexp_extract(escaped_url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        when(port.isin(":80", ":443"), "").otherwise(port),
        regexp_replace(path_and_query, "^/?", ")/"),
    )


def write_index(
    captures: DataFrame, collection_uri: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write the index for materialized rows of ``url``, record extent and ``original`` extent."""
    block_lines = max(block_lines, ceil(captures.count() / MAX_BLOCKS))
    schema = to_arrow_schema(StructType.fromDDL(_SAVED_DIRECTORY_SCHEMA))

    def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, dict]]:
        lines = (line for batch in batches for line in batch["line"].to_pylist())
        while block := list(islice(lines, block_lines)):
            first_key, last_key = (
                line[:_DIRECTORY_KEY_CHARS] for line in (block[0], block[-1])
            )
            boundary_lines = {"first_line": block[0], "last_line": block[-1]}
            yield "\n".join([*block, ""]).encode(), {
                "first_key": first_key,
                "last_key": last_key,
                **boundary_lines,
            }

    def write_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in MemberFolder(f"{collection_uri}/index").write(
            iter_blocks(batches), ".cdxj.gz"
        ):
            yield pa.RecordBatch.from_pylist(entries, schema)

    location_json = to_json(struct(*Extent._fields, "original"))
    lines = captures.select(concat_ws(" ", url_key("url"), location_json).alias("line"))
    directory = lines.orderBy("line").mapInArrow(write_blocks, _SAVED_DIRECTORY_SCHEMA)
    directory.write.mode("errorifexists").parquet(f"{collection_uri}/directory")


def search_index(prefixes: DataFrame, collection_uri: str) -> DataFrame:
    """Return one row of extents per capture whose index line starts with any ``prefix``.

    A key followed by a space matches one URL. A partial key matches a path prefix, host or domain.
    """
    spark = prefixes.sparkSession
    directory_df = spark.read.schema(_SAVED_DIRECTORY_SCHEMA).parquet(
        f"{collection_uri}/directory"
    )
    blocks = directory_df.drop("first_line", "last_line").toArrow()
    broadcast_directory = spark.sparkContext.broadcast(
        blocks.sort_by(
            [("first_key", "ascending"), ("last_key", "ascending")]
        ).to_pydict()
    )

    @arrow_udf("first INT, last INT")
    def find_block_ranges(prefix_batch: pa.Array) -> pa.Array:
        ranges = [
            _block_range(broadcast_directory.value, prefix)
            for prefix in prefix_batch.to_pylist()
        ]
        return pa.array(ranges, pa.struct({"first": pa.int32(), "last": pa.int32()}))

    def search_block(lookups: pa.Table) -> pa.Table:
        block_index = lookups["block"][0].as_py()
        extent = Extent(
            *(broadcast_directory.value[name][block_index] for name in Extent._fields)
        )
        [content] = MemberFolder(f"{collection_uri}/index").read([extent])
        lines = content.decode().split("\n")[:-1]
        match_indices = {
            i
            for prefix in lookups["prefix"].to_pylist()
            for i in _find_prefix_range(lines, prefix)
        }
        locations = [lines[i].partition(" ")[2] for i in match_indices]
        return pa.table({"where": pa.array(locations, pa.string())})

    first_block = col("first")
    last_block = col("last")
    ranges = (
        prefixes.select("prefix")
        .distinct()
        .withColumn("blocks", find_block_ranges("prefix"))
    )
    ranges = ranges.select("prefix", "blocks.*")
    if _has_truncated_key_overlap(broadcast_directory.value):
        ranges = materialize(ranges)
        is_ambiguous = (length("prefix") > _DIRECTORY_KEY_CHARS) & (
            first_block < last_block
        )
        ranges = ranges.where(~is_ambiguous).unionByName(
            _exact_block_ranges(ranges.where(is_ambiguous), directory_df)
        )
    return (
        ranges.withColumn(
            "block",
            explode(when(first_block <= last_block, sequence(first_block, last_block))),
        )
        .groupBy("block")
        .applyInArrow(search_block, "where STRING")
        .select(inline(array(from_json("where", _CAPTURE_SCHEMA))))
    )


def _block_range(directory: dict[str, list], prefix: str) -> tuple[int, int]:
    """Return the indices of the first and last blocks that may contain lines with the prefix."""
    prefix = prefix[:_DIRECTORY_KEY_CHARS]
    first_block = _find_prefix_range(directory["last_key"], prefix).start
    return first_block, _find_prefix_range(directory["first_key"], prefix).stop - 1


def _has_truncated_key_overlap(directory: dict[str, list]) -> bool:
    """Check whether any adjacent blocks share the same truncated key at their boundary."""
    boundary_keys = zip(directory["last_key"], directory["first_key"][1:])
    return any(
        last_key == next_key and " " not in last_key
        for last_key, next_key in boundary_keys
    )


def _exact_block_ranges(prefixes: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute ``_block_range`` from full lines, sorting two rows per prefix and two per block.

    A range starts after the blocks whose last line sorts before the prefix, and ends at the last
    block whose first line sorts before the prefix's upper bound.
    """

    def prefix_upper_bound(column_name: str) -> Column:
        # 0xFF never occurs in UTF-8, so the result sorts after every string with this prefix.
        return concat(col(column_name).cast("binary"), lit(b"\xff"))

    def count_blocks_before(search_key: Column, boundary: Column) -> DataFrame:
        sort_keys = prefixes.select("prefix", search_key.alias("at")).unionByName(
            directory.select(boundary.alias("at")), allowMissingColumns=True
        )
        numbered_keys = number_rows(
            sort_keys, ["at", asc_nulls_last("prefix")], "place"
        )
        ranked_prefixes = number_rows(
            numbered_keys.where(isnotnull("prefix")).drop("at"), ["place"], "rank"
        )
        return ranked_prefixes.select(
            "prefix", (col("place") - col("rank")).cast("int").alias("n")
        )

    # If the directory has no full lines, fall back to the widest bounds its truncated keys allow.
    lower_bound = coalesce("first_line", "first_key").cast("binary")
    upper_bound = coalesce(
        col("last_line").cast("binary"), prefix_upper_bound("last_key")
    )
    first_blocks = count_blocks_before(
        col("prefix").cast("binary"), upper_bound
    ).withColumnRenamed("n", "first")
    last_blocks = count_blocks_before(prefix_upper_bound("prefix"), lower_bound).select(
        "prefix", (col("n") - 1).alias("last")
    )
    return first_blocks.join(last_blocks, "prefix")


def _find_prefix_range(sorted_texts: list[str], prefix: str) -> range:
    """Return the index range of strings with the prefix, or an empty range at its insertion point."""
    start = bisect_left(sorted_texts, prefix)
    return range(
        start,
        bisect_right(sorted_texts, prefix, start, key=lambda text: text[: len(prefix)]),
    )
