"""Distributed listing and reading of folder trees, so no single process holds the full listing.

The listing is a DataFrame. Each iteration distributes the pending folders across tasks and
materializes their entries. Files are then repartitioned, so even one folder is read in parallel.
"""

import glob
import posixpath
import re
from collections.abc import Iterable, Iterator, Sequence
from fnmatch import fnmatchcase
from functools import cache, partial, reduce
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, make_valid_utf8, timestamp_millis

from mailgauge.filesystem import Location
from mailgauge.session import register_module_by_value
from mailgauge.sources.stores import LOCAL_SCHEME, Entry, Store, can_open, open_store
from mailgauge.workspace import materialize, cleanup_intermediate_tables

register_module_by_value(__name__)

GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")

# Number of folders a task traverses before deferring the rest to the next iteration.
FOLDERS_PER_TASK = 1000

_TASKS_PER_CORE = 2

# Target bytes per read task. Each file adds a fixed open cost to its size.
_TASK_BYTES = 128 << 20
_FILE_OPEN_COST_BYTES = 8 << 10

_BATCH_ROWS = 10_000
_BATCH_BYTES = 8 << 20

_ROOT_PATTERN = re.compile(r"(?:([A-Za-z][\w+.-]*:(?://[^/]*)?)?(?:/|\Z))?")
_INNERMOST_BRACES = re.compile(r"(?<!\\)\{((?:\\.|[^\\{}])*)\}")

# Names ignored by Spark's built-in file sources.
_HIDDEN_FILE_PATTERN = re.compile(rb"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)

_LISTING_SCHEMA = pa.schema(
    {
        "given": pa.string(),
        "store": pa.string(),
        "path": pa.binary(),
        "patterns": pa.list_(pa.string()),
        "kind": pa.string(),
        "length": pa.int64(),
        "modified_ms": pa.int64(),
    }
)


class SearchRoot(NamedTuple):
    """The base path to search for the input path ``given``, with one pattern per glob level."""

    given: str
    store: str
    path: bytes
    patterns: list[str]


def resolve_search_roots(spark: SparkSession, paths: Sequence[str]) -> list[SearchRoot]:
    """Resolve files, folders and globs to search roots. Existing paths are treated literally."""
    qualify = cache(lambda root: Location(spark, root or ".").qualified())

    def build_search_root(input_path: str, path: str, is_glob: bool) -> SearchRoot:
        root = _ROOT_PATTERN.match(path)[0]
        parts = posixpath.normpath(path.removeprefix(root).lstrip("/")).split("/")
        glob_indices = (
            i for i, part in enumerate(parts) if is_glob and GLOB_CHARACTER.search(part)
        )
        n_literal = next(glob_indices, len(parts))
        store = _ROOT_PATTERN.match(qualify(root))[1]
        base_path = posixpath.join(
            "/", qualify(root).removeprefix(store), *parts[:n_literal]
        )
        patterns = [_as_fnmatch(part) for part in parts[n_literal:]]
        return SearchRoot(
            input_path, store, posixpath.normpath(base_path).encode(), patterns
        )

    roots = []
    for input_path in paths:
        if not input_path:
            raise ValueError("a path must not be empty")
        if (
            GLOB_CHARACTER.search(input_path)
            and not Location(spark, input_path).exists()
        ):
            roots += [
                build_search_root(input_path, path, is_glob=True)
                for path in _expand_braces(input_path)
            ]
        else:
            roots.append(build_search_root(input_path, input_path, is_glob=False))
    return roots


def tasks_can_open(spark: SparkSession, starts: Sequence[SearchRoot]) -> bool:
    """Check if a task can open every store directly. Some require Spark's built-in file sources."""
    remote = sorted({root.store for root in starts} - {LOCAL_SCHEME})
    return not remote or all(
        spark.sparkContext.parallelize(remote, 1).map(can_open).collect()
    )


@cleanup_intermediate_tables
def read_trees(
    spark: SparkSession, starts: Sequence[SearchRoot], suffix: str
) -> DataFrame:
    """Read each file with the suffix once, including empty files, using the ``binaryFile`` schema.

    Raise ``AnalysisException`` if a path does not exist or a glob has no matches.
    """
    least_tasks = spark.sparkContext.defaultParallelism * _TASKS_PER_CORE
    files = materialize(_list_files(spark, starts, suffix, least_tasks))
    n_files, cost = files.agg(
        count("*"), F.sum(col("length") + _FILE_OPEN_COST_BYTES)
    ).first()
    n_tasks = min(n_files, max(least_tasks, cost // _TASK_BYTES)) if n_files else 1
    schema = (
        "store STRING, path BINARY, length BIGINT, modified_ms BIGINT, content BINARY"
    )
    return (
        files.repartition(n_tasks)
        .mapInArrow(_with_contents, schema)
        .select(
            concat("store", make_valid_utf8(col("path").cast("string"))).alias("path"),
            timestamp_millis("modified_ms").alias("modificationTime"),
            F.length("content").cast("long").alias("length"),
            "content",
        )
    )


def _list_files(
    spark: SparkSession, starts: Sequence[SearchRoot], suffix: str, least_tasks: int
) -> DataFrame:
    walk = partial(_list_batches, suffix=suffix.encode(), n_folders=FOLDERS_PER_TASK)
    roots = spark.createDataFrame(
        pa.Table.from_pylist([s._asdict() for s in starts], _LISTING_SCHEMA)
    )
    pending = roots
    n_pending = len(starts)
    listings = [roots.limit(0)]
    while n_pending:
        n_tasks = min(n_pending, max(least_tasks, n_pending // FOLDERS_PER_TASK))
        listings.append(
            materialize(pending.repartition(n_tasks).mapInArrow(walk, roots.schema))
        )
        pending = listings[-1].filter("kind = 'folder'")
        n_pending = pending.count()

    listing = reduce(lambda acc, df: acc.union(df), listings)
    matches = listing.filter("kind = 'match'").select("given").distinct()
    matched_paths = {row.given for row in matches.collect()}
    if missing := next(
        (root for root in starts if root.given not in matched_paths), None
    ):
        raise AnalysisException(
            f"[PATH_NOT_FOUND] Path does not exist: {missing.given}."
        )
    files = listing.filter("kind = 'file'").select(
        "store", "path", "length", "modified_ms"
    )
    return files.dropDuplicates(["store", "path"])


def _list_batches(
    batches: Iterable[pa.RecordBatch], suffix: bytes, n_folders: int
) -> Iterator[pa.RecordBatch]:
    rows = _walk(
        (row for batch in batches for row in batch.to_pylist()), suffix, n_folders
    )
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, _LISTING_SCHEMA)


def _walk(starts: Iterable[dict], suffix: bytes, n_folders: int) -> Iterator[dict]:
    """Yield each matching ``file``, each deferred ``folder``, and the first ``match`` per input."""
    get_store = cache(open_store)
    matched_paths = set()
    for root in starts:
        store = get_store(root["store"])
        pending = [(store.at(root["path"]), root["patterns"])]
        while pending:
            entries, patterns = pending.pop()
            for entry in entries:
                row = {**root, **entry._asdict(), "patterns": patterns}
                if not patterns and root["given"] not in matched_paths:
                    matched_paths.add(root["given"])
                    yield {**row, "kind": "match"}
                if not entry.is_folder:
                    if (
                        not patterns
                        and entry.path.endswith(suffix)
                        and _is_visible(entry)
                    ):
                        yield {**row, "kind": "file"}
                elif (n_folders := n_folders - 1) >= 0 or entry.path == root["path"]:
                    pending.append(
                        (_list_children(store, entry.path, patterns), patterns[1:])
                    )
                else:
                    yield {**row, "kind": "folder"}


def _list_children(
    store: Store, folder: bytes, patterns: Sequence[str]
) -> Iterator[Entry]:
    def matches_pattern(entry: Entry) -> bool:
        return fnmatchcase(
            posixpath.basename(entry.path).decode(errors="replace"), patterns[0]
        )

    return filter(matches_pattern if patterns else _is_visible, store.inside(folder))


def _is_visible(entry: Entry) -> bool:
    return not _HIDDEN_FILE_PATTERN.fullmatch(posixpath.basename(entry.path))


def _with_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    get_store = cache(open_store)
    for batch in batches:
        for files in _split_by_size(batch):
            locations = zip(
                files["store"].to_pylist(), files["path"].to_pylist(), strict=True
            )
            contents = pa.array(
                [get_store(store).read(path) for store, path in locations], pa.binary()
            )
            yield files.append_column("content", contents)


def _split_by_size(files: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices whose files total at most ``_BATCH_BYTES``; oversized files get their own."""
    start, n_bytes = 0, 0
    for index, length in enumerate(files["length"].to_pylist()):
        if index > start and n_bytes + length > _BATCH_BYTES:
            yield files[start:index]
            start, n_bytes = index, 0
        n_bytes += length
    yield files[start:]


def _expand_braces(path: str) -> list[str]:
    """Expand ``{a,b}`` alternatives into separate globs."""
    if not (braces := _INNERMOST_BRACES.search(path)):
        return [path]
    prefix = path[: braces.start()]
    suffix = path[braces.end() :]
    choices = (prefix + choice + suffix for choice in re.split(r"(?<!\\),", braces[1]))
    return sorted(
        {expanded for choice in choices for expanded in _expand_braces(choice)}
    )


def _as_fnmatch(name: str) -> str:
    """Convert a Hadoop glob's backslash escapes and caret negation to ``fnmatch`` syntax."""
    return re.sub(
        r"\\(.)|\[\^", lambda match: glob.escape(match[1]) if match[1] else "[!", name
    )
