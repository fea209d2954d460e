"""Shared test data builders and assertion helpers."""

import io
import tarfile
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailgauge import schemas
from mailgauge.filesystem import Location


class Stopped(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def fail_at_commit(number: int) -> Iterator[None]:
    """Fail a job at commit ``number`` (1-based), after writing the data but before the marker."""
    commit_counter = count(1)
    create_empty = Location.create_empty

    def commit_or_fail(location: Location) -> None:
        if next(commit_counter) == number:
            raise Stopped
        create_empty(location)

    with mock.patch.object(Location, "create_empty", commit_or_fail):
        yield


@contextmanager
def capture_written_dataframes() -> Iterator[list[DataFrame]]:
    """Capture DataFrames written in this context, keeping intermediate files so each can be rerun."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def capture_write(writer: DataFrameWriter, df: DataFrame) -> None:
        written_dfs.append(df)
        original_init(writer, df)

    with (
        mock.patch.object(DataFrameWriter, "__init__", capture_write),
        mock.patch.object(Location, "remove"),
    ):
        yield written_dfs


def message(filename, sender, recipients, sent_ms, subject="x", **overrides) -> dict:
    """Build a row for the messages table."""
    return {
        "filename": filename,
        "sender": sender,
        "recipients": list(recipients),
        "sent_ms": sent_ms,
        "tz_offset_min": None,
        "sent_day": None,
        "subject": subject,
        "defects": [],
        **overrides,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[dict], schema=schemas.MESSAGES_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_raw_mail(spark: SparkSession, texts: dict[str, str]) -> DataFrame:
    """Build a raw mail DataFrame from a mapping of filename to text."""
    rows = ({"filename": name, "raw_text": text} for name, text in texts.items())
    return frame(spark, rows, schemas.RAW_MAIL_SCHEMA)


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=_nulls_first_key
    )


def approx_tuple(values: Iterable, rel: float) -> tuple:
    """Return a tuple that matches numbers within relative tolerance ``rel`` and strings exactly."""
    return tuple(
        value if isinstance(value, str) else pytest.approx(value, rel)
        for value in values
    )


def write_files(folder: Path, texts: dict[str, str | bytes]) -> str:
    for name, text in texts.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode() if isinstance(text, str) else text)
    return str(folder)


def read_text_output(folder: Path) -> str:
    """Concatenate the part files of a text output in filename order."""
    return "".join(part.read_bytes().decode() for part in sorted(folder.glob("part-*")))


def make_tar_bytes(members: Iterable[tuple[str, bytes | None]]) -> bytes:
    """Build an uncompressed tar archive. Members with ``None`` content become directories."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in members:
            entry = tarfile.TarInfo(name)
            entry.type = tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            entry.size = len(content or b"")
            archive.addfile(entry, io.BytesIO(content or b""))
    return buffer.getvalue()


def database(data_dir: str, **results: DataFrame) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with a view for each table in ``data_dir`` and each result."""
    # Disable the temp directory so DuckDB cannot spill into the working directory.
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in schemas.TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    for name, result in results.items():
        connection.register(name, result.toArrow())
    return connection


def score(metric_sql: str, result: DataFrame, data_dir: str) -> float:
    """Run a ``scores_sql`` metric query against ``result`` and return its scalar value."""
    return database(data_dir, result=result).sql(metric_sql).fetchall()[0][0]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns and multiset of rows as the SQL query."""
    expected = database(data_dir).sql(sql).to_arrow_table()
    assert result.columns == expected.column_names
    assert _to_multiset(result.toArrow()) == _to_multiset(expected)


def _to_multiset(table: pa.Table) -> Counter:
    return Counter(_to_hashable(row) for row in table.to_pylist())


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.9e}") if isinstance(value, float) else value


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
