"""Read gzip-compressed tar archives of mail files and extract them on the executors."""

import gzip
import io
import tarfile
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import IO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, isnull, when
from pyspark.sql.pandas.types import from_arrow_schema

from mailgauge.operators.parse import MAIL_SUFFIX, parse_messages
from mailgauge.schemas import MESSAGE_COLUMNS
from mailgauge.session import register_module_by_value
from mailgauge.sources.files import Paths, read_whole_files

register_module_by_value(__name__)

_EXTRACTED_SCHEMA = pa.schema(
    {
        "archive_name": pa.string(),
        "member_name": pa.string(),
        "n_bytes": pa.int64(),
        "raw_text": pa.string(),
        "problem": pa.string(),
    }
)
_ERROR_COLUMNS = ("archive_name", "member_name", "problem")
_BATCH_BYTES = 16 << 20

ARCHIVE_SUFFIX = ".tar.gz"

# Each member becomes one row. A larger one could run a task out of memory and fail the job.
MAX_MEMBER_BYTES = 256 << 20


class UnpackResult(NamedTuple):
    """The tables saved in ``<path>/output=mail`` and ``<path>/output=unreadable``."""

    mail: DataFrame
    unreadable: DataFrame


def read_archive_files(
    spark: SparkSession, paths: Paths, relative_to: str | None = None
) -> DataFrame:
    """Read ``.tar.gz`` files from a folder, glob or list of paths, one row per archive."""
    files = read_whole_files(spark, paths, ARCHIVE_SUFFIX, relative_to)
    return files.toDF("archive_name", "archive_bytes")


def extract_archive_members(archives: DataFrame, need_bodies: bool = True) -> DataFrame:
    """Return one row per mail file in valid archives, and one ``problem`` row per corrupt archive.

    Duplicate member names within an archive resolve to the last occurrence. A corrupt archive
    yields no mail, even for members that precede the corruption.

    A mail file larger than ``MAX_MEMBER_BYTES`` yields a ``problem`` instead of its text. If
    ``need_bodies`` is false, its headers are returned as the text unless they also exceed the limit.
    """
    inputs = archives.select("archive_name", "archive_bytes")
    return inputs.mapInArrow(
        partial(_extract_batches, need_bodies), from_arrow_schema(_EXTRACTED_SCHEMA)
    )


def unpack_archives(archives: DataFrame, path: str) -> UnpackResult:
    """Save the extracted mail files as a table, along with a table of read errors."""
    columns = ("archive_name", "member_name", "n_bytes", "raw_text")
    return _save_outputs(extract_archive_members(archives), columns, path)


def ingest_archives(archives: DataFrame, path: str) -> UnpackResult:
    """Like ``unpack_archives``, but save parsed messages named ``<archive>/<member>``."""
    return _save_outputs(parse_archives(archives), MESSAGE_COLUMNS, path)


def parse_archives(archives: DataFrame) -> DataFrame:
    """Like ``extract_archive_members``, but return parsed messages instead of raw mail."""
    filename = concat_ws("/", "archive_name", "member_name")
    raw_mail = extract_archive_members(archives, need_bodies=False).withColumn(
        "filename", filename
    )
    return parse_messages(raw_mail, keep=_ERROR_COLUMNS)


def _save_outputs(
    extracted: DataFrame, mail_columns: Sequence[str], path: str
) -> UnpackResult:
    """Save both outputs in one partitioned write, so each archive is extracted only once."""
    output = when(isnull("problem"), "mail").otherwise("unreadable")
    labeled = extracted.withColumn("output", output)
    labeled.write.mode("errorifexists").partitionBy("output").parquet(path)
    saved = extracted.sparkSession.read.schema(labeled.schema).parquet(path)
    return UnpackResult(
        mail=saved.where("output = 'mail'").select(*mail_columns),
        unreadable=saved.where("output = 'unreadable'").select(*_ERROR_COLUMNS),
    )


def _extract_batches(
    need_bodies: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield members in size-bounded batches, regardless of an archive's uncompressed size."""
    rows, n_bytes = [], 0
    for batch in batches:
        for name, content in zip(*batch.columns, strict=True):
            for row in _extract_archive(content.as_py(), need_bodies):
                rows.append({"archive_name": name.as_py(), **row})
                n_bytes += row.get("n_bytes", 0)
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _EXTRACTED_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _EXTRACTED_SCHEMA)


def _extract_archive(content: bytes, need_bodies: bool) -> Iterator[dict]:
    """Validate the archive and all its mail files, then extract their text in a second pass."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
        try:
            archive = tarfile.TarFile(
                fileobj=stream, encoding="utf-8", errors="replace"
            )
            members = {
                member.name: _validate_member(archive, member) for member in archive
            }
            _validate_end_marker(stream, archive.offset)
        # Malicious headers can make tarfile raise many exception types, including RecursionError.
        except Exception as error:
            yield {"problem": f"{type(error).__name__}: {error}"}
            return
        for member in sorted(
            filter(_is_mail, members.values()), key=lambda member: member.offset
        ):
            yield {
                "member_name": member.name,
                **_read_mail(archive, member, need_bodies),
            }


def _read_mail(
    archive: tarfile.TarFile, member: tarfile.TarInfo, need_bodies: bool
) -> dict:
    file = archive.extractfile(member)
    if member.size <= MAX_MEMBER_BYTES:
        return {
            "n_bytes": member.size,
            "raw_text": file.read().decode(errors="replace"),
        }
    if not need_bodies and (headers := _read_headers(file)):
        return {"n_bytes": len(headers), "raw_text": headers.decode(errors="replace")}
    return {"problem": f"too large: {member.size} bytes"}


def _read_headers(file: IO[bytes]) -> bytearray | None:
    """Read through the first blank line, or return None if not found in ``MAX_MEMBER_BYTES``."""
    headers = bytearray()
    while line := file.readline(MAX_MEMBER_BYTES - len(headers)):
        headers += line
        if line in (b"\n", b"\r\n"):
            return headers
    return None


def _is_mail(member: tarfile.TarInfo) -> bool:
    return member.isreg() and member.size > 0 and member.name.endswith(MAIL_SUFFIX)


def _validate_member(
    archive: tarfile.TarFile, member: tarfile.TarInfo
) -> tarfile.TarInfo:
    if member.size < 0 or archive.offset < member.offset_data:
        raise tarfile.ReadError("a member has a negative size")
    # Seeking to the next header already validates a member stored contiguously before it.
    is_contiguous = (
        not member.issparse() and member.offset_data + member.size <= archive.offset
    )
    if _is_mail(member) and not is_contiguous:
        file = archive.extractfile(member)
        stored_bytes = (
            sum(size for _, size in member.sparse) if member.issparse() else member.size
        )
        if member.size <= MAX_MEMBER_BYTES:
            file.read()
        elif member.offset_data + stored_bytes > archive.offset:
            raise tarfile.ReadError("a member claims more bytes than it holds")
        else:
            _read_headers(file)
    return member


def _validate_end_marker(stream: gzip.GzipFile, end_of_members: int) -> None:
    # tarfile treats a corrupt header as EOF, and gzip only verifies its checksum at end of stream.
    while chunk := stream.read(io.DEFAULT_BUFFER_SIZE):
        if chunk.strip(b"\0"):
            raise tarfile.ReadError("data after the last readable member")
    if stream.tell() < end_of_members + tarfile.BLOCKSIZE:
        raise tarfile.ReadError("no end-of-archive marker")
