"""Tests for file, archive, bundle and table sources. All corrupt inputs are synthetic."""

import gzip
import hashlib
import io
import math
import random
import tarfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from mailgauge import cli, schemas
from mailgauge.operators.parse import parse_messages
from mailgauge.plans import ingest, text
from mailgauge.sources import archives, bundles, tables
from mailgauge.sources.files import read_mail_files
from tests import awkward_mail
from tests.support import (
    frame,
    make_raw_mail,
    make_tar_bytes,
    collect_sorted_tuples,
    write_files,
)

SAMPLE_FILES = {
    "a/1.txt": "To: é\r\n\r\nbody\n",
    "a/100% done/q1+q2/2 b.txt": "same",
    "b/%41.txt": "same",
    "b/latin.txt": b"caf\xe9",
    "b/empty.txt": "",
    "b/3.cat": "x",
    "b/4.TXT": "x",
    "b/5.txt.bak": "x",
}


def test_reads_whole_mail_files_recursively(spark, tmp_path):
    root = write_files(tmp_path / "my mail", SAMPLE_FILES)
    assert collect_sorted_tuples(
        read_mail_files(spark, root, relative_to=root).drop("modified_at")
    ) == [
        ("a/1.txt", "To: é\r\n\r\nbody\n", 15),
        ("a/100% done/q1+q2/2 b.txt", "same", 4),
        ("b/%41.txt", "same", 4),
        ("b/latin.txt", "caf�", 4),
    ]


def test_overlapping_globs_and_paths_are_deduplicated(spark, tmp_path):
    root = write_files(tmp_path, SAMPLE_FILES)
    paths = [f"{root}/a/1.txt", f"{root}/b/[l3]*", f"{root}/*/1.txt"]
    files = read_mail_files(spark, paths, relative_to=root)
    assert collect_sorted_tuples(files, "filename") == [("a/1.txt",), ("b/latin.txt",)]


def test_existing_literal_path_is_not_expanded_as_glob(spark, tmp_path):
    root = write_files(
        tmp_path, {"[Gmail]/2.txt": "x", "G/2.txt": "x", "{a,b}*/3.txt": "x"}
    )
    files = read_mail_files(
        spark, [f"{root}/[Gmail]/2.txt", f"{root}/{{a,b}}*"], relative_to=root
    )
    assert collect_sorted_tuples(files, "filename") == [
        ("[Gmail]/2.txt",),
        ("{a,b}*/3.txt",),
    ]


def test_word_counts_in_line_and_whole_file_modes(spark, tmp_path):
    root = write_files(
        tmp_path, {"one": "I saw\r\nthe  sea I\nsaw", "deep/two": "I\nsaw the sea,"}
    )
    expected_counts = [("I", 3), ("saw", 3), ("sea", 1), ("sea,", 1), ("the", 2)]
    assert (
        collect_sorted_tuples(text.count_words_from_paths(spark, root))
        == expected_counts
    )
    expected_top_words = [("file", 1, "I\nsaw", 2), ("line", 1, "I", 3)]
    assert (
        collect_sorted_tuples(text.find_top_words_from_paths(spark, root, k=1))
        == expected_top_words
    )


def test_compaction_preserves_rows_and_limits_file_count(spark, tmp_path):
    messages = frame(spark, awkward_mail.messages(200)).repartition(30)
    compacted_df = tables.compact_messages(
        messages, str(tmp_path / "t"), max_files=3, cache=True
    )
    assert compacted_df.is_cached
    assert collect_sorted_tuples(compacted_df.unpersist()) == collect_sorted_tuples(
        messages
    )
    assert len(list((tmp_path / "t").glob("*.parquet"))) == 3


@pytest.mark.parametrize(
    "job", [ingest.ingest_mail_files, ingest.compact_messages, ingest.pack_mail_files]
)
def test_existing_output_path_raises_and_is_not_overwritten(
    spark, small_tables, tmp_path, job
):
    write_files(tmp_path, {"keep": "me"})
    with pytest.raises(AnalysisException, match="already exists"):
        job(spark, small_tables, str(tmp_path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["me"]


def build_sparse_archive(extents: str, size: int) -> bytes:
    """Build an archive with one three-byte member whose headers declare it a sparse file."""
    member = tarfile.TarInfo("a.txt")
    member.size, member.pax_headers = 3, {
        "GNU.sparse.map": extents,
        "GNU.sparse.size": str(size),
    }
    return gzip.compress(
        (member.tobuf(tarfile.PAX_FORMAT) + b"abc").ljust(10_240, b"\0")
    )


def test_corrupt_archives_are_quarantined_entirely(spark, tmp_path):
    members = [
        ("d.txt", None),
        ("d.txt/1.txt", b"superseded"),
        ("2.txt", b"caf\xe9\r\n"),
        ("3.txt", b"emptied later"),
        ("4.cat", random.Random(0).randbytes(30_000)),
        ("d.txt/1.txt", b"latest"),
        ("3.txt", b""),
    ]
    tar_bytes = make_tar_bytes(members)
    valid_archive = gzip.compress(tar_bytes)
    long_name_header = tarfile.TarInfo("n" * 200).tobuf(tarfile.GNU_FORMAT)[:1024]
    corrupt_archives = {
        "empty": b"",
        "no gzip": tar_bytes,
        "no tar": gzip.compress(b"just text" * 200),
        "cut short": valid_archive[: len(valid_archive) // 2],
        "checksum lost": valid_archive[:-4],
        "checksum wrong": valid_archive[:-8] + bytes(8),
        "cut between members": gzip.compress(tar_bytes[:1536]),
        "header overwritten": gzip.compress(
            tar_bytes[:1536] + b"x" * 512 + tar_bytes[2048:]
        ),
        "sparse beyond its data": build_sparse_archive("0,999999", 999_999),
        "sparse and enormous": build_sparse_archive("0,3", 1 << 40),
        "enormous beyond its data": build_sparse_archive(f"0,{1 << 40}", 1 << 40),
        "endless long names": gzip.compress(long_name_header * 2000 + tar_bytes),
    }
    uploads = spark.createDataFrame(
        [("sound", valid_archive), *corrupt_archives.items()], schemas.ARCHIVES_SCHEMA
    )
    mail_df, unreadable_df = archives.unpack_archives(uploads, f"{tmp_path}/unpacked")
    assert collect_sorted_tuples(mail_df) == [
        ("sound", "2.txt", 6, "caf�\r\n"),
        ("sound", "d.txt/1.txt", 6, "latest"),
    ]
    assert collect_sorted_tuples(unreadable_df, "archive_name") == [
        (name,) for name in sorted(corrupt_archives)
    ]


def test_oversized_member_does_not_affect_other_members(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "MAX_MEMBER_BYTES", 100)
    members = [
        ("1.txt", b"Subject: first"),
        ("body.txt", b"Subject: long\r\n\r\n" + b"x" * 100),
        ("head.txt", b"Subject: " + b"x" * 100),
        ("2.txt", b"Subject: last"),
    ]
    root = write_files(
        tmp_path / "in", {"a.tar.gz": gzip.compress(make_tar_bytes(members))}
    )
    uploads = archives.read_archive_files(spark, root, root)

    mail_df, unreadable_df = archives.unpack_archives(uploads, f"{tmp_path}/unpacked")
    assert collect_sorted_tuples(mail_df, "raw_text") == [
        ("Subject: first",),
        ("Subject: last",),
    ]
    assert collect_sorted_tuples(unreadable_df, "member_name") == [
        ("body.txt",),
        ("head.txt",),
    ]

    subjects = [("first",), ("last",), ("long",)]
    oversized = [("a.tar.gz", "head.txt", "too large: 109 bytes")]
    mail_df, unreadable_df = archives.ingest_archives(uploads, f"{tmp_path}/ingested")
    assert (
        collect_sorted_tuples(mail_df, "subject"),
        collect_sorted_tuples(unreadable_df),
    ) == (subjects, oversized)

    audit_df = ingest.load_archives_from_paths(spark, root, f"{tmp_path}/out")
    assert collect_sorted_tuples(audit_df, "status", "n_messages") == [("loaded", 3)]
    assert (
        collect_sorted_tuples(tables.read_records(spark, f"{tmp_path}/out"), "subject")
        == subjects
    )
    assert (
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/out/oversized_members.parquet")
        )
        == oversized
    )


def test_extracts_archive_larger_than_one_batch(spark, tmp_path):
    members = [(f"{i}.txt", b"x" * (6 << 20)) for i in range(7)]
    write_files(
        tmp_path,
        {"big.tar.gz": gzip.compress(make_tar_bytes(members), 1), "other.zip": b"x"},
    )
    extracted_df = archives.extract_archive_members(
        archives.read_archive_files(spark, str(tmp_path))
    )
    sizes = collect_sorted_tuples(
        extracted_df.selectExpr("member_name", "length(raw_text) AS size")
    )
    assert sizes == [(name, len(content)) for name, content in members]


def test_archive_jobs_match_tarfile_reference(spark, medium_tables):
    expected = {}
    for row in pq.read_table(f"{medium_tables}/mail_archives.parquet").to_pylist():
        try:
            archive = tarfile.open(
                fileobj=io.BytesIO(gzip.decompress(row["archive_bytes"]))
            )
        except (OSError, EOFError, tarfile.TarError):
            continue
        for member in map(archive.getmember, archive.getnames()):
            if member.isreg() and member.size and member.name.endswith(".txt"):
                content = archive.extractfile(member).read().decode(errors="replace")
                expected[f"{row['archive_name']}/{member.name}"] = content

    unpacked = ingest.unpack_mail_archives(spark, medium_tables).collect()
    actual = sorted(
        (f"{row.archive_name}/{row.member_name}", row.raw_text) for row in unpacked
    )
    assert actual == sorted(expected.items())
    expected_df = parse_messages(make_raw_mail(spark, expected))
    assert collect_sorted_tuples(
        ingest.ingest_mail_archives(spark, medium_tables)
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize(
    "sizes",
    [
        [],
        [1],
        [2] * 900,
        [161] * 9,
        [320] * 5,
        [1, 5, 20, 21, 160, 319, 320, 321, 2000] * 5,
    ],
    ids=["none", "one", "tiny", "over half", "exactly full", "mixed"],
)
def test_bundles_round_trip_within_size_and_count_limits(spark, tmp_path, sizes):
    max_bytes = 320
    texts = {
        f"{n}.txt": "é" * (size // 2) + "x" * (size % 2) for n, size in enumerate(sizes)
    }
    bundles.write_bundles(make_raw_mail(spark, texts), f"{tmp_path}/b", max_bytes)
    rows = bundles.read_bundles(spark, f"{tmp_path}/b").collect()

    assert sorted((row.filename, row.raw_text) for row in rows) == sorted(texts.items())
    sizes_by_bundle = defaultdict(list)
    for row in rows:
        sizes_by_bundle[row.bundle].append(len(row.raw_text.encode()))
    assert all(
        sum(file_sizes) <= max_bytes or len(file_sizes) == 1
        for file_sizes in sizes_by_bundle.values()
    )
    assert len(sizes_by_bundle) <= 2 * math.ceil(sum(sizes) / max_bytes)
    assert len(list(tmp_path.rglob("*.parquet"))) <= 8


def test_manifest_lists_size_and_checksum_of_every_file(spark, awkward_tables):
    texts = collect_sorted_tuples(
        tables.read_raw_mail(spark, awkward_tables), "filename", "raw_text"
    )
    assert collect_sorted_tuples(
        ingest.pack_mail_files(spark, awkward_tables).drop("bundle")
    ) == [
        (name, len(raw.encode()), hashlib.sha256(raw.encode()).hexdigest())
        for name, raw in texts
    ]


def test_load_archives_saves_messages_and_records_each_upload_status(spark, tmp_path):
    complete_message = b"From: a\nTo: b\nSubject: s\nDate: 1 Jan 2024 10:00 +0000"
    valid_archive = gzip.compress(
        make_tar_bytes([("1.txt", complete_message), ("d/2.txt", b"a note")])
    )
    no_mail = gzip.compress(make_tar_bytes([("1.cat", complete_message)]))
    truncated = valid_archive[:40]
    uploads = {
        "a": valid_archive,
        "b": valid_archive,
        "c": truncated,
        "d": truncated,
        "é %41+": b"",
        "f": no_mail,
    }
    files = {f"{name}.tar.gz": data for name, data in uploads.items()}
    root = write_files(tmp_path / "in box", files)
    cli.main(["load-archives", root, "--output", f"{tmp_path}/out"])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/load_record.parquet")
    ) == [
        ("a.tar.gz", len(valid_archive), "loaded", None, 2, 1),
        ("b.tar.gz", len(valid_archive), "repeat", "a.tar.gz", 0, 0),
        ("c.tar.gz", 40, "damaged", None, 0, 0),
        ("d.tar.gz", 40, "damaged", None, 0, 0),
        ("f.tar.gz", len(no_mail), "loaded", None, 0, 0),
        ("é %41+.tar.gz", 0, "damaged", None, 0, 0),
    ]
    saved_df = tables.read_records(spark, f"{tmp_path}/out")
    assert collect_sorted_tuples(saved_df, "filename") == [
        ("a.tar.gz/1.txt",),
        ("a.tar.gz/d/2.txt",),
    ]
    with pytest.raises(FileExistsError):
        ingest.load_archives_from_paths(spark, f"{root}/[ab]*", f"{tmp_path}/out")


def test_directory_tree_is_packed_loaded_and_reconciled(spark, tmp_path):
    root = write_files(tmp_path / "tree", SAMPLE_FILES | {"top.txt": "To: a, b"})
    outputs = f"{tmp_path}/bundles", f"{tmp_path}/messages"
    assert collect_sorted_tuples(
        ingest.load_packed_from_paths(spark, f"{root}/*", *outputs, max_bytes=10)
    ) == [
        ("", 1, 8, 1, 2, 1),
        ("a", 1, 15, 1, 1, 1),
        ("a/100% done/q1+q2", 1, 4, 1, 0, 1),
        ("b", 2, 10, 2, 0, 2),
    ]
    cli.main(
        [
            "pack",
            f"{root}/b",
            "--bundles",
            f"{tmp_path}/b2",
            "--output",
            f"{tmp_path}/m2",
        ]
    )
    saved_df = tables.read_messages(spark, f"{tmp_path}/m2")
    assert collect_sorted_tuples(saved_df, "filename") == [("%41.txt",), ("latin.txt",)]
