"""Test WARC collection round trips and index lookups. All pages are synthetic."""

import base64
import gzip
import hashlib
import re
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from mailgauge.llm import queries
from mailgauge.llm.warc import members, records
from mailgauge.llm.warc.collection import (
    fetch_by_url_prefix,
    fetch_urls,
    write_collection,
)
from mailgauge.llm.warc.index import url_key
from tests.llm import corpus
from tests.llm.corpus import to_multiset, table

PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"
CRAWL_TIME = datetime(2024, 5, 6, tzinfo=UTC)
LONG_URL = "http://long.test/" + "x" * 200
SITE_PAGES = [
    *(
        (n, f"https://h{n % 7}.site.test/é/{n}", f"<p>page {n % 50}")
        for n in range(200)
    ),
    *((n, "http://busy.test/", "<p>") for n in range(200, 260)),
    *((n, f"{LONG_URL}{n}", None) for n in range(260, 290)),
]


@pytest.fixture(scope="module")
def collection(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "a collection"
    pages = corpus.with_conflicting_columns(
        table(spark, SITE_PAGES, PAGES_SCHEMA), "payload", "offset"
    )
    write_collection(pages, str(folder), CRAWL_TIME, min_revisit_bytes=4, block_lines=8)
    return folder


def test_pages_round_trip_as_response_or_revisit_records(spark, tmp_path):
    edge_case_html = "é\r\n\r\nWARC/1.1\r\n\x00"
    long_html = corpus.generate_text(200_000, 0)
    cases = [
        ((1, "http://a.test/", edge_case_html), "revisit", 9),
        ((9, "http://a.test/", edge_case_html), "response", None),
        ((9, "http://a.test/", edge_case_html), "revisit", 9),
        ((9, None, edge_case_html), "revisit", 9),
        ((None, "not a url\r\nWARC-Type: x \u2028", edge_case_html), "revisit", 9),
        ((2, None, None), "revisit", 3),
        ((3, "", ""), "response", None),
        ((3, "http://[::1]:8080/#x", long_html), "response", None),
        ((None, None, "nameless"), "response", None),
        ((None, None, "nameless"), "revisit", None),
    ]
    expected = []
    for (page_id, _, html), *expected_fields in cases:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *expected_fields))
    data_dir = corpus.write_tables(
        tmp_path, pages=corpus.arrow([case[0] for case in cases], PAGES_SCHEMA)
    )
    assert to_multiset(queries.archive_round_trip(spark, data_dir)) == to_multiset(
        expected
    )


def test_url_lookup_returns_exactly_the_matching_captures(spark, collection):
    urls = [
        "HTTP://www.h3.site.test:80/é/3#top",
        "h3.site.test/é/3",
        "busy.test",
        f"{LONG_URL}277",
    ]
    urls += ["http://a.a/", "http://z.zz/", "https://h3.site.test/é/", None]
    captures = fetch_urls(table(spark, zip(urls), "url STRING"), str(collection))
    expected = [(3, "revisit", 153, b"<p>page 3"), (277, "response", None, b"")]
    expected += [(n, "response", None, b"<p>") for n in range(200, 260)]
    assert to_multiset(
        captures["page_id", "record_type", "refers_to", "payload"]
    ) == to_multiset(expected)


def test_prefix_lookup_returns_each_host_capture_once(spark, collection):
    urls = table(spark, [("h2.site.test",), ("h2.site.test/é",)], "url STRING")
    assert to_multiset(
        fetch_by_url_prefix(urls, str(collection)).select("page_id")
    ) == to_multiset(zip(range(2, 200, 7)))


def write_long_url_collection(spark, folder) -> str:
    """Write a multi-block collection whose index keys share their first 200 characters."""
    pages = [(n, f"{LONG_URL}/{n:02d}é", None) for n in range(60)]
    pages += [(n, f"{LONG_URL}/30é", None) for n in range(100, 110)]
    write_collection(
        table(spark, pages, PAGES_SCHEMA), str(folder), CRAWL_TIME, block_lines=4
    )
    return str(folder)


def test_lookup_prunes_blocks_for_urls_with_long_common_prefix(spark, tmp_path):
    folder = tmp_path / "collection"
    path = write_long_url_collection(spark, folder)
    # Deliberately corrupt blocks with no requested capture so that reading them fails.
    for block in pq.read_table(folder / "directory").to_pylist():
        with (folder / "index" / block["filename"]).open("r+b") as file:
            file.seek(block["offset"])
            if not re.search(
                rb"x/(00|3\d|59)", gzip.decompress(file.read(block["length"]))
            ):
                file.seek(block["offset"])
                file.write(b"broken")

    urls = table(
        spark, [(f"{LONG_URL}/{n:02d}é",) for n in (0, 30, 59, 99)], "url STRING"
    )
    assert to_multiset(fetch_urls(urls, path).select("page_id")) == to_multiset(
        zip([0, 30, 59, *range(100, 110)])
    )
    prefix_matches = fetch_by_url_prefix(
        table(spark, [(f"{LONG_URL}/3",)], "url STRING"), path
    )
    assert to_multiset(prefix_matches.select("page_id")) == to_multiset(
        zip([*range(30, 40), *range(100, 110)])
    )


def test_long_url_lookup_supports_directory_without_boundary_lines(spark, tmp_path):
    path = write_long_url_collection(spark, tmp_path / "collection")
    directory = (
        spark.read.parquet(f"{path}/directory")
        .drop("first_line", "last_line")
        .toArrow()
    )
    spark.createDataFrame(directory).write.mode("overwrite").parquet(
        f"{path}/directory"
    )
    urls = table(spark, [(f"{LONG_URL}/{n:02d}é",) for n in (0, 17, 59)], "url STRING")
    assert to_multiset(fetch_urls(urls, path).select("page_id")) == to_multiset(
        zip([0, 17, 59])
    )


def test_directory_lists_sorted_independently_readable_blocks(collection):
    blocks = pq.read_table(collection / "directory").to_pylist()
    lines = []
    for block in blocks:
        data = (collection / "index" / block["filename"]).read_bytes()
        lines += gzip.decompress(
            data[block["offset"] :][: block["length"]]
        ).splitlines()
    assert lines == sorted(lines) and len(lines) == len(SITE_PAGES) <= 8 * len(
        blocks
    ) < 2 * len(SITE_PAGES)


def test_archives_are_valid_warc_files(collection):
    data = b"".join(
        gzip.decompress(file.read_bytes()) for file in collection.glob("archives/*")
    )
    headers = []
    while data:
        header, data = data.split(b"\r\n\r\n", 1)
        length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and data[length : length + 4] == b"\r\n\r\n"
        )
        headers.append(
            dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        )
        data = data[length + 4 :]
    headers_by_id = {header["WARC-Record-ID"]: header for header in headers}
    revisits = [header for header in headers if header["WARC-Type"] == "revisit"]
    assert len(headers_by_id) == len(SITE_PAGES) and len(revisits) == 150
    assert {header["WARC-Date"] for header in headers} == {"2024-05-06T00:00:00Z"}
    for revisit in revisits:
        response = headers_by_id[revisit["WARC-Refers-To"]]
        assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]


def test_write_fails_if_collection_exists(spark, collection):
    with pytest.raises(FileExistsError):
        write_collection(table(spark, [], PAGES_SCHEMA), str(collection), CRAWL_TIME)


def test_url_key_reverses_host_labels(spark):
    expected_keys = {
        "https://me@Blog.Example.com:443/A b?q=1#top": "com,example,blog)/a%20b?q=1",
        "http://www.example.com:8080": "com,example:8080)/",
        None: ")/",
    }
    urls = table(spark, zip(expected_keys), "url STRING")
    assert dict(urls.select("url", url_key("url")).collect()) == expected_keys


def test_member_writes_are_idempotent(tmp_path, monkeypatch):
    monkeypatch.setattr(members, "MAX_FILE_MEMBERS", 2)
    folder = members.MemberFolder(str(tmp_path))
    contents = [b"a", b"", b"c" * 999]
    first, second = (
        list(folder.write(((c, {}) for c in contents), ".gz")) for _ in range(2)
    )
    assert first == second and len(list(tmp_path.iterdir())) == 2
    assert (
        list(
            folder.read(
                members.Extent(**metadata) for file in first for metadata in file
            )
        )
        == contents
    )


def test_rejects_corrupt_payload():
    capture = records.Capture(
        1, "http://a.test/", hashlib.sha1(b"right").digest(), 0, "2024"
    )
    with pytest.raises(ValueError, match="damaged"):
        records.resolve_record(records.build_response_record(capture, b"wrong"), None)
