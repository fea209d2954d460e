"""Tests for MIME body and attachment parsing. All messages, even corrupted ones, are synthetic."""

import email
import hashlib

import pyarrow.parquet as pq

from mailgauge.operators.parse import list_parts
from mailgauge.plans.parsing import extract_mail_parts
from mailgauge.sources.tables import read_raw_mail
from tests.support import make_raw_mail, collect_sorted_tuples

NESTED_MULTIPART = """\
Content-Type: Multipart/Mixed; note="; boundary=no";
 BOUNDARY="a.(b)"

preamble
--a.(b)\t
Content-Type: multipart/alternative; boundary=a

--a

no headers
--ax
--a
Content-Type: text/HTML ; name=page.htm
Content-Transfer-Encoding: Quoted-Printable

caf=C3=
=A9 é=FF
--a--
epilogue
--a.(b)
Content-Type: message/rfc822; name="ignored"
Content-Disposition: attachment; filename="a \\"b\\"; =?x?Q?c?=.eml"

Content-Type: multipart/mixed; boundary=c

--c
--a.(b)
Content-Type: image/png
Content-Type: text/second
Content-Transfer-Encoding: base64

AP8A
/w==
"""


def test_lists_leaf_parts_in_file_order_for_lf_and_crlf(spark):
    attached_message = "Content-Type: multipart/mixed; boundary=c\n\n--c"
    parts = list_parts(
        make_raw_mail(
            spark, {eol: NESTED_MULTIPART.replace("\n", eol) for eol in ("\n", "\r\n")}
        )
    )
    assert collect_sorted_tuples(parts.drop("n_bytes", "sha256")) == [
        (eol, *part)
        for eol in ("\n", "\r\n")
        for part in [
            (1, "text/plain", None, f"no headers{eol}--ax".encode()),
            (2, "text/html", "page.htm", "café é".encode() + b"\xff"),
            (
                3,
                "message/rfc822",
                'a "b"; =?x?Q?c?=.eml',
                attached_message.replace("\n", eol).encode(),
            ),
            (4, "image/png", None, b"\0\xff\0\xff"),
        ]
    ]


def test_malformed_messages_parse_as_single_part(spark):
    cases = {
        "no empty line": ("text/plain", b""),
        "\nonly a body\n": ("text/plain", b"only a body\n"),
        "Content-Type: nonsense\n\nx": ("text/plain", b"x"),
        "Content-Type: multipart/mixed\n\n--\nx": ("multipart/mixed", b"--\nx"),
        "Content-Type: multipart/mixed; boundary=b\n\nx --b": (
            "multipart/mixed",
            b"x --b",
        ),
        "Content-Transfer-Encoding: base64\n\nYQ": ("text/plain", None),
        "Content-Transfer-Encoding: base64\n\nY!==": ("text/plain", None),
        "Content-Transfer-Encoding: quoted-printable\n\n=ZZ": ("text/plain", None),
        "Content-Transfer-Encoding: x-own\n\n=41": ("text/plain", b"=41"),
    }
    parts = collect_sorted_tuples(
        list_parts(make_raw_mail(spark, {text: text for text in cases}))
    )
    assert {row[0]: (row[2], row[4]) for row in parts} == cases and len(parts) == len(
        cases
    )


def test_extracted_parts_match_stdlib_parser(spark, medium_tables, tmp_path):
    expected = []
    for filename, text in collect_sorted_tuples(
        read_raw_mail(spark, medium_tables), "filename", "raw_text"
    ):
        parsed = email.message_from_bytes(text.encode())
        # The stdlib parser starts the body at a malformed header line; mailgauge skips the line.
        leaf_parts = [
            part
            for part in parsed.walk()
            if not part.is_multipart() and not parsed.defects
        ]
        for part_no, part in enumerate(leaf_parts, 1):
            content = part.get_payload(decode=True)
            metadata = part.get_content_type(), part.get_filename(), len(content)
            expected.append(
                (filename, part_no, *metadata, hashlib.sha256(content).hexdigest())
            )
    actual = collect_sorted_tuples(
        extract_mail_parts(spark, medium_tables, f"{tmp_path}/parts")
    )
    compared_filenames = {row[0] for row in expected}
    assert [row for row in actual if row[0] in compared_filenames] == expected
    assert len(expected) > 0.9 * len(actual) and any(row[3] for row in expected)
    assert "content" in pq.read_table(tmp_path / "parts").column_names
