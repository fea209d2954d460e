"""Serialization and parsing of WARC response and revisit records."""

import base64
import hashlib
import uuid
from typing import Any, NamedTuple
from urllib.parse import quote

from mailgauge.session import register_module_by_value

register_module_by_value(__name__)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_PLACEHOLDER_URL = "about:blank"


class Capture(NamedTuple):
    """A captured page in a collection. ``copy`` distinguishes duplicate rows."""

    page_id: int | None
    url: str | None
    sha1: bytes
    copy: int
    date: str

    def record_id(self) -> str:
        """Return a deterministic record ID that is stable across retries."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(tuple(self))).urn}>"

    def target(self) -> str:
        """Return the target URI, percent-encoding invalid characters such as newlines."""
        return quote(self.url or _PLACEHOLDER_URL, safe=_URI_PUNCTUATION)


def build_response_record(capture: Capture, payload: bytes) -> bytes:
    """Build a response record with the payload as its HTTP body."""
    return _build_record("response", capture, {}, _HTTP_HEAD % len(payload) + payload)


def build_revisit_record(
    capture: Capture, original: Capture, payload_size: int
) -> bytes:
    """Build a revisit record (HTTP headers only) referencing the response with the same payload."""
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(),
        "WARC-Refers-To-Target-URI": original.target(),
        "WARC-Refers-To-Date": original.date,
    }
    return _build_record("revisit", capture, revisit_headers, _HTTP_HEAD % payload_size)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC headers and HTTP body."""
    header_bytes, _, remainder = record.partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return (
        headers,
        remainder[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2],
    )


def resolve_record(record: bytes, original: bytes | None) -> dict[str, Any]:
    """Parse a record into a row, taking the payload from ``original`` if it is a revisit.

    Raises ``ValueError`` if the payload does not match the record's digest.
    """
    headers, payload = parse_record(record)
    original_headers, payload = parse_record(original) if original else ({}, payload)
    digest = _base32(hashlib.sha1(payload).digest())
    if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
    return {
        "page_id": _page_id(headers),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": _page_id(original_headers),
        "payload_digest": digest,
        "payload": payload,
    }


def _build_record(
    record_type: str, capture: Capture, extra_headers: dict[str, str], block: bytes
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": capture.record_id(),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.target(),
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": f"sha1:{_base32(capture.sha1)}",
        **extra_headers,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [b"WARC/1.1\r\n", header_text.encode(), b"\r\n", block, _BLANK_LINE]
    )


def _page_id(headers: dict[str, str]) -> int | None:
    return int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
