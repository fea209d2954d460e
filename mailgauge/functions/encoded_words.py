"""Decode RFC 2047 encoded words, the only header parsing step that needs Python's codecs."""

import base64
import binascii
import codecs
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, when
from pyspark.sql.types import StringType

from mailgauge.session import register_module_by_value

register_module_by_value(__name__)

_ENCODED_WORD = r"=\?([^?\s]+)\?([BbQq])\?([^?\s]*)\?="
_ENCODED_WORD_AND_SPACE = re.compile(
    rf"{_ENCODED_WORD}(?:\s+(?={_ENCODED_WORD}))?", re.ASCII
)
_BAD_ESCAPE = re.compile(r"=(?![0-9A-Fa-f]{2})")

# Registered charsets that Python supports only under a different name.
_CHARSET_TO_CODEC = {
    "windows-874": "cp874",
    "windows-31j": "cp932",
    "iso-8859-6-e": "iso-8859-6",
    "iso-8859-6-i": "iso-8859-6",
    "iso-8859-8-e": "iso-8859-8",
    "iso-8859-8-i": "iso-8859-8",
}

# Python-specific text codecs that are not valid charsets.
_PSEUDO_CODECS = set(
    "charmap idna mbcs oem palmos punycode raw-unicode-escape undefined unicode-escape "
    "utf-8-sig".split()
)


def decode_text(text: str) -> str:
    """Decode all encoded words. Return the input if any is malformed or has an unknown charset."""
    try:
        decoded = _ENCODED_WORD_AND_SPACE.sub(_decode_word, text)
        # Some codecs can produce lone surrogates, which a UTF-8 column cannot store.
        return decoded.encode().decode()
    except (LookupError, ValueError):
        return text


def _decode_word(word: re.Match[str]) -> str:
    charset, encoding, payload = word.group(1, 2, 3)
    if encoding in "Bb":
        decoded_bytes = base64.b64decode(payload, validate=True)
    elif _BAD_ESCAPE.search(payload):
        raise ValueError(f"incomplete escape in {payload!r}")
    else:
        decoded_bytes = binascii.a2b_qp(payload, header=True)
    return decoded_bytes.decode(_resolve_codec(charset.partition("*")[0].lower()))


def _resolve_codec(charset: str) -> str:
    codec_name = codecs.lookup(_CHARSET_TO_CODEC.get(charset, charset)).name
    if codec_name in _PSEUDO_CODECS:
        raise LookupError(f"{charset} is not a charset")
    return codec_name


def _decode_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and decode_text(text) for text in texts.to_pylist()], pa.string()
    )


def decode_encoded_words(header_value: Column) -> Column:
    """Decode a header value's encoded words. Only values containing ``=?`` are sent to the UDF."""
    decode_udf = arrow_udf(_decode_batch, StringType())
    return coalesce(
        decode_udf(when(header_value.contains("=?"), header_value)), header_value
    )
