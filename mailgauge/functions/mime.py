"""The parts of a message by RFC 2045 and 2046, in built-in expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    btrim,
    coalesce,
    concat,
    flatten,
    get,
    left,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    unbase64,
    unhex,
    when,
)

from mailgauge.functions.arrays import let
from mailgauge.functions.headers import (
    BLANKS,
    ascii_lower,
    first_header_value,
    header_fields,
)

DEFAULT_TYPE = "text/plain"

_HEADERS = {
    "type": "content-type",
    "disposition": "content-disposition",
    "encoding": "content-transfer-encoding",
}
_TOKEN = r"[!#-'*+\-.0-9A-Z^-~]++"
_QUOTED = r'"((?:[^"\\]++|\\.)*+)"'


def leaf_parts(raw_text: Column) -> Column:
    """The leaves of a message in file order, each as ``struct<type, disposition, encoding, body>``.

    The first three are header values as written. An enclosed message is one leaf, and so is a
    multipart without boundary lines. An unclosed last part runs to the end.
    """
    # Each round opens one level, and every level has to declare itself.
    n_rounds = regexp_count(raw_text, lit("(?i)multipart"))
    return aggregate(
        array_repeat(lit(0), n_rounds),
        array(_parse_part(raw_text)),
        lambda parts, _: flatten(transform(parts, _expand_multipart)),
    )


def content_type(part: Column) -> Column:
    """A part's ``type/subtype`` in lower case, or the default if it is absent or malformed."""
    written = regexp_extract(
        part["type"], rf"\A({_TOKEN}\s*+/\s*+{_TOKEN})\s*+(?:[;(]|\z)", 1
    )
    normal = ascii_lower(regexp_replace(written, r"\s", ""))
    return when(written != "", normal).otherwise(DEFAULT_TYPE)


def attachment_name(part: Column) -> Column:
    """The disposition's filename, else the type's name, else null. It is not decoded."""
    return coalesce(
        _get_header_parameter(part["disposition"], "filename"),
        _get_header_parameter(part["type"], "name"),
    )


def content(part: Column) -> Column:
    """A part's body as bytes, with any transfer encoding undone. Null if that is broken."""
    encoding = ascii_lower(regexp_extract(part["encoding"], rf"\A{_TOKEN}", 0))
    return (
        when(encoding == "base64", _decode_base64(part["body"]))
        .when(encoding == "quoted-printable", _decode_quoted_printable(part["body"]))
        .otherwise(part["body"].cast("binary"))
    )


def _parse_part(text: Column) -> Column:
    def with_body(fields: Column) -> Column:
        values = (
            first_header_value(fields, name).alias(key)
            for key, name in _HEADERS.items()
        )
        body = get(split(text, r"(?:\A|\n)\r?\n", 2), 1)
        return struct(*values, coalesce(body, lit("")).alias("body"))

    return let(header_fields(text, *_HEADERS.values()), with_body)


def _expand_multipart(part: Column) -> Column:
    def between_lines(boundary: Column) -> Column:
        def line(ending: str) -> Column:
            literal = regexp_replace(boundary, r"\p{Punct}", r"\\$0")
            rest_of_line = lit(rf"{ending}[ \t]*+(?=\r?\n|\z)")
            return concat(lit(r"(?:\A|\r?\n)--"), literal, rest_of_line)

        sections = split(split(part["body"], line("--"), lit(2))[0], line(""), lit(-1))
        after_preamble = F.filter(sections, lambda _, index: index > 0)
        texts = transform(
            after_preamble, lambda text: regexp_replace(text, r"\A\r?\n", "")
        )
        return transform(texts, _parse_part)

    is_multipart = content_type(part).startswith("multipart/")
    children = when(
        is_multipart,
        let(_get_header_parameter(part["type"], "boundary"), between_lines),
    )
    return let(
        children, lambda found: when(size(found) > 0, found).otherwise(array(part))
    )


def _get_header_parameter(value: Column, name: str) -> Column:
    """The first parameter of that name in a header's value, unquoted; null without one."""
    opening = rf";\s*+{name}\s*+=\s*+"
    pattern = rf"(?is)\A(?:{_QUOTED}|(?!{opening}).)*+{opening}(?:{_QUOTED}|([^;]*+))"
    quoted = regexp_replace(regexp_extract(value, pattern, 2), r"(?s)\\(.)", "$1")
    bare = btrim(regexp_extract(value, pattern, 3), lit(BLANKS))
    return when(value.rlike(pattern), concat(quoted, bare))


def _decode_base64(body: Column) -> Column:
    def decode(digits: Column) -> Column:
        is_sound = digits.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z") & (
            octet_length(digits) % 4 == 0
        )
        return when(is_sound, unbase64(digits))

    return let(regexp_replace(body, r"\s++", ""), decode)


def _decode_quoted_printable(body: Column) -> Column:
    def unescaped(piece: Column, index: Column) -> Column:
        byte = unhex(left(piece, lit(2))).cast("string")
        return when(index == 0, piece).otherwise(concat(byte, substr(piece, lit(3))))

    def decode(text: Column) -> Column:
        joined = array_join(transform(split(text, "="), unescaped), "")
        return when(~text.rlike("=(?![0-9A-Fa-f]{2})"), joined.cast("binary"))

    # Soft line breaks go, and so do blanks at the end of a line, which only transport can add.
    padding = r"=[ \t]*+(?:\r?\n|\z)|(?<![ \t])[ \t]++(?=\r?\n|\z)"
    return let(regexp_replace(body, padding, ""), decode)
