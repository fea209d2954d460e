"""Column expressions for extracting and parsing the headers of a raw message."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    btrim,
    concat,
    get,
    instr,
    left,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
)

from mailgauge.functions.arrays import let

BLANKS = " \t"

# A header name: printable ASCII other than space and colon.
_HEADER_NAME = "[!-9;-~]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, following email's case-insensitivity rules."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip_body(raw_text: Column) -> Column:
    """Truncate the text at its first non-leading empty line, preserving its ``header_block``."""
    header_text = substring_index(substring_index(raw_text, "\n\r\n", 1), "\n\n", 1)
    return left(raw_text, length(header_text) + 1)


def header_block(raw_text: Column) -> Column:
    """Return the lines before the first empty line, joined by LF.

    The body is removed with plain substring searches, so no regex scans it and headers
    quoted in the body cannot be mistaken for real ones.
    """
    padded = concat(lit("\n"), raw_text, lit("\r\n\r\n"))
    header_text = substring_index(substring_index(padded, "\n\r\n", 1), "\n\n", 1)
    normalized = replace(concat(header_text, lit("\n")), lit("\r\n"), lit("\n"))
    return btrim(normalized, lit("\n"))


def header_fields(raw_text: Column, *header_names: str) -> Column:
    """Return the unfolded headers as ``struct<name, value>`` in file order, with lowercase names.

    Non-header lines are skipped. Values are stripped of leading spaces and tabs, but not decoded.
    Pass ``header_names`` to parse only those headers, which avoids most of the work.
    """

    def parse_field(folded_header: Column) -> Column:
        value = replace(substr(folded_header, instr(folded_header, ":") + 1), lit("\n"))
        return struct(
            ascii_lower(substring_index(folded_header, ":", 1)).alias("name"),
            ltrim(value, lit(BLANKS)).alias("value"),
        )

    name_pattern = "|".join(map(re.escape, header_names)) or _HEADER_NAME
    folded_header_pattern = rf"(?id)\n((?:{name_pattern}):.*+(?:\n[ \t].*+)*+)"
    block = concat(lit("\n"), header_block(raw_text))
    return transform(
        regexp_extract_all(block, lit(folded_header_pattern), 1), parse_field
    )


def header_values(fields: Column, name: str) -> Column:
    """Return all values of a header from ``header_fields``, or an empty array if it is absent."""
    return F.filter(fields, lambda field: field["name"] == name.lower())["value"]


def first_header_value(fields: Column, name: str) -> Column:
    """Return the first value of a header from ``header_fields``, or null if it is absent."""
    return get(header_values(fields, name), 0)


def find_header_defects(raw_text: Column) -> Column:
    """Return one ``struct<defect, first_line>`` per header defect type found, sorted by name."""

    def check_lines(lines: Column) -> Column:
        checks = {
            "bad_header_line": lambda line: ~line.rlike(
                rf"^(?:[ \t]|From |{_HEADER_NAME}:|\z)"
            ),
            "leading_continuation": lambda line, index: (index == 0)
            & line.rlike(r"^[ \t]"),
            "misplaced_envelope": lambda line, index: (index > 0)
            & line.startswith("From "),
        }
        first_lines = [
            array_position(transform(lines, check), True) for check in checks.values()
        ]
        defects = arrays_zip(lit(list(checks)), array(*first_lines))
        return defects.cast("ARRAY<STRUCT<defect: STRING, first_line: INT>>")

    defects = let(split(header_block(raw_text), "\n"), check_lines)
    return F.filter(defects, lambda defect: defect["first_line"] > 0)
