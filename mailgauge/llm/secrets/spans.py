"""Match and mask text spans, stored as arrays of structs with end-exclusive code point offsets.

All operations run in roughly linear time, regardless of the number of spans per text.
"""

from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    concat,
    decode,
    encode,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from mailgauge.functions.arrays import let, prefix_scan

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret. ``group`` captures the secret and must end the match."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0

    def values(self, text: Column) -> Column:
        """Extract ``group`` from each leftmost non-overlapping match, ignoring ``min_length``."""
        return regexp_extract_all(text, lit(self.regex), self.group)

    def matches(self, text: Column) -> Column:
        """Return (``start``, ``end``, ``value``) spans for values of at least ``min_length``.

        ``match_start`` is the offset of the full match, including any prefix before the value.
        """

        def build_span(value: Column, end: Column) -> Column:
            start = end - length(value)
            return struct(start.alias("start"), end.alias("end"), value.alias("value"))

        def with_match_start(span: Column, full_match: Column) -> Column:
            return span.withField("match_start", span["end"] - length(full_match))

        def locate_values(values: Column) -> Column:
            full_matches = (
                regexp_extract_all(text, lit(self.regex), 0) if self.group else values
            )
            gaps = F.slice(split(text, self.regex), 1, size(values))
            deltas = zip_with(
                gaps, full_matches, lambda gap, match: length(gap) + length(match)
            )
            spans = zip_with(values, prefix_scan(deltas, add), build_span)
            spans = zip_with(spans, full_matches, with_match_start)
            return when(size(values) > 0, spans).otherwise(array())

        spans = let(self.values(text), locate_values)
        return F.filter(
            spans, lambda span: span["end"] - span["start"] >= self.min_length
        )


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each run of overlapping or adjacent spans with a single ``mask``.

    The spans must be sorted by start offset.
    """

    def build_gap(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), (end - start).alias("length"))

    def apply_mask(code_points: Column) -> Column:
        def decode_gap(gap: Column) -> Column:
            gap_bytes = substring(code_points, 4 * gap["start"] + 1, 4 * gap["length"])
            return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), gap_bytes), "UTF-32")

        starts = array_prepend(prefix_scan(spans["end"], greatest), 0)
        gaps = zip_with(starts, array_append(spans["start"], length(text)), build_gap)
        valid_gaps = F.filter(
            gaps, lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == size(spans))
        )
        return array_join(transform(valid_gaps, decode_gap), mask)

    # UTF-32 allows constant-time indexing, whereas a UTF-8 substring has to scan from the start.
    masked = let(encode(make_valid_utf8(text), "UTF-32"), apply_mask)
    return when(size(spans) > 0, masked).otherwise(text)
