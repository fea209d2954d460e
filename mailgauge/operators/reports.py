"""Format results as numbered lines of text.

The daily counts grow with the input, so reports stay distributed: each section is a DataFrame of
lines, and a single distributed sort orders them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    format_string,
    lit,
    printf,
    size,
    struct,
    unix_date,
    when,
)

from mailgauge.functions.formats import (
    format_clock_duration,
    format_iso_duration,
    format_iso_timestamp,
    format_local_timestamp,
)
from mailgauge.operators import audience
from mailgauge.operators.counts import daily_counts, top_direct_and_broadcast
from mailgauge.operators.ordering import number_rows
from mailgauge.operators.quality import defect_sample
from mailgauge.operators.replies.followers import Stretches
from mailgauge.operators.replies.rules import (
    FASTEST_FIRST_ORDER,
    fastest_pairs,
    find_replies,
    shared_rule_inputs,
)
from mailgauge.workspace import (
    materialize,
    cleanup_intermediate_tables,
    intermediate_table_scope,
)

# Report headings and line format strings.
COUNTS_HEADING = "Daily Counts:"
REPLIES_HEADING = "Fastest Replies:"
SECOND_REPLIES_HEADING = "Fastest Replies (2):"
DEFECTS_HEADING = "DEFECTS:"
COUNT_LINE = "% 8d : %s - %s"
BROADCASTER_LINE = "Most Broadcasts Sent: %s (%d)"
DIRECT_RECIPIENT_LINE = "Most Directs Received: %s (%d)"
REPLY_LINE = "%d: %s [%s] - %s [%s] <= %s [%s - %s]"
WORD_REPLY_LINE = "%d: %s [%s] - %s [%s] <= %s [%s]"
DEFECT_LINE = "(%s,%s)"
MALFORMED_FILE_LINE = "%s: [%s]"


def count_report(messages: DataFrame) -> DataFrame:
    """Report the daily counts, followed by the top broadcaster and the top direct recipient."""
    return _assemble_report(_count_sections(messages))


@cleanup_intermediate_tables
def mail_report(messages: DataFrame) -> DataFrame:
    """Report the counts, the fastest ``turn`` and ``first`` replies, and a sample of defects."""
    defect_line = format_string(DEFECT_LINE, "defect", "filename")
    return _assemble_report(
        [
            *_count_sections(messages),
            (REPLIES_HEADING, _fastest_lines(messages, "turn", _reply_line())),
            (SECOND_REPLIES_HEADING, _fastest_lines(messages, "first", _reply_line())),
            (
                DEFECTS_HEADING,
                _build_section_lines(
                    defect_sample(messages), defect_line, "filename", "defect"
                ),
            ),
        ]
    )


@cleanup_intermediate_tables
def word_rule_report(messages: DataFrame) -> DataFrame:
    """Report the counts, the fastest replies under the ``words`` rule, and all malformed files.

    ``messages`` must have a ``faults`` column, computed by ``find_header_defects`` on the raw text.
    """
    malformed = messages.filter(size("faults") > 0)
    defects = array_join("faults.defect", ", ")
    malformed_line = format_string(MALFORMED_FILE_LINE, "filename", defects)
    return _assemble_report(
        [
            *_count_sections(messages),
            (REPLIES_HEADING, _fastest_lines(messages, "words", _word_reply_line())),
            (
                DEFECTS_HEADING,
                _build_section_lines(malformed, malformed_line, "filename"),
            ),
        ]
    )


@cleanup_intermediate_tables
def reply_report(messages: DataFrame | Stretches, rule: str) -> DataFrame:
    """Format every pair matched by a rule as a ``line``, ordered by ``rank``, fastest first.

    Accepts a message table, or the shared rule input prepared by ``reply_reports``.
    """
    enriched = (
        messages
        if isinstance(messages, Stretches)
        else _embed_message_details(messages)
    )
    pairs = (
        find_replies(enriched, rule)
        .select(*FASTEST_FIRST_ORDER)
        .toDF("lag_ms", "original", "reply")
    )
    ranked = number_rows(materialize(pairs), pairs.columns, "rank")
    return ranked.select("rank", _reply_line().alias("line"))


def reply_reports(messages: DataFrame, rules: Sequence[str]) -> dict[str, DataFrame]:
    """Build a ``reply_report`` for each rule in a single pass over the messages."""
    with intermediate_table_scope(), shared_rule_inputs(
        _embed_message_details(messages), rules
    ) as inputs:
        return {rule: reply_report(inputs[rule], rule) for rule in rules}


def _embed_message_details(messages: DataFrame) -> DataFrame:
    # Matching only compares and sorts filenames, so a struct with the filename as its first field
    # behaves the same. Embedding the report fields avoids two joins back to the messages.
    return messages.withColumn("filename", struct("filename", "subject", "sent_ms"))


def _count_sections(messages: DataFrame) -> list[tuple[str | None, DataFrame]]:
    day = coalesce(col("sent_day").cast("string"), lit("null"))
    count_line = format_string(COUNT_LINE, "n", day, "recipient")
    counts = _build_section_lines(
        daily_counts(messages), count_line, "recipient", number=unix_date("sent_day")
    )

    is_direct = col("kind") == audience.DIRECT
    line_format = when(is_direct, DIRECT_RECIPIENT_LINE).otherwise(BROADCASTER_LINE)
    top_address_line = printf(line_format, "address", "n")
    top_addresses = _build_section_lines(
        top_direct_and_broadcast(messages),
        top_address_line,
        number=is_direct.cast("int"),
    )
    return [(COUNTS_HEADING, counts), (None, top_addresses)]


def _fastest_lines(messages: DataFrame, rule: str, line: Column) -> DataFrame:
    return _build_section_lines(fastest_pairs(messages, rule), line, number=col("rank"))


def _reply_line() -> Column:
    return format_string(
        REPLY_LINE,
        "rank",
        format_iso_timestamp(col("original.sent_ms")),
        format_iso_duration(col("lag_ms")),
        "original.subject",
        "original.filename",
        "reply.subject",
        format_iso_timestamp(col("reply.sent_ms")),
        "reply.filename",
    )


def _word_reply_line() -> Column:
    return format_string(
        WORD_REPLY_LINE,
        "rank",
        format_local_timestamp(col("reply.sent_ms"), col("reply.tz_offset_min")),
        format_clock_duration(col("lag_ms")),
        "reply.subject",
        "reply.filename",
        "original.subject",
        "original.filename",
    )


def _build_section_lines(
    df: DataFrame, line: Column, *sort_cols: str, number: Column | int = 0
) -> DataFrame:
    """Return a section's lines with their sort keys: ``sort_cols`` as strings, then ``number``."""
    return df.select(
        array(*sort_cols).cast("array<string>").alias("texts"),
        lit(number).alias("number"),
        line.alias("line"),
    )


def _assemble_report(sections: Sequence[tuple[str | None, DataFrame]]) -> DataFrame:
    """Union and number all lines, starting each section with a blank line and optional heading."""
    header_lines = [line for heading, _ in sections for line in ("", heading)]
    # Section n uses parts 2n and 2n + 1. Header lines have null ``texts``, so they sort first.
    bodies = [
        body.withColumn("part", lit(2 * n + 1)) for n, (_, body) in enumerate(sections)
    ]
    lines = (
        bodies[0]
        .sparkSession.tvf.posexplode(lit(header_lines))
        .toDF("part", "line")
        .dropna()
    )
    for body in bodies:
        lines = lines.unionByName(body, allowMissingColumns=True)
    return number_rows(lines, ["part", "texts", "number"], "line_no").select(
        "line_no", "line"
    )
