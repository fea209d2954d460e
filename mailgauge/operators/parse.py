"""Parse raw mail (``filename``, ``raw_text``) into headers, single fields and whole messages.

Every operator here is a narrow transformation: nothing is shuffled, a malformed message cannot
fail a job, and streaming and batch inputs are parsed identically.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    sha2,
    size,
    when,
)

from mailgauge import schemas
from mailgauge.functions import mime
from mailgauge.functions.addresses import (
    RECIPIENT_HEADERS,
    extract_recipients,
    extract_sender,
)
from mailgauge.functions.clock import day_in_zone
from mailgauge.functions.dates import parse_date
from mailgauge.functions.encoded_words import decode_encoded_words
from mailgauge.functions.headers import (
    first_header_value,
    header_fields,
    find_header_defects,
)
from mailgauge.functions.mailboxes import parse_mailboxes

MAIL_SUFFIX = ".txt"

# The RFC 5322 headers that hold address lists.
ADDRESS_HEADERS = (
    "from",
    "sender",
    "reply-to",
    "to",
    "cc",
    "bcc",
    "resent-from",
    "resent-sender",
    "resent-to",
    "resent-cc",
    "resent-bcc",
)


def filter_mail_files(files: DataFrame, suffix: str = MAIL_SUFFIX) -> DataFrame:
    """Keep non-empty files whose name ends with ``suffix`` (case-sensitive)."""
    return files.filter(col("filename").endswith(suffix) & (col("raw_text") != ""))


def list_headers(raw_df: DataFrame) -> DataFrame:
    """Return one row per header: ``filename``, ``header_no``, ``header_name``, ``header_value``."""
    fields = posexplode(header_fields(col("raw_text"))).alias("position", "field")
    return raw_df.select("filename", fields).select(
        "filename",
        (col("position") + 1).alias("header_no"),
        col("field.name").alias("header_name"),
        col("field.value").alias("header_value"),
    )


def list_mailboxes(raw_df: DataFrame) -> DataFrame:
    """Return one row per address header entry, split into group, display name and address."""
    entries = posexplode(parse_mailboxes(col("header_value"))).alias(
        "position", "mailbox"
    )
    key_cols = ("filename", "header_no", "header_name")
    name_cols = ("group_name", "display_name")
    return (
        list_headers(raw_df)
        .filter(col("header_name").isin(*ADDRESS_HEADERS))
        .select(*key_cols, entries)
        .select(*key_cols, (col("position") + 1).alias("entry_no"), "mailbox.*")
        .withColumns({name: decode_encoded_words(col(name)) for name in name_cols})
    )


def list_parts(raw_df: DataFrame) -> DataFrame:
    """Return one row per leaf MIME part (body or attachment) at any depth.

    Each row has the part's type, name, size, digest and content. The last three are null if the
    part's transfer encoding is invalid.
    """
    part = col("part")
    leaves = posexplode(mime.leaf_parts(col("raw_text"))).alias("position", "part")
    parts = raw_df.select("filename", leaves).select(
        "filename",
        (col("position") + 1).alias("part_no"),
        mime.content_type(part).alias("content_type"),
        mime.attachment_name(part).alias("attachment_name"),
        mime.content(part).alias("content"),
    )
    return parts.withColumns(
        {"n_bytes": length("content").cast("long"), "sha256": sha2("content", 256)}
    )


def parse_senders(raw_df: DataFrame) -> DataFrame:
    """Return each message's ``sender`` or a placeholder, with a ``missing`` flag."""
    return _field_or_placeholder(raw_df, "sender", schemas.NO_SENDER)


def parse_subjects(raw_df: DataFrame) -> DataFrame:
    """Return each message's ``subject`` or a placeholder. An empty subject is not ``missing``."""
    return _field_or_placeholder(raw_df, "subject", schemas.NO_SUBJECT)


def parse_messages(
    raw_df: DataFrame, day_zone: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the typed message table, with placeholders and a ``defects`` entry per missing field.

    ``sent_day`` is the day in the sender's time zone, or in ``day_zone`` if one is given.
    The input columns in ``keep`` are passed through. Fields that the caller does not select are
    never parsed.
    """
    sent_day = (
        day_in_zone(col("sent.sent_ms"), day_zone) if day_zone else col("sent.sent_day")
    )
    return _parse_header_fields(raw_df, keep).select(
        "filename",
        coalesce("sender", lit(schemas.NO_SENDER)).alias("sender"),
        "recipients",
        "sent.sent_ms",
        "sent.tz_offset_min",
        sent_day.alias("sent_day"),
        coalesce("subject", lit(schemas.NO_SUBJECT)).alias("subject"),
        _field_defects().alias("defects"),
        *keep,
    )


def find_structural_defects(raw_df: DataFrame) -> DataFrame:
    """Return one row per file and kind of malformed header, with the ``first_line`` of that kind."""
    return raw_df.select("filename", inline(find_header_defects(col("raw_text"))))


def _parse_header_fields(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract the message fields from the headers, leaving missing fields null."""
    fields = col("fields")
    names = ("from", "sender", *RECIPIENT_HEADERS, "date", "subject")
    return (
        raw_df.select(
            "filename", header_fields(col("raw_text"), *names).alias("fields"), *keep
        )
        .select(
            "filename",
            extract_sender(fields).alias("sender"),
            extract_recipients(fields).alias("recipients"),
            parse_date(first_header_value(fields, "date")).alias("sent"),
            first_header_value(fields, "subject").alias("subject"),
            *keep,
        )
        .withColumn("subject", decode_encoded_words(col("subject")))
    )


def _field_or_placeholder(
    raw_df: DataFrame, field_name: str, placeholder: str
) -> DataFrame:
    return _parse_header_fields(raw_df).select(
        "filename",
        coalesce(field_name, lit(placeholder)).alias(field_name),
        isnull(field_name).alias("missing"),
    )


def _field_defects() -> Column:
    return array_compact(
        array(
            when(isnull("subject"), schemas.MISSING_SUBJECT),
            when(size("recipients") == 0, schemas.MISSING_RECIPIENTS),
            when(isnull("sender"), schemas.MISSING_SENDER),
            when(isnull("sent"), schemas.MISSING_DATE),
        )
    )
