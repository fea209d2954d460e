"""Table schemas, plus placeholders and defect labels for missing message fields."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Placeholder values for a missing sender or subject.
NO_SENDER = "(no from)"
NO_SUBJECT = "(no subject)"

# Labels for missing fields, in the order they appear in a message's defects.
MISSING_SUBJECT = "Missing subject"
MISSING_RECIPIENTS = "No or empty recipients!"
MISSING_SENDER = "No or empty FROM field!"
MISSING_DATE = "Missing date"


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from the base fields followed by the given nullable columns."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


RAW_MAIL_SCHEMA = build_schema(
    filename=StringType(), raw_text=StringType(), modified_at=TimestampType()
)
IMPORTS_SCHEMA = build_schema(import_id=LongType(), raw_text=StringType())
ARCHIVES_SCHEMA = build_schema(archive_name=StringType(), archive_bytes=BinaryType())
MESSAGES_SCHEMA = build_schema(
    filename=StringType(),
    sender=StringType(),
    recipients=ArrayType(StringType()),
    sent_ms=LongType(),
    tz_offset_min=IntegerType(),
    sent_day=DateType(),
    subject=StringType(),
    defects=ArrayType(StringType()),
)
FEED_SCHEMA = build_schema(*MESSAGES_SCHEMA, arrived_at=TimestampType())
REVISIONS_SCHEMA = build_schema(
    *MESSAGES_SCHEMA, revision_id=LongType(), revised_at=TimestampType()
)
CATEGORIES_SCHEMA = build_schema(
    filename=StringType(), category=StringType(), votes=IntegerType()
)
DOCUMENTS_SCHEMA = build_schema(text=StringType())

DAILY_COUNTS_SCHEMA = build_schema(
    recipient=StringType(), sent_day=DateType(), n=LongType()
)
REPLY_PAIRS_SCHEMA = build_schema(
    original_file=StringType(),
    reply_file=StringType(),
    original_sender=StringType(),
    reply_sender=StringType(),
    lag_ms=LongType(),
)

MESSAGE_COLUMNS = tuple(MESSAGES_SCHEMA.names)

TABLE_SCHEMAS = {
    "mail_files": RAW_MAIL_SCHEMA,
    "mail_imports": IMPORTS_SCHEMA,
    "mail_archives": ARCHIVES_SCHEMA,
    "mail_records": MESSAGES_SCHEMA,
    "mail_feed": FEED_SCHEMA,
    "mail_revisions": REVISIONS_SCHEMA,
    "mail_categories": CATEGORIES_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}
