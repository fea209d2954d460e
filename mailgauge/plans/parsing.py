"""Jobs that extract individual fields and MIME parts from raw mail."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.operators import parse
from mailgauge.sources.tables import read_raw_mail, read_table, save_table
from mailgauge.workspace import new_folder_path


def extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and unfold all message headers, ignoring headers quoted in the body."""
    return parse.list_headers(read_raw_mail(spark, data_dir))


def extract_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's sender, using a placeholder if it is missing."""
    return parse.parse_senders(read_raw_mail(spark, data_dir))


def extract_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's distinct recipients from all its address headers."""
    return parse.parse_messages(read_raw_mail(spark, data_dir)).select(
        "filename", "recipients"
    )


def extract_sent_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's Date header into a timestamp, UTC offset and the sender's local date."""
    messages = parse.parse_messages(read_raw_mail(spark, data_dir))
    return messages.select("filename", "sent_ms", "tz_offset_min", "sent_day")


def extract_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's decoded subject, distinguishing empty from missing subjects."""
    return parse.parse_subjects(read_raw_mail(spark, data_dir))


def structural_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages with a malformed header block and report the defect locations."""
    return parse.find_structural_defects(read_raw_mail(spark, data_dir))


def parse_full_address_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all address header entries, handling groups, comments, routes and encoded names."""
    return parse.list_mailboxes(read_raw_mail(spark, data_dir))


def parse_imported_address_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse addresses like ``parse_full_address_lists``, for messy mail from other systems."""
    raw_mail = read_table(spark, data_dir, "mail_imports").withColumnRenamed(
        "import_id", "filename"
    )
    return parse.list_mailboxes(raw_mail).withColumnRenamed("filename", "import_id")


def extract_mail_parts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save all message bodies and attachments to a table and return their metadata."""
    parts = parse.list_parts(read_raw_mail(spark, data_dir))
    return save_table(parts, output or new_folder_path(spark, "parts")).drop("content")
