"""Jobs that write text reports and return the numbered report lines as a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mailgauge.filesystem import require_paths_absent
from mailgauge.functions.headers import find_header_defects
from mailgauge.operators import reports
from mailgauge.operators.parse import parse_messages
from mailgauge.sources.files import Paths, read_mail_files
from mailgauge.sources.tables import (
    read_mail_headers,
    read_records,
    save_messages,
    write_lines,
)
from mailgauge.workspace import materialize, new_folder_path


def generate_mail_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    messages_path: str | None = None,
) -> DataFrame:
    """Parse raw mail and report daily counts, leaders, fastest replies and defects.

    The mail is parsed once. If ``messages_path`` is set, the table is saved there as Parquet.
    """
    return _write_mail_report(
        parse_messages(read_mail_headers(spark, data_dir)), output, messages_path
    )


def generate_mail_report_from_paths(
    spark: SparkSession,
    paths: Paths,
    output: str | None = None,
    messages_path: str | None = None,
    day_zone: str | None = None,
) -> DataFrame:
    """Like ``generate_mail_report``, but read whole files from a directory, glob or path list."""
    messages = parse_messages(read_mail_files(spark, paths), day_zone)
    return _write_mail_report(messages, output, messages_path)


def generate_word_rule_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw mail and report replies matched by subject words, along with malformed files."""
    return _write_word_rule_report(
        read_mail_headers(spark, data_dir), output, day_zone=None
    )


def generate_word_rule_report_from_paths(
    spark: SparkSession,
    paths: Paths,
    output: str | None = None,
    day_zone: str | None = None,
) -> DataFrame:
    """Like ``generate_word_rule_report``, but read files from a directory, glob or path list."""
    return _write_word_rule_report(read_mail_files(spark, paths), output, day_zone)


def generate_count_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the daily counts and both leaders from the saved table, without reparsing."""
    lines = reports.count_report(read_records(spark, data_dir))
    return write_lines(lines, output or new_folder_path(spark, "report"))


def generate_reply_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all reply pairs as text, fastest first, to ``<output>/turn`` and ``<output>/first``."""
    output = output or new_folder_path(spark, "report")
    messages = read_records(spark, data_dir)
    reports_by_rule = reports.reply_reports(messages, ["turn", "first"])

    def write_rule_report(rule: str) -> DataFrame:
        lines = write_lines(reports_by_rule[rule], f"{output}/{rule}")
        return lines.select(lit(rule).alias("rule"), "rank", "line")

    return write_rule_report("turn").unionByName(write_rule_report("first"))


def _write_mail_report(
    parsed_messages: DataFrame, output: str | None, messages_path: str | None
) -> DataFrame:
    spark = parsed_messages.sparkSession
    require_paths_absent(spark, output, messages_path)
    messages = save_messages(
        parsed_messages, messages_path or new_folder_path(spark, "messages")
    )
    return write_lines(
        reports.mail_report(messages), output or new_folder_path(spark, "report")
    )


def _write_word_rule_report(
    raw_mail: DataFrame, output: str | None, day_zone: str | None
) -> DataFrame:
    spark = raw_mail.sparkSession
    require_paths_absent(spark, output)
    checked_mail = raw_mail.withColumn("faults", find_header_defects(col("raw_text")))
    messages = materialize(parse_messages(checked_mail, day_zone, keep=["faults"]))
    return write_lines(
        reports.word_rule_report(messages), output or new_folder_path(spark, "report")
    )
