"""Jobs that normalize subjects and group messages into threads."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.functions.subjects import subject_words, thread_key
from mailgauge.operators import threads
from mailgauge.sources.tables import read_records, save_messages
from mailgauge.workspace import new_folder_path


def extract_subject_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the thread key and subject words used for reply matching."""
    return read_records(spark, data_dir).select(
        "filename",
        thread_key("subject").alias("thread_key"),
        subject_words("subject").alias("words"),
    )


def summarize_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each thread's message and participant counts, time range and first message."""
    return threads.thread_summary(read_records(spark, data_dir))


def sessionize_threads(
    spark: SparkSession, data_dir: str, gap_ms: int = threads.SESSION_GAP_MS
) -> DataFrame:
    """Split the saved threads into sessions to separate conversations that reuse a subject."""
    return threads.thread_sessions(read_records(spark, data_dir), gap_ms)


def sample_threads(
    spark: SparkSession, data_dir: str, output: str | None = None, below: int = 26
) -> DataFrame:
    """Save a deterministic sample of whole threads for exploration, keeping reply pairs intact."""
    sample = threads.sample_threads(read_records(spark, data_dir), below)
    return save_messages(sample, output or new_folder_path(spark, "sample"))
