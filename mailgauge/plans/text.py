"""Word count jobs over the ``documents`` table or plain text files."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.operators import words
from mailgauge.operators.skew import repartition_small_scan
from mailgauge.sources.files import Paths, read_text
from mailgauge.sources.tables import read_table


def count_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word, tokenizing line by line."""
    return words.word_counts(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    )


def count_words_from_paths(spark: SparkSession, paths: Paths) -> DataFrame:
    """Like ``count_words``, but read text files from a directory, glob or path list."""
    return words.word_counts(read_text(spark, paths))


def find_top_words(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Return the ``k`` most frequent words for both per-line and whole-file tokenization."""
    return words.top_words(
        repartition_small_scan(read_table(spark, data_dir, "documents")), k
    )


def find_top_words_from_paths(
    spark: SparkSession, paths: Paths, k: int = 2
) -> DataFrame:
    """Like ``find_top_words``, but read text files from a directory, glob or path list."""
    return words.top_words(read_text(spark, paths, whole=True), k)
