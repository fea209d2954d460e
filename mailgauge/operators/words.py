"""Case-sensitive word counts of plain text. Punctuation and tabs are treated as part of a word."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, replace, split

from mailgauge.operators.counts import count_by
from mailgauge.operators.ordering import top_k


def word_counts(texts: DataFrame, by_line: bool = True) -> DataFrame:
    """Count the occurrences ``n`` of each ``word`` in the ``text`` column.

    Words are split on spaces, and also on line breaks when ``by_line`` is true.
    """
    text = col("text")
    if by_line:
        text = replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))
    words = texts.select(explode(split(text, " ")).alias("word"))
    return count_by(words.filter(col("word") != ""), "word")


def top_words(texts: DataFrame, k: int = 2) -> DataFrame:
    """Return the ``k`` most frequent words for each ``reading`` mode: ``line`` and ``file``.

    The text is read once: line-mode counts are derived by splitting the file-mode words further.
    """
    by_file = word_counts(texts, by_line=False)
    by_line = (
        by_file.select(explode(split("word", r"[\r\n]")).alias("word"), "n")
        .filter(col("word") != "")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )

    def select_top_words(mode: str, counts: DataFrame) -> DataFrame:
        return top_k(counts, [desc("n"), "word"], k).select(
            lit(mode).alias("reading"), "*"
        )

    return select_top_words("line", by_line).unionByName(
        select_top_words("file", by_file)
    )
