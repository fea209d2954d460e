"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the table directory. All stages except
the last preserve the document schema. Stages that modify the text also update ``n_chars``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length, lit, regexp_count

from mailgauge.llm.quality.rules import drop_low_quality_documents, learn_rules
from mailgauge.llm.queries import read_corpus_table, training_pieces
from mailgauge.llm.repeats.dedup import remove_repeats
from mailgauge.llm.secrets.markov import train_model
from mailgauge.llm.secrets.samples import build_labelled_samples
from mailgauge.llm.secrets.scan import mask_secrets
from mailgauge.llm.simhash import drop_near_duplicates
from mailgauge.session import use_default_settings
from mailgauge.workspace import materialize, cleanup_intermediate_tables

# A repeated passage is removed if it has at least PASSAGE_BYTES bytes or more than PASSAGE_WORDS
# words. The dedup window fits the shortest such passage: one-byte words with one-byte separators.
PASSAGE_BYTES = 400
PASSAGE_WORDS = 50
DEDUP_WINDOW_BYTES = min(PASSAGE_BYTES, 2 * PASSAGE_WORDS + 1)

# With Spark's 64 MB default, Arrow buffers use hundreds of megabytes of executor off-heap memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null text or fail a fixed rule or one learned from ``labels``."""
    _configure_small_batches(spark)
    return drop_low_quality_documents(
        docs, learn_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the lowest id in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of long repeated passages, dropping documents with nothing left."""

    def is_long_passage(passage: Column) -> Column:
        n_words = regexp_count(passage.cast("string"), lit(r"\S+"))
        return (length(passage) >= PASSAGE_BYTES) | (n_words > PASSAGE_WORDS)

    return _update_char_count(
        remove_repeats(docs, DEDUP_WINDOW_BYTES, only=is_long_passage)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in each document. No rows are dropped."""
    return _update_char_count(
        mask_secrets(docs, train_model(build_labelled_samples(docs)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ids and its position in a training sequence."""
    return training_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


@cleanup_intermediate_tables
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with use_default_settings(spark, _SMALL_BATCH_CONF):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _configure_small_batches(spark: SparkSession) -> None:
    """Default to small Arrow batches for standalone stages. Only ``run`` restores the setting."""
    for key, value in _SMALL_BATCH_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
