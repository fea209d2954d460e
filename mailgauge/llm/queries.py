"""Queries that run the operators with production settings, given a session and a data directory.

The directory holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
Each query reports on every input row, with digests in place of large outputs, so that two runs can
be compared.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from mailgauge.llm import embedding_dedup, sharding, simhash
from mailgauge.llm.html.main_text import extract_main_text
from mailgauge.llm.quality.rules import evaluate_quality, learn_rules
from mailgauge.llm.repeats.dedup import find_repeats, strip_repeated_bytes
from mailgauge.llm.rows import utf8
from mailgauge.llm.secrets.markov import train_model
from mailgauge.llm.secrets.samples import build_labelled_samples
from mailgauge.llm.secrets.scan import KNOWN_PATTERNS, find_secrets
from mailgauge.llm.tokens.bpe import encode_texts, read_ranks
from mailgauge.llm.tokens.packing import pack_documents
from mailgauge.llm.tokens.tokenizer_file import read_tokenizer
from mailgauge.llm.tokens.words import TOKEN_ID_DTYPE
from mailgauge.llm.warc.collection import fetch_urls, write_collection
from mailgauge.workspace import new_folder_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PASSAGE_WORDS = 50


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the driver-local path of a tokenizer file, by default under ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group and its keep flag."""
    return embedding_dedup.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output: str | None = None, n_shards: int = 40
) -> DataFrame:
    """Write the documents as shuffled shards of equal row counts and return their locations."""
    docs = read_corpus_table(spark, data_dir, "documents")
    shards = sharding.write_shards(
        docs, output or new_folder_path(spark, "shards"), n_shards
    )
    return shards.select(
        "doc_id",
        (length(utf8("text")).cast("long") + 16).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as an indexed web archive and fetch each one back through the index."""
    pages = read_corpus_table(spark, data_dir, "pages")
    collection_dir = output or new_folder_path(spark, "collection")
    write_collection(pages, collection_dir, captured_at=datetime.now(UTC))
    return fetch_urls(pages, collection_dir).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the fixed and learned rules."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = learn_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated-passage statistics and a digest of the remaining text.

    Passages of 400 bytes or more are removed. A passage of over 50 words can fall below that
    threshold, so ``n_passage_words`` counts the words in all repeated passages of over 50 words.
    """

    def sum_span_lengths(spans_column: str) -> Column:
        return aggregate(
            spans_column,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )

    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_repeats(docs, word_window=PASSAGE_WORDS + 1).select(
        "doc_id",
        length(utf8("text")).cast("long").alias("n_bytes"),
        sum_span_lengths("repeats").alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(strip_repeated_bytes("text", "repeats"), 256).alias("kept_sha256"),
        sum_span_lengths("word_repeats").alias("n_passage_words"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed 2,048-token sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return training_pieces(docs, tokenizer_dir).drop("ids")


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``pack_documents`` with the production tokenizer and checksum each chunk's token ids."""
    tokenizer = read_tokenizer(tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    return pack_documents(docs, tokenizer, END_OF_DOCUMENT_ID).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of known kinds.

    A span covers the whole match, so an assignment's span starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    known_kinds = [pattern.kind for pattern in KNOWN_PATTERNS]
    return find_secrets(
        docs, train_model(build_labelled_samples(docs)), whole=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups = simhash.near_copy_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = read_ranks(tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir))
    return encode_texts(docs, vocabulary, decode=True).select(
        "doc_id",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
