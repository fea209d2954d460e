"""Test each pipeline stage on a targeted synthetic case, and every job on empty tables."""

import pytest
from pyspark.sql.functions import count_distinct

import corpus_pipeline
from mailgauge.llm import queries
from mailgauge.workspace import materialize
from tests.llm import corpus
from tests.llm.corpus import generate_text
from tests.llm.test_packing import reassemble_token_ids, reference_token_ids

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, n_chars LONG"
LABELS_SCHEMA = "doc_id LONG, quality INT"


def test_each_stage_cleans_its_target_case_and_preserves_clean_documents(
    spark, tmp_path
):
    passage = generate_text(55, 900)
    phrase = generate_text(42, 901)
    assert 200 < len(phrase.encode()) < len(passage.encode()) < 400
    clean = {n: generate_text(150, n) for n in range(30)}
    clean |= {n: f"{generate_text(99, n)} {n}<{phrase}>{n}" for n in (30, 31)}
    low_quality = {
        n: generate_text(150, n).replace(" ", "### ") for n in range(40, 70)
    } | {70: None, 71: "short"}
    duplicates = {
        80: generate_text(4000, 80),
        81: generate_text(4000, 80),
        82: generate_text(4000, 80) + " more",
    }
    with_passage = {n: f"{generate_text(99, n)} {n}{passage}{n % 10}" for n in (90, 91)}
    # The password is a dummy test value.
    with_secret = {99: f"{generate_text(99, 99)} password=hunter22 end"}
    texts = clean | low_quality | duplicates | with_passage | with_secret
    rows = [(n, text, text and len(text)) for n, text in texts.items()]
    labels = [(n, int(n in clean)) for n in [*range(25), *range(40, 65)]]
    data_dir = corpus.write_tables(tmp_path, labels=corpus.arrow(labels, LABELS_SCHEMA))

    after_quality_filter = clean | duplicates | with_passage | with_secret
    after_doc_dedup = {
        n: text for n, text in after_quality_filter.items() if n not in (81, 82)
    }
    after_passage_dedup = after_doc_dedup | {
        n: text.replace(passage, "") for n, text in with_passage.items()
    }
    after_redaction = after_passage_dedup | {
        99: with_secret[99].replace("hunter22", "[SECRET]")
    }

    input_docs = docs = corpus.with_conflicting_columns(
        corpus.table(spark, rows, DOCUMENTS_SCHEMA)
    )
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    expected_outputs = [
        after_quality_filter,
        after_doc_dedup,
        after_passage_dedup,
        after_redaction,
    ]
    for (name, stage), expected in zip(cleaning_stages, expected_outputs, strict=True):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes, name
        actual = corpus.to_multiset(docs["doc_id", "text", "n_chars"])
        assert actual == corpus.to_multiset(
            (n, text, len(text)) for n, text in expected.items()
        ), name
    packed = reassemble_token_ids(
        packing_stage(spark, docs, data_dir).collect(), "doc_id", "start"
    )
    assert packed == dict(
        zip(after_redaction, reference_token_ids(list(after_redaction.values())))
    )


def test_short_repeated_passage_is_removed_only_above_50_words(spark):
    passage_51_words = " ".join(str(n % 10) for n in range(51))
    passage_50_words = " ".join(str(n) for n in range(10, 60))
    assert len(passage_51_words) == 101 < len(passage_50_words)
    passages = [passage_51_words, passage_51_words, passage_50_words, passage_50_words]
    rows = [
        (n, f"{generate_text(99, n)} {n}{passage}{n}")
        for n, passage in enumerate(passages)
    ]
    deduplicated = corpus_pipeline.remove_repeated_passages(
        spark, corpus.table(spark, rows), ""
    )
    assert corpus.to_multiset(deduplicated) == corpus.to_multiset(
        (n, text.replace(passage_51_words, "")) for n, text in rows
    )


def test_end_to_end_run_packs_most_sample_documents(spark, small_tables):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    original_conf = spark.conf.getAll
    pieces = corpus_pipeline.run(spark, small_tables)
    assert spark.conf.getAll == original_conf
    assert 120 < pieces.agg(count_distinct("doc_id")).first()[0] < 190


@pytest.mark.parametrize(
    "job",
    [
        queries.embedding_groups,
        queries.shuffled_shards,
        queries.archive_round_trip,
        queries.quality_results,
        queries.repeated_passages,
        queries.packed_pieces,
        queries.secret_findings,
        queries.page_texts,
        queries.simhash_groups,
        queries.token_round_trip,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "pages": "page_id LONG, url STRING, html STRING",
        "embeddings": "vec_id LONG, embedding ARRAY<FLOAT>, label INT",
    }
    data_dir = corpus.write_tables(
        tmp_path, **{name: corpus.arrow([], s) for name, s in schemas.items()}
    )
    assert job(spark, data_dir).collect() == []
