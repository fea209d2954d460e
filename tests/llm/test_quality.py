"""Test text statistics against a reference implementation and quality rules on held-out labels."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from mailgauge.llm import queries
from mailgauge.llm.quality.decision_list import (
    DecisionList,
    Rule,
    Threshold,
    fit_decision_list,
)
from mailgauge.llm.quality.rules import (
    drop_low_quality_documents,
    evaluate_quality,
    learn_rules,
)
from tests.llm import corpus
from tests.llm.corpus import to_multiset, table

LABELS_SCHEMA = "doc_id LONG, quality INT"


def reference_counts(text: str) -> tuple:
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_counts_match_reference(spark, tmp_path):
    rng = random.Random(0)
    half_repeated = " ".join(map(str, [*range(15), *range(100, 130), *range(15)]))
    texts = [
        "".join(rng.choices("ab é\n\t|", k=rng.randrange(400))) for _ in range(200)
    ]
    texts += [half_repeated, half_repeated.replace("100 ", "")]
    texts += [corpus.generate_text(49, 0), corpus.generate_text(50, 0)]
    rows = [*corpus.make_edge_case_documents(), *enumerate(texts, 1000)]
    data_dir = corpus.write_tables(
        tmp_path,
        documents=corpus.arrow(rows, corpus.DOCUMENTS_SCHEMA),
        labels=corpus.arrow([], LABELS_SCHEMA),
    )
    results = queries.quality_results(spark, data_dir).collect()
    assert to_multiset(row[:7] for row in results) == to_multiset(
        (i, *reference_counts(t or "")) for i, t in rows
    )
    assert all(row.kept != row.base_failed for row in results)


def test_learned_rules_generalize_to_held_out_labels(spark, medium_tables):
    docs = queries.read_corpus_table(spark, medium_tables, "documents")
    labels = queries.read_corpus_table(spark, medium_tables, "labels")
    rules = learn_rules(docs, labels.where("doc_id % 2 = 0"))
    predictions = evaluate_quality(docs, rules).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = to_multiset(
        predictions.where("NOT base_failed").select("quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert (
        confusion_matrix[0, False] >= 4 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 5
    )


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    examples = pd.DataFrame(rng.random((9000, 4)), columns=list("abcd"))
    true_labels = (examples.a > 0.7) & (examples.b <= 0.4) | (examples.c > 0.9)
    examples["bad"] = true_labels ^ (rng.random(len(examples)) < 0.05)
    model = fit_decision_list(examples[:6000])
    rejected = np.any([rule.covers(examples[6000:]) for rule in model.rules], axis=0)
    assert (rejected == true_labels[6000:]).mean() > 0.98
    assert len(model.rules) <= 8


def test_random_or_constant_labels_produce_no_rules():
    rng = np.random.default_rng(0)
    examples = pd.DataFrame(rng.random((2000, 4)), columns=list("abcd"))
    for labels in (rng.random(2000) < 0.2, False, True):
        assert fit_decision_list(examples.assign(bad=labels)) == DecisionList()


def test_learning_tolerates_duplicate_null_and_unmatched_labels(spark):
    high_quality = [(n, corpus.generate_text(80, n)) for n in range(30)]
    low_quality = [
        (n, corpus.generate_text(80, n).replace(" ", " | ")) for n in range(30, 60)
    ]
    labels = [(n, int(n < 30)) for n in range(60)] * 2 + [
        (1, 0),
        (2, None),
        (None, 0),
        (99, 0),
    ]
    docs = corpus.with_conflicting_columns(
        table(spark, high_quality + low_quality + [(3, None)]), "counts", "kept"
    )
    filtered = drop_low_quality_documents(
        docs, learn_rules(docs, table(spark, labels, LABELS_SCHEMA))
    )
    assert filtered.dtypes == docs.dtypes
    assert to_multiset(filtered["doc_id", "text", "kept"]) == to_multiset(
        (*row, "mine") for row in high_quality
    )


def test_first_match_returns_name_of_first_matching_rule(spark):
    lower_bound = Threshold("id", True, 1.5)
    upper_bound = Threshold("id", False, 2.5)
    rules = DecisionList((Rule((lower_bound, upper_bound)), Rule((lower_bound,))))
    names = spark.range(1, 4).select(rules.first_match({"id": col("id")})).collect()
    assert [name for [name] in names] == [None, "id > 1.5 AND id <= 2.5", "id > 1.5"]
