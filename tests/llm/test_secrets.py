"""Test secret detection against Python regexes and the Markov model on unseen strings.

All credentials in this file are synthetic.
"""

import hashlib
import random
import re
import string
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mailgauge.llm import queries
from mailgauge.llm.secrets.markov import ALPHABET, train_model
from mailgauge.llm.secrets.samples import build_labelled_samples
from mailgauge.llm.secrets.scan import find_secrets, mask_secrets
from tests.llm import corpus
from tests.llm.corpus import to_multiset, table

KEYWORD = "(?ai)(password|passwd|secret|token|api_?key)"
SECRET_PATTERNS = [
    ("assign", KEYWORD + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
RANDOM_KEY = "q7Zx9KpL2vWm8RtY4bNc6HdJ"


@pytest.fixture(scope="module")
def model(spark, small_tables):
    docs = queries.read_corpus_table(spark, small_tables, "documents")
    return train_model(build_labelled_samples(docs))


def reference_findings(text: str) -> tuple:
    spans = sorted(
        (match.start(), priority, match.end(), kind)
        for priority, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
    counts = (sum(span[3] == rule[0] for span in spans) for rule in SECRET_PATTERNS)
    return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized


def compute_flagged_rate(spark, model, tokens: list[str]) -> float:
    findings = find_secrets(
        table(spark, enumerate(f"see {token} here" for token in tokens)), model
    )
    return findings.filter("size(secrets) > 0").count() / len(tokens)


def test_pattern_findings_match_python_regex(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀é",
        "x",
        "abc",
    ]
    parts += ["AKIA", "AKIA" + "Z9" * 7, "0123456789ab", "token=", RANDOM_KEY]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    texts += ["token=token:abcdefg", "é token=" + "a" * 24]
    texts += ["é token=abcdef " * 20_000, "f" * 300_000]
    rows = [*corpus.make_edge_case_documents(), *enumerate(texts, 1000)]
    data_dir = corpus.write_tables(
        tmp_path, documents=corpus.arrow(rows, corpus.DOCUMENTS_SCHEMA)
    )
    findings = queries.secret_findings(spark, data_dir)
    pattern_findings = (
        (
            *row[:-1],
            ",".join(s for s in row.spans.split(",") if not s.startswith("random")),
        )
        for row in findings.collect()
    )
    assert to_multiset(pattern_findings) == to_multiset(
        (i, *reference_findings(text or "")) for i, text in rows
    )
    assert not re.search("Python|Arrow|Exchange", corpus.plan(findings))


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    rows = [(1, f'😀 Token = "{"a" * 24}"'), (2, "password=short passwd:hunter2")]
    data_dir = corpus.write_tables(
        tmp_path, documents=corpus.arrow(rows, corpus.DOCUMENTS_SCHEMA)
    )
    findings = queries.secret_findings(spark, data_dir)
    assert to_multiset(findings["doc_id", "spans"]) == to_multiset(
        [(1, "assign:2:35,hex:11:35"), (2, "assign:15:29")]
    )


def test_model_flags_random_keys_from_unseen_generators(spark, model):
    rng = random.Random(0)
    letters = string.ascii_letters
    digits = string.digits
    alphabets = [letters + digits, letters + digits + "+/"]
    alphabets += [digits + "ABCDEF", letters[26:] + "234567"]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets * 200
    ]
    assert compute_flagged_rate(spark, model, keys) > 0.97


def test_model_has_low_false_positive_rate_on_identifiers_and_numbers(spark, model):
    names = {
        name for obj in (F, DataFrame, SparkSession, pytest, re) for name in dir(obj)
    }
    identifiers = [name for name in names if len(name) >= 16]
    assert (
        len(identifiers) > 100
        and compute_flagged_rate(spark, model, identifiers) < 0.01
    )
    non_secrets = [
        "4111111111111111",
        "Donaudampfschifffahrt",
        "docs/2024/05/release-notes-v2",
    ]
    assert compute_flagged_rate(spark, model, non_secrets) == 0


def test_score_sums_transition_log_ratios_for_any_length(spark, model):
    tokens = [
        "".join(random.Random(n).choices(ALPHABET, k=n))
        for n in (0, 1, 2, 4097, 4098, 9000)
    ]
    scored = table(spark, enumerate(tokens)).select("text", model.score(col("text")))
    for token, score in scored.collect():
        transitions = (
            a * len(ALPHABET) + b for a, b in pairwise(map(ALPHABET.index, token))
        )
        assert score == pytest.approx(
            sum(model.log_ratios[index] for index in transitions)
        )


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark, model):
    cases = {
        None: None,
        "": "",
        "plain é text": "plain é text",
        f'😀 token = "{"ab12" * 8}" and {RANDOM_KEY}\ufeff.': (
            '😀 token = "[SECRET]" and [SECRET]\ufeff.'
        ),
        RANDOM_KEY: "[SECRET]",
        f"secret=v1.{'0f' * 12}.{'1e' * 12}.tail end": "secret=[SECRET] end",
        "é passwd:hunter2 " * 20_000: "é passwd:[SECRET] " * 20_000,
    }
    docs = corpus.with_conflicting_columns(
        table(spark, enumerate(cases)), "secrets", "start"
    )
    masked = mask_secrets(docs, model)
    assert masked.dtypes == docs.dtypes
    assert to_multiset(masked["doc_id", "text"]) == to_multiset(
        enumerate(cases.values())
    )


def test_pattern_match_is_not_also_reported_as_random(spark, model):
    [row] = find_secrets(
        table(spark, [(1, f"token={RANDOM_KEY} {RANDOM_KEY}")]), model
    ).collect()
    assert list(map(tuple, row.secrets)) == [("assign", 6, 30), ("random", 31, 55)]


def test_log_ratios_are_zero_without_valid_samples(spark):
    samples = table(
        spark, [(None, True), ("abc", None)], "token STRING, is_random BOOLEAN"
    )
    assert set(train_model(samples).log_ratios) == {0}
