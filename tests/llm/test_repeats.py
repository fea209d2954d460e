"""Test repeated passage detection against brute-force sliding-window counts."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailgauge.llm import queries
from mailgauge.llm.repeats import dedup, runs
from mailgauge.llm.repeats.anchors import iter_anchored_chunks
from mailgauge.llm.repeats.windows import repeated_spans
from tests.llm import corpus
from tests.llm.corpus import to_multiset, table

WORDS = st.text("ab", max_size=14).map(str.encode)


def reference_repeated_spans(
    texts: list[bytes], window: int
) -> list[list[tuple[int, int]]]:
    hashes = [
        [hash(text[i : i + window]) for i in range(len(text) - window + 1)]
        for text in texts
    ]
    counts = Counter(value for text_hashes in hashes for value in text_hashes)
    return [
        merge_spans(
            (i, i + window) for i, value in enumerate(text_hashes) if counts[value] > 1
        )
        for text_hashes in hashes
    ]


def reference_passage_word_counts(texts: list[bytes]) -> list[int]:
    spans_by_text = reference_repeated_spans(
        [tuple(text.split()) for text in texts], 51
    )
    return [sum(end - start for start, end in spans) for spans in spans_by_text]


def merge_spans(spans) -> list[tuple[int, int]]:
    spans = list(spans)
    mask = bytearray(max((end for _, end in spans), default=0))
    for start, end in spans:
        mask[start:end] = b"x" * (end - start)
    return [match.span() for match in re.finditer(b"x+", mask)]


def generate_overlapping_texts(
    n_texts: int, segment_chars: int, seed: int
) -> list[str]:
    """Generate texts that mix random filler with overlapping substrings of a shared source."""
    rng = random.Random(seed)
    source = corpus.generate_text(segment_chars, -1)

    def generate_segment() -> str:
        start = rng.randrange(len(source))
        filler = corpus.generate_text(
            rng.randrange(segment_chars // 8), rng.getrandbits(32)
        )
        return source[start : start + rng.randrange(segment_chars)] + filler

    return [
        "".join(generate_segment() for _ in range(rng.randrange(5)))
        for _ in range(n_texts)
    ]


def build_sorted_runs(groups: list[list[bytes]]) -> list[runs.Run]:
    suffix_groups = (
        [runs.Suffix(w, b"<", len(w), -1, 2, 3, 9) for w in words] for words in groups
    )
    return [
        list(run)
        for group in suffix_groups
        for run in runs.sorted_runs(group, 1).values()
    ]


def assert_sorted_with_prefixes(run: runs.Run, words: list[bytes]) -> None:
    expected = [
        (len(commonprefix(pair)), pair[1]) for pair in pairwise([b"", *sorted(words)])
    ]
    assert [(lcp, suffix.text) for lcp, suffix in run] == expected


@settings(deadline=None)
@given(st.lists(st.lists(WORDS), max_size=9))
def test_encoding_merging_and_splitting_preserve_sorted_runs(groups):
    words = [word for group in groups for word in group]
    decoded = [
        list(runs.decode_run(runs.encode_run(run))) for run in build_sorted_runs(groups)
    ]
    assert decoded == build_sorted_runs(groups)
    assert_sorted_with_prefixes(runs.merge_runs(decoded), words)
    for range_id, run in runs.split_run(runs.merge_runs(decoded), 3).items():
        assert_sorted_with_prefixes(
            run, [word for word in words if len(word) % 3 == range_id]
        )


def test_merge_does_not_rescan_known_common_prefixes(monkeypatch):
    rng = random.Random(0)
    matched_lengths = []
    common_prefix = runs.common_prefix
    inputs = build_sorted_runs(
        [[b"x" * 50 + rng.randbytes(3) for _ in range(40)] for _ in range(11)]
    )

    def common_prefix_spy(left: bytes, right: bytes, known_lcp: int) -> int:
        matched_lengths.append(common_prefix(left, right, known_lcp) - known_lcp)
        return matched_lengths[-1] + known_lcp

    monkeypatch.setattr(runs, "common_prefix", common_prefix_spy)
    merged_lcp_total = sum(lcp for lcp, _ in runs.merge_runs(inputs))
    assert sum(matched_lengths) == merged_lcp_total - sum(
        lcp for run in inputs for lcp, _ in run
    )


class FakeHotRoutes:
    """Fake hot-route set that contains two out of every three routes."""

    def __contains__(self, route: int) -> bool:
        return route % 3 > 0


@pytest.mark.parametrize("window", [1, 5, 33, 47, 100])
@pytest.mark.parametrize("crowded", [frozenset(), FakeHotRoutes()])
def test_spans_from_sorted_suffixes_match_brute_force(window, crowded):
    texts = [text.encode() for text in generate_overlapping_texts(25, 200, window)]
    texts += [b"a" * window, b"b" * (window + 1), b"xyz" * 90, b"\0" * 150]
    suffixes = [
        runs.Suffix(text[anchor:end], text[start:anchor], route, text_id, 0, start, end)
        for text_id, text in enumerate(texts)
        for start, anchor, end, route in iter_anchored_chunks(text, window, crowded)
    ]
    runs_by_range = runs.sorted_runs(suffixes, 7)
    spans = [
        span for run in runs_by_range.values() for span in repeated_spans(run, window)
    ]
    actual = [
        merge_spans(span[2:] for span in spans if span[0] == n)
        for n in range(len(texts))
    ]
    assert actual == reference_repeated_spans(texts, window)


def test_repeated_passages_job_matches_brute_force(spark, small_tables, tmp_path):
    at_threshold, too_short = (
        corpus.generate_text(200, n).encode("ascii", "ignore").decode()[:n]
        for n in (400, 399)
    )
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{too_short}2",
        f"3{too_short}4",
        "z" * 70_000,
        "y" * 400,
    ]
    texts += [
        corpus.generate_text(60_000, 4)[59_000:64_000],
        *generate_overlapping_texts(40, 900, 0),
    ]
    rows = corpus.read_sample_rows(small_tables, "documents", "doc_id", "text")
    rows += [*corpus.make_edge_case_documents(), *enumerate(texts, 1000)]
    payloads = [(text or "").encode() for _, text in rows]
    expected = []
    for (doc_id, _), data, spans in zip(
        rows, payloads, reference_repeated_spans(payloads, 400)
    ):
        deduplicated = b"".join(
            data[a[1] : b[0]] for a, b in pairwise([(0, 0), *spans, (None, None)])
        )
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (doc_id, len(data), len(data) - len(deduplicated), len(spans), digest)
        )
    expected = [
        (*row, n_words)
        for row, n_words in zip(expected, reference_passage_word_counts(payloads))
    ]
    data_dir = corpus.write_tables(
        tmp_path, documents=corpus.arrow(rows, corpus.DOCUMENTS_SCHEMA)
    )
    assert to_multiset(queries.repeated_passages(spark, data_dir)) == to_multiset(
        expected
    )


def test_counts_passages_over_50_words_even_below_removal_threshold(spark, tmp_path):
    digits = " ".join(random.Random(0).choices("0123456789", k=51))
    passage = corpus.generate_text(55, 1)
    too_short = corpus.generate_text(50, 2)
    texts = [digits, f"a {digits} b", f"c {passage} d", "\t\r\n".join(passage.split())]
    texts += [
        f"e {too_short} f",
        f"g {too_short} h",
        corpus.generate_text(300, 3),
        None,
    ]
    data_dir = corpus.write_tables(
        tmp_path, documents=corpus.arrow(enumerate(texts), corpus.DOCUMENTS_SCHEMA)
    )
    actual = queries.repeated_passages(spark, data_dir)[
        "doc_id", "n_passage_words", "n_removed"
    ]
    assert to_multiset(actual) == to_multiset(
        (*row, 0) for row in enumerate([51, 51, 55, 55, 0, 0, 0, 0])
    )


@pytest.mark.parametrize("word_window", [3, 20, 1000])
def test_word_repeats_match_brute_force(spark, word_window):
    line = corpus.generate_text(20, 7)
    texts = [
        f"a{n} {line} b{n} {text}"
        for n, text in enumerate(generate_overlapping_texts(300, 200, 1))
    ]
    texts += ["ha " * 40]
    actual = dedup.find_repeats(table(spark, enumerate(texts)), word_window=word_window)
    expected = reference_repeated_spans(
        [tuple(text.encode().split()) for text in texts], word_window
    )
    assert to_multiset(actual["doc_id", "word_repeats"]) == to_multiset(
        enumerate(expected)
    )


def test_multilevel_merge_with_frequent_passage_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(dedup, "RANGE_TEXT_BYTES", 8000)
    monkeypatch.setattr(dedup, "MAX_FAN_OUT", 3)
    line = corpus.generate_text(14, 7)
    texts = [
        f"{corpus.generate_text(20, n)}{line}{text}"
        for n, text in enumerate(generate_overlapping_texts(300, 200, 1))
    ]
    actual = dedup.find_repeats(table(spark, enumerate(texts)), window=120)
    expected = reference_repeated_spans([text.encode() for text in texts], 120)
    assert to_multiset(actual["doc_id", "repeats"]) == to_multiset(enumerate(expected))


def test_line_shared_by_all_texts_does_not_cause_skew(spark):
    line = corpus.generate_text(60, 7)
    texts = [
        f"{corpus.generate_text(70, n)} {line} {corpus.generate_text(70, n + 1000)}"
        for n in range(600)
    ]
    texts = [text.encode() for text in texts]
    df = table(spark, enumerate(texts), "text_hash LONG, text BINARY")

    def get_max_chunks_per_route(hot_routes) -> int:
        distinct_chunks = {
            (r, t[a:b])
            for t in texts
            for a, _, b, r in iter_anchored_chunks(t, 400, hot_routes)
        }
        return max(Counter(route for route, _ in distinct_chunks).values())

    assert get_max_chunks_per_route(frozenset()) > 400
    assert (
        get_max_chunks_per_route(dedup._find_hot_routes(df, 400, range_bytes=30_000))
        < 120
    )


def test_removal_preserves_schema_and_utf8_boundaries(spark):
    passage = corpus.generate_text(150, 0)
    rows = [
        (1, f"aé{passage}éb"),
        (2, f"cɩ{passage}èd"),
        (3, f" {passage}"),
        (4, None),
        (None, ""),
    ]
    docs = corpus.with_conflicting_columns(table(spark, rows), "repeats")
    deduplicated = dedup.remove_repeats(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(deduplicated["doc_id", "text"]) == to_multiset(
        [(1, "ab"), (2, "cd"), (4, None), (None, "")]
    )
    assert corpus.plan(deduplicated).count("ArrowEvalPython") == 1
