"""Tests for the three reply rules on cases that distinguish them, with and without skew handling."""

import pytest

from mailgauge.functions.clock import MINUTE_MS
from mailgauge.operators.replies.rules import RULES, fastest_replies, find_replies
from tests.support import frame, message, collect_sorted_tuples

# Each message is (sender, recipients, minute, subject), with one letter per person. Expected pairs
# are listed for the turn, first and words rules; "12" means message 2 replies to message 1.
CASES = {
    "two originals": (
        [("a", "b", 0, "x"), ("a", "b", 2, "x"), ("b", "a", 5, "Re: x")],
        ["23", "13 23", "23"],
    ),
    "two answers": (
        [("a", "b", 0, "x"), ("b", "a", 2, "Re: x"), ("b", "a", 5, "Re: x")],
        ["12", "12", "12 13"],
    ),
    "20 minutes": ([("a", "b", 0, "x"), ("b", "a", 20, "Re: x")], ["", "12", "12"]),
    "30 minutes": ([("a", "b", 0, "x"), ("b", "a", 30, "Re: x")], ["", "12", "12"]),
    "59 minutes": ([("a", "b", -30, "x"), ("b", "a", 29, "Re: x")], ["", "12", ""]),
    "60 minutes": ([("a", "b", 0, "x"), ("b", "a", 60, "Re: x")], ["", "", ""]),
    "an answer at the same instant": (
        [("a", "b", 0, "x"), ("b", "a", 0, "Re: x"), ("b", "a", 3, "Re: x")],
        ["", "13", "13"],
    ),
    "a blank subject": ([("a", "b", 0, ""), ("b", "a", 1, "Re:")], ["12", "12", ""]),
    "a forward": ([("a", "b", 0, "x"), ("b", "a", 1, "Fw: x")], ["", "", "12"]),
    "prefixes of two cases": (
        [("a", "b", 0, "RE: x"), ("b", "a", 1, "Re: x")],
        ["12", "12", ""],
    ),
    "tied answers": (
        [("a", "b", 0, "x"), ("b", "a", 1, "Re: x"), ("b", "a", 1, "Re: x")],
        ["12", "12 13", "12 13"],
    ),
    "tied originals": (
        [("a", "b", 0, "x"), ("a", "b", 0, "x"), ("b", "a", 1, "Re: x")],
        ["23", "13 23", "23"],
    ),
    "mail to oneself": ([("a", "a", 0, "x"), ("a", "a", 1, "x")], ["12", "12", "12"]),
    "one answer to two people": (
        [("a", "c", 0, "x"), ("b", "c", 1, "x"), ("c", "ab", 2, "Re: x")],
        ["13 23", "13 23", "23"],
    ),
    "two people answer, and a stranger writes": (
        [
            ("a", "bc", 0, "x"),
            ("d", "a", 1, "x"),
            ("b", "a", 2, "x"),
            ("c", "a", 3, "x"),
        ],
        ["13 14", "13 14", "13 14"],
    ),
    "back and forth": (
        [("a", "b", 0, "x"), ("b", "a", 1, "Re: x"), ("a", "b", 3, "Re: x")],
        ["12 23", "12 23", "12 23"],
    ),
}


def make_case_messages() -> list[dict]:
    return [
        message(
            f"{case}/{n}",
            case + sender,
            [case + r for r in to],
            minute * MINUTE_MS,
            subject,
        )
        for case, (messages, _) in CASES.items()
        for n, (sender, to, minute, subject) in enumerate(messages, 1)
    ]


@pytest.fixture(params=["ordinary", "all_crowded"])
def either_path(request):
    if request.param == "all_crowded":
        request.getfixturevalue("all_crowded")


@pytest.mark.usefixtures("either_path")
@pytest.mark.parametrize("rule", RULES)
def test_finds_expected_reply_pairs(spark, rule):
    actual = {case: [] for case in CASES}
    pairs = find_replies(frame(spark, make_case_messages()), rule)
    for original, reply in collect_sorted_tuples(pairs, "original_file", "reply_file"):
        actual[original[:-2]].append(original[-1] + reply[-1])
    rule_index = list(RULES).index(rule)
    assert actual == {
        case: expected[rule_index].split() for case, (_, expected) in CASES.items()
    }


@pytest.mark.parametrize(
    ("rule", "max_lag_ms", "lags"),
    [
        ("turn", 5, [4]),
        ("turn", 4, []),
        ("first", 9, [4, 8]),
        ("first", 1, []),
        ("words", 5, [4, 5]),
    ],
)
def test_max_lag_has_millisecond_precision(spark, rule, max_lag_ms, lags):
    rows = [
        message("original", "host", ["one", "two"], 5),
        message("answer", "one", ["host"], 9),
        message("afterthought", "one", ["host"], 10),
        message("other answer", "two", ["host"], 13),
        message("undated", "two", ["host"], None),
    ]
    pairs = find_replies(frame(spark, rows), rule, max_lag_ms)
    assert collect_sorted_tuples(pairs, "lag_ms") == [(lag,) for lag in lags]


@pytest.mark.usefixtures("either_path")
def test_fastest_replies_break_ties_by_filename(spark):
    originals = [message(f"o{i}", "a", ["b", "c"], 0) for i in range(4)]
    replies = [message(f"r{i}", "bc"[i % 2], ["a"], 7, "Re: x") for i in range(3)]
    fastest = fastest_replies(frame(spark, originals + replies), "first", k=4)
    assert [tuple(row) for row in fastest.collect()] == [
        (1, "o0", "r0", "x", "Re: x", 0, 7),
        (2, "o0", "r1", "x", "Re: x", 0, 7),
        (3, "o0", "r2", "x", "Re: x", 0, 7),
        (4, "o1", "r0", "x", "Re: x", 0, 7),
    ]


@pytest.mark.parametrize(("rule", "max_lag_ms"), [("latest", None), ("turn", 0)])
def test_rejects_invalid_arguments(spark, rule, max_lag_ms):
    with pytest.raises(ValueError, match="rule|positive"):
        find_replies(frame(spark, []), rule, max_lag_ms)
