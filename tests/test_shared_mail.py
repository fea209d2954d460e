"""Test that reply rules return the same results with a shared scan as when run independently."""

import random

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame

from mailgauge.functions.clock import HOUR_MS, MINUTE_MS
from mailgauge.operators.replies.rules import RULES, find_replies, shared_rule_inputs
from mailgauge.operators.replies.statistics import rule_agreement
from mailgauge.operators.replies.tuning import sweep_lag_limits
from mailgauge.operators.reports import reply_report, reply_reports
from mailgauge.plans import reports
from tests.support import frame, message, collect_sorted_tuples, read_text_output

RULE_SETS = [["turn", "first", "words"], ["turn", "first"]]

# Synthetic data: a question, its reply, a forward that quotes it, and an unanswered message.
CONVERSATION = [
    message("question", "a", ["b", "c"], 0),
    message("answer", "b", ["a"], 1000, "Re: x"),
    message("forward", "b", ["a"], 3000, "Fw: x"),
    message("notice", "d", ["a"], 2000),
]


def make_edge_case_mail(senders: list[str | None]) -> list[dict]:
    """Generate messages with nulls, ties and duplicate filenames near time bucket boundaries."""
    rng = random.Random(3)
    times = [
        hour * HOUR_MS + step * 10 * MINUTE_MS
        for hour in (0, 4, 8)
        for step in range(-4, 4)
    ]
    rows = [
        message(
            f"{i:03}",
            rng.choice(senders),
            rng.choices(["a", "b", "c", None], k=rng.randrange(4)),
            rng.choice([*times, None]),
            rng.choice(["x", "Re: x", "x y", "", None]),
        )
        for i in range(250)
    ]
    same_filename_rows = [{**row, "subject": "z"} for row in rows[:30]]
    return [*rows, *rows[20:60], *same_filename_rows, {**rows[0], "recipients": None}]


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def find_reply_pairs_by_rule(
    messages: DataFrame, rules: list[str]
) -> dict[str, list[tuple]]:
    with shared_rule_inputs(messages, rules) as inputs:
        return {
            rule: collect_sorted_tuples(find_replies(inputs[rule], rule))
            for rule in rules
        }


def test_shared_inputs_match_independent_runs(spark):
    messages = frame(spark, make_edge_case_mail(["a", "b", "c", None]))
    expected = {
        rule: collect_sorted_tuples(find_replies(messages, rule)) for rule in RULES
    }
    assert all(expected.values())
    for rules in RULE_SETS:
        assert find_reply_pairs_by_rule(messages, rules) == {
            rule: expected[rule] for rule in rules
        }


@pytest.mark.parametrize("rules", RULE_SETS, ids="-".join)
def test_shared_inputs_match_independent_runs_near_skewed_buckets(
    spark, request, rules
):
    messages = frame(spark, make_edge_case_mail(["a", "b", "c"]))
    expected = {
        rule: collect_sorted_tuples(find_replies(messages, rule)) for rule in rules
    }
    request.getfixturevalue("crowded")
    assert find_reply_pairs_by_rule(messages, rules) == expected


@pytest.mark.parametrize("rules", RULE_SETS, ids="-".join)
def test_rules_scan_only_bidirectional_mail_without_reshuffling(spark, capsys, rules):
    with shared_rule_inputs(frame(spark, CONVERSATION), rules) as inputs:
        for rule in rules:
            assert collect_sorted_tuples(inputs[rule].ordinary.distinct(), "party_b")[
                -1
            ] == ("b",)
            find_replies(inputs[rule], rule).explain()
            rule_plan, cache_node, _ = capsys.readouterr().out.partition(
                "InMemoryRelation"
            )
            assert cache_node
            assert "Exchange" not in rule_plan.replace(
                "Exchange hashpartitioning(reply_file", ""
            )


def test_shared_inputs_reject_larger_lag_limit_and_are_unpersisted(spark):
    with pytest.raises(ValueError, match="reach"):
        with shared_rule_inputs(frame(spark, CONVERSATION), ["turn"]) as inputs:
            assert inputs["turn"].ordinary.storageLevel.useDisk
            find_replies(inputs["turn"], "turn", HOUR_MS)
    assert not inputs["turn"].ordinary.storageLevel.useDisk


def test_rule_agreement_probes_and_scans_messages_once(spark):
    messages, rows_read = with_read_counter(frame(spark, CONVERSATION))
    assert collect_sorted_tuples(rule_agreement(messages)) == [
        (False, False, True, 1, 3000, 3000),
        (True, True, True, 1, 1000, 1000),
    ]
    assert rows_read.value == 2 * len(CONVERSATION)


def test_lag_sweep_probes_and_scans_once_and_stores_one_row_per_lag(spark):
    copies = [message(f"copy {i}", "b", ["a"], 1000, "Re: x") for i in range(20)]
    messages, rows_read = with_read_counter(frame(spark, CONVERSATION + copies))
    sweep_df = sweep_lag_limits(messages, [1000, 3000], k=2)
    assert collect_sorted_tuples(sweep_df) == [
        ("first", 1000, 0, 0, [], False),
        ("first", 3000, 21, 21, [1000, 1000], True),
        ("turn", 1000, 0, 0, [], False),
        ("turn", 3000, 1, 1, [1000], False),
        ("words", 1000, 21, 21, [1000, 1000], True),
        ("words", 3000, 22, 22, [1000, 1000], True),
    ]
    assert rows_read.value == 2 * len(CONVERSATION + copies)
    assert spark.read.parquet(*sweep_df.inputFiles()).count() == 4


def test_lag_sweep_matches_independent_runs_with_nulls_and_duplicates(spark):
    null_filename_pair = [message("asked", "e", ["f"], 0), message(None, "f", ["e"], 5)]
    messages = frame(
        spark, make_edge_case_mail(["a", "b", "c", None]) + null_filename_pair
    )
    sweep_df = sweep_lag_limits(messages, [20 * MINUTE_MS, HOUR_MS])
    for rule, limit_ms, *actual in collect_sorted_tuples(sweep_df):
        pairs = collect_sorted_tuples(
            find_replies(messages, rule, limit_ms), "lag_ms", "reply_file"
        )
        lags, files = zip(*pairs, strict=True)
        assert actual == [
            len(pairs),
            len(set(files) - {None}),
            list(lags[:5]),
            len(pairs) >= 5,
        ]


def test_reply_reports_probe_and_scan_messages_once(spark, monkeypatch, tmp_path):
    messages, rows_read = with_read_counter(frame(spark, CONVERSATION))
    monkeypatch.setattr(reports, "read_records", lambda *_: messages)
    lines = reports.generate_reply_report(spark, "tables", str(tmp_path))
    line = "1: 1970-01-01T00:00:00Z [PT1S] - x [question] <= Re: x [1970-01-01T00:00:01Z - answer]"
    assert collect_sorted_tuples(lines) == [("first", 1, line), ("turn", 1, line)]
    assert (
        read_text_output(tmp_path / "first")
        == read_text_output(tmp_path / "turn")
        == f"{line}\n"
    )
    assert rows_read.value == 2 * len(CONVERSATION)


def test_reply_reports_match_independent_runs_with_nulls_and_duplicates(spark):
    messages = frame(spark, make_edge_case_mail(["a", "b", "c", None]))
    for rule, lines in reply_reports(messages, ["turn", "first"]).items():
        assert lines.collect() == reply_report(messages, rule).collect() != []
