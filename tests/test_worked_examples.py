"""Test jobs on small synthetic datasets against manually calculated expected results."""

from datetime import date, timedelta

import pytest

from mailgauge import schemas
from mailgauge.functions.clock import HOUR_MS
from mailgauge.functions.clock import MINUTE_MS as M
from mailgauge.plans import counts, people, quality, quality_sql, replies, threads
from tests.awkward_mail import write_tables
from tests.support import assert_matches_sql, message, collect_sorted_tuples

A = "a@x"
B = "b@x"
C = "C <c@Y>"
NOBODY = schemas.NO_SENDER
THURSDAY = date(1970, 1, 1)
WEDNESDAY = date(1969, 12, 31)
ALL_DEFECTS = [
    schemas.MISSING_SUBJECT,
    schemas.MISSING_RECIPIENTS,
    schemas.MISSING_SENDER,
    schemas.MISSING_DATE,
]

# A broadcast with one duplicate and three replies, plus unanswered messages.
SAMPLE_MESSAGES = [
    message("in/1", A, [B, C], 0, "plan", tz_offset_min=0, sent_day=THURSDAY),
    message("in/2", B, [A], 2 * M, "Re: plan", tz_offset_min=60, sent_day=THURSDAY),
    message(
        "in/3", B, [A], 10 * M, "RE: re: plan", tz_offset_min=60, sent_day=THURSDAY
    ),
    message("in/4", C, [A], 45 * M, "Re: plan", tz_offset_min=-60, sent_day=WEDNESDAY),
    message("out/5", A, [C, B, B], 0, "plan", tz_offset_min=0, sent_day=THURSDAY),
    message("out/6", A, [B], None, "plan", defects=[schemas.MISSING_DATE]),
    message("out/7", A, [B, C], 120 * M, "news", sent_day=THURSDAY),
    message("8", NOBODY, [], None, schemas.NO_SUBJECT, defects=ALL_DEFECTS),
]
SAMPLE_LABELS = [
    ("in/1", "legal"),
    ("in/1", "legal"),
    ("in/1", "finance"),
    ("in/2", "legal"),
    ("in/3", None),
    ("out/6", "social"),
    ("unknown", "legal"),
]

EXPECTED_RESULTS = {
    replies.compute_reply_speed_by_category: [
        ("(unlabelled)", 4, 1, 2 * M),
        ("finance", 1, 1, 2 * M),
        ("legal", 2, 1, 2 * M),
    ],
    replies.compute_broadcast_response_rates: [(A, 3, 6, 4, 1, 4 / 6)],
    replies.count_unanswered_direct_mail: [(A, 3, 3, "in/2")],
    replies.compute_response_times_by_person: [(B, 1, 2 * M, 2 * M, 2 * M, 2 * M)],
    replies.compute_reply_lag_histogram: [
        (0, 0, 0.0),
        (1, 2, 0.5),
        (5, 0, 0.5),
        (20, 0, 0.5),
        (30, 2, 1.0),
        (60, 0, 1.0),
        (1440, 0, 1.0),
        (10080, 0, 1.0),
    ],
    replies.compute_reply_rule_agreement: [
        (False, False, True, 1, 10 * M, 10 * M),
        (False, True, False, 3, 2 * M, 45 * M),
        (True, True, True, 1, 2 * M, 2 * M),
    ],
    counts.sql_views: [(NOBODY, 1, 0, 0), (C, 1, 1, 0), (A, 4, 7, 6), (B, 2, 2, 0)],
    counts.monthly_leaders: [
        ("1969-12", "direct", 1, A, 1),
        ("1970-01", "broadcast", 1, A, 3),
        ("1970-01", "direct", 1, A, 2),
    ],
    threads.summarize_threads: [
        ("(no subject)", 1, 1, 1, None, None, None, None),
        ("news", 1, 1, 3, 120 * M, 120 * M, "out/7", A),
        ("plan", 6, 3, 3, 0, 45 * M, "in/1", A),
    ],
    people.compute_person_activity: [
        (NOBODY, 1, 0, 0, 0, 0, None, None),
        (C, 1, 0, 3, 0, 1, 0, 120 * M),
        (A, 4, 3, 3, 3, 2, 0, 120 * M),
        (B, 2, 0, 4, 1, 1, 0, 120 * M),
    ],
    people.compute_pair_traffic: [(C, A, 1, 3, 0, 120 * M), (A, B, 4, 2, 0, 120 * M)],
    people.compute_domain_traffic: [
        ("all", None, None, 10, 7),
        ("pair", "x", "x", 6, 6),
        ("pair", "x", "y", 3, 3),
        ("pair", "y", "x", 1, 1),
        ("sender", "x", None, 9, 6),
        ("sender", "y", None, 1, 1),
    ],
    quality.compute_defect_rates_by_folder: [
        ("", 1, 1, 1.0, 1, 1, 1, 1),
        ("in", 4, 0, 0.0, 0, 0, 0, 0),
        ("out", 3, 1, 1 / 3, 0, 0, 0, 1),
    ],
    quality.find_duplicate_messages: [("in/1", ["out/5"], 2, 2)],
    quality.find_redundant_files: [("out/5", "in/1", 2)],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    labels = [
        {"filename": name, "category": category} for name, category in SAMPLE_LABELS
    ]
    tables = {"mail_records": SAMPLE_MESSAGES, "mail_categories": labels}
    return write_tables(tmp_path_factory.mktemp("example"), tables)


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, example, job):
    assert collect_sorted_tuples(job(spark, example)) == EXPECTED_RESULTS[job]


def test_hourly_activity_uses_sender_local_time(spark, example):
    hourly_rows = collect_sorted_tuples(
        people.compute_weekday_hour_activity(spark, example)
    )
    assert len(hourly_rows) == 168
    assert [row for row in hourly_rows if row[2]] == [
        (3, 23, 1, 0, 1),
        (4, 0, 2, 2, 1),
        (4, 1, 2, 0, 1),
    ]


def test_reply_records_preserve_both_messages(spark, example):
    records = {row["filename"]: tuple(row.values()) for row in SAMPLE_MESSAGES}
    pairs = [
        ("in/1", "in/2", 2),
        ("in/1", "in/4", 45),
        ("out/5", "in/2", 2),
        ("out/5", "in/4", 45),
    ]
    assert collect_sorted_tuples(replies.build_reply_records(spark, example)) == [
        (original, reply, records[original], records[reply], minutes * M)
        for original, reply, minutes in pairs
    ]


@pytest.mark.parametrize("cache", [True, False])
def test_lag_limit_is_inclusive_only_for_words_rule(spark, example, cache):
    trials_df = replies.tune_lag_limit(
        spark, example, limits_ms=[60 * M, 2 * M], cache=cache
    )
    assert collect_sorted_tuples(trials_df) == [
        ("first", 2 * M, 0, 0, [], False),
        ("first", 60 * M, 4, 2, [2 * M, 2 * M, 45 * M, 45 * M], False),
        ("turn", 2 * M, 0, 0, [], False),
        ("turn", 60 * M, 2, 2, [2 * M, 45 * M], False),
        ("words", 2 * M, 1, 1, [2 * M], False),
        ("words", 60 * M, 3, 3, [2 * M, 10 * M, 45 * M], False),
    ]


def test_lag_limit_tuning_matches_standalone_runs(spark, awkward_tables):
    jobs = {
        rule: getattr(replies, f"replies_{rule}") for rule in ("turn", "first", "words")
    }
    trials_df = replies.tune_lag_limit(
        spark, awkward_tables, limits_ms=[20 * M, 90 * M]
    )
    for rule, limit_ms, *metrics in trials_df.filter(
        f"max_lag_ms = {20 * M}"
    ).collect():
        pairs = collect_sorted_tuples(
            jobs[rule](spark, awkward_tables, limit_ms), "lag_ms", "reply_file"
        )
        lags, files = zip(*pairs, strict=True)
        assert metrics == [len(pairs), len(set(files)), list(lags[:5]), True]


def test_fastest_replies_respect_max_lag(spark, example):
    fastest_df = replies.find_fastest_replies_by_first_response(
        spark, example, max_lag_ms=45 * M
    )
    assert collect_sorted_tuples(fastest_df, "rank", "original_file") == [
        (1, "in/1"),
        (2, "out/5"),
    ]


def test_quantiles_round_up_and_late_replies_are_excluded(spark, tmp_path):
    lags = [*range(1, 12), HOUR_MS]
    rows = [message(f"q{lag}", A, [B], 0, f"s{lag}") for lag in lags]
    rows += [message(f"r{lag}", B, [A, C], lag, f"s{lag}") for lag in lags]
    data_dir = write_tables(tmp_path, {"mail_records": rows})
    assert collect_sorted_tuples(
        replies.compute_response_times_by_person(spark, data_dir)
    ) == [(B, 11, 1, 6, 10, 6.0)]
    assert collect_sorted_tuples(
        replies.count_unanswered_direct_mail(spark, data_dir)
    ) == [(B, 12, 1, f"q{HOUR_MS}")]


def test_trend_windows_use_calendar_days(spark, tmp_path):
    days = {offset: THURSDAY + timedelta(offset) for offset in (0, 6, 7, 28, 29)}
    rows = [
        message(f"{day}/{n}", A, [B], None, sent_day=day)
        for day, n_messages in zip(days.values(), (50, 1, 2, 5, 5), strict=True)
        for n in range(n_messages)
    ]
    data_dir = write_tables(tmp_path, {"mail_records": rows})
    assert collect_sorted_tuples(counts.daily_count_trends(spark, data_dir)) == [
        (B, days[0], 50, 50, 0, True),
        (B, days[6], 1, 51, 50, False),
        (B, days[7], 2, 3, 51, False),
        (B, days[28], 5, 5, 53, False),
        (B, days[29], 5, 10, 8, True),
    ]


def test_hash_sampling_selects_complete_threads(spark, tmp_path):
    # The first SHA-256 byte is 186 for "abc" and 227 for the empty string.
    rows = [
        message(subject, A, [], None, subject)
        for subject in ("abc", "Re: abc", "", "RE:")
    ]
    data_dir = write_tables(tmp_path, {"mail_records": rows})
    for threshold, expected in {186: [], 187: [("Re: abc",), ("abc",)]}.items():
        assert (
            collect_sorted_tuples(
                threads.sample_threads(spark, data_dir, below=threshold), "filename"
            )
            == expected
        )


def write_messages_at_hours(data_dir, hours_by_subject: dict) -> str:
    """Write one message per (subject, hour) pair and return the data directory."""
    rows = [
        message(f"{subject} {hour}", A, [B], int(hour * HOUR_MS), subject)
        for subject, hours in hours_by_subject.items()
        for hour in hours
    ]
    return write_tables(data_dir, {"mail_records": rows})


def test_detects_time_shifted_duplicates_and_flags_recurring_mail(spark, tmp_path):
    hours_by_subject = {
        "moved": [0, 7],
        "moved twice": [0, 3, 10],
        "too far": [0, 15],
        "not whole": [0, 2.5],
        "hourly": range(240),
        "three shifts": [0, 8, 16],
        "twice a day": [9, 12, 33, 36],
    }
    data_dir = write_messages_at_hours(tmp_path, hours_by_subject)
    duplicates_df = quality.shifted_copies(spark, data_dir)
    assert collect_sorted_tuples(duplicates_df.filter("NOT recurs").drop("recurs")) == [
        ("moved 7", 1, "moved 0", 7),
        ("moved twice 10", 1, "moved twice 3", 7),
        ("moved twice 3", 1, "moved twice 0", 3),
    ]
    expected_recurring = [(f"hourly {hour}", 1) for hour in range(1, 240)]
    expected_recurring += [("three shifts 8", 8), ("three shifts 16", 8)]
    expected_recurring += [("twice a day 12", 3), ("twice a day 36", 3)]
    assert collect_sorted_tuples(
        duplicates_df.filter("recurs"), "filename", "shift_hours"
    ) == sorted(expected_recurring)
    assert_matches_sql(duplicates_df, quality_sql.TIME_SHIFTED_DUPLICATES, data_dir)


def test_detects_duplicates_with_equal_shifts_or_multiple_time_zones(spark, tmp_path):
    data_dir = write_messages_at_hours(
        tmp_path, {"equal": [0, 7, 14], "many": [0, 3, 7, 10]}
    )
    duplicates_df = quality.shifted_copies(spark, data_dir)
    assert collect_sorted_tuples(duplicates_df) == [
        ("equal 14", 1, "equal 7", 7, False),
        ("equal 7", 1, "equal 0", 7, False),
        ("many 10", 1, "many 7", 3, False),
        ("many 3", 1, "many 0", 3, False),
        ("many 7", 1, "many 3", 4, False),
    ]
    assert_matches_sql(duplicates_df, quality_sql.TIME_SHIFTED_DUPLICATES, data_dir)
