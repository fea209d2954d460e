"""Check recipient groups, similar senders and aliases against brute force and handwritten cases."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from mailgauge.operators import aliases, audience, counts, recipient_groups, skew
from mailgauge.operators.recipient_groups import frequent_recipient_groups
from mailgauge.operators.similarity import similar_correspondents
from mailgauge.plans import people
from mailgauge.sources.tables import read_records
from tests.support import (
    frame,
    message,
    make_raw_mail,
    capture_written_dataframes,
    collect_sorted_tuples,
)


def test_direct_and_broadcast_filters_and_top_counts(spark):
    recipients_by_file = {
        "1": ["b", "b", None],
        "2": ["a"],
        "3": ["a", "b"],
        "4": [None],
        "5": [],
    }
    messages = frame(
        spark, [message(name, "a", to, None) for name, to in recipients_by_file.items()]
    )
    assert collect_sorted_tuples(
        audience.filter_direct_messages(messages), "filename"
    ) == [("1",), ("2",)]
    assert collect_sorted_tuples(
        audience.filter_broadcasts(messages)
    ) == collect_sorted_tuples(messages.filter("filename = '3'"))
    assert collect_sorted_tuples(counts.top_direct_recipient(messages)) == [("a", 1)]
    assert collect_sorted_tuples(counts.top_broadcaster(messages)) == [("a", 1)]
    assert collect_sorted_tuples(counts.message_count(messages)) == [(5,)]


@pytest.mark.parametrize("min_messages", [1, 4, 9])
def test_finds_groups_that_co_occur_mostly_in_long_recipient_lists(spark, min_messages):
    rng = random.Random(min_messages)
    addresses = [f"p{i:02d}" for i in range(30)]
    recipient_lists = [
        rng.sample(addresses, rng.choice([2, 2, 3, 4, 13, 17, 26])) for _ in range(25)
    ]
    recipient_lists += recipient_lists[:4]
    group_counts = Counter(
        group
        for to in recipient_lists
        for k in (2, 3)
        for group in combinations(sorted(to), k)
    )

    messages = frame(
        spark, [message(f"{n}", "s", to, None) for n, to in enumerate(recipient_lists)]
    )
    actual = frequent_recipient_groups(messages, min_messages).collect()
    assert sorted(
        (tuple(filter(None, row[:3])), row.n_messages) for row in actual
    ) == sorted((group, n) for group, n in group_counts.items() if n >= min_messages)


def test_counts_very_long_recipient_lists_without_enumerating_pairs(spark):
    addresses = [f"p{i}" for i in range(50_000)]
    recipient_lists = [addresses, addresses[:-1], addresses[:3]]
    messages = frame(
        spark, [message(f"{n}", "s", to, None) for n, to in enumerate(recipient_lists)]
    )
    assert collect_sorted_tuples(frequent_recipient_groups(messages, 3)) == [
        ("p0", "p1", None, 3),
        ("p0", "p1", "p2", 3),
        ("p0", "p2", None, 3),
        ("p1", "p2", None, 3),
    ]


def test_frequent_pairs_are_not_materialized_per_recipient_list(spark):
    team = [f"p{i}" for i in range(30)]
    messages = frame(
        spark, [message(f"{n}", "s", [*team, f"guest{n}"], None) for n in range(10)]
    )
    with capture_written_dataframes() as written_dfs:
        groups = frequent_recipient_groups(messages)
    n_pairs, n_triples = 435, 4060
    assert collect_sorted_tuples(groups.groupBy("n_messages").count()) == [
        (10, n_pairs + n_triples)
    ]
    assert max(df.count() for df in written_dfs) == n_pairs


def test_skipped_lists_are_counted_for_regular_and_hot_addresses(spark, monkeypatch):
    monkeypatch.setattr(recipient_groups, "LOOKUP_COST", 0)
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", 8)
    rng = random.Random(0)
    addresses = [f"p{i:02d}" for i in range(30)]
    recipient_lists = [
        rng.sample(addresses, rng.choice([2, 3, 4, 13, 17, 26])) for _ in range(22)
    ]
    recipient_lists += recipient_lists[:4]
    group_counts = Counter(
        group
        for to in recipient_lists
        for k in (2, 3)
        for group in combinations(sorted(to), k)
    )

    messages = frame(
        spark, [message(f"{n}", "s", to, None) for n, to in enumerate(recipient_lists)]
    )
    actual = frequent_recipient_groups(messages, 4).collect()
    assert sorted(
        (tuple(filter(None, row[:3])), row.n_messages) for row in actual
    ) == sorted((group, n) for group, n in group_counts.items() if n >= 4)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_similar_senders_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(0)
    recipients_by_sender = defaultdict(
        set, {"twin": set("abcde"), "twin 2": set("abcde")}
    )
    for sender in range(80):
        for _ in range(rng.randrange(3, 25)):
            recipients_by_sender[f"s{sender}"].add(f"r{int(rng.expovariate(0.3))}")
    expected = [
        (a, b, len(recipients_a & recipients_b) / len(recipients_a | recipients_b))
        for (a, recipients_a), (b, recipients_b) in combinations(
            sorted(recipients_by_sender.items()), 2
        )
        if min(len(recipients_a), len(recipients_b)) >= 5
    ]
    messages = frame(
        spark, [message(s, s, to, None) for s, to in recipients_by_sender.items()]
    )
    actual = collect_sorted_tuples(similar_correspondents(messages, threshold))
    assert actual == [pair for pair in expected if pair[2] >= threshold]


def test_resolves_aliases(spark):
    # Synthetic people: sender address -> (recipient, expected person, expected matched_by).
    jane = "jane.doe@work.test"
    cases = {
        jane: ("team", jane, "itself"),
        '"Doe, Jane" <Jane.Doe@WORK.test>': ("team", jane, "spelling"),
        "JDoe@work.test": ("team", jane, "short_form"),
        "jane.doe@home.test": ("team", jane, "second_address"),
        "jdoe@home.test": ("team", jane, "second_address"),
        "jane.doe@elsewhere.test": ("stranger", "jane.doe@elsewhere.test", "itself"),
        "jdoe@nowhere.test": ("team", "jdoe@nowhere.test", "itself"),
        "info@work.test": ("team", "info@work.test", "itself"),
        "info@home.test": ("team", "info@home.test", "itself"),
        "aroe@work.test": ("team", "aroe@work.test", "itself"),
        "bpoe@work.test": ("team", "bea.poe@work.test", "short_form"),
    }
    ambiguous_addresses = [
        f"{name}@work.test" for name in ("al.roe", "amy.roe", "bea.poe", "bob.poe")
    ]
    rows = [
        message(address, address, [case[0]], None) for address, case in cases.items()
    ]
    rows.append(
        message("all", "boss", [*ambiguous_addresses, jane, "JDoe@work.test"], 0)
    )
    messages = frame(spark, rows)
    raw = make_raw_mail(spark, {"1.txt": "From: bpoe@work.test\nX-From:\n\t Bea Poe"})

    resolved = aliases.resolve_aliases(messages, raw)
    actual = {row.address: (row.person, row.matched_by) for row in resolved.collect()}
    assert {address: actual[address] for address in cases} == {
        a: c[1:] for a, c in cases.items()
    }
    assert (jane, 5, 1) in collect_sorted_tuples(
        aliases.person_totals(messages, resolved)
    )


def test_daily_counts_by_person_match_brute_force(spark, small_tables):
    resolved = people.resolve_address_aliases(spark, small_tables)
    person_by_address = dict(collect_sorted_tuples(resolved, "address", "person"))
    expected = Counter(
        (person, row.sent_day)
        for row in read_records(spark, small_tables).collect()
        for person in {person_by_address[address] for address in row.recipients}
    )
    actual = people.compute_daily_counts_by_person(spark, small_tables).collect()
    assert {(row.person, row.sent_day): row.n for row in actual} == expected
    assert len(set(person_by_address.values())) < len(person_by_address)
