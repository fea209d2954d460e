"""Tests for parsing raw mail into fields. All messages are synthetic."""

import datetime
import random
from collections import defaultdict
from email import policy

import pytest

from mailgauge.functions.clock import epoch_ms
from mailgauge.operators import parse
from mailgauge.plans.parsing import parse_imported_address_lists
from mailgauge.sources.tables import read_table
from tests.support import make_raw_mail, collect_sorted_tuples


def parse_column(spark, texts, column: str) -> dict:
    """Parse the messages and map each raw text to its value in the given column."""
    messages = parse.parse_messages(
        make_raw_mail(spark, {text: text for text in texts})
    )
    return dict(messages.select("filename", column).collect())


def test_keeps_only_non_empty_txt_files(spark):
    files = {"a.txt": "x", "b.TXT": "x", "c.cat": "x", "d.txt.bak": "x", "e.txt": ""}
    assert collect_sorted_tuples(
        parse.filter_mail_files(make_raw_mail(spark, files)), "filename"
    ) == [("a.txt",)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_headers_are_unfolded_and_end_at_first_empty_line(spark, line_end):
    lines = [
        " stray",
        "TO:\t a,",
        "\tb ",
        "no colon",
        " goes on: x",
        "To:",
        "X-A:b:c",
        "",
        "Cc: z",
    ]
    headers = parse.list_headers(make_raw_mail(spark, {"m": line_end.join(lines)}))
    assert collect_sorted_tuples(headers) == [
        ("m", 1, "to", "a,\tb "),
        ("m", 2, "to", ""),
        ("m", 3, "x-a", "b:c"),
    ]


def test_leading_empty_line_yields_no_headers(spark):
    assert parse.list_headers(
        make_raw_mail(spark, {"a": "\nTo: x", "b": "\r\nTo: x"})
    ).isEmpty()


def test_parses_senders(spark):
    cases = {
        "From: a@x.test, b@x.test": "a@x.test",
        'FROM: "Doe, J" <J@x.test>': '"Doe, J" <J@x.test>',
        "From: ,\nFrom: second@x.test": "second@x.test",
        "Sender: list@x.test": "list@x.test",
        "Sender: list@x.test\nFrom:": "(no from)",
        "X-From: a\nResent-From: b\nFrom c@x.test Mon\n\nFrom: d": "(no from)",
    }
    assert parse_column(spark, cases, "sender") == cases


def test_parses_recipients(spark):
    cases = {
        "Newsgroups: n\nBcc: c, d\nCc: c\nTo: a,\n\tb,\nto: A": [
            "a",
            "b",
            "A",
            "c",
            "d",
            "n",
        ],
        'To: "Doe, J" <j@x.test>, k': ['"Doe, J" <j@x.test>', "k"],
        'To: "open, a\nCc: b, c': ['"open, a', "b", "c"],
        "To: undisclosed-recipients:;": ["undisclosed-recipients:;"],
        "To: , \nX-To: a\nX-cc: b\nReply-To: c\nDelivered-To: d": [],
    }
    assert parse_column(spark, cases, "recipients") == cases


def test_very_long_headers_are_not_truncated(spark):
    recipients = [f"p{i}@x.test" for i in range(20_000)] + ['"q"w' * 50_000]
    subject = "Re: " * 50_000 + "x"
    text = (
        "To: "
        + ",\r\n\t".join(recipients)
        + f"\r\nSubject: {subject}\r\n\r\n"
        + "body\n" * 200_000
    )
    row = parse.parse_messages(make_raw_mail(spark, {"m": text})).first()
    assert (row.recipients, row.subject) == (recipients, subject)


def test_parses_valid_dates(spark):
    cases = {
        "Date: Mon, 5 Mar 2001 19:23:07 -0800 (PST)": "2001-03-05T19:23:07-08:00",
        "Date: Fri,  5 mar 2001\n 19:23 +1245": "2001-03-05T19:23:00+12:45",
        "Date: 29 FEB 24 00:00:00 -0030": "2024-02-29T00:00:00-00:30",
        "Date: 1 Jan 49 12:00 EDT": "2049-01-01T12:00:00-04:00",
        "Date: 1 Jan 50 12:00 UT\nDate: 2 Jan 2020 12:00 GMT": "1950-01-01T12:00:00+00:00",
        "Date: 10 Mar 2024 02:30:00 MST": "2024-03-10T02:30:00-07:00",
    }
    messages = parse.parse_messages(
        make_raw_mail(spark, {text: text for text in cases})
    )
    for row in messages.collect():
        expected = datetime.datetime.fromisoformat(cases[row.filename])
        assert row.sent_ms == epoch_ms(cases[row.filename])
        assert datetime.timedelta(minutes=row.tz_offset_min) == expected.utcoffset()
        assert row.sent_day == expected.date()


def test_unparseable_dates_are_null_and_flagged(spark):
    values = [
        "",
        "unknown",
        "2024-05-17 08:30:00",
        "28 Mar 2024",
        "28 Mar 2024 10:00:00",
        "29 Feb 2023 10:00:00 +0000",
        "0 Feb 2023 10:00:00 +0000",
        "9 Jul 2024 24:00:00 +0000",
        "4 Zzz 2024 09:00:00 -0500",
        "4 Jul 124 09:00:00 -0500",
        "4 Jul 2024 09:00:00 +0160",
        "4 Jul 2024 09:00:00 CEST",
        "5 Mar 2024 9:05:00 +0000",
        "Tue,5 Mar 2024 09:05:00 +0000",
        "5 Mar 2024 09:05:00 +0000(x)",
        "5 Mar 2024 09:05:00 +0000 (a) junk (b)",
    ]
    texts = {value: f"From: a\nTo: b\nSubject:\nDate: {value}" for value in values}
    messages = parse.parse_messages(make_raw_mail(spark, texts))
    actual = collect_sorted_tuples(
        messages, "sent_ms", "tz_offset_min", "sent_day", "defects"
    )
    assert actual == [(None, None, None, ["Missing date"])] * len(values)


def test_sent_day_uses_given_time_zone(spark):
    raw = make_raw_mail(spark, {"m": "Date: 5 Mar 2001 19:23:00 -0800"})
    assert parse.parse_messages(raw, day_zone="UTC").first().sent_day == datetime.date(
        2001, 3, 6
    )


def test_parses_subjects(spark):
    cases = {
        "Subject:": "",
        "To: a\n\nSubject: in the body": "(no subject)",
        "Subject: \t one\r\n two \r\nSubject: later": "one two ",
        "Subject: =?utf-8?q?caf=C3=A9_?= \t=?ISO-8859-1?B?6Q==?= x": "café é x",
        "Subject: a =?koi8-r?B?8NLJ18XU?= b =?windows-1252*en?Q?=80?=": "a Привет b €",
        "Subject: =?Windows-874?Q?=A1?= =?iso-8859-8-i?Q?=E0?=": "\u0e01\u05d0",
        "Subject: 1 =? 2": "1 =? 2",
    }
    assert parse_column(spark, cases, "subject") == cases


def test_invalid_encoded_word_leaves_entire_subject_undecoded(spark):
    # Synthetic encoded words, deliberately corrupted.
    invalid_words = [
        "x-none?Q?a",
        "utf-8?B?!!",
        "utf-8?B?YQ",
        "utf-8?Q?=Z",
        "utf-8?Q?=FF",
        "hex?Q?41",
    ]
    invalid_words += ["punycode?Q?bcher-kva", "unicode_escape?Q?a", "IDNA?Q?a"]
    subjects = [
        f"=?utf-8?Q?fine?= =?{word}?=" for word in [*invalid_words, "utf-7?Q?+2AA-"]
    ]
    cases = {f"Subject: {subject}": subject for subject in subjects}
    assert parse_column(spark, cases, "subject") == cases


def test_message_without_headers_reports_all_defects_in_order(spark):
    assert parse_column(spark, ["a note"], "defects")["a note"] == [
        "Missing subject",
        "No or empty recipients!",
        "No or empty FROM field!",
        "Missing date",
    ]


def test_detects_structural_defects(spark):
    texts = {
        "sound": "From a@x.test Mon\nTo: a,\n b\n\nFrom the body\nno colon",
        "empty": "\nno colon",
        "bad": "\tstray\r\nTo: a\r\nFrom a Mon\r\nTwo words: x\r\n: none\r\nFrom b Tue\r\n\r\n",
    }
    assert collect_sorted_tuples(
        parse.find_structural_defects(make_raw_mail(spark, texts))
    ) == [
        ("bad", "bad_header_line", 4),
        ("bad", "leading_continuation", 1),
        ("bad", "misplaced_envelope", 3),
    ]


def test_parses_full_address_lists(spark):
    cases = {
        "a@x.test,\tb.c@x.test,": [
            (None, None, "a@x.test", False),
            (None, None, "b.c@x.test", False),
        ],
        'Team: "Doe, J" <j@x.test>, k@x.test; , z@x.test': [
            ("Team", "Doe, J", "j@x.test", False),
            ("Team", None, "k@x.test", False),
            (None, None, "z@x.test", False),
        ],
        "undisclosed-recipients:;": [("undisclosed-recipients", None, None, False)],
        "Pat (a, (nested) note) <p(x)@x.test>": [(None, "Pat", "p@x.test", False)],
        "Mary <@relay.test,@hop.test:m@x.test>": [(None, "Mary", "m@x.test", False)],
        "=?utf-8?Q?Zo=C3=AB?= <z@x.test>": [(None, "Zoë", "z@x.test", False)],
        r'"Al \"Ace\"" <"a b"@x.test>': [(None, 'Al "Ace"', '"a b"@x.test', False)],
        '"Doe, J <j@x.test>, k@x.test': [
            (None, None, "j@x.test", True),
            (None, None, "k@x.test", False),
        ],
        '"Open <o@x.test>, , "Roe, A" <a@x.test>, <<b@x.test': [
            (None, None, "o@x.test", True),
            (None, "Roe, A", "a@x.test", False),
            (None, None, "b@x.test", True),
        ],
        "Al <a@x.test>, , b@x.test": [
            (None, "Al", "a@x.test", False),
            (None, None, "b@x.test", False),
        ],
        "(" * 5000 + " d@x.test": [(None, None, "d@x.test", True)],
        " , ": [],
        "\"Pat <o'brien@x.test>": [(None, None, "o'brien@x.test", True)],
        'Team: a@x.test, b@x.test;, "Open <o@x.test>': [
            ("Team", None, "a@x.test", False),
            ("Team", None, "b@x.test", False),
            (None, None, "o@x.test", True),
        ],
        'None (yet):; "a, b": é @ [10.0.0.1], Next: "Al <no@x.test>" <al@x.test> (1\\); 9" x)': [
            ("None", None, None, False),
            ("a, b", None, "é@[10.0.0.1]", False),
            ("Next", "Al <no@x.test>", "al@x.test", False),
        ],
        "a@x.test; Al <b@x.test> c@x.test": [
            (None, None, "a@x.test", False),
            (None, "Al", "b@x.test", True),
            (None, None, "c@x.test", False),
        ],
        'Just A Name, half@, @half.test, "not@x.test" <>, (not@x.test), Al (open <a@x.test>': [
            (None, None, "a@x.test", True)
        ],
    }
    entries = parse.list_mailboxes(
        make_raw_mail(spark, {value: f"To: {value}" for value in cases})
    )
    actual = {value: [] for value in cases}
    for row in entries.orderBy("entry_no").collect():
        actual[row.filename].append(
            (row.group_name, row.display_name, row.address, row.salvaged)
        )
    assert actual == cases


def test_well_formed_imported_address_lists_match_stdlib_parser(spark, medium_tables):
    actual = defaultdict(list)
    for row in (
        parse_imported_address_lists(spark, medium_tables).orderBy("entry_no").collect()
    ):
        address = row.address and row.address.replace('"', "")
        actual[row.import_id, row.header_no].append(
            (row.group_name, address, row.salvaged)
        )
    raw = read_table(spark, medium_tables, "mail_imports").toDF("filename", "raw_text")
    headers = (
        parse.list_headers(raw).filter("header_name IN ('from', 'to', 'cc')").collect()
    )
    n_compared = 0
    for import_id, header_no, _, value in headers:
        try:
            header = policy.default.header_factory("to", value)
        except (AttributeError, IndexError):
            continue
        if not header.defects:
            n_compared += 1
            assert actual[import_id, header_no] == [
                (
                    group.display_name,
                    member and member.addr_spec.replace('"', ""),
                    False,
                )
                for group in header.groups
                for member in group.addresses or [None]
            ], value
    assert n_compared > 0.6 * len(headers)


def test_fuzzed_headers_do_not_crash_parser(spark):
    # Build synthetic header values from random fragments of header syntax.
    fragments = [*'"(),:;<>@[]\\. \t\r\0é', "a@x.test", "=?", "?=", "=?utf-7?q?+2AA-?="]
    fragments += [
        "=?utf-8?Q?",
        "=FF",
        "=0A",
        "=?idna?B?",
        "1 Jan 2024 ",
        "10:00 ",
        "+0000",
        "99",
    ]
    rng = random.Random(0)
    values = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    texts = {
        f"{n}": f"To: {v}\nSubject: {v}\nDate: {v}\nFrom:{v}"
        for n, v in enumerate(values)
    }
    raw = make_raw_mail(spark, texts)
    assert len(parse.parse_messages(raw).collect()) == len(texts)
    assert all(
        row.address or row.group_name for row in parse.list_mailboxes(raw).collect()
    )
