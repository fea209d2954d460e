"""Generators for small test tables full of edge cases that are rare in real mail.

All data is synthetic. It uses few addresses, few subjects and coarse timestamps, so ties,
duplicates, exact lag boundaries and self-addressed messages occur frequently.
"""

import datetime
import gzip
import random
from pathlib import Path

import pyarrow.parquet as pq

from mailgauge import schemas
from mailgauge.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms
from tests.support import make_arrow_table, message, make_tar_bytes

# The last two addresses sort in opposite orders by code point and by UTF-16 code unit.
PEOPLE = [
    "a@x.test",
    "b@x.test",
    "A@X.TEST",
    "C <c@Y.test>",
    "(no from)",
    "ｚ@É.test",
    "𝔷@y.test",
]
SUBJECTS = [
    *["x", "Re: x", "RE: re:\tx", "re:\x0bx"] * 3,
    *["Fw: x", "Re : x", " Re: x", "Re:\xa0x", "x y", "y x", "Re: y  x x"],
    *["", "Re:", " ", "(no subject)", "100% %s"],
]
DEFECTS = [schemas.MISSING_SUBJECT, schemas.MISSING_SENDER, schemas.MISSING_DATE, None]

# Timestamps cluster around these midnights. The first is the Unix epoch, to cover negative values.
_BASE_TIMESTAMPS_MS = [
    0,
    epoch_ms("2024-07-01"),
    epoch_ms("2024-07-01"),
    epoch_ms("2024-10-01"),
]
_EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)

_HEADER_LINES = [
    *(
        f"{name}: {address}"
        for name in ("From", "TO", "cc", "Sender")
        for address in PEOPLE[:4]
    ),
    *[
        "From:",
        "To: ,",
        'Bcc: "Doe, J" <j@x.test>,\n\tb@x.test,',
        "Newsgroups: n.one,n.two",
    ],
    *[
        'To: "open, a@x.test',
        "X-To: decoy@x.test",
        "Date: 31 Feb 2024 10:00 GMT",
        "Date:",
    ],
    *[
        "Subject: =?utf-8?Q?x?= =?ISO-8859-1?B?6Q==?= ",
        "Subject: =?x-none?Q?a?= =?utf-8?Q?b?=",
    ],
    *[
        " folded",
        "From a@x.test Mon Jan  1",
        "no colon",
        ": no name",
        "Two Words: v",
        "X: a\rb",
    ],
]


def messages(n_rows: int, seed: int = 1, folder: str = "store") -> list[dict]:
    """Generate rows for a message table."""
    rng = random.Random(seed)
    file_ids = rng.sample(range(10 * n_rows), n_rows)
    rows = []
    for file_id in file_ids:
        filename = f"{rng.choice([folder + '/a/', folder + '/b c/', ''])}{file_id}.txt"
        content = (
            rng.choice(rows) if rows and rng.random() < 0.1 else _random_message(rng)
        )
        rows.append({**content, "filename": filename})
    return rows


def feed(n_rows: int, seed: int = 2) -> list[dict]:
    """Generate out-of-order feed rows, including duplicates."""
    rng = random.Random(seed)
    rows = [
        {**row, "arrived_at": instant(_random_timestamp_ms(rng) - HOUR_MS)}
        for row in messages(n_rows, seed, "live")
    ]
    return _with_duplicates(rows, rng)


def generate_revisions(
    stored_messages: list[dict], n_rows: int, seed: int = 3
) -> list[dict]:
    """Generate revisions of stored and new files, with several per file and tied timestamps."""
    rng = random.Random(seed)
    targets = rng.sample(stored_messages, n_rows // 2) + messages(
        n_rows // 4, seed, "found"
    )
    rows = []
    for revision_id in rng.sample(range(10 * n_rows), n_rows):
        field = rng.choice(
            ["sender", "recipients", "sent_ms", "sent_day", "subject", "defects"]
        )
        updates = {
            field: _random_message(rng)[field],
            "revised_at": instant(rng.randrange(3)),
        }
        rows.append({**rng.choice(targets), **updates, "revision_id": revision_id})
    return _with_duplicates(rows, rng)


def mail_files(n_rows: int, seed: int = 4) -> list[dict]:
    """Generate raw mail files with shuffled, duplicate, missing and malformed headers."""
    rng = random.Random(seed)
    rows = []
    for file_id in range(n_rows):
        sent_at = instant(_random_timestamp_ms(rng))
        timezone = rng.choice(["+0000", "GMT", "-0030", "+0100 (CET)"])
        base_headers = [
            f"Date: {sent_at:%a, %d %b %y %H:%M} {timezone}",
            f"Subject: {rng.choice(SUBJECTS)}",
        ]
        base_headers += [f"{name}: {rng.choice(PEOPLE[:2])}" for name in ("From", "To")]
        headers = base_headers + rng.sample(_HEADER_LINES, rng.randrange(4))
        header_block = "\n".join(rng.sample(headers, len(headers) - rng.randrange(2)))
        text = rng.choice([header_block] * 9 + ["", "\n" + header_block])
        text += rng.choice(["", "\n", "\r", "\n\nTo: body@x.test\n\nend"])
        rows.append(
            {
                "filename": f"drop/{file_id}{rng.choice(['.txt'] * 9 + ['.TXT', '.txt.bak'])}",
                "raw_text": text.replace("\n", rng.choice(["\n", "\r\n"])),
                "modified_at": instant(_random_timestamp_ms(rng)),
            }
        )
    return rows


def generate_tables() -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(5)
    stored_messages = messages(400)
    labels = [
        {
            "filename": rng.choice(
                [*stored_messages[:80], {"filename": "unknown.txt"}]
            )["filename"],
            "category": rng.choice(["legal", "social", "finance", None]),
            "votes": rng.choice([1, 2, 3, None]),
        }
        for _ in range(150)
    ]
    archive = gzip.compress(make_tar_bytes([("1.txt", b"From: a@x.test\n\n")]))
    return {
        "mail_records": stored_messages,
        "mail_feed": feed(300),
        "mail_revisions": generate_revisions(stored_messages, 80),
        "mail_files": mail_files(250),
        "mail_categories": _with_duplicates(labels, rng),
        "mail_archives": [{"archive_name": "a.tar.gz", "archive_bytes": archive}],
        "documents": [
            {"text": text} for text in ["b\na b\na\r\nc\tc  a", "", None, " \r", "B b"]
        ],
    }


def write_tables(folder: Path, tables: dict[str, list[dict]], part: str = "0") -> str:
    """Append rows to the tables in a data folder, writing one Parquet part file per table."""
    for name, rows in tables.items():
        table_path = folder / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, schemas.TABLE_SCHEMAS[name]),
            table_path / f"{part}.parquet",
        )
    return str(folder)


def instant(timestamp_ms: int) -> datetime.datetime:
    return _EPOCH + datetime.timedelta(milliseconds=timestamp_ms)


def _random_message(rng: random.Random) -> dict:
    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def random_address():
        return rng.choices(PEOPLE, weights=[6, 6, 1, 2, 1, 1, 1])[0]

    sent_ms = _random_timestamp_ms(rng)
    return message(
        filename=None,
        sender=random_address(),
        recipients=[
            maybe_null(random_address())
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3, 6]))
        ],
        sent_ms=maybe_null(sent_ms),
        subject=rng.choice(SUBJECTS),
        tz_offset_min=maybe_null(rng.choice([-480, 0, 765])),
        sent_day=maybe_null(
            instant(sent_ms - rng.choice([0, 0, 7, 28]) * DAY_MS).date()
        ),
        defects=rng.choices(DEFECTS, k=rng.choice([0, 0, 1, 3])),
    )


def _random_timestamp_ms(rng: random.Random) -> int:
    coarse_ms = (
        rng.choice(_BASE_TIMESTAMPS_MS) + rng.randrange(-15, 15) * 10 * MINUTE_MS
    )
    return coarse_ms + rng.choice([0, 0, 0, 0, -1, 1, 500])


def _with_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    all_rows = rows + rng.sample(rows, len(rows) // 8)
    return rng.sample(all_rows, len(all_rows))
