"""End-to-end CLI tests, from mail files on disk to text reports. All messages are synthetic."""

import pytest

from mailgauge import cli
from mailgauge.plans import reports
from mailgauge.session import use_default_settings
from mailgauge.sources.tables import read_messages
from tests.support import collect_sorted_tuples, write_files, read_text_output


def mail(date: str, sender: str, to: str, subject: str, extra_headers: str = "") -> str:
    headers = f"Date: {date}\nFrom: {sender}\nTo: {to}\nSubject: {subject}\n{extra_headers}X-To: Decoy\n\n"
    return headers.replace("\n", "\r\n") + "To: body@x.test\nSubject: quoted\n"


FILES = {
    # Two copies of one message. The second copy's UTC date differs from the sender's local date.
    "1/a.txt": mail(
        "5 Mar 2001 08:23 -0800", "ann", "bo,\n\tcy", "Sale", "Cc: bo\nBcc: bo\n"
    ),
    "2/b.txt": mail("5 Mar 2001 19:23 -0800 (PST)", "ann", "bo,\n\tcy", "Sale"),
    "2/b.cat": "1,2,2\n",
    "1/d.txt": mail("26 Oct 2001 09:18:58 -0700", "bo", "cy", "RE: Leave"),
    "1/c.txt": mail("26 Oct 2001 18:22:54 +0200", "cy", "bo", "RE: Leave"),
    "2/e.txt": mail("10 May 2001 06:51:00 -0700", "cy", "ann, bo", "Oh..."),
    "2/f.txt": mail("10 May 2001 06:55:00 -0700", "ann", "cy", "Re: Oh..."),
    "2/g.txt": " stray\nTo: ann\nno colon\nSubject:\n\n",
}

COUNTS = """
Daily Counts:
       1 : null - ann
       1 : 2001-05-10 - ann
       2 : 2001-03-05 - bo
       1 : 2001-05-10 - bo
       1 : 2001-10-26 - bo
       2 : 2001-03-05 - cy
       1 : 2001-05-10 - cy
       1 : 2001-10-26 - cy

Most Broadcasts Sent: ann (2)
Most Directs Received: cy (2)
"""

REPLIES = """\
1: 2001-10-26T16:18:58Z [PT3M56S] - RE: Leave [1/d.txt] <= RE: Leave [2001-10-26T16:22:54Z - \
1/c.txt]
2: 2001-05-10T13:51:00Z [PT4M] - Oh... [2/e.txt] <= Re: Oh... [2001-05-10T13:55:00Z - 2/f.txt]
"""

MAIL_REPORT = f"""{COUNTS}
Fastest Replies:
{REPLIES}
Fastest Replies (2):
{REPLIES}
DEFECTS:
(Missing date,2/g.txt)
(No or empty FROM field!,2/g.txt)
"""

WORD_REPORT = f"""{COUNTS}
Fastest Replies:
1: 2001-10-26 18:22:54+02:00 [0:03:56] - RE: Leave [1/c.txt] <= RE: Leave [1/d.txt]
2: 2001-05-10 06:55:00-07:00 [0:04:00] - Re: Oh... [2/f.txt] <= Oh... [2/e.txt]

DEFECTS:
2/g.txt: [bad_header_line, leading_continuation]
"""


@pytest.fixture
def inbox(spark, tmp_path) -> str:
    """Write FILES to disk. Depends on `spark` so that the CLI reuses the test session."""
    return write_files(tmp_path / "inbox", FILES)


def test_report_from_glob_also_saves_messages(spark, inbox, tmp_path):
    output = tmp_path / "report"
    messages_path = str(tmp_path / "messages")
    cli.main(
        ["report", f"{inbox}/*", "--output", str(output), "--messages", messages_path]
    )
    assert read_text_output(output).replace(f"file:{inbox}/", "") == MAIL_REPORT
    assert read_messages(spark, messages_path).count() == 7


def test_word_report_from_file_list(inbox, tmp_path):
    output = tmp_path / "report"
    cli.main(
        ["word-report", *(f"{inbox}/{name}" for name in FILES), "--output", str(output)]
    )
    assert read_text_output(output).replace(f"file:{inbox}/", "") == WORD_REPORT


def test_runs_job_on_ingested_table(spark, inbox, tmp_path):
    cli.main(
        [
            "ingest",
            inbox,
            "--output",
            f"{tmp_path}/mail_records.parquet",
            "--day-zone",
            "UTC",
        ]
    )
    cli.main(
        ["run", "counts.daily_counts", str(tmp_path), "--output", f"{tmp_path}/counts"]
    )
    march_counts = spark.read.parquet(f"{tmp_path}/counts").filter(
        "month(sent_day) = 3"
    )
    actual = collect_sorted_tuples(
        march_counts.selectExpr("recipient", "day(sent_day) AS day", "n")
    )
    assert actual == [("bo", 5, 1), ("bo", 6, 1), ("cy", 5, 1), ("cy", 6, 1)]


def test_unknown_job_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "counts.nothing", "anywhere"])
    assert "no job 'counts.nothing'" in capsys.readouterr().err


def test_missing_input_exits_with_error_message(inbox, tmp_path):
    with pytest.raises(SystemExit, match="does not exist"):
        cli.main(["report", f"{inbox}/nowhere", "--output", f"{tmp_path}/report"])


def test_existing_output_path_raises_and_is_not_overwritten(spark, inbox, tmp_path):
    existing_path = write_files(tmp_path / "taken", {"keep": "me"})
    with pytest.raises(FileExistsError):
        reports.generate_mail_report_from_paths(
            spark, inbox, str(tmp_path / "report"), existing_path
        )
    assert [path.read_text() for path in (tmp_path / "taken").iterdir()] == ["me"]
    assert not (tmp_path / "report").exists()


def test_text_output_preserves_line_order_across_part_files(
    spark, small_tables, tmp_path
):
    with use_default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        counts = reports.generate_count_report(
            spark, small_tables, str(tmp_path / "counts")
        )
        replies = reports.generate_reply_report(spark, small_tables, str(tmp_path))
    results = {"counts": counts, "first": replies.filter("rule = 'first'").drop("rule")}
    for folder, lines in results.items():
        line_numbers, texts = zip(*collect_sorted_tuples(lines), strict=True)
        assert len(list((tmp_path / folder).glob("part-*"))) > 1
        assert list(line_numbers) == list(range(1, len(line_numbers) + 1))
        assert read_text_output(tmp_path / folder) == "\n".join(texts) + "\n"
