"""Test column functions for subjects, addresses and report formatting."""

from pyspark.sql.functions import lit

from mailgauge.functions import addresses, formats, subjects
from mailgauge.functions.clock import day_in_zone, epoch_ms


def assert_maps(spark, column_fn, cases: dict) -> None:
    """Assert that ``column_fn`` maps each key (an argument or argument tuple) to its value."""
    columns = (
        column_fn(*map(lit, key if isinstance(key, tuple) else [key])) for key in cases
    )
    assert (
        dict(zip(cases, spark.range(1).select(*columns).first(), strict=True)) == cases
    )


def test_thread_key(spark):
    unchanged = ["Fw: x", "Re : x", "Re[2]: x", " Re: x", "x Re: y ", ""]
    cases = {
        "RE: re:\t\x0bRe:X ": "X ",
        "Re:": "",
        "Re:\xa0x": "\xa0x",
        "Re: " * 50_000: "",
    }
    assert_maps(
        spark, subjects.thread_key, cases | {subject: subject for subject in unchanged}
    )


def test_subject_words(spark):
    cases = {
        " Re: b\ta  b, b ": ["Re:", "b", "a", "b,"],
        "a\xa0b": ["a\xa0b"],
        " \t": [],
    }
    assert_maps(spark, subjects.subject_words, cases)


def test_contains_subject_words(spark):
    cases = {
        ("a b", "Re: a b"): True,
        ("a b a", "b\tc a"): True,
        ("a", "Re:a"): False,
        ("RE: a", "Re: a"): False,
        ("", ""): False,
        (" ", "a  "): False,
    }
    assert_maps(spark, subjects.contains_subject_words, cases)


def test_extract_domain(spark):
    cases = {
        '"a@b" <J@X.Test>': "x.test",
        "a@É.TEST>>": "É.test>",
        "(no from)": "(none)",
        "a@": "",
    }
    assert_maps(spark, addresses.extract_domain, cases)


def test_day_in_zone_follows_daylight_saving(spark):
    cases = {
        epoch_ms("2024-01-10T07:30:00Z"): "2024-01-09",
        epoch_ms("2024-07-10T07:30:00Z"): "2024-07-10",
        -1: "1969-12-31",
    }
    assert_maps(
        spark, lambda ms: day_in_zone(ms, "America/Los_Angeles").cast("string"), cases
    )


def test_format_iso_timestamp(spark):
    texts = [
        "2024-03-10T02:30:00Z",
        "2024-05-10T13:51:00.040Z",
        "1969-12-31T23:59:59.999Z",
    ]
    assert_maps(
        spark, formats.format_iso_timestamp, {epoch_ms(text): text for text in texts}
    )


def test_format_local_timestamp(spark):
    ms = epoch_ms("2024-03-06T03:23:00Z")
    cases = {
        (ms, -480): "2024-03-05 19:23:00-08:00",
        (ms, -30): "2024-03-06 02:53:00-00:30",
        (ms, 0): "2024-03-06 03:23:00+00:00",
        (ms, 765): "2024-03-06 16:08:00+12:45",
    }
    assert_maps(spark, formats.format_local_timestamp, cases)


def test_format_durations(spark):
    iso = {
        236_000: "PT3M56S",
        240_000: "PT4M",
        4: "PT0.004S",
        60_500: "PT1M0.5S",
        10_000: "PT10S",
    }
    assert_maps(
        spark,
        formats.format_iso_duration,
        iso | {3_600_000: "PT1H", 3_601_000: "PT1H1S"},
    )
    assert_maps(
        spark, formats.format_clock_duration, {236_000: "0:03:56", 3_600_000: "1:00:00"}
    )
