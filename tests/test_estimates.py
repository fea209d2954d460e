"""Test approximate aggregates against exact results."""

import datetime

import pytest

from mailgauge.operators import sketches
from mailgauge.plans import estimates, estimates_sql
from tests.support import database, frame, message, approx_tuple, collect_sorted_tuples


@pytest.fixture(params=["medium_tables", "awkward_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_correspondents(spark, tables):
    exact = database(tables).sql(estimates_sql.EXACT_CORRESPONDENTS).fetchall()
    estimated = collect_sorted_tuples(
        estimates.approx_distinct_correspondents(spark, tables)
    )
    assert estimated == [approx_tuple(row, rel=0.05) for row in exact]


def test_active_addresses(spark, tables):
    exact = database(tables).sql(estimates_sql.EXACT_ACTIVITY).fetchall()
    estimated = collect_sorted_tuples(estimates.approx_active_addresses(spark, tables))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert estimated == [approx_tuple(row, rel=0.03) for row in exact]


def test_lag_percentiles(spark, tables):
    lags = [lag for (lag,) in database(tables).sql(estimates_sql.EXACT_LAGS).fetchall()]
    estimated = collect_sorted_tuples(
        estimates.approx_reply_lag_quantiles(spark, tables)
    )
    assert [row[0] for row in estimated] == (
        list(sketches.LAG_PERCENTILES) if lags else []
    )
    for percentile, lag_ms, n_lags in estimated:
        ranks = [rank for rank, lag in enumerate(lags, 1) if lag == lag_ms]
        assert n_lags == len(lags)
        assert (
            min(abs(rank - n_lags * percentile / 100) for rank in ranks)
            <= 1 + n_lags / 1000
        )


def test_bounded_size_daily_sketches_support_date_range_queries(spark):
    days = [datetime.date(2024, 1, day) for day in (1, 2, 3, 4)]
    rows = [
        message(f"{day}", "s", [f"{day} {n}" for n in range(50_000)], 0, sent_day=day)
        for day in days
    ]
    summaries = sketches.daily_summaries(frame(spark, rows))
    assert all(
        len(row.addresses) + len(row.pairs) < 40_000 for row in summaries.collect()
    )
    total = sketches.active_addresses(summaries, days[1], days[2]).filter(
        "period = 'all'"
    )
    assert collect_sorted_tuples(total) == [
        approx_tuple(("all", 2, 100_001, 100_000), rel=0.03)
    ]
