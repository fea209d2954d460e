"""Tests for the models: accuracy on held-out mail, data leakage and degenerate inputs."""

from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from mailgauge.learning.forecast import forecast_daily_counts
from mailgauge.learning.suggestions import suggest_recipients
from mailgauge.plans import models, models_sql, scores_sql
from tests import awkward_mail
from tests.support import (
    assert_matches_sql,
    frame,
    message,
    approx_tuple,
    score,
    collect_sorted_tuples,
)

# Job -> (reference SQL for the non-predicted columns, prediction column, valid-range condition).
JOBS = {
    models.predict_reply: (models_sql.ANSWERED_CASES, "probability", "BETWEEN 0 AND 1"),
    models.predict_reply_lag: (models_sql.LAG_CASES, "predicted_ms", "> 0"),
    models.forecast_daily_counts: (models_sql.ACTUAL_COUNTS, "forecast", ">= 0"),
    models.classify_category: (models_sql.CONSENSUS_LABELS, "predicted", "IS NOT NULL"),
    models.cluster_mail_habits: (
        models_sql.MAIL_HABITS,
        "cluster_no",
        "BETWEEN 0 AND 4",
    ),
}


@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables"])
@pytest.mark.parametrize("job", JOBS)
def test_every_row_has_valid_prediction(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    sql, prediction_col, range_condition = JOBS[job]
    result = job(spark, data_dir)
    assert_matches_sql(
        result.filter(f"{prediction_col} {range_condition}").drop(prediction_col),
        sql,
        data_dir,
    )


@pytest.mark.parametrize(
    ("job", "measure", "lowest", "highest"),
    [
        (models.predict_reply, scores_sql.AREA_UNDER_ROC, 0.82, 1),
        (models.predict_reply_lag, scores_sql.LAG_ERROR_VS_MEDIAN, 0, 0.87),
        (models.classify_category, scores_sql.ACCURACY_GAIN_VS_MAJORITY_CLASS, 0.35, 1),
        (
            models.suggest_recipients,
            scores_sql.HITS_VS_POPULARITY_BASELINE,
            4,
            float("inf"),
        ),
        (
            models.forecast_daily_counts,
            scores_sql.FORECAST_ERROR_VS_RECENT_MEAN,
            0,
            0.97,
        ),
        (models.cluster_mail_habits, scores_sql.VARIANCE_WITHIN_CLUSTERS, 0, 0.25),
        (models.cluster_mail_habits, scores_sql.NEAREST_CENTROID_AGREEMENT, 0.98, 1),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_accuracy(spark, medium_tables, job, measure, lowest, highest):
    assert lowest <= score(measure, job(spark, medium_tables), medium_tables) <= highest


@pytest.mark.parametrize(
    "job",
    [
        models.predict_reply,
        models.predict_reply_lag,
        models.suggest_recipients,
        models.forecast_daily_counts,
    ],
)
def test_no_data_leakage_from_mail_after_cutoff(spark, small_tables, tmp_path, job):
    def is_held_out(row: dict) -> bool:
        held_out_by_time = (row["sent_ms"] or 0) >= scores_sql.CUTOFF_MS
        return held_out_by_time and str(row["sent_day"]) >= models.CUTOFF

    def collect_predictions(data_dir: str) -> dict:
        return {row[:2]: row[-1] for row in collect_sorted_tuples(job(spark, data_dir))}

    rows = pq.read_table(f"{small_tables}/mail_records.parquet").to_pylist()
    sampled_rows = [row for i, row in enumerate(rows) if i % 2 or not is_held_out(row)]
    sampled_preds = collect_predictions(
        awkward_mail.write_tables(tmp_path, {"mail_records": sampled_rows})
    )
    full_preds = collect_predictions(small_tables)
    assert sampled_preds and tuple(sampled_preds.values()) == approx_tuple(
        map(full_preds.get, sampled_preds), rel=1e-9
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    def predict_categories(folder: str, categories: dict[str, str]) -> list[tuple]:
        tables = {
            "mail_records": [
                message(f"{n}.txt", "a", [], 0, f"topic{n}") for n in (1, 5, 7)
            ],
            "mail_categories": [
                {"filename": f, "category": c} for f, c in categories.items()
            ],
        }
        data_dir = awkward_mail.write_tables(tmp_path / folder, tables)
        return collect_sorted_tuples(
            models.classify_category(spark, data_dir), "predicted"
        )

    assert (
        predict_categories("one", {"1.txt": "legal", "5.txt": "social"})
        == [("legal",)] * 3
    )
    assert (
        predict_categories("none", {"5.txt": "social", "unknown.txt": "legal"})
        == [(None,)] * 3
    )


def test_returns_fewer_suggestions_only_when_candidates_are_exhausted(spark):
    addresses = [f"p{i:02d}" for i in range(40)]
    recipients_by_sender = {
        "all": addresses,
        "nearly all": addresses[2:],
        "few": addresses[5:6],
        "p07": ["p08"],
    }
    rows = [
        message(sender, sender, to, 0) for sender, to in recipients_by_sender.items()
    ]
    held_out_row = message("late", "newcomer", ["unheard of"], 1)
    suggestions = collect_sorted_tuples(
        suggest_recipients(frame(spark, [*rows, held_out_row]), cutoff_ms=1)
    )

    assert Counter(row[0] for row in suggestions) == {
        "nearly all": 2,
        "few": 5,
        "p07": 5,
    }
    assert len({(sender, suggested) for sender, _, suggested in suggestions}) == len(
        suggestions
    )
    for sender, _, suggested in suggestions:
        assert suggested in set(addresses) - {sender, *recipients_by_sender[sender]}


def test_shared_neighbor_ranks_first_for_sender_with_many_equal_weight_contacts(spark):
    contacts = [f"c{i}" for i in range(200)]
    rows = [message(f"to {contact}", "wide", [contact], 0) for contact in contacts]
    rows += [
        message(f"from {contact}", contact, ["wide", "friend"], 0)
        for contact in contacts
    ]
    rows += [message(f"fan{i}", f"fan{i}", ["celebrity"], 0) for i in range(300)]
    suggestions = suggest_recipients(frame(spark, rows), cutoff_ms=1).filter(
        "sender = 'wide'"
    )
    assert collect_sorted_tuples(suggestions, "rank", "suggested") == [
        (1, "friend"),
        (2, "celebrity"),
    ]


def test_forecast_includes_mail_older_than_one_year(spark):
    start = date(2024, 10, 1)
    rows = [
        message(
            "recent", "a", ["old hand", "newcomer"], 0, sent_day=start - timedelta(7)
        ),
        message("old", "a", ["old hand"], 0, sent_day=start - timedelta(7 * 60)),
        message("wrong clock", "a", ["old hand"], 0, sent_day=date(1, 1, 3)),
    ]
    forecast = forecast_daily_counts(frame(spark, rows), start).filter(
        "sent_day = '2024-10-01'"
    )
    actual = dict(collect_sorted_tuples(forecast, "recipient", "forecast"))
    assert actual["old hand"] / actual["newcomer"] == pytest.approx(
        1 + 0.5 ** (7 * 59 / 180)
    )


def test_senders_with_identical_features_share_a_cluster(spark, tmp_path):
    rows = [message(sender, sender, ["reader"], 0) for sender in "abc"]
    data_dir = awkward_mail.write_tables(tmp_path, {"mail_records": rows})
    assert (
        collect_sorted_tuples(models.cluster_mail_habits(spark, data_dir), "cluster_no")
        == [(0,)] * 3
    )
