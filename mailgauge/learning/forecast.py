"""Daily message volume forecasts per recipient."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_diff,
    date_from_unix_date,
    explode,
    lit,
    unix_date,
)

from mailgauge.operators.counts import daily_counts
from mailgauge.workspace import materialize

# Half-life of the exponential decay applied to historical counts.
_HALF_LIFE_DAYS = 180


def forecast_daily_counts(
    messages: DataFrame, start_date: datetime.date, n_days: int = 28
) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` counts for ``n_days`` days from ``start_date``.

    Covers recipients who received mail in the preceding ``n_days``. Per-recipient counts are too
    noisy to estimate seasonality, so the forecast is the recipient's long-run share of all mail
    times the weekday's mean total. Both use the full history, weighted towards recent days.
    """
    age_days = date_diff(lit(start_date), "sent_day")
    # Store dates as epoch days, because Parquet writes reject the ancient dates from bad clocks.
    by_day = daily_counts(messages.filter(age_days > -n_days))
    by_epoch_day = by_day.withColumn("sent_day", unix_date("sent_day"))
    counts = materialize(by_epoch_day).withColumn(
        "sent_day", date_from_unix_date("sent_day")
    )
    history = counts.filter(age_days > 0).withColumn(
        "weight", F.pow(0.5, age_days / _HALF_LIFE_DAYS)
    )
    volume = F.sum(col("n") * col("weight")).alias("volume")

    weekday = F.weekday("sent_day")
    daily_totals = history.groupBy("sent_day", "weight").agg(F.sum("n").alias("n"))
    weekday_totals = (
        daily_totals.groupBy(weekday.alias("day"))
        .agg(volume, F.sum("weight").alias("weight"))
        .collect()
    )
    total_volume = sum(row.volume for row in weekday_totals)
    rates = {
        row.day: row.volume / row.weight / total_volume
        for row in weekday_totals
        if row.weight
    }
    rate = lit([rates.get(day, 0.0) for day in range(7)])[weekday]

    forecast_dates = lit(
        [start_date + datetime.timedelta(days=offset) for offset in range(n_days)]
    )
    return (
        history.groupBy("recipient")
        .agg(volume, F.min(age_days).alias("idle_days"))
        .filter(col("idle_days") <= n_days)
        .withColumn("sent_day", explode(forecast_dates))
        .join(counts.filter(age_days <= 0), ["recipient", "sent_day"], "left")
        .select(
            "recipient",
            "sent_day",
            coalesce("n", lit(0)).alias("actual"),
            (col("volume") * rate).alias("forecast"),
        )
    )
