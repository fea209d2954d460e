"""Jobs that train models on a subset of the mail and return predictions with actual outcomes."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailgauge.functions.clock import epoch_ms
from mailgauge.learning import categories, forecast, habits, replies, suggestions
from mailgauge.sources.tables import read_records, read_table

# Train/test split date (UTC): models train on earlier mail and predict from this date onward.
CUTOFF = "2024-10-01"


def predict_reply(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict the probability that each recipient replies to a message within an hour."""
    return replies.predict_reply(read_records(spark, data_dir), epoch_ms(cutoff))


def predict_reply_lag(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict the reply lag for each recipient who replies within a day."""
    return replies.predict_reply_lag(read_records(spark, data_dir), epoch_ms(cutoff))


def suggest_recipients(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Recommend the five most likely new recipients for each sender."""
    return suggestions.suggest_recipients(
        read_records(spark, data_dir), epoch_ms(cutoff)
    )


def forecast_daily_counts(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Forecast daily message counts per recipient for the four weeks starting at ``cutoff``."""
    start_date = datetime.date.fromisoformat(cutoff)
    return forecast.forecast_daily_counts(read_records(spark, data_dir), start_date)


def classify_category(
    spark: SparkSession, data_dir: str, held_out_files: str = r"[05]\.txt\z"
) -> DataFrame:
    """Classify every message, holding out the labels of files that match ``held_out_files``."""
    labels = read_table(spark, data_dir, "mail_categories")
    is_held_out = col("filename").rlike(held_out_files)
    return categories.classify_messages(
        read_records(spark, data_dir), labels, is_held_out
    )


def cluster_mail_habits(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster senders by their mail usage patterns."""
    return habits.cluster_senders(read_records(spark, data_dir), k)
