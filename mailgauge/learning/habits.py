"""Sender clustering by behaviour, such as broadcasters, heavy readers and occasional writers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
    try_divide,
)

from mailgauge.operators import audience
from mailgauge.workspace import materialize, cleanup_intermediate_tables


def build_sender_features(messages: DataFrame) -> DataFrame:
    """Return sent and received counts per ``sender``, and the broadcast share of sent messages."""
    is_sender = F.col("is_sender")
    n_broadcasts = count_if(is_sender & F.col("is_broadcast"))
    return (
        audience.explode_participants(
            messages, audience.is_broadcast().alias("is_broadcast")
        )
        .groupBy(F.col("address").alias("sender"))
        .agg(
            count_if(is_sender).alias("n_sent"),
            count_if(~is_sender).alias("n_received"),
            try_divide(n_broadcasts, count_if(is_sender)).alias("broadcast_share"),
        )
        .filter(F.col("n_sent") > 0)
    )


@cleanup_intermediate_tables
def cluster_senders(messages: DataFrame, k: int = 5, restarts: int = 2) -> DataFrame:
    """Return ``build_sender_features`` with a ``cluster_no`` from the lowest-cost k-means run."""
    sender_features = materialize(build_sender_features(messages))
    if sender_features.isEmpty():
        return sender_features.withColumn("cluster_no", lit(0))
    feature_cols = [log1p("n_sent"), log1p("n_received"), F.col("broadcast_share")]
    training = sender_features.withColumn(
        "features",
        array_to_vector(array(*_standardize_features(sender_features, feature_cols))),
    )
    models = (
        KMeans(k=k, seed=seed, maxIter=50, tol=5e-3, predictionCol="cluster_no").fit(
            training
        )
        for seed in range(restarts)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training).drop("features")


def _standardize_features(df: DataFrame, feature_cols: list[Column]) -> list[Column]:
    stats = df.agg(*(struct(avg(col), stddev_pop(col)) for col in feature_cols)).first()
    return [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(feature_cols, stats, strict=True)
    ]
