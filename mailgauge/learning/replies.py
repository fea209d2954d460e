"""Models for predicting reply probability and reply lag.

Both models are linear in message-level features and in target encodings of the recipient, the
sender and the sender-recipient pair. The encodings come from label history tables, so the fitted
model has seven parameters regardless of the number of addresses.
"""

from collections.abc import Callable

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    isnotnull,
    lit,
    log,
    struct,
    var_pop,
    when,
)

from mailgauge.functions.clock import DAY_MS, HOUR_MS
from mailgauge.functions.subjects import thread_key
from mailgauge.operators import audience
from mailgauge.operators.replies.dialogues import dated_deliveries
from mailgauge.operators.replies.nearest import with_first_reply
from mailgauge.operators.replies.statistics import answered_within
from mailgauge.operators.skew import skew_join
from mailgauge.workspace import materialize, cleanup_intermediate_tables

# Pseudo-count for smoothing target encodings towards the global mean.
_PRIOR_WEIGHT = 4
_HISTORY_COLUMNS = ("of_pair", "of_sender", "of_recipient")
_L2_REG_PARAM = 1e-3


@cleanup_intermediate_tables
def predict_reply(
    messages: DataFrame, cutoff_ms: int, limit_ms: int = HOUR_MS
) -> DataFrame:
    """Predict the ``probability`` of a reply within ``limit_ms``, from the cut-off onwards."""
    examples = _build_examples(messages).withColumn(
        "answered", answered_within(limit_ms)
    )
    # A label is known only once the reply window has closed.
    is_observed = col("sent_ms") + limit_ms <= cutoff_ms
    labelled = examples.withColumn(
        "label", when(is_observed, col("answered").cast("double"))
    )
    estimator = LogisticRegression(regParam=_L2_REG_PARAM, maxIter=30, tol=1e-4)
    scored = _fit_and_score(labelled, cutoff_ms, estimator, link=_log_odds)
    probability = 1 / (1 + exp(-col("score")))
    return scored.select(
        "filename", "recipient", "answered", probability.alias("probability")
    )


@cleanup_intermediate_tables
def predict_reply_lag(
    messages: DataFrame, cutoff_ms: int, limit_ms: int = DAY_MS
) -> DataFrame:
    """Predict reply lag for deliveries from the cut-off onwards answered within ``limit_ms``."""
    examples = _build_examples(messages).filter(answered_within(limit_ms))
    is_observed = col("sent_ms") + col("lag_ms") < cutoff_ms
    labelled = examples.withColumn("label", when(is_observed, log("lag_ms")))
    estimator = LinearRegression(regParam=_L2_REG_PARAM, solver="normal")
    scored = _fit_and_score(labelled, cutoff_ms, estimator, link=lambda mean: mean)
    return scored.select(
        "filename", "recipient", "lag_ms", exp("score").alias("predicted_ms")
    )


def _build_examples(messages: DataFrame) -> DataFrame:
    deliveries = dated_deliveries(
        messages,
        audience.n_recipients().alias("n_recipients"),
        (thread_key("subject") != col("subject")).alias("is_reply"),
    )
    examples = with_first_reply(deliveries).filter(col("sender") != col("recipient"))
    return examples.drop("thread_key", "reply_file")


def _fit_and_score(
    examples: DataFrame,
    cutoff_ms: int,
    estimator: Estimator,
    link: Callable[[Column], Column],
) -> DataFrame:
    """Fit on labelled examples and return those from the cut-off onwards with a linear ``score``."""
    examples = materialize(examples)
    is_test = col("sent_ms") >= cutoff_ms
    mean, variance = examples.agg(avg("label"), var_pop("label")).first()
    if not variance:
        return examples.filter(is_test).withColumn("score", link(lit(mean or 0.0)))

    features = [
        log("n_recipients"),
        (col("n_recipients") == 1).cast("double"),
        col("is_reply").cast("double"),
        *(link(_leave_one_out_mean(col(column), mean)) for column in _HISTORY_COLUMNS),
    ]
    examples = skew_join(
        examples,
        _aggregate_label_history(examples),
        ["sender", "recipient"],
        "filename",
    )
    labelled = examples.filter(isnotnull("label"))
    training = materialize(labelled.select("label", array(*features).alias("x")))
    model = estimator.fit(
        training.select("label", array_to_vector("x").alias("features"))
    )
    terms = (
        value * weight
        for value, weight in zip(features, model.coefficients, strict=True)
    )
    return examples.filter(is_test).withColumn(
        "score", sum(terms, lit(model.intercept))
    )


def _aggregate_label_history(examples: DataFrame) -> DataFrame:
    """Compute the label sum (``total``) and count (``n``) per pair, sender and recipient."""
    pair_stats = struct(F.sum("label").alias("total"), count("label").alias("n"))
    pairs = materialize(
        examples.groupBy("sender", "recipient").agg(pair_stats.alias("of_pair"))
    )
    address_stats = struct(
        F.sum("of_pair.total").alias("total"), F.sum("of_pair.n").alias("n")
    )
    history = pairs
    for join_key, salt_col in (("sender", "recipient"), ("recipient", "sender")):
        totals = pairs.groupBy(join_key).agg(address_stats.alias(f"of_{join_key}"))
        history = materialize(skew_join(history, totals, join_key, salt_col))
    return history


def _leave_one_out_mean(history: Column, global_mean: float) -> Column:
    """Return the smoothed mean label from ``history``, excluding the current row's label."""
    total = coalesce(history["total"] - col("label"), history["total"], lit(0.0))
    n_others = history["n"] - isnotnull("label").cast("int")
    return (total + _PRIOR_WEIGHT * global_mean) / (n_others + _PRIOR_WEIGHT)


def _log_odds(share: Column) -> Column:
    epsilon = 1e-6
    return log((share + epsilon) / (1 - share + epsilon))
