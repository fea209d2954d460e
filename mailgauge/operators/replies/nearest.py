"""The as-of search: for each delivery, the nearest message that went the other way, however far.

Almost all dialogues are short, and one shuffle and sort settles them. A very long one, such as
two robots answering each other for a year, is reduced to one row per instant and cut into slices
of time. A task then sorts only the instants of one slice, or one row per slice and direction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    isnotnull,
    struct,
    when,
)

from mailgauge.functions.clock import MINUTE_MS
from mailgauge.operators.replies.dialogues import (
    DIALOGUE_KEY,
    from_dialogues,
    aggregate_opposite_direction,
    time_bucket,
    to_dialogues,
)
from mailgauge.operators.skew import (
    join_without_coalescing,
    split_skewed_keys,
    with_salt,
)

# Dialogues much longer than this are not left to a single task.
MAX_DIALOGUE_ROWS = 10_000

_TIME_BUCKET_MS = 15 * MINUTE_MS


def with_first_reply(deliveries: DataFrame) -> DataFrame:
    """Add each delivery's earliest answer as ``reply_file`` and ``lag_ms``, or nulls if none.

    Ties go to the least filename.
    """
    answer = {
        "reply_file": col("nearest.filename"),
        "lag_ms": col("nearest.sent_ms") - col("sent_ms"),
    }
    return _with_nearest(deliveries, later=True).withColumns(answer).drop("nearest")


def with_last_original(deliveries: DataFrame) -> DataFrame:
    """Add the latest message that each delivery answers as ``original_file`` and ``lag_ms``.

    Ties go to the greatest filename.
    """
    original = {
        "original_file": col("nearest.filename"),
        "lag_ms": col("sent_ms") - col("nearest.sent_ms"),
    }
    return _with_nearest(deliveries, later=False).withColumns(original).drop("nearest")


def split_skewed_dialogues(
    deliveries: DataFrame,
    key: Sequence[str] = DIALOGUE_KEY,
    max_rows: int | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Deliveries as rows of ordinary dialogues and of those too long for one task, if any.

    With a finer ``key``, each part of a dialogue is judged on its own.
    """
    return split_skewed_keys(
        to_dialogues(deliveries), key, max_rows or MAX_DIALOGUE_ROWS, "filename"
    )


def find_nearest_by_time_bucket(rows: DataFrame, later: bool) -> DataFrame:
    """Add the struct ``nearest`` to rows of dialogues of any length.

    The search looks within a row's own slice of time, then among one representative of each other
    slice. A row without a filename searches, but is never found.
    """
    closest = F.min if later else F.max
    direction = [*DIALOGUE_KEY, "from_a"]
    salted = with_salt(rows, struct(*rows.columns))
    instants = (
        salted.groupBy("sent_ms", *direction)
        .agg(closest("filename").alias("filename"), collect_set("salt").alias("salts"))
        .withColumn("slice", time_bucket(_TIME_BUCKET_MS))
    )
    beyond = (
        rows.groupBy(time_bucket(_TIME_BUCKET_MS).alias("slice"), *direction)
        .agg(closest(_message_struct()).alias("edge"))
        .select("slice", *direction, "edge.*")
        .select("slice", *direction, _nearest(later, "slice").alias("beyond"))
    )
    found = (
        instants.withColumn("within", _nearest(later, "sent_ms", "slice"))
        .join(beyond, ["slice", *direction])
        .withColumns(
            {"nearest": coalesce("within", "beyond"), "salt": explode("salts")}
        )
    )
    instant = ["sent_ms", "salt", *direction]
    return join_without_coalescing(
        salted, found.select(*instant, "nearest"), instant
    ).drop("salt")


def _with_nearest(deliveries: DataFrame, later: bool) -> DataFrame:
    ordinary, crowded = split_skewed_dialogues(deliveries)
    found = ordinary.withColumn("nearest", _nearest(later, "sent_ms"))
    if crowded is not None:
        found = found.unionByName(find_nearest_by_time_bucket(crowded, later))
    return from_dialogues(found)


def _nearest(later: bool, position: str, *scope: str) -> Column:
    # The frame grows from the far end towards the current row, which takes a single pass.
    closest = F.min if later else F.max
    farther = (
        Window.partitionBy(*scope, *DIALOGUE_KEY)
        .orderBy(desc(position) if later else asc(position))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return aggregate_opposite_direction(closest, _message_struct(), farther)


def _message_struct() -> Column:
    return when(isnotnull("filename"), struct("sent_ms", "filename"))
