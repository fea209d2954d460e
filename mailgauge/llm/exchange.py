"""Shuffle partitioning for any number of fixed-size, sequentially numbered groups."""

from math import ceil

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from mailgauge.session import get_shuffle_partitions

# Each map task stores an offset per reduce task, so one partition per group does not scale to the
# millions of groups in 100 TB. A higher shuffle partition count in the session overrides this cap.
MAX_TASKS = 32_768


def group_by_range_partition(
    rows: DataFrame, number: str, n_groups: int
) -> GroupedData:
    """Group rows by their assigned ``task`` and the ``number`` column (0 to ``n_groups - 1``).

    Each task gets an equal-sized range of consecutive groups. Hash partitioning would cause skew,
    giving some tasks several times the load of others.
    """
    groups_per_task = ceil(
        n_groups / max(MAX_TASKS, get_shuffle_partitions(rows.sparkSession))
    )
    assigned_df = rows.withColumn("task", (col(number) / groups_per_task).cast("int"))
    return assigned_df.repartitionById(
        ceil(n_groups / groups_per_task), "task"
    ).groupBy("task", number)
