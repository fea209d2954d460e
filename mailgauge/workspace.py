"""Intermediate data, kept in the cluster's shared storage so that it survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from mailgauge.filesystem import Location

_intermediate_tables: ContextVar[list[Location]] = ContextVar("steps_of_block")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="mailgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder without creating it."""
    return f"{get_shared_folder(spark)}/mailgauge/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitioning and order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back with ``read_session``, or its own session if unset.

    Unlike a checkpoint, the table supports column pruning and gives the planner accurate size
    statistics, so later joins broadcast it if and only if it is small. A join materialized here can
    also have its skewed partitions split, because no downstream operator relies on its partitioning.
    """
    spark = read_session or df.sparkSession
    path = new_folder_path(spark, "step")
    df.write.mode("errorifexists").parquet(path)
    if (locations := _intermediate_tables.get(None)) is not None:
        locations.append(Location(spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate_table_scope() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created within this scope.

    Use this for work that saves all its results, such as a streaming micro-batch.
    """
    locations = []
    token = _intermediate_tables.set(locations)
    try:
        yield
    finally:
        _intermediate_tables.reset(token)
        for location in locations:
            location.remove()


def cleanup_intermediate_tables(
    job: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a job to delete any tables it materialized that its result does not reference.

    Tables that are still referenced are registered with the calling job, which may delete them later.
    """

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        locations = []
        token = _intermediate_tables.set(locations)
        try:
            result_df = job(*args, **kwargs)
        finally:
            _intermediate_tables.reset(token)
        referenced_tables = (
            {file.split("/")[-2] for file in result_df.inputFiles()}
            if locations
            else set()
        )
        for location in locations:
            if location.name() in referenced_tables:
                _intermediate_tables.get([]).append(location)
            else:
                location.remove()
        return result_df

    return wrapper
