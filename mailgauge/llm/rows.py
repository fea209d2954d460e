"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

DOCUMENT_KEY = ["id_hash", "text_hash"]


def nest_columns(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid collisions, and add ``extra_columns``."""
    aliased = (column.alias(name) for name, column in extra_columns.items())
    return rows.select(struct("*").alias("row"), *aliased)


def unnest_columns(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``extra_columns``, replacing any of the same name."""
    names = (
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_columns
    )
    return rows.select(
        *(col("row")[name].alias(name) for name in names),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def document_key() -> dict[str, Column]:
    """Return a composite join key of two non-null hashes, of ``doc_id`` and ``text``."""
    return {"id_hash": xxhash64("doc_id"), "text_hash": xxhash64("text")}


def utf8(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")
