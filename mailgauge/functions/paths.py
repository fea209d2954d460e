"""Column expressions for extracting file path components."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract


def extract_folder(filename: Column | str) -> Column:
    """Return the text before the last slash, or an empty string if there is no slash."""
    return regexp_extract(filename, r"(?s)\A(.*)/", 1)
