"""DuckDB reference queries for the ``plans.ingest`` results that can be expressed in SQL."""

from mailgauge.plans.common_sql import MESSAGE_COLUMNS
from mailgauge.plans.parsing_sql import PARSED_MESSAGES

INGESTED_MESSAGES = f"SELECT {MESSAGE_COLUMNS} FROM ({PARSED_MESSAGES})"

COMPACTED_MESSAGES = f"SELECT {MESSAGE_COLUMNS} FROM mail_records"
