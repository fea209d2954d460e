"""Streaming jobs that ingest raw mail files and revisions into the message table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_millis
from pyspark.sql.types import DateType

from mailgauge.functions.clock import utc_day
from mailgauge.operators.parse import filter_mail_files, parse_messages
from mailgauge.schemas import MESSAGES_SCHEMA, build_schema
from mailgauge.streaming.job import SingleTableJob, StreamingJob
from mailgauge.upkeep.revisions import MessageStore


class MailIngest(SingleTableJob):
    """Parse raw mail and append each file exactly once, with the UTC day on which it landed."""

    schema = build_schema(*MESSAGES_SCHEMA, landed_day=DateType())

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        mail_files_df = filter_mail_files(stream_df).withColumn(
            "landed_day", utc_day(unix_millis("modified_at"))
        )
        return parse_messages(mail_files_df, keep=["landed_day"])


class RevisionUpserts(StreamingJob):
    """Upsert revisions into a message store, ignoring stale and replayed revisions."""

    def __init__(self, store: MessageStore, folder: str):
        super().__init__(store.table.spark, folder)
        self.store = store

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.apply(batch_df)

    def result(self) -> DataFrame:
        return self.store.revised_messages()
