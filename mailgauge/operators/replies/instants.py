"""Reply matching for skewed segments, where any number of duplicates may share one timestamp.

Messages that differ only in filename match the same replies, so they are deduplicated into one row,
an instant. A rule links instants, and only the links it keeps are expanded into message pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    struct,
    when,
)

from mailgauge.operators.replies.dialogues import select_pair_columns, from_dialogues
from mailgauge.operators.skew import join_without_coalescing, with_salt
from mailgauge.workspace import materialize


class Instants:
    """Dialogue ``rows`` deduplicated on all columns but filename, each with an ``instant`` struct."""

    def __init__(self, dialogues: DataFrame):
        dedup_key = struct("sent_ms", *dialogues.drop("sent_ms", "filename").columns)
        self._files = with_salt(
            dialogues.select(dedup_key.alias("key"), "filename"), "filename"
        )
        instants = self._files.groupBy("key").agg(
            when(count("*") == 1, F.min("filename")).alias("only_file"),
            collect_set("salt").alias("salts"),
        )
        self.rows = materialize(instants).select("key.*", struct("*").alias("instant"))

    def pair_up(self, links: DataFrame) -> DataFrame:
        """Expand links between ``original`` and ``reply`` instants into message pairs.

        Links involving duplicates are exploded into all salt combinations, each joined separately.
        No step produces more rows than the result, and the work is balanced across tasks.
        """
        is_one_to_one = isnotnull("original.only_file") & isnotnull("reply.only_file")
        key_cols = {"original": col("original.key"), "reply": col("reply.key")}
        file_cols = {f"{side}_file": col(f"{side}.only_file") for side in key_cols}
        one_to_one = (
            links.filter(is_one_to_one).withColumns(file_cols).withColumns(key_cols)
        )

        salted = materialize(
            links.filter(~is_one_to_one)
            .withColumn("original_salt", explode("original.salts"))
            .withColumn("reply_salt", explode("reply.salts"))
            .withColumns(key_cols)
        )
        expanded = join_without_coalescing(
            self._fill(salted, "original"), self._fill(salted, "reply"), salted.columns
        )
        return _links_to_pairs(one_to_one).unionByName(_links_to_pairs(expanded))

    def _fill(self, salted_links: DataFrame, side: str) -> DataFrame:
        files = self._files.toDF(side, f"{side}_file", f"{side}_salt")
        return join_without_coalescing(salted_links, files, [f"{side}_salt", side])


def _links_to_pairs(links: DataFrame) -> DataFrame:
    matches = links.selectExpr(
        "original.*",
        "original_file AS filename",
        "reply_file",
        "reply.sent_ms AS reply_ms",
    )
    return select_pair_columns(from_dialogues(matches))
