"""Reply trees, in which each message's parent is the latest message that it replies to.

Roots are found by pointer doubling: each iteration replaces a reply's ancestor with that ancestor's
own. A parent is usually a few rows away in its thread, so doubling within sorted batches does most
of the work, and joins only need to resolve the edges that cross batches.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, xxhash64
from pyspark.sql.types import LongType, StringType

from mailgauge.functions.clock import HOUR_MS
from mailgauge.operators.ordering import first_per_group
from mailgauge.operators.replies.dialogues import dated_deliveries
from mailgauge.operators.replies.nearest import with_last_original
from mailgauge.operators.skew import skew_join, with_group_totals
from mailgauge.schemas import build_schema
from mailgauge.session import register_module_by_value
from mailgauge.workspace import materialize, cleanup_intermediate_tables

register_module_by_value(__name__)

_PATH_SCHEMA = build_schema(
    filename=StringType(),
    parent_file=StringType(),
    ancestor=StringType(),
    depth=LongType(),
)


@cleanup_intermediate_tables
def build_reply_trees(messages: DataFrame, max_lag_ms: int = HOUR_MS) -> DataFrame:
    """Return each message with its ``parent_file``, ``root_file``, ``depth`` and ``tree_size``."""
    candidates = with_last_original(dated_deliveries(messages)).filter(
        col("lag_ms") < max_lag_ms
    )
    parents = (
        first_per_group(candidates, ["filename"], ["lag_ms", desc("original_file")])
        .orderBy(xxhash64("thread_key"), "sent_ms", "filename")
        .select("filename", "original_file")
    )
    replies = _resolve_roots(
        materialize(parents.mapInArrow(_resolve_local_ancestors, _PATH_SCHEMA))
    )
    roots = (
        replies.select("ancestor").distinct().withColumn("filename", col("ancestor"))
    )
    nodes = replies.unionByName(roots, allowMissingColumns=True)
    trees = with_group_totals(nodes, "ancestor", "filename", tree_size=(F.sum, lit(1)))
    return messages.join(trees, "filename", "left").select(
        "filename",
        "parent_file",
        coalesce("ancestor", "filename").alias("root_file"),
        coalesce("depth", lit(0)).alias("depth"),
        coalesce("tree_size", lit(1)).alias("tree_size"),
    )


def _resolve_local_ancestors(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find each reply's nearest ``ancestor`` outside its batch, and the distance as ``depth``."""
    for batch in batches:
        files, parents = batch.columns
        row_idx = np.arange(len(batch))
        parent_idx = pc.index_in(parents, files).fill_null(-1).to_numpy()
        ancestor_idx = np.where(parent_idx < 0, row_idx, parent_idx)
        hops = (parent_idx >= 0).astype(np.int64)
        while hops[ancestor_idx].any():
            ancestor_idx, hops = ancestor_idx[ancestor_idx], hops + hops[ancestor_idx]
        yield pa.record_batch(
            [files, parents, parents.take(ancestor_idx), hops + 1],
            names=_PATH_SCHEMA.names,
        )


def _resolve_roots(paths: DataFrame) -> DataFrame:
    """Apply pointer doubling until every ``ancestor`` is a root, rewriting only unresolved rows."""
    replies = paths.select(
        col("filename").alias("ancestor"), lit(False).alias("at_root")
    )
    flagged = skew_join(paths, replies, "ancestor", "filename", "left")
    updated = paths = materialize(flagged.fillna({"at_root": True}))
    while not (unresolved := updated.filter(~col("at_root"))).isEmpty():
        ancestor_paths = paths.select(
            "filename", struct("ancestor", "depth", "at_root")
        )
        ancestor_paths = ancestor_paths.toDF("ancestor", "onward")
        extended = skew_join(unresolved, ancestor_paths, "ancestor", "filename").select(
            "filename",
            "parent_file",
            "onward.ancestor",
            (col("depth") + col("onward.depth")).alias("depth"),
            "onward.at_root",
        )
        updated = materialize(extended.hint("rebalance"))
        paths = paths.filter("at_root").unionByName(updated)
    return paths.drop("at_root")
