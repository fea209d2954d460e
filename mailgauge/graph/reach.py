"""Temporal reachability: earliest arrival times along time-respecting paths of messages."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from mailgauge.operators.audience import explode_recipients
from mailgauge.operators.counts import top_broadcaster
from mailgauge.operators.skew import CrowdedKeys
from mailgauge.session import register_module_by_value
from mailgauge.workspace import materialize, cleanup_intermediate_tables

register_module_by_value(__name__)

# Every Nth iteration prunes late deliveries and sweeps the rest in time order.
_SWEEP_EVERY = 4

_UNREACHED_MS = np.iinfo(np.int64).max


@cleanup_intermediate_tables
def compute_earliest_arrival(
    messages: DataFrame, start_ms: int, source: str | None = None
) -> DataFrame:
    """Return the earliest arrival (``reached_ms``, ``via_file``) at each reachable ``address``.

    The source, by default the top broadcaster, is reached at ``start_ms``. A message is traversed
    only if its sender was reached strictly earlier. Each iteration expands the frontier of
    addresses whose arrival time just improved, until it is empty. Periodic sweeps follow whole
    paths, so that a long path does not need one iteration per message.
    """
    if source is None:
        origin = top_broadcaster(messages).select(col("sender").alias("address"))
    else:
        origin = messages.sparkSession.range(1).select(lit(source).alias("address"))
    initial_state = {"reached_ms": lit(start_ms).cast("long"), "improved": lit(True)}
    reached = materialize(origin.withColumns(initial_state))

    after_start = messages.filter(col("sent_ms") > start_ms)
    edges = explode_recipients(after_start, "filename", "sender", "sent_ms")
    deliveries = materialize(
        edges.hint("rebalance", "sender").sortWithinPartitions("sender")
    )
    sender_skew, recipient_skew = (
        CrowdedKeys.of(deliveries, [key]) for key in ("sender", "recipient")
    )
    iteration = 0
    while not (frontier := reached.filter("improved")).isEmpty():
        iteration += 1
        if iteration % _SWEEP_EVERY:
            candidates = _filter_sent_after_arrival(deliveries, sender_skew, frontier)
        else:
            deliveries = materialize(
                _prune_late_deliveries(deliveries, recipient_skew, reached)
            )
            candidates = _sweep_deliveries(deliveries, sender_skew, reached)
        reached = materialize(_relax(reached, candidates))

    pruned = materialize(_prune_late_deliveries(deliveries, recipient_skew, reached))
    arrivals = _filter_sent_after_arrival(pruned, sender_skew, reached)
    via_files = (
        arrivals.groupBy("recipient").agg(F.min("filename")).toDF("address", "via_file")
    )
    return reached.drop("improved").join(via_files, "address", "left")


def _with_reached_ms(
    deliveries: DataFrame, key_skew: CrowdedKeys, reached: DataFrame, how: str
) -> DataFrame:
    """Add the sender's or recipient's arrival time, spreading skewed addresses across tasks."""
    arrival_times = reached.select("address", "reached_ms").toDF(
        *key_skew.key, "reached_ms"
    )
    return key_skew.join(
        deliveries, arrival_times, struct("filename", "recipient"), how
    )


def _filter_sent_after_arrival(
    deliveries: DataFrame, sender_skew: CrowdedKeys, reached: DataFrame
) -> DataFrame:
    with_arrival = _with_reached_ms(deliveries, sender_skew, reached, "inner")
    return with_arrival.filter("sent_ms > reached_ms").drop("reached_ms")


def _prune_late_deliveries(
    deliveries: DataFrame, recipient_skew: CrowdedKeys, reached: DataFrame
) -> DataFrame:
    with_arrival = _with_reached_ms(deliveries, recipient_skew, reached, "left")
    return with_arrival.filter("reached_ms IS NULL OR sent_ms <= reached_ms").drop(
        "reached_ms"
    )


def _sweep_deliveries(
    deliveries: DataFrame, sender_skew: CrowdedKeys, reached: DataFrame
) -> DataFrame:
    """Find candidate arrival times by following paths within each time-ordered batch."""
    return (
        _with_reached_ms(deliveries, sender_skew, reached, "left")
        .select("sender", "recipient", "sent_ms", "reached_ms")
        .distinct()
        .orderBy("sent_ms", "sender", "recipient")
        .mapInArrow(_sweep_batches, "recipient STRING, sent_ms BIGINT")
    )


def _sweep_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        addresses = pa.concat_arrays(
            [batch["sender"], batch["recipient"]]
        ).dictionary_encode()
        senders, recipients = np.split(addresses.indices.to_numpy().astype(np.int64), 2)
        sent_ms = batch["sent_ms"].to_numpy()
        reachable = batch["reached_ms"].fill_null(_UNREACHED_MS).to_numpy() < sent_ms
        jumps = _build_jump_table(senders, recipients, sent_ms)
        arrival_ms = np.full(len(addresses.dictionary), _UNREACHED_MS)
        while (sent_ms[reachable] < arrival_ms[recipients[reachable]]).any():
            for predecessors in jumps:
                reachable |= reachable[predecessors]
            np.minimum.at(arrival_ms, recipients[reachable], sent_ms[reachable])
            reachable |= arrival_ms[senders] < sent_ms
        arrivals = pa.record_batch(
            {"recipient": addresses.dictionary, "sent_ms": arrival_ms}
        )
        yield arrivals.filter(arrival_ms < _UNREACHED_MS)


def _build_jump_table(
    senders: np.ndarray, recipients: np.ndarray, sent_ms: np.ndarray
) -> list[np.ndarray]:
    """Build a binary lifting table of predecessors 1, 2, 4, ... hops before each delivery.

    Deliveries must be sorted by time. A delivery's predecessor is the last one that its sender
    received strictly earlier, or itself if there is none.
    """
    indices = np.arange(len(sent_ms))
    recipient_keys = np.sort(recipients * len(indices) + indices)
    prev_pos = (
        recipient_keys.searchsorted(
            senders * len(indices) + sent_ms.searchsorted(sent_ms)
        )
        - 1
    )
    prev_recipient, prev_idx = np.divmod(recipient_keys[prev_pos], len(indices))
    jumps = [np.where((prev_pos >= 0) & (prev_recipient == senders), prev_idx, indices)]
    while ((next_level := jumps[-1][jumps[-1]]) != jumps[-1]).any():
        jumps.append(next_level)
    return jumps


def _relax(reached: DataFrame, candidates: DataFrame) -> DataFrame:
    current = reached.selectExpr("address", "reached_ms", "reached_ms AS known_ms")
    updates = candidates.selectExpr("recipient AS address", "sent_ms AS reached_ms")
    return (
        current.unionByName(updates, allowMissingColumns=True)
        .groupBy("address")
        .agg(
            expr("min(reached_ms) AS reached_ms"),
            expr("min(reached_ms) IS DISTINCT FROM min(known_ms) AS improved"),
        )
    )
