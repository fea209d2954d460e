"""Arrow helpers that limit per-task memory usage."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mailgauge.session import register_module_by_value

register_module_by_value(__name__)


def bind_group_function(
    func: Callable[..., pa.Table], **kwargs
) -> Callable[[pa.Table], pa.Table]:
    """Bind ``kwargs`` to ``func``, returning a one-argument function for ``applyInArrow``."""

    def apply(group: pa.Table) -> pa.Table:
        return func(group, **kwargs)

    return apply


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``min_bytes``. The last table may be smaller."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= min_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def slices_by_size(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a string or binary array into slices that exceed ``max_bytes`` by at most one value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(values)]))


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    if isinstance(values, pa.ChunkedArray):
        values = values.chunk(0) if values.num_chunks == 1 else values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a zero-copy binary array. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_runs(values: pa.Array, run_offsets: np.ndarray) -> pa.Array:
    """Concatenate the values between consecutive ``run_offsets`` into one binary value per run."""
    data, value_offsets = flatten_bytes(values)
    return unflatten_bytes(data, value_offsets[run_offsets])
