"""Select the subset of suffixes that must be sorted to find every repeated window of a text.

A window's anchor is its minimizer: the position of the n-gram with the smallest hash (Schleimer et
al., 2003). It depends only on the window's content, so equal windows have their anchors at the
same offset, and the suffixes that start there sort together. Adjacent windows usually share an
anchor, so 400-byte windows need about one suffix per 185 bytes, and no window is missed.
"""

from collections.abc import Iterator, Set

import numpy as np
from xxhash import xxh3_64_intdigest

from mailgauge.session import register_module_by_value

register_module_by_value(__name__)

_CORE_BYTES = 32
_WINDOWS_PER_SEGMENT = 1 << 16
_POSITION_BITS = 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def core_bytes(window: int) -> int:
    """Return the minimum number of bytes from the anchor to the end of a window."""
    return min(window, _CORE_BYTES)


def iter_anchored_chunks(
    text: bytes, window: int, crowded: Set[int]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (start, anchor, end, route) chunks, with each window of the text in exactly one.

    All windows in a chunk contain its core, which starts at the anchor. The route is the core's
    hash and serves as the partition key. A chunk with a hot route (one in ``crowded``) is split in
    half. The windows in each half overlap more, so its core is longer, up to a whole window.
    """
    max_offsets = window - core_bytes(window) + 1
    for base in range(0, len(text) - window + 1, _WINDOWS_PER_SEGMENT):
        segment = text[base : base + _WINDOWS_PER_SEGMENT + window - 1]
        pending = [
            (*run, max_offsets)
            for run in (_anchored_runs(segment, window) + base).tolist()
        ]
        for first, last, anchor, n_offsets in pending:
            route = (
                xxh3_64_intdigest(text[anchor : anchor + window - n_offsets + 1]) >> 1
            )
            if n_offsets == 1 or route not in crowded:
                yield first, anchor, last + window, route
                continue
            left_anchor = anchor - n_offsets // 2
            half = (n_offsets + 1) // 2
            if first <= left_anchor:
                pending.append((first, min(last, left_anchor), left_anchor, half))
            if last > left_anchor:
                pending.append((max(first, left_anchor + 1), last, anchor, half))


def _anchored_runs(segment: bytes, window: int) -> np.ndarray:
    """Return (first window, last window, anchor) rows. Hash ties go to the leftmost position."""
    core_length = core_bytes(window)
    n_positions = len(segment) - core_length + 1
    ngrams = np.ndarray(n_positions, "<u8", segment + bytes(8), strides=(1,))
    hashes = ngrams & np.uint64((1 << 8 * min(8, core_length)) - 1)
    hashes *= _ODD_MULTIPLIER
    hashes &= ~np.uint64((1 << _POSITION_BITS) - 1)
    hashes |= np.arange(n_positions, dtype=np.uint64)

    width, n_offsets = 1, window - core_length + 1
    while step := min(width, n_offsets - width):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step

    boundaries = np.flatnonzero(hashes[1:] != hashes[:-1])
    runs = np.zeros((len(boundaries) + 1, 3), np.int64)
    runs[1:, 0], runs[:-1, 1], runs[-1, 1] = boundaries + 1, boundaries, len(hashes) - 1
    runs[:, 2] = hashes[runs[:, 0]] & np.uint64((1 << _POSITION_BITS) - 1)
    return runs
