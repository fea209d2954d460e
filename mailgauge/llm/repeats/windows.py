"""Find repeated windows in sorted suffixes without an all-pairs comparison.

Consider the windows that start a given number of bytes before their anchors. Two are equal if they
match both after and before the anchor. The first holds within an interval of the sorted suffixes,
and the second within an interval of the preceding bytes, reversed and sorted. So a window is
repeated if and only if another window falls in both of its intervals.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from mailgauge.llm.repeats.anchors import core_bytes
from mailgauge.llm.repeats.runs import Run, Suffix, common_prefix
from mailgauge.session import register_module_by_value

register_module_by_value(__name__)

Span = tuple[int, int, int, int]


def repeated_spans(run: Run, window: int) -> Iterator[Span]:
    """Yield (id_hash, text_hash, start, end) for the bytes covered by repeated windows."""
    core_length, previous = core_bytes(window), None
    suffixes, lcps = [], []
    for lcp, suffix in run:
        if not suffix.text:
            yield suffix.id_hash, suffix.text_hash, suffix.start, suffix.end
        elif lcp >= core_length:
            if not suffixes or suffixes[-1] is not previous:
                suffixes.append(previous)
                lcps.append(0)
            suffixes.append(suffix)
            lcps.append(lcp)
        previous = suffix
    if suffixes:
        yield from _covered_spans(suffixes, np.array(lcps), window)


def _covered_spans(
    suffixes: list[Suffix], forward_lcps: np.ndarray, window: int
) -> Iterator[Span]:
    reversed_prefixes = [suffix.before[::-1] for suffix in suffixes]
    backward_order = sorted(range(len(suffixes)), key=reversed_prefixes.__getitem__)
    backward_lcps = np.array(
        [0, *(common_prefix(*pair) for pair in pairwise(sorted(reversed_prefixes)))]
    )
    backward_rank = np.argsort(backward_order)

    max_offsets = np.array([len(suffix.before) for suffix in suffixes])
    min_offsets = np.array([window - len(suffix.text) for suffix in suffixes])
    min_match_offsets = np.full(len(suffixes), window)
    max_match_offsets = np.full(len(suffixes), -1)
    for anchor_offset in range(min_offsets.min(), max_offsets.max() + 1):
        candidates = np.flatnonzero(
            (min_offsets <= anchor_offset) & (anchor_offset <= max_offsets)
        )
        forward_intervals = np.cumsum(forward_lcps < window - anchor_offset)[candidates]
        backward_intervals = np.cumsum(backward_lcps < anchor_offset)[
            backward_rank[candidates]
        ]
        _, group_ids, group_sizes = np.unique(
            forward_intervals << 32 | backward_intervals,
            return_inverse=True,
            return_counts=True,
        )
        repeated = candidates[group_sizes[group_ids] > 1]
        min_match_offsets[repeated], max_match_offsets[repeated] = (
            np.minimum(min_match_offsets[repeated], anchor_offset),
            anchor_offset,
        )

    # All windows in a chunk overlap at its core, so the repeated ones form one contiguous span.
    for suffix, min_match, max_match in zip(
        suffixes, min_match_offsets.tolist(), max_match_offsets.tolist()
    ):
        if max_match >= 0:
            anchor = suffix.start + len(suffix.before)
            yield suffix.id_hash, suffix.text_hash, anchor - max_match, anchor - min_match + window
