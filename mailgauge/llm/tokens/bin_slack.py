"""Minimum bin slack packing (Gupta and Ho, 1999), using a bitset subset-sum dynamic program.

Each window starts with the longest remaining segment, as in Fleszar and Hindi (2002), and is then
filled with the multiset of remaining lengths that leaves the least slack.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from mailgauge.session import register_module_by_value

register_module_by_value(__name__)


class Segment(NamedTuple):
    """A contiguous range of tokens in one document."""

    document: int
    start: int
    length: int


def pack_windows(
    lengths: Iterable[int], capacity: int, max_slack: int
) -> Iterator[list[Segment]]:
    """Pack documents of the given lengths into windows, covering every token exactly once.

    Each document first fills as many full windows as possible. Its remainder is kept as one
    segment, unless the best packing leaves a window with more than ``max_slack`` unused tokens. In
    that case the longest remaining segment is split to fill it, so only the last window can exceed
    ``max_slack``.
    """
    pool = _SegmentPool()
    for document, length in enumerate(lengths):
        remainder = length % capacity
        for start in range(0, length - remainder, capacity):
            yield [Segment(document, start, capacity)]
        if remainder:
            pool.add(Segment(document, length - remainder, remainder))

    while pool.longest():
        window = [pool.take(pool.longest())]
        remaining_capacity = capacity - window[0].length
        window += map(
            pool.take,
            solve_subset_sum(pool.counts(remaining_capacity), remaining_capacity),
        )
        slack = capacity - sum(segment.length for segment in window)
        if slack > max_slack and pool.longest():
            document, start, length = pool.take(pool.longest())
            window.append(Segment(document, start, slack))
            pool.add(Segment(document, start + slack, length - slack))
        yield window


def solve_subset_sum(counts: Iterable[tuple[int, int]], capacity: int) -> list[int]:
    """Select lengths with the largest sum up to ``capacity``, using each at most ``count`` times.

    Bit ``s`` of ``sums`` is set if the sum ``s`` is reachable. Each count is split into groups of
    1, 2, 4 and so on (binary splitting), which can combine into any quantity up to that count. The
    selected groups are recovered by backtracking.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in counts:
        count = min(count, capacity // length)
        group_size = 1
        while count:
            steps.append((sums, length, group_size))
            sums |= (sums << length * group_size) & capacity_mask
            count -= group_size
            group_size = min(2 * group_size, count)
        if sums >> capacity:
            break

    selected, total = [], sums.bit_length() - 1
    for prev_sums, length, group_size in reversed(steps):
        if not prev_sums >> total & 1:
            selected += [length] * group_size
            total -= length * group_size
    return selected


class _SegmentPool:
    """Remaining segments, indexed by length. ``_lengths`` is a bitset of the available lengths."""

    def __init__(self):
        self._pieces: dict[int, list[Segment]] = defaultdict(list)
        self._lengths = 1

    def add(self, segment: Segment) -> None:
        self._pieces[segment.length].append(segment)
        self._lengths |= 1 << segment.length

    def take(self, length: int) -> Segment:
        if len(self._pieces[length]) == 1:
            self._lengths ^= 1 << length
        return self._pieces[length].pop()

    def longest(self) -> int:
        """Return the maximum segment length, or 0 if the pool is empty."""
        return self._lengths.bit_length() - 1

    def counts(self, max_length: int) -> Iterator[tuple[int, int]]:
        """Yield (length, segment count) pairs for lengths up to ``max_length``, longest first."""
        while length := (self._lengths & (2 << max_length) - 1).bit_length() - 1:
            yield length, len(self._pieces[length])
            max_length = length - 1
