"""Front coding and LCP-aware loser tree merging for sorted runs of suffixes.

Each suffix in a run carries the length of its longest common prefix (LCP) with the previous one.
That prefix is omitted when serializing. In a merge, the LCP lengths decide most comparisons without
reading any bytes, and the rest start after the known prefix (Bingmann, Eberle and Sanders, 2017).
"""

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import zstandard

from mailgauge.session import register_module_by_value

register_module_by_value(__name__)


class Suffix(NamedTuple):
    """A document chunk, split into the ``text`` starting at the anchor and the bytes ``before`` it.

    A suffix with empty text is only a marker for a span that is already known to be repeated.
    """

    text: bytes
    before: bytes
    route: int
    id_hash: int
    text_hash: int
    start: int
    end: int


Run = Iterable[tuple[int, Suffix]]

_N_NUMERIC_COLUMNS = 8
_COMPRESSION_LEVEL = 3
_BYTEWISE_STEPS = 16
_EXHAUSTED = (-1, None)


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the longest common prefix length, assuming the first ``known`` bytes match."""
    # Most prefixes end within a few bytes. Longer ones are resolved with a single XOR.
    stop = known + _BYTEWISE_STEPS
    try:
        while one[known] == other[known]:
            known += 1
            if known == stop:
                end = min(len(one), len(other))
                difference = int.from_bytes(one[stop:end]) ^ int.from_bytes(
                    other[stop:end]
                )
                return end - (difference.bit_length() + 7) // 8
    except IndexError:
        return min(len(one), len(other))
    return known


def sorted_runs(suffixes: Iterable[Suffix], n_ranges: int) -> dict[int, Run]:
    """Partition the suffixes by route and return a sorted run for each non-empty range."""
    by_range = defaultdict(list)
    for suffix in suffixes:
        by_range[suffix.route % n_ranges].append(suffix)
    return {
        range_id: _with_lcp_lengths(sorted(group))
        for range_id, group in by_range.items()
    }


def encode_run(run: Run) -> bytes:
    """Serialize a run as numeric columns followed by front-coded bytes, both compressed."""
    metadata, parts = [], []
    for lcp, (text, before, route, id_hash, text_hash, start, end) in run:
        metadata += lcp, len(before), len(text) - lcp
        metadata += route, id_hash, text_hash, start, end - start
        parts += before, text[lcp:]
    byte_planes = (
        np.array(metadata, "<i8").view(np.uint8).reshape(-1, 8 * _N_NUMERIC_COLUMNS).T
    )
    header = zstandard.compress(byte_planes.tobytes(), _COMPRESSION_LEVEL)
    body = zstandard.compress(b"".join(parts), _COMPRESSION_LEVEL)
    return len(header).to_bytes(4) + header + body


def decode_run(encoded: bytes) -> Run:
    """Deserialize a run produced by ``encode_run``."""
    header_end = 4 + int.from_bytes(encoded[:4])
    byte_planes = np.frombuffer(zstandard.decompress(encoded[4:header_end]), np.uint8)
    metadata = (
        byte_planes.reshape(8 * _N_NUMERIC_COLUMNS, -1).T.copy().view("<i8").tolist()
    )
    body = zstandard.decompress(encoded[header_end:])
    offset = 0
    text = b""
    for lcp, n_before, n_new, route, id_hash, text_hash, start, length in metadata:
        before = body[offset : offset + n_before]
        offset = offset + n_before
        text = text[:lcp] + body[offset : offset + n_new]
        offset = offset + n_new
        yield lcp, Suffix(
            text, before, route, id_hash, text_hash, start, start + length
        )


def merge_runs(runs: Iterable[Run]) -> Run:
    """Merge sorted runs into one, without rereading the bytes of known common prefixes.

    Each tree node holds the run that lost its comparison, and ``lcps`` holds the LCP length between
    that run's head and the winner. Along the path of the last emitted suffix, all these lengths are
    relative to that suffix, so the head with the longer LCP sorts first.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(iterators)
    lcps, heads = [0] * n_runs, [None] * n_runs
    losers: list[int | None] = [None] * n_runs

    def advance(run: int) -> int | None:
        """Push a run's next suffix up the tree. During initialization, stop at an empty node."""
        lcps[run], heads[run] = next(iterators[run], _EXHAUSTED)
        node = run + n_runs
        while node := node >> 1:
            other_run, known_lcp = losers[node], lcps[run]
            if other_run is None:
                losers[node] = run
                return None
            if lcps[other_run] > known_lcp:
                losers[node], run = run, other_run
            elif lcps[other_run] == known_lcp >= 0:
                text = heads[run].text
                other_text = heads[other_run].text
                lcp = common_prefix(text, other_text, known_lcp)
                if other_text[lcp : lcp + 1] < text[lcp : lcp + 1]:
                    losers[node], run = run, other_run
                lcps[losers[node]] = lcp
        return run

    winner = None
    for run in range(n_runs):
        winner = advance(run)
    while winner is not None and heads[winner] is not None:
        yield lcps[winner], heads[winner]
        winner = advance(winner)


def split_run(run: Run, n_ranges: int) -> dict[int, Run]:
    """Split a run into finer ranges. The LCP of two suffixes is the minimum LCP between them."""
    lcps = []
    last_position = {}
    by_range = defaultdict(list)
    for lcp, suffix in run:
        lcps.append(lcp)
        range_id = suffix.route % n_ranges
        by_range[range_id].append((min(lcps[last_position.get(range_id, 0) :]), suffix))
        last_position[range_id] = len(lcps)
    return by_range


def _with_lcp_lengths(suffixes: list[Suffix]) -> Run:
    previous = b""
    for suffix in suffixes:
        yield common_prefix(previous, suffix.text), suffix
        previous = suffix.text
