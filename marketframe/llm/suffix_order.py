"""Ordering suffixes of a text bucket by bucket, with long ties resolved by a difference cover.

A suffix order of the whole text is never held. Positions whose residue lies in the cover are
ranked beforehand. Then the wanted suffixes are sorted one bucket of first bytes at a time by
their first ``PERIOD`` bytes; for any two that still tie there is a distance below ``PERIOD`` at
which both meet ranked positions, and those ranks decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# A difference cover: every residue modulo 31 is the difference of two of these.
PERIOD = 31
COVER = np.array([1, 5, 11, 24, 25, 27])

_SHIFT = np.zeros(PERIOD, np.int64)  # for each difference b - a: a member d with d + b - a in the cover
for _d in COVER.tolist():
    _SHIFT[(COVER - _d) % PERIOD] = _d


def words(text: np.ndarray, at: np.ndarray, width: int) -> list[np.ndarray]:
    """The ``width`` bytes from each position as numbers in byte order; the last may overlap."""
    offsets = [*range(0, width - 7, 8), *([width - 8] if width % 8 else [])]
    return [text[(at + k)[:, None] + np.arange(8)].view(">u8").ravel().astype(np.uint64) for k in offsets]


def same_as_before(columns: list[np.ndarray]) -> np.ndarray:
    """Whether each row equals the one before in all columns."""
    out = np.ones(len(columns[0]), bool)
    out[:1] = False
    for c in columns:
        out[1:] &= c[1:] == c[:-1]
    return out


def cover_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the suffixes at covered positions, by doubling; 0 elsewhere and beyond the end."""
    at = np.flatnonzero(np.isin(np.arange(length) % PERIOD, COVER))
    ranks = np.zeros(length + 2 * PERIOD, np.int64)
    if not len(at):
        return ranks
    keys = words(text, at, PERIOD)
    known = PERIOD
    while True:
        order = np.lexsort(keys[::-1])
        ranks[at[order]] = np.cumsum(~same_as_before([k[order] for k in keys]))
        if ranks[at].max() == len(at):
            return ranks
        after = at + known
        keys = [ranks[at], np.where(after < length, ranks[np.minimum(after, length)], 0)]
        known *= 2


def _precedes(a: np.ndarray, b: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Sign of the comparison of suffixes that agree on their first ``PERIOD`` bytes."""
    ahead = (_SHIFT[(b - a) % PERIOD] - a) % PERIOD
    return np.sign(ranks[a + ahead] - ranks[b + ahead])


def _merge_ties(at: np.ndarray, first: np.ndarray, size: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Sorts every run of ties by merging ever longer pieces, all runs at once.

    ``first`` and ``size`` give the run of each place. A member's new place is its place in its
    own piece plus the number of members of the neighbouring piece before it, by binary search.
    """
    width = 1
    place = np.arange(len(at)) - first
    while width < size.max(initial=0):
        piece = place // width
        other = piece ^ 1
        low = np.minimum(other * width, size)
        start, high = low.copy(), np.minimum(low + width, size)
        while True:
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                break
            middle = (low[open_] + high[open_]) // 2
            sign = _precedes(at[first[open_] + middle], at[open_], ranks)
            before = np.where(other[open_] < piece[open_], sign <= 0, sign < 0)
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        merged = np.empty_like(at)
        merged[first + (piece & ~1) * width + place % width + low - start] = at
        at = merged
        width *= 2
    return at


def suffix_buckets(text: np.ndarray, starts: np.ndarray, bucket_rows: int = 1 << 18) -> Iterator[np.ndarray]:
    """The suffixes at ``starts`` in order, in consecutive buckets; a shorter one comes first.

    Suffixes that agree on their first 8 bytes are never parted by a bucket's end.
    """
    length = len(text)
    text = np.concatenate([text, np.zeros(2 * PERIOD, np.uint8)])
    ranks = cover_ranks(text, length)
    head = words(text, starts, 8)[0]
    cuts = np.unique(np.sort(head)[bucket_rows::bucket_rows])
    bucket = np.searchsorted(cuts, head, side="right")
    for b in range(len(cuts) + 1):
        at = starts[bucket == b]
        if not len(at):
            continue
        keys = words(text, at, PERIOD)
        order = np.lexsort(keys[::-1])
        at = at[order]
        run = np.cumsum(~same_as_before([k[order] for k in keys])) - 1
        sizes = np.bincount(run)
        tied = sizes[run] > 1
        if tied.any():
            own = np.cumsum(sizes * (sizes > 1)) - sizes * (sizes > 1)
            at[tied] = _merge_ties(at[tied], own[run[tied]], sizes[run[tied]], ranks)
        yield at
