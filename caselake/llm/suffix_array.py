"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

For any two positions there is a shift smaller than ``PERIOD`` that moves both into the cover. Once
the suffixes at cover positions are ranked, a tie of any length can be resolved by comparing
``PERIOD`` bytes and one pair of ranks. Buckets of suffixes can then be sorted one at a
time, so the full suffix array is never held in memory.
"""

from collections.abc import Iterator

import numpy as np

from caselake.llm.arrays import group_start_mask, read_uint64_windows

PERIOD = 64
# Every residue modulo PERIOD is the difference of two of these.
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

_RESIDUES = np.arange(PERIOD)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, _RESIDUES)
_IN_COVER = np.isin((_RESIDUES[:, None] + _RESIDUES) % PERIOD, DIFFERENCE_COVER)
_COVER_SHIFT = (_IN_COVER[:, None] & _IN_COVER).argmax(axis=2)


def iter_sorted_buckets(
    text: np.ndarray, positions: np.ndarray, bucket_size: int = 2**15
) -> Iterator[np.ndarray]:
    """Yield the suffix array of ``text``, restricted to ``positions``, in consecutive buckets.

    Suffixes with the same first eight bytes are always in the same bucket.
    """
    chunks = read_uint64_windows(text, PERIOD)
    ranks = _rank_cover_suffixes(chunks, len(text))
    prefixes = chunks[positions].byteswap()
    splitters = np.unique(np.sort(prefixes)[bucket_size::bucket_size])
    bucket_ids = np.searchsorted(splitters, prefixes).astype(
        np.min_scalar_type(len(splitters))
    )
    del prefixes
    for bucket_id in np.flatnonzero(np.bincount(bucket_ids)).tolist():
        order = _sort_by_first_period(chunks, positions[bucket_ids == bucket_id])
        while len(order.tied):
            order.split(_compare_to_pivot(order, ranks))
        yield order.suffixes


class _PartialOrder:
    """A partially sorted array of suffixes, refined until no ties remain.

    ``fresh`` is a mask of the indices where a group of tied suffixes starts, and ``tied`` holds
    the indices that belong to groups of two or more.
    """

    def __init__(self, suffixes: np.ndarray, keys: np.ndarray):
        by_key = np.argsort(keys)
        self.suffixes = suffixes[by_key]
        self.fresh = group_start_mask(keys[by_key])
        self.tied = np.arange(len(suffixes))
        self._forget_settled()

    def split(self, keys: np.ndarray) -> None:
        """Sort each group by ``keys``, one per tied suffix. Groups with all keys equal are skipped."""
        is_group_start = self.fresh[self.tied]
        key_changed = group_start_mask(keys) & ~is_group_start
        if not key_changed.any():
            return
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[key_changed]] = True
        to_sort = np.flatnonzero(needs_sort[group_ids])
        by_key = to_sort[np.argsort(keys[to_sort])]
        by_group = by_key[
            np.sort(group_ids[by_key] << 32 | np.arange(len(to_sort))) & 0xFFFFFFFF
        ]
        target_idx = self.tied[to_sort]
        self.suffixes[target_idx] = self.tied_suffixes[by_group]
        self.fresh[target_idx] |= group_start_mask(keys[by_group])
        self._forget_settled()

    def _forget_settled(self) -> None:
        is_group_start = np.append(self.fresh[self.tied], True)
        self.tied = self.tied[~(is_group_start[:-1] & is_group_start[1:])]
        self.tied_suffixes = self.suffixes[self.tied]


def _sort_by_first_period(chunks: np.ndarray, suffixes: np.ndarray) -> _PartialOrder:
    order = _PartialOrder(suffixes, chunks[suffixes].byteswap())
    for depth in range(8, PERIOD, 8):
        order.split(chunks[depth:][order.tied_suffixes].byteswap())
    return order


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions & (PERIOD - 1)]
    )


def _rank_cover_suffixes(chunks: np.ndarray, length: int) -> np.ndarray:
    """Rank the suffixes at cover positions by prefix doubling in multiples of ``PERIOD``.

    Ranks past the end of the text are negative and decreasing, so shorter suffixes sort first.
    """
    sample = (np.arange(0, length + PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
    ranks = -1 - np.arange(len(sample), dtype=np.int32)
    order = _sort_by_first_period(chunks, sample[sample < length])
    step = len(DIFFERENCE_COVER)
    while True:
        ranks[_sample_index(order.suffixes)] = np.cumsum(order.fresh)
        if not len(order.tied):
            return ranks
        next_idx = _sample_index(order.tied_suffixes) + step
        order.split(
            np.where(
                next_idx < len(ranks), ranks.take(next_idx, mode="clip"), -1 - next_idx
            )
        )
        step *= 2


def _compare_to_pivot(order: _PartialOrder, ranks: np.ndarray) -> np.ndarray:
    """Compare each tied suffix with the middle suffix of its group, returning -1, 0 or 1.

    This is one quicksort step, vectorised over all groups.
    """
    suffixes = order.tied_suffixes
    starts = np.flatnonzero(order.fresh[order.tied])
    sizes = np.diff(starts, append=len(suffixes))
    pivots = np.repeat(suffixes[starts + sizes // 2], sizes)
    shifts = _COVER_SHIFT[suffixes & (PERIOD - 1), pivots & (PERIOD - 1)]
    return np.sign(
        ranks[_sample_index(suffixes + shifts)] - ranks[_sample_index(pivots + shifts)]
    )
