"""A suffix array over one shard of training words, with vectorized search for test suffixes.

Words are encoded as positive integers. The sentinel 0 terminates a text and may also replace any
word missing from the other dataset. No match can cross it in either case, so suffixes only need to
be sorted up to their first 0.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from skyledger.llm.batches import expand_ranges, slice_by_size

_MATCH_BATCH_SIZE = 1 << 18


class Matches(NamedTuple):
    """Exact matches: their start offsets in the test and training words, and their lengths."""

    test: np.ndarray
    training: np.ndarray
    length: np.ndarray


def build_suffix_array(words: np.ndarray) -> np.ndarray:
    """Return the positions of the non-zero words, sorted by suffix. `words` must end with 0.

    Uses prefix doubling: each round sorts tied suffixes by the rank of the suffix after their
    common prefix, which doubles the sorted prefix length.
    """
    positions = np.flatnonzero(words)
    suffix_array = positions[_stable_argsort(words[positions])]
    rank = np.full(len(words), -1)
    tied = np.arange(len(suffix_array))
    keys = words[suffix_array]
    depth = 1
    while len(tied):
        is_group_start = np.diff(keys, prepend=-1) != 0
        rank[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~is_group_start | ~np.append(is_group_start[1:], True)]
        starts = suffix_array[tied]
        next_rank = rank[starts + depth]
        # A terminated suffix gets a unique key that sorts before the longer suffixes in its group.
        keys = rank[starts] << 32 | np.where(
            next_rank < 0, starts, next_rank + len(words)
        )
        sort_order = np.argsort(keys)
        suffix_array[tied], keys, depth = (
            starts[sort_order],
            keys[sort_order],
            depth * 2,
        )
    return suffix_array


def find_maximal_matches(
    words: np.ndarray,
    suffix_array: np.ndarray,
    test_words: np.ndarray,
    min_lengths: np.ndarray,
) -> Iterator[Matches]:
    """Yield all maximal matches that meet the `min_lengths` entry of their test suffix.

    A match is maximal if it cannot be extended in either direction. All test suffixes are searched
    together. Each iteration narrows their suffix array ranges by one more word, and training
    suffixes that drop out of a range have a match length equal to the current depth. Repetitive
    texts can produce a very large number of matches, so results are yielded in bounded batches.
    """
    active = np.flatnonzero(test_words)
    first_words = words[suffix_array]
    low, high = (
        np.searchsorted(first_words, test_words[active], side)
        for side in ("left", "right")
    )
    has_candidates, depth = high > low, 1
    while has_candidates.any():
        active, low, high = (
            active[has_candidates],
            low[has_candidates],
            high[has_candidates],
        )
        targets = test_words[active + depth]
        new_low = _lower_bound(words[depth:], suffix_array, low, high, targets)
        new_high = _lower_bound(
            words[depth:], suffix_array, new_low, high, targets + (targets > 0)
        )

        eligible = np.flatnonzero(depth >= min_lengths[active])
        for start, stop in ((low, new_low), (new_high, high)) if len(eligible) else ():
            ended = eligible[stop[eligible] > start[eligible]]
            for batch in (
                ended[chunk]
                for chunk in slice_by_size((stop - start)[ended], _MATCH_BATCH_SIZE)
            ):
                range_ids, indices = expand_ranges(
                    start[batch], stop[batch] - start[batch]
                )
                test_starts = active[batch][range_ids]
                train_starts = suffix_array[indices]
                prev_words = test_words[test_starts - 1]
                is_maximal = (prev_words == 0) | (prev_words != words[train_starts - 1])
                if count := is_maximal.sum():
                    yield Matches(
                        test_starts[is_maximal],
                        train_starts[is_maximal],
                        np.full(count, depth),
                    )

        # Prune suffixes that occur only as the tail of the previous one: they have no maximal match.
        num_candidates = new_high - new_low
        has_candidates = num_candidates > 0
        has_candidates[1:] &= (np.diff(active) > 1) | (
            num_candidates[:-1] != (high - low)[1:]
        )
        low, high, depth = new_low, new_high, depth + 1


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of 31-bit integers, packing each with its index to sort faster."""
    return np.sort(values.astype(np.int64) << 32 | np.arange(len(values))) & 0xFFFFFFFF


def _lower_bound(
    words: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Run a vectorized binary search over ranges of `suffix_array`, one target word per range."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        is_below = words[suffix_array[middle]] < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
        active = active[low[active] < high[active]]
    return low
