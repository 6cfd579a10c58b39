"""Find repeated windows in a block of byte strings using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values of adjacent suffixes are computed in increasing order, by
breadth-first backward extension of intervals (Beller et al., "Computing the Longest Common Prefix
Array Based on the Burrows-Wheeler Transform", 2013). The search stops at the window length, so
adjacent suffixes that have not been distinguished by then share a full window.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from quarterlight.llm.text_arrays import concat_ranges

_END, _SEPARATOR, _FIRST_BYTE = range(3)
_SYMBOL_BITS = 9
_PACKED_SYMBOLS = 4


def _sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and the sorted keys. May overwrite ``keys`` in place."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    # Packing each index into its key's low bits and sorting is faster than argsort.
    keys <<= index_bits
    keys |= np.arange(len(keys), dtype=np.int32)
    keys.sort()
    order = keys & ((1 << index_bits) - 1)
    keys >>= index_bits
    return order, keys


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by at least their first ``depth`` symbols, using prefix doubling.

    The interval of a string no longer than ``depth`` does not depend on ordering past that depth.
    """
    size, sorted_depth = len(symbols), _PACKED_SYMBOLS
    padded = np.pad(symbols, (0, sorted_depth))
    keys = np.zeros(size, np.int64)
    for offset in range(sorted_depth):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size]
    order, keys = _sort_keys(keys)
    while sorted_depth < depth:
        rank = np.zeros(size + sorted_depth, np.int32)
        rank[order] = np.cumsum(np.append(True, keys[1:] != keys[:-1]), dtype=np.int32)
        order, keys = _sort_keys(
            rank[:size].astype(np.int64) << size.bit_length() | rank[sorted_depth:]
        )
        sorted_depth *= 2
    return order.astype(np.int32)


class _BackwardIndex:
    """Run-length BWT index for vectorized backward extension of intervals by one symbol."""

    def __init__(self, bwt: np.ndarray):
        size = len(bwt)
        self._step_back = np.empty(size, np.int32)
        self._step_back[np.argsort(bwt, kind="stable")] = np.arange(
            size, dtype=np.int32
        )

        is_run_start = np.concatenate([[True], bwt[1:] != bwt[:-1]])
        self._run_of = np.cumsum(is_run_start, dtype=np.int32) - 1
        self._run_first = np.flatnonzero(is_run_start).astype(np.int32)
        self._run_last = np.append(self._run_first[1:], np.int32(size)) - 1

        # For each run, record the nearest row on either side with the same symbol.
        symbols = bwt[self._run_first]
        runs = np.argsort(symbols, kind="stable")
        same_symbol = symbols[runs[1:]] == symbols[runs[:-1]]
        prev_runs = runs[:-1][same_symbol]
        next_runs = runs[1:][same_symbol]
        self._seen_before = np.full(len(runs), -1, np.int32)
        self._seen_next = np.full(len(runs), size, np.int32)
        self._seen_before[next_runs] = self._run_last[prev_runs]
        self._seen_next[prev_runs] = self._run_first[next_runs]

    def extend(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map the disjoint row intervals of strings ``w`` to those of every ``cw`` that occurs."""
        first_run = self._run_of[low]
        counts = self._run_of[high] - first_run + 1
        runs = concat_ranges(first_run, counts)
        low = low.repeat(counts)
        high = high.repeat(counts)
        first_of_symbol = np.maximum(self._run_first[runs], low)[
            self._seen_before[runs] < low
        ]
        last_of_symbol = np.minimum(self._run_last[runs], high)[
            self._seen_next[runs] > high
        ]
        # The new intervals are also disjoint, so sorting aligns their lower and upper bounds.
        return np.sort(self._step_back[first_of_symbol]), np.sort(
            self._step_back[last_of_symbol]
        )


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return each row's LCP length with the previous row, capped at ``limit``, plus a final 0."""
    index = _BackwardIndex(bwt)
    lcp = np.full(len(bwt) + 1, limit, np.int32)
    lcp[[0, -1]] = 0
    low = np.array([0])
    high = np.array([len(bwt) - 1])
    for length in range(limit):
        low, high = index.extend(low, high)
        is_new = lcp[high + 1] == limit
        if not is_new.any():
            break
        low, high = low[is_new], high[is_new]
        lcp[high + 1] = length
    return lcp


class Runs(NamedTuple):
    """Runs of window start offsets: ``first[i]`` through ``last[i]`` in string ``owner[i]``."""

    owner: np.ndarray
    first: np.ndarray
    last: np.ndarray


def classify_windows(strings: Sequence[bytes], length: int) -> tuple[Runs, Runs]:
    """Return the repeated ``length``-byte windows and each distinct window's first occurrence."""
    sizes = np.array([len(string) for string in strings])
    separators = np.cumsum(sizes + 1) - 1
    starts = separators - sizes
    symbols = np.frombuffer(b" ".join([*strings, b" "]), np.uint8) + np.uint16(
        _FIRST_BYTE
    )
    symbols[separators], symbols[-1] = _SEPARATOR, _END

    suffix_array = build_suffix_array(symbols, length)
    matches_prev = build_lcp_array(symbols[suffix_array - 1], length) == length
    is_repeated, is_first, is_full_window = np.zeros((3, len(symbols)), bool)
    is_repeated[suffix_array] = matches_prev[:-1] | matches_prev[1:]
    is_first[np.minimum.reduceat(suffix_array, np.flatnonzero(~matches_prev[:-1]))] = (
        True
    )
    is_full_window[concat_ranges(starts, np.maximum(sizes - length + 1, 0))] = True

    def find_runs(mask: np.ndarray) -> Runs:
        edges = np.flatnonzero(np.diff(mask & is_full_window, prepend=False))
        owner = np.searchsorted(separators, edges[0::2])
        return Runs(owner, edges[0::2] - starts[owner], edges[1::2] - 1 - starts[owner])

    return find_runs(is_repeated), find_runs(is_first)
