"""Content-based fingerprints for word sequences (Jeż, "Recompression", 2016).

Recompression alternates two steps. Run compression replaces each run of equal symbols with a new
symbol. Pair compression partitions the symbols into a left and a right set, and replaces each
adjacent left-right pair with a new symbol. A symbol's name is a hash of its content, and one bit
of that hash selects its set, so all tasks assign the same names without a shared dictionary.

Whether a symbol is created depends only on a few surrounding words, its context. A passage
therefore has the same interior symbols (those whose context lies within it) wherever it occurs.
The longest interior symbol is the passage's core, so equal passages have equal cores.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from quarterlight.llm.text_arrays import run_bounds, mix64

# Sentinel position outside any passage, for contexts that extend past either end of the sequence.
_UNBOUNDED_DISTANCE = 1 << 29


class Symbols(NamedTuple):
    """Parallel arrays of symbol hashes, lengths in words, and ``[left, right)`` context bounds."""

    names: np.ndarray
    lengths: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(values[indices] for values in self))

    def context(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the combined context bounds of the symbols from ``first`` to ``last``.

        An index one past either end of the sequence makes that side unbounded.
        """
        sentinel = np.array([_UNBOUNDED_DISTANCE], np.int32)
        return (
            np.append(self.left, -sentinel)[first],
            np.append(self.right, sentinel)[last],
        )


def _compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Collapse runs of equal symbols; return the next level and the indices of its new symbols.

    A run's context includes both neighbours, since they determine where it starts and ends.
    """
    bounds = run_bounds(symbols.names)
    starts, counts = bounds[:-1], np.diff(bounds)
    names = symbols.names[starts]
    lengths = symbols.lengths[starts]
    new = np.flatnonzero(counts > 1)
    names[new] = mix64(mix64(names[new]) + counts[new].view(np.uint64))
    lengths[new] *= counts[new]
    return Symbols(names, lengths, *symbols.context(starts - 1, bounds[1:])), new


def _compress_pairs(symbols: Symbols, round_index: int) -> tuple[Symbols, np.ndarray]:
    """Merge left-right pairs; return the next level and the indices of its new symbols.

    An unpaired symbol's context includes the neighbour it could have been paired with.
    """
    is_left = symbols.names & np.uint64(1 << round_index % 64) != 0
    is_pair_start = is_left & ~np.append(is_left[1:], True)
    starts = np.flatnonzero(~np.append(False, is_pair_start[:-1]))
    names = symbols.names[starts]
    lengths = symbols.lengths[starts]
    new = np.flatnonzero(is_pair_start[starts])
    right_indices = starts[new] + 1
    names[new] = mix64(mix64(names[new]) + symbols.names[right_indices])
    lengths[new] += symbols.lengths[right_indices]
    last = starts + is_left[starts]
    return Symbols(names, lengths, *symbols.context(last - 1, last)), new


def iter_compression_levels(words: np.ndarray, max_context: int) -> Iterator[Symbols]:
    """Yield the words as symbols, then the new symbols from each compression step.

    Stops once every context is longer than ``max_context`` words.
    """
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, np.ones_like(positions), positions, positions + 1)
    yield symbols
    for round_index in count():
        if not (symbols.right - symbols.left <= max_context).any():
            return
        symbols, run_indices = _compress_runs(symbols)
        yield symbols.take(run_indices)
        symbols, pair_indices = _compress_pairs(symbols, round_index)
        yield symbols.take(pair_indices)


def window_cores(words: np.ndarray, window: int) -> np.ndarray:
    """Return the core of each sliding window of word hashes, as length and hash in one uint64."""
    n_windows = len(words) - window + 1
    depth = window.bit_length()
    # Sparse table: entry [k, i] is the best symbol interior to all 2**k windows starting at i.
    best = np.zeros((depth, n_windows), np.uint64)
    for level in iter_compression_levels(words, window):
        eligible = level.take(np.flatnonzero(level.right - level.left <= window))
        scores = (
            eligible.lengths.astype(np.uint64) << (64 - depth) | eligible.names >> depth
        )
        first = np.maximum(eligible.right - window, 0)
        end = np.minimum(eligible.left + 1, n_windows)
        row = np.frexp(end - first)[1] - 1
        for position in (first, end - (1 << row)):
            np.maximum.at(best.ravel(), row * n_windows + position, scores)
    for row in range(depth - 1, 0, -1):
        half, lower_row = 1 << (row - 1), best[row - 1]
        np.maximum(lower_row, best[row], out=lower_row)
        np.maximum(lower_row[half:], best[row][:-half], out=lower_row[half:])
    return best[0]
