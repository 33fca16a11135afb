"""Find sorted sequences that share a prefix, using range-minimum queries on their longest common prefix (LCP) array."""

import numpy as np


class SparseTable:
    """Constant-time range-minimum queries. ``levels[j, i]`` is the minimum of the ``2^j`` values starting at ``i``."""

    def __init__(self, values: np.ndarray):
        self.levels = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self.levels)):
            half = 1 << (level - 1)
            previous = self.levels[level - 1]
            self.levels[level] = previous
            np.minimum(
                previous[:-half], previous[half:], out=self.levels[level, :-half]
            )

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the minimum of each inclusive range ``[first, last]``."""
        level = np.frexp(last - first + 1)[1] - 1
        return np.minimum(
            self.levels[level, first], self.levels[level, last + 1 - (1 << level)]
        )


def compute_lcp_array(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the LCP length of each sequence and its predecessor, followed by a trailing 0.

    The sequences are concatenated in ``symbols`` and delimited by ``offsets``. They must be non-empty.
    """
    lengths = np.diff(offsets)
    seq_ids, positions = locate_symbols(offsets)
    comparable = (seq_ids > 0) & (positions < lengths[seq_ids - 1])
    matches = comparable & (
        symbols == symbols[np.where(comparable, offsets[seq_ids - 1] + positions, 0)]
    )
    return np.append(
        np.minimum.reduceat(
            np.where(matches, lengths[seq_ids], positions), offsets[:-1]
        ),
        0,
    )


def locate_symbols(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's sequence index and its position within that sequence."""
    seq_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return seq_ids, np.arange(len(seq_ids)) - offsets[seq_ids]


def find_lcp_intervals(
    lcps: np.ndarray, seq_ids: np.ndarray, prefix_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last sequence sharing a prefix of ``prefix_lengths`` (>= 1) with each of ``seq_ids``.

    ``lcps[i]`` is the LCP length of sequences ``i`` and ``i + 1``. The two bounds of each interval are found by
    independent binary searches, which stop at the zero sentinels padded onto both ends.
    """
    table = SparseTable(np.pad(lcps, 1))
    left, right = seq_ids.copy(), seq_ids.copy()
    for level in reversed(range(len(table.levels))):
        stride, minima = 1 << level, table.levels[level]
        left -= stride * (minima[np.maximum(left + 1 - stride, 0)] >= prefix_lengths)
        right += stride * (minima[right + 1] >= prefix_lengths)
    return left, right
