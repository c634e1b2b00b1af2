"""Find long repeated substrings in a bounded set of passages using a Burrows-Wheeler transform.

The longest-common-prefix (LCP) array is derived from the transform by breadth-first backward extension
(Beller, Gog, Ohlebusch and Schnattinger, 2013). Level n of the search yields exactly the entries of value n, so
the search can stop at the minimum repeat length: every unresolved entry is at least that long.
"""

import numpy as np

from gridloom.llm.arrays import (
    run_start_mask,
    expand_runs,
    merge_ranges,
    sizes_to_offsets,
)

_END, _SEPARATOR = 0, 1


def _sort_by_keys(
    keys: np.ndarray, suffixes: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by `keys`. Bit-packing them into one array, when they fit, is several times faster."""
    if 3 * index_bits > 63:
        order = np.argsort(keys)
        return keys[order], suffixes[order]
    packed = keys << index_bits
    packed |= suffixes
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array by prefix doubling. The last symbol must be the only 0."""
    size = len(symbols)
    index_bits = len(symbols).bit_length()
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = (63 - index_bits) // symbol_bits
    padded = np.concatenate([symbols, np.zeros(prefix_length, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    ranks = np.empty(size, np.int32)
    suffixes = np.arange(size)
    positions = np.arange(size, dtype=np.int32)
    while len(suffixes):
        keys, suffixes = _sort_by_keys(keys, suffixes, index_bits)
        is_group_start = run_start_mask(keys)
        group_ranks = np.maximum.accumulate(positions * is_group_start)
        ranks[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        suffixes = suffixes[tied]
        positions = positions[tied]
        keys = group_ranks[tied].astype(np.int64) << index_bits
        keys |= ranks[prefix_length:][suffixes]
        prefix_length *= 2
    return ranks


class RunLengthBWT:
    """A run-length encoded Burrows-Wheeler transform that supports backward extension of suffix intervals."""

    def __init__(self, symbols: np.ndarray, ranks: np.ndarray):
        self.size = len(symbols)
        last_column = np.empty_like(symbols)
        self._to_first = np.empty_like(ranks)
        last_column[ranks], self._to_first[ranks] = np.roll(symbols, 1), np.roll(
            ranks, 1
        )
        is_start = run_start_mask(last_column)
        self._run_of, self._run_starts = (
            np.cumsum(is_start, dtype=np.int32) - 1,
            np.r_[np.flatnonzero(is_start), self.size],
        )

        run_symbols = last_column[self._run_starts[:-1]]
        by_symbol = np.argsort(run_symbols, kind="stable")
        is_first_run = run_start_mask(run_symbols[by_symbol])
        self._earlier_alike = np.empty_like(by_symbol)
        self._later_alike = np.empty_like(by_symbol)
        self._earlier_alike[by_symbol] = np.where(
            is_first_run, -1, np.roll(by_symbol, 1)
        )
        self._later_alike[by_symbol] = np.where(
            np.roll(is_first_run, -1), len(by_symbol), np.roll(by_symbol, -1)
        )

    def extend(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given disjoint suffix intervals, return the intervals of all their one-symbol left extensions."""
        first_runs = self._run_of[lows]
        last_runs = self._run_of[highs - 1]
        interval, run_offset = expand_runs(last_runs - first_runs + 1)
        first_run = first_runs[interval]
        runs = first_run + run_offset
        firsts = np.flatnonzero(self._earlier_alike[runs] < first_run)
        lasts = np.flatnonzero(self._later_alike[runs] > last_runs[interval])
        new_lows = self._to_first[
            np.maximum(self._run_starts[runs[firsts]], lows[interval[firsts]])
        ]
        new_highs = (
            self._to_first[
                np.minimum(self._run_starts[runs[lasts] + 1], highs[interval[lasts]])
                - 1
            ]
            + 1
        )
        # The new intervals are also disjoint, so sorting the bounds independently pairs them correctly.
        return np.sort(new_lows), np.sort(new_highs)


def bounded_lcp(bwt: RunLengthBWT, limit: int) -> np.ndarray:
    """Return each sorted suffix's LCP length with its predecessor, capped at `limit`, plus a trailing 0 sentinel."""
    lcp = np.full(bwt.size + 1, limit, np.min_scalar_type(limit))
    lcp[[0, -1]] = 0
    lows, highs = np.array([0]), np.array([bwt.size])
    for level in range(limit):
        lows, highs = bwt.extend(lows, highs)
        unresolved = np.flatnonzero(lcp[highs] == limit)
        if not len(unresolved):
            break
        lows, highs = lows[unresolved], highs[unresolved]
        lcp[highs] = level
    return lcp


def find_repeated_ranges(
    passages: list[bytes], counts: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the maximal ranges covered by repeated `length`-byte substrings as (passage index, start, end) arrays.

    `counts[i]` is the number of occurrences of passage `i`. Matches never cross passage boundaries.
    """
    offsets = sizes_to_offsets([len(passage) + 1 for passage in passages])
    data = np.frombuffer(b" ".join([*passages, b""]), np.uint8)
    symbols = (np.cumsum(np.bincount(data, minlength=256) > 0) + _SEPARATOR).astype(
        np.uint16
    )[data]
    symbols[offsets[1:] - 1] = _SEPARATOR
    symbols[-1] = _END

    ranks = suffix_ranks(symbols)
    is_match = bounded_lcp(RunLengthBWT(symbols, ranks), length) == length
    is_repeated = (is_match[:-1] | is_match[1:])[ranks] | np.repeat(
        counts > 1, np.diff(offsets)
    )
    n_windows = np.maximum(np.diff(offsets) - length, 0)
    mask_run_lengths = np.column_stack(
        [n_windows, np.diff(offsets) - n_windows]
    ).ravel()
    is_repeated &= np.repeat(np.tile([True, False], len(passages)), mask_run_lengths)

    edges = np.flatnonzero(np.diff(is_repeated, prepend=False))
    starts, ends = merge_ranges(edges[0::2], edges[1::2] + length - 1)
    passage_indices = np.searchsorted(offsets, starts, "right") - 1
    return (
        passage_indices,
        starts - offsets[passage_indices],
        ends - offsets[passage_indices],
    )
