"""Find long repeats in a bounded set of byte strings using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) lengths of adjacent suffixes are computed in increasing order, following
Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the
Burrows-Wheeler transform" (2013). The search stops at the requested length, since any LCP value
still unresolved at that point is at least that large.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from skyledger.llm.batches import find_run_starts

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = 1 << 21


def repeated_ranges(pieces: Sequence[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Return the piece index, start and stop of each run of repeated `length`-byte substrings."""
    offsets = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
    symbols = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8)
    piece, start, stop = _find_repeated_runs(symbols, offsets[1:], length)
    return piece, start - offsets[piece], stop - offsets[piece]


def repeated_word_ranges(
    pieces: Sequence[bytes], length: int
) -> tuple[np.ndarray, ...]:
    """Return the piece index and byte range of each run of repeated word n-grams.

    `length` is the n-gram size and must be at least 2. Whitespace differences are ignored.
    """
    terminator = b" \0 "
    offsets = np.cumsum([0, *(len(piece) + len(terminator) for piece in pieces)])
    text = terminator.join([*pieces, b""])
    starts, stops = find_word_bounds(text)
    symbols = pa.array(text.split()).dictionary_encode().indices.to_numpy()
    piece, first, end = _find_repeated_runs(
        symbols, starts.searchsorted(offsets[1:]), length
    )
    return piece, starts[first] - offsets[piece], stops[end - 1] - offsets[piece]


def find_word_bounds(text: bytes) -> np.ndarray:
    """Return the start and stop byte offsets of the words in `text.split()`."""
    data = np.frombuffer(b" %b " % text, np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    return np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T


def _find_repeated_runs(
    symbols: np.ndarray, ends: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the piece index, start and stop of each repeated run in the concatenated pieces.

    The last symbol of each piece must be a placeholder for its terminator.
    """
    # Give each piece a unique terminator that sorts before all data, so matches cannot span pieces.
    symbols = symbols.astype(np.uint64) + np.uint64(len(ends))
    symbols[ends - 1] = np.arange(len(ends))

    suffix_array = build_suffix_array(symbols, length)
    is_match = compute_lcp_array(symbols, suffix_array, len(ends), length) == length
    is_repeated = np.zeros(len(symbols) + 1, bool)
    is_repeated[suffix_array[is_match[:-1] | is_match[1:]] + 1] = True

    run_starts, run_stops = (
        np.flatnonzero(is_repeated[1:] != is_repeated[:-1]).reshape(-1, 2).T
    )
    return (
        np.searchsorted(ends, run_starts, side="right"),
        run_starts,
        run_stops - 1 + length,
    )


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted by at least the first `depth` symbols of each suffix.

    This is sufficient for backward search of patterns up to `depth` symbols long. Each pass sorts
    by an integer key that packs the position with as many ranks from the previous pass as fit.
    """
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"An index holds at most {MAX_SYMBOLS} symbols, not {size}")
    position_bits = (size - 1).bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = symbols.copy()
    max_rank = int(symbols.max())
    sorted_depth = 1
    sorted_ranks = np.zeros(size, np.uint32)
    while True:
        rank_bits = max(max_rank.bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.astype(np.uint64)
        for offset in range(sorted_depth, ranks_per_key * sorted_depth, sorted_depth):
            keys <<= rank_bits
            keys[: max(size - offset, 0)] |= ranks[offset:]
        keys <<= position_bits
        keys |= positions
        keys.sort()
        suffix_array = (keys & ((1 << position_bits) - 1)).view(np.int64)
        sorted_depth *= ranks_per_key
        if sorted_depth >= depth:
            return suffix_array
        keys >>= position_bits
        np.cumsum(keys[1:] != keys[:-1], out=sorted_ranks[1:])
        ranks = np.empty_like(sorted_ranks)
        max_rank = int(sorted_ranks[-1])
        ranks[suffix_array] = sorted_ranks


def compute_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, num_terminators: int, limit: int
) -> np.ndarray:
    """Compute the LCP array, capped at `limit`. Entry `i` compares sorted suffixes `i - 1` and `i`.

    Suffixes that share a prefix form an interval. If the first interval to end at an entry has a
    prefix of `n + 1` symbols, that entry's LCP is `n`. Only those intervals are extended further,
    so each entry is visited once.
    """
    bwt = _RunLengthBwt(symbols, suffix_array, num_terminators)
    lcp = np.full(len(suffix_array) + 1, limit, np.int32)
    low = find_run_starts(symbols[suffix_array])
    high = np.append(low[1:], len(suffix_array))
    lcp[0] = lcp[high] = 0
    for length in range(1, limit):
        low, high = bwt.extended(low, high)
        unresolved = np.flatnonzero(lcp[high] == limit)
        if not len(unresolved):
            break
        low, high = low[unresolved], high[unresolved]
        lcp[high] = length
    return lcp


class _RunLengthBwt:
    """Run-length encoded Burrows-Wheeler transform for backward search."""

    def __init__(
        self, symbols: np.ndarray, suffix_array: np.ndarray, num_terminators: int
    ):
        # Map all terminators to 0. Extending by a terminator only reaches resolved LCP entries.
        bwt = np.maximum(symbols, num_terminators - 1) - (num_terminators - 1)
        bwt = bwt.astype(np.min_scalar_type(bwt.max()))[suffix_array - 1]
        self._step_back = np.empty(len(suffix_array), np.int64)
        self._step_back[np.argsort(bwt, kind="stable")] = np.arange(len(suffix_array))

        self._starts = find_run_starts(bwt)
        self._stops = np.append(self._starts[1:], len(suffix_array))
        num_runs = len(self._starts)
        self._run_at = np.repeat(
            np.arange(num_runs, dtype=np.int32), self._stops - self._starts
        )

        # Link each run to the previous and next run of the same symbol.
        runs_by_symbol = np.argsort(bwt[self._starts], kind="stable")
        same_symbol = np.diff(bwt[self._starts][runs_by_symbol]) == 0
        prev_runs = runs_by_symbol[:-1][same_symbol]
        next_runs = runs_by_symbol[1:][same_symbol]
        self._earlier = np.full(num_runs, -1, np.int32)
        self._later = np.full(num_runs, num_runs, np.int32)
        self._earlier[next_runs], self._later[prev_runs] = prev_runs, next_runs

    def extended(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all one-symbol left extensions of the given disjoint suffix array intervals."""
        first_run = self._run_at[low]
        last_run = self._run_at[high - 1]
        uniform = np.flatnonzero(first_run == last_run)
        mixed = np.flatnonzero(first_run != last_run)
        uniform_low = self._step_back[low[uniform]]
        uniform_high = uniform_low + (high - low)[uniform]

        counts = last_run[mixed] - first_run[mixed] + 1
        interval = np.repeat(mixed, counts)
        run = np.arange(len(interval)) + np.repeat(
            last_run[mixed] + 1 - np.cumsum(counts), counts
        )
        first_of_symbol = np.flatnonzero(self._earlier[run] < first_run[interval])
        last_of_symbol = np.flatnonzero(self._later[run] > last_run[interval])
        first_pos = np.maximum(
            self._starts[run[first_of_symbol]], low[interval[first_of_symbol]]
        )
        last_pos = (
            np.minimum(self._stops[run[last_of_symbol]], high[interval[last_of_symbol]])
            - 1
        )
        # The new intervals are also disjoint, so sorting aligns their lower and upper bounds.
        return (
            np.append(uniform_low, np.sort(self._step_back[first_pos])),
            np.append(uniform_high, np.sort(self._step_back[last_pos]) + 1),
        )
