"""An FM-index (Ferragina and Manzini, 2000) over one shard of word ids, with vectorized multi-pattern search."""

import numpy as np

from hashmark.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

SAMPLE_RATE = 16


class RankBitVector:
    """A bit vector that supports rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """Rank and access queries over a symbol sequence, using the wavelet matrix layout (Claude and Navarro, 2012)."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels: list[tuple[int, RankBitVector]] = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            bits = (symbols & (1 << shift)) != 0
            self._levels.append((shift, RankBitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        run_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the given position. Every symbol must appear in the sequence."""
        for shift, level in self._levels:
            positions = self._descend(level, positions, symbols >> shift & 1)
        return positions - self._leaf_starts[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and its rank at each position."""
        symbols = np.zeros_like(positions)
        for _, level in self._levels:
            bits = level[positions]
            symbols = symbols << 1 | bits
            positions = self._descend(level, positions, bits)
        return symbols, positions - self._leaf_starts[symbols]

    @staticmethod
    def _descend(
        level: RankBitVector, positions: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        ones = level.rank(positions)
        return np.where(bits, level.zeros + ones, positions - ones)


class FmIndex:
    """An FM-index over ``symbols``, which must be positive except for a single 0 sentinel at the end."""

    def __init__(self, symbols: np.ndarray):
        suffix_array = build_suffix_array(symbols)
        self._smaller = lengths_to_offsets(np.bincount(symbols))
        self._preceding = WaveletTree(symbols[suffix_array - 1], len(self._smaller) - 1)
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range start and match count for each pattern ``symbols[start:start + length]``.

        Out-of-vocabulary words must be encoded as -1.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._smaller[-1])
        unknown_cumsum = lengths_to_offsets(symbols < 0)
        high[unknown_cumsum[starts + lengths] > unknown_cumsum[starts]] = 0
        active = np.arange(len(starts))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[(low[active] < high[active]) & (lengths[active] >= step)]
            symbol = symbols[starts[active] + lengths[active] - step]
            for bound in (low, high):
                bound[active] = self._smaller[symbol] + self._preceding.rank(
                    symbol, bound[active]
                )
        return low, high - low

    def locate(self, range_starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the positions of the matches from ``search`` by following the LF mapping to a sampled suffix."""
        rows = concat_ranges(range_starts, counts)
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.access(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    The last symbol must be the unique minimum, so that no tie extends past the end of the sequence.
    """
    size = len(symbols)
    bits_per_symbol = max(1, int(symbols.max()).bit_length())
    prefix_length = 63 // bits_per_symbol
    padded = np.append(symbols, np.zeros(prefix_length, symbols.dtype))
    sort_keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        sort_keys <<= bits_per_symbol
        sort_keys |= padded[offset : offset + size]

    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied_indices = np.arange(size)
    while len(tied_indices):
        order = np.argsort(sort_keys)
        tied_suffixes = suffix_array[tied_indices] = suffix_array[tied_indices][order]
        is_run_start = run_start_mask(sort_keys[order])
        ranks[tied_suffixes] = np.maximum.accumulate(tied_indices * is_run_start)
        still_tied = ~(is_run_start & np.roll(is_run_start, -1))
        tied_indices = tied_indices[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        sort_keys = ranks[tied_suffixes] * size + ranks[tied_suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array
