"""Substring search over a text shard using the Burrows-Wheeler transform (BWT).

A shard is an array of positive symbols in which 0 terminates each text. Each terminator is treated
as a distinct symbol, so matches never cross text boundaries. A *row* is a suffix's index in sorted
order, and suffixes with a common prefix form a half-open range of rows.
"""

import numpy as np

from pairlink.llm.batches import lengths_to_offsets, is_run_start


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the rows that are still tied."""
    size = len(symbols)
    index_bits = size.bit_length()
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_len = min(size, max(1, (63 - index_bits) // symbol_bits))
    keys = np.zeros(size, np.int64)
    within_text = np.ones(size, bool)
    for offset in range(prefix_len):
        shifted = np.roll(symbols, -offset)
        within_text &= shifted != 0
        keys <<= symbol_bits
        keys |= shifted * within_text

    keys, suffixes = _stable_sort(keys, prefix_len * symbol_bits)
    is_group_start = is_run_start(keys) | ~within_text[suffixes]
    rows = np.arange(size, dtype=np.int32)
    tied_suffixes = suffixes
    ranks = np.empty(size, np.int32)
    while True:
        group_starts = np.maximum.accumulate(rows * is_group_start)
        ranks[tied_suffixes] = group_starts
        tied_indices = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if not len(tied_indices):
            return suffixes
        rows = rows[tied_indices]
        tied_suffixes = tied_suffixes[tied_indices]
        keys = group_starts[tied_indices].astype(np.int64) << index_bits
        keys |= ranks[prefix_len:][tied_suffixes]
        keys, order = _stable_sort(keys, 2 * index_bits)
        suffixes[rows] = tied_suffixes = tied_suffixes[order]
        is_group_start = is_run_start(keys)
        prefix_len = 2 * prefix_len


def _stable_sort(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and sort order. Much faster if a key and its index fit in 63 bits."""
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (2**index_bits - 1)


class RankedBits:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_through = np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        self.n_zeros = len(bits) - int(self._ones_through[-1])

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of ones before it)."""
        word_index = positions >> 6
        shifted = self._words[word_index] >> (positions & 63).view(np.uint64)
        return (shifted & 1).astype(bool), self._ones_through[
            word_index
        ] - np.bitwise_count(shifted)


class WaveletTree:
    """Rank queries over a BWT, with each level's nodes stored contiguously (a wavelet matrix).

    Levels start at the least significant bit, so the leaves are in sorted order. Following a row
    down to a symbol's leaf therefore gives the row reached by prepending that symbol.
    """

    def __init__(self, bwt: np.ndarray):
        self._levels = []
        for bit in range(max(1, int(bwt.max()).bit_length())):
            is_one = (bwt & (1 << bit)) != 0
            self._levels.append(RankedBits(is_one))
            bwt = np.concatenate([bwt.compress(~is_one), bwt.compress(is_one)])

    def prepend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the range endpoints after prepending the symbols (one backward search step)."""
        for bit, level in enumerate(self._levels):
            _, ranks = level.read(rows)
            rows = np.where(symbols & (1 << bit), level.n_zeros + ranks, rows - ranks)
        return rows

    def step_back(self, rows: np.ndarray) -> np.ndarray:
        """Return the rows of the suffixes that start one symbol earlier (the LF mapping)."""
        for level in self._levels:
            is_one, ranks = level.read(rows)
            rows = np.where(is_one, level.n_zeros + ranks, rows - ranks)
        return rows

    def extensions(self, ranges: np.ndarray) -> np.ndarray:
        """Return all non-empty one-symbol left extensions of ``ranges``, a (2, n) array."""
        for level in self._levels:
            _, ranks = level.read(ranges)
            ranges = np.concatenate([ranges - ranks, level.n_zeros + ranks], axis=1)
            ranges = ranges.compress(ranges[0] < ranges[1], axis=1)
        return ranges


class FMIndex:
    """An FM-index for phrase search in a shard (Ferragina and Manzini, 2000).

    Stores the wavelet tree and every ``sampling``-th suffix position, not the full suffix array.
    """

    def __init__(self, symbols: np.ndarray, sampling: int = 16):
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        # Also sample the start of each text so that locate() never crosses a terminator.
        is_sampled = (suffixes % sampling == 0) | (bwt == 0)
        self._size = len(symbols)
        self._tree = WaveletTree(bwt)
        self._sampled = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the row range of each phrase ``symbols[end - length : end]``. 0 never matches."""
        ranges = np.tile([[0], [self._size]], len(ends))
        active = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            symbol = symbols[ends[active] - step]
            ranges[:, active] = self._tree.prepend(symbol, ranges[:, active]) * (
                symbol != 0
            )
            active = active[
                (ranges[0, active] < ranges[1, active]) & (lengths[active] > step)
            ]
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix position by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled, sample_indices = self._sampled.read(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self._tree.step_back(rows[~is_sampled])
            steps += 1
        return positions


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) array from a BWT, capping values at ``max_lcp``.

    Ranges are extended backwards, breadth first (Beller, Gog, Ohlebusch and Schnattinger, 2013).
    If a range of strings of n + 1 symbols is the first to end at some row, then that row has an
    LCP of exactly n with its predecessor. Only such ranges are extended further.
    """
    size, tree = len(bwt), WaveletTree(bwt)
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(size)
    run_ids = np.cumsum(is_run_start(bwt), dtype=np.int32)

    counts = np.bincount(bwt)
    offsets = np.unique(
        lengths_to_offsets(np.concatenate([np.ones(counts[0], np.int64), counts[1:]]))
    )
    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[offsets] = 0
    ranges = np.stack([offsets[:-1], offsets[1:]])
    for prefix_len in range(1, max_lcp):
        # Most ranges contain a single distinct BWT symbol, so the LF mapping shifts them as a block.
        is_uniform = run_ids[ranges[0]] == run_ids[ranges[1] - 1]
        uniform = ranges.compress(is_uniform, axis=1)
        mixed = ranges.compress(~is_uniform, axis=1)
        uniform += lf_mapping[uniform[0]] - uniform[0]
        ranges = np.concatenate([uniform, tree.extensions(mixed)], axis=1)
        ranges = ranges.compress(lcp[ranges[1]] == max_lcp, axis=1)
        if not ranges.size:
            break
        lcp[ranges[1]] = prefix_len
    return lcp[:-1]
