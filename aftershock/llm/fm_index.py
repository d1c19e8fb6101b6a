"""A compressed index of word sequences that counts how often a pattern occurs."""

from __future__ import annotations

import numpy as np


class FMIndex:
    """Burrows-Wheeler transform of ``symbols`` (small non-negative integers) in
    a wavelet matrix: one packed bit per symbol and level, with a running count
    per 64 bits. Patterns of up to ``depth`` symbols can be searched."""

    def __init__(self, symbols: np.ndarray, depth: int = 32):
        size = len(symbols)
        rank, width = symbols.astype(np.int64) + 1, 1
        order = np.argsort(rank, kind="stable")
        while width < depth:  # rank suffixes by twice as many symbols each time
            after = np.zeros(size, np.int64)
            after[:-width or None] = rank[width:] if width < size else 0
            order = np.lexsort((after, rank))
            step = (np.diff(rank[order]) != 0) | (np.diff(after[order]) != 0)
            rank[order] = np.concatenate([[1], 1 + np.cumsum(step)])
            width *= 2
            if rank[order[-1]] == size:
                break
        last = symbols[order - 1]  # the first suffix is preceded by the last symbol
        self.below = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels = []
        for shift in range(max(1, int(symbols.max()).bit_length()) - 1, -1, -1):
            bits = (last >> shift & 1).astype(bool)
            packed = np.packbits(np.concatenate([bits, np.zeros(-size % 64 + 64, bool)]), bitorder="little").view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((shift, packed, counts, size - int(bits.sum())))
            last = np.concatenate([last[~bits], last[bits]])

    def _before(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before a place."""
        start = np.zeros(len(place), np.int64)
        for shift, packed, counts, zeros in self.levels:
            ones = [counts[p >> 6] + np.bitwise_count(packed[p >> 6] & ((np.uint64(1) << (p & 63).astype(np.uint64)) - np.uint64(1)))
                    for p in (start, place)]
            high = (symbol >> shift & 1).astype(bool)
            start = np.where(high, zeros + ones[0], start - ones[0])
            place = np.where(high, zeros + ones[1], place - ones[1])
        return place - start

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of backward search: put a symbol before each matched pattern."""
        return self.below[symbol] + self._before(symbol, low), self.below[symbol] + self._before(symbol, high)
