"""An FM-index over a sequence of small integers, searched for many patterns at once.

Zero separates parts of the sequence and must end it; patterns never hold it.
"""

from __future__ import annotations

import numpy as np

from keelson.llm.repeats import expand
from keelson.llm.suffix_array import suffix_array

SAMPLE = 8


class WaveletRanks:
    """How often a symbol occurs before a place, for whole arrays of questions."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1
            before = np.zeros(len(symbols) + 1, dtype=np.int64)
            np.cumsum(ones, out=before[1:])
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        start, end = np.zeros_like(place), place
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start, end = (np.where(one, zeros + before[at], at - before[at]) for at in (start, end))
        return end - start


class FmIndex:
    def __init__(self, symbols: np.ndarray):
        order = suffix_array(symbols)
        self.last = symbols[order - 1].astype(np.int64)
        self.size = int(symbols.max()) + 1
        self.ranks = WaveletRanks(self.last, max(self.size - 1, 1).bit_length())
        self.smaller = np.append(0, np.cumsum(np.bincount(symbols, minlength=self.size)))
        # The first place of each part is kept too, so no walk leaves its part.
        sampled = (order % SAMPLE == 0) | (self.last == 0)
        self.places = np.where(sampled, order, -1)[sampled]
        self.sampled = np.append(0, np.cumsum(sampled))

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pattern and place of every occurrence.  Patterns are rows, filled up with zeros."""
        low, high = np.zeros(len(patterns), dtype=np.int64), np.full(len(patterns), len(self.last), dtype=np.int64)
        for step in range(patterns.shape[1] - 1, -1, -1):
            live = np.flatnonzero((step < lengths) & (low < high))
            symbol = patterns[live, step]
            known = symbol < self.size
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live], high[live] = (self.smaller[symbol] + self.ranks.rank(symbol, side[live]) for side in (low, high))
        owner, turn = expand(high - low)
        return owner, self._places(low[owner] + turn)

    def _places(self, rows: np.ndarray) -> np.ndarray:
        result, open_, steps = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows)), 0
        while len(open_):
            known = self.sampled[rows + 1] > self.sampled[rows]
            result[open_[known]] = self.places[self.sampled[rows[known]]] + steps
            open_, rows = open_[~known], rows[~known]
            symbol = self.last[rows]
            rows = self.smaller[symbol] + self.ranks.rank(symbol, rows)
            steps += 1
        return result
