"""FM-index over a sequence of word numbers, with all queries answered in batches."""

from __future__ import annotations

import numpy as np


class FMIndex:
    """Counts and locates phrases in ``text``, an array of positive integers.

    The Burrows-Wheeler transform is kept as a wavelet matrix: one array of bit ranks per bit of
    the largest number. Every ``sample``-th position of the text is kept with its suffix.
    """

    def __init__(self, text: np.ndarray, sample: int = 8) -> None:
        text = np.append(text, 0).astype(np.int64)
        order = _suffixes(text)
        self.sample = sample
        self.size = len(text)
        last = text[order - 1]
        self.before = np.append(0, np.cumsum(np.bincount(text)))
        kept = order % sample == 0
        self.kept_before = np.append(0, np.cumsum(kept))
        self.kept = order[kept]
        self.zeros = []
        self.shifts = range(int(text.max()).bit_length() - 1, -1, -1)
        for shift in self.shifts:
            bit = (last >> shift & 1).astype(bool)
            self.zeros.append(np.append(0, np.cumsum(~bit)))
            last = np.concatenate([last[~bit], last[bit]])

    def _step(self, symbol: np.ndarray, *rows: np.ndarray) -> list[np.ndarray]:
        """Rows of the suffixes that begin one word earlier, with ``symbol``."""
        begin = np.zeros_like(symbol)
        moved = list(rows)
        for zeros, shift in zip(self.zeros, self.shifts):
            one = (symbol >> shift & 1).astype(bool)
            begin, *moved = (np.where(one, zeros[-1] + r - zeros[r], zeros[r]) for r in (begin, *moved))
        return [self.before[symbol] + r - begin for r in moved]

    def _symbols(self, rows: np.ndarray) -> np.ndarray:
        """The word before each suffix."""
        found = np.zeros_like(rows)
        for zeros in self.zeros:
            one = zeros[rows + 1] == zeros[rows]
            found = found << 1 | one
            rows = np.where(one, zeros[-1] + rows - zeros[rows], zeros[rows])
        return found

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, position) of every occurrence; row i holds ``lengths[i]`` words."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for done in range(int(lengths.max(initial=0))):
            now = alive[lengths[alive] > done]
            symbol = phrases[now, lengths[now] - 1 - done]
            known = symbol < len(self.before) - 1
            high[now[~known]] = low[now[~known]] = 0
            now, symbol = now[known], symbol[known]
            low[now], high[now] = self._step(symbol, low[now], high[now])
            alive = alive[high[alive] > low[alive]]
        counts = (high - low)[alive]
        first = np.cumsum(counts) - counts
        rows = np.arange(counts.sum()) - np.repeat(first, counts) + np.repeat(low[alive], counts)
        return np.repeat(alive, counts), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back to a sampled one and add the steps."""
        out = np.zeros(len(rows), np.int64)
        waiting = np.arange(len(rows))
        for steps in range(self.sample):
            kept = self.kept_before[rows + 1] > self.kept_before[rows]
            out[waiting[kept]] = self.kept[self.kept_before[rows[kept]]] + steps
            waiting, rows = waiting[~kept], rows[~kept]
            if not len(rows):
                break
            rows = self._step(self._symbols(rows), rows)[0]
        return out


def _suffixes(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length."""
    _, rank = np.unique(text, return_inverse=True)
    length, size = 1, len(text)
    while True:
        following = np.zeros(size, np.int64)
        following[: size - length] = rank[length:] + 1
        key = rank * (size + 1) + following
        order = np.argsort(key, kind="stable")
        new = np.append(0, np.cumsum(key[order][1:] != key[order][:-1]))
        rank = np.empty(size, np.int64)
        rank[order] = new
        if new[-1] == size - 1:
            return order
        length *= 2
        if length >= size:
            return order
