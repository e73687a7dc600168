"""Suffix arrays over sequences of symbols (words, not bytes), built with sorted prefix doubling."""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """The sorted suffixes of ``symbols``, an integer array that ends in a symbol found nowhere else.

    Sequences that must not match across their borders are joined by such unique symbols too.
    ``order[k]`` is where the k-th smallest suffix starts.  Each doubling step sorts only the suffixes
    that still share their first ``2**step`` symbols with another one.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.order = np.argsort(symbols, kind="stable")
        ordered = symbols[self.order]
        new = np.ones(n, bool)
        new[1:] = ordered[1:] != ordered[:-1]
        rank = np.empty(n, np.int64)
        rank[self.order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        #: ``ranks[s][i]`` is equal for suffixes that share their first ``2**s`` symbols.
        self.ranks = [rank]
        open_ = self._shared(new)
        width = 1
        while len(open_):
            at, rank = self.order[open_], rank.copy()
            key = rank[at] * np.int64(n) + rank[at + width]
            by = np.argsort(key, kind="stable")
            at, key = at[by], key[by]
            self.order[open_] = at
            fresh = np.ones(len(at), bool)
            fresh[1:] = key[1:] != key[:-1]
            rank[at] = np.maximum.accumulate(np.where(fresh, open_, 0))
            self.ranks.append(rank)
            new[open_] |= fresh
            open_ = self._shared(new)
            width *= 2

    @staticmethod
    def _shared(new: np.ndarray) -> np.ndarray:
        """Places in the order whose group, begun where ``new`` is set, has two suffixes or more."""
        alone = new.copy()
        alone[:-1] &= new[1:]
        return np.flatnonzero(~alone)

    def common_prefixes(self) -> np.ndarray:
        """How many symbols each suffix of the order shares with the one before it (0 for the first)."""
        n = len(self.order)
        out = np.zeros(n, np.int64)
        pair = np.flatnonzero(self.ranks[0][self.order[1:]] == self.ranks[0][self.order[:-1]]) + 1
        a, b = self.order[pair - 1].copy(), self.order[pair].copy()
        length = np.zeros(len(pair), np.int64)
        for step in range(len(self.ranks) - 1, -1, -1):
            same = self.ranks[step][a] == self.ranks[step][b]
            jump = same * np.int64(1 << step)
            a, b, length = a + jump, b + jump, length + jump
        out[pair] = length
        return out

    def longest_repeats(self) -> np.ndarray:
        """For each position, the length of the longest string from there that also starts elsewhere."""
        shared = self.common_prefixes()
        out = np.empty(len(shared), np.int64)
        out[self.order] = np.maximum(shared, np.append(shared[1:], 0))
        return out


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a span ``[start, start + length)``."""
    step = np.bincount(starts, minlength=n + 1).astype(np.int64)[:n + 1]
    step -= np.bincount(starts + lengths, minlength=n + 1)[:n + 1]
    return np.cumsum(step[:n]) > 0
