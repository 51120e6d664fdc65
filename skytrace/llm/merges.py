"""Byte-pair merges of many words at once, in rounds over one flat symbol array."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

NO_PAIR = np.iinfo(np.int32).max


class MergeTable:
    """Which neighbouring symbols merge into which one, and in what order.

    ``merges`` has (left, right, rank, merged symbol); lower ranks go first, and equal
    ones from left to right.
    """

    def __init__(self, merges: Iterable[tuple[int, int, int, int]]):
        left, right, rank, merged = np.array(sorted(merges), np.int64).T
        self.keys, self.rank, self.merged = left << 32 | right, rank.astype(np.int32), merged.astype(np.int32)
        # A rank may be merged at several places of a word at once, unless several symbols share it
        # or a merge can make a pair that goes before the remaining places.
        best = np.full(max(left.max(), right.max(), merged.max()) + 1, NO_PAIR, np.int64)
        np.minimum.at(best, left, rank)
        np.minimum.at(best, right, rank)
        results = np.unique(np.stack([rank, merged]), axis=1)
        self.one_by_one = np.bincount(results[0], minlength=rank.max() + 1) > 1
        self.one_by_one[rank[best[merged] <= rank]] = True

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair (NO_PAIR if it doesn't merge) and its place in the table."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], NO_PAIR), at

    def merge(self, symbols: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words given as one array of symbols and each word's number of them (1 at least).

        Returns the same two arrays after the last round. Each round merges every
        word's best pair and closes the gaps; words without a pair leave.
        """
        done_symbols, done_size, done_owner = [], [], []
        owner = np.arange(len(size))
        last = np.zeros(len(symbols), bool)
        last[np.cumsum(size) - 1] = True
        rank, at = self._lookup(symbols, np.append(symbols[1:], 0))
        rank[last] = NO_PAIR
        while len(owner):
            best = np.minimum.reduceat(rank, np.cumsum(size) - size)
            done = best == NO_PAIR
            if done.any():
                stay = np.repeat(~done, size)
                done_symbols.append(symbols[~stay])
                done_size.append(size[done])
                done_owner.append(owner[done])
                symbols, rank, at, last = symbols[stay], rank[stay], at[stay], last[stay]
                owner, size, best = owner[~done], size[~done], best[~done]
                if not len(owner):
                    break
            word = np.repeat(np.arange(len(owner)), size)
            hits = np.flatnonzero(rank == best[word])
            # Leftmost places first: of touching places every second one, and only the first where order matters.
            fresh = np.append(True, hits[1:] != hits[:-1] + 1)
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(hits)), 0))
            first = np.append(True, word[hits[1:]] != word[hits[:-1]])
            hits = hits[np.where(self.one_by_one[best[word[hits]]], first, (np.arange(len(hits)) - run) % 2 == 0)]
            symbols[hits] = self.merged[at[hits]]
            last[hits] = last[hits + 1]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            size = size - np.bincount(word[hits], minlength=len(owner))
            hits = hits - np.arange(len(hits))
            symbols, rank, at, last = symbols[keep], rank[keep], at[keep], last[keep]
            changed = np.zeros(len(symbols), bool)
            changed[hits] = changed[np.maximum(hits - 1, 0)] = True
            touched = np.flatnonzero(changed)
            rank[touched], at[touched] = self._lookup(symbols[touched], symbols[np.minimum(touched + 1, len(symbols) - 1)])
            rank[last] = NO_PAIR
        if not done_size:
            return symbols, size
        order = np.argsort(np.concatenate(done_owner))
        flat, size = np.concatenate(done_symbols), np.concatenate(done_size)
        start = (np.cumsum(size) - size)[order]
        size = size[order]
        return flat[np.repeat(start - (np.cumsum(size) - size), size) + np.arange(len(flat))], size


def cut(data: np.ndarray, size: np.ndarray) -> list[bytes]:
    """The stretches of an array, one for each size, as bytes."""
    flat, end = data.tobytes(), (np.cumsum(size) * data.itemsize).tolist()
    return [flat[a:b] for a, b in zip([0, *end], end)]
