"""Sorting the suffixes of a block of text with a difference cover.

Suffixes are sorted by their first bytes. Those that tie share a long string, and
comparing on would be slow, so ranks of a sample of suffixes are computed first:
the ones that start at the residues of a difference cover. For any two suffixes
there is a small shift that puts both on sampled positions, and the ranks there
decide the tie at once.
"""

from __future__ import annotations

import numpy as np

PERIOD = 32
COVER = (1, 2, 3, 4, 8, 12, 20)  # every difference modulo PERIOD occurs between two of these
SHIFT = np.array([[next(d for d in range(PERIOD) if (a + d) % PERIOD in COVER and (b + d) % PERIOD in COVER)
                   for b in range(PERIOD)] for a in range(PERIOD)])
DEPTHS = (64, 128, 256, 512)  # bytes that the sample's ranks compare, doubled from PERIOD


def _ranks(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows by their keys (first key first), and each row's rank; equal rows share one."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return order, ranks


class SuffixBlock:
    """A block of text with the ranks of its cover sample."""

    def __init__(self, data: np.ndarray):
        padded = np.concatenate([data, np.zeros(2 * DEPTHS[-1], np.uint8)])
        self.words = np.zeros(len(padded) - 7, np.uint64)
        for k in range(8):
            self.words = self.words << np.uint64(8) | padded[k:len(padded) - 7 + k]
        n = len(data) + DEPTHS[-1]
        sample = np.flatnonzero(np.isin(np.arange(n) % PERIOD, COVER))
        index = np.zeros(n + DEPTHS[-1], np.int64)
        index[sample] = np.arange(1, len(sample) + 1)
        _, rank = _ranks(self.first_bytes(sample))
        self.rank = {}
        for depth in DEPTHS:
            after = np.concatenate([[0], rank + 1])[index[sample + depth // 2]]
            _, rank = _ranks([rank, after])
            self.rank[depth] = np.zeros(n, np.int64)
            self.rank[depth][sample] = rank

    def first_bytes(self, at: np.ndarray) -> list[np.ndarray]:
        """The first PERIOD bytes of suffixes as four numbers."""
        return [self.words[at + k] for k in range(0, PERIOD, 8)]

    def sorted_suffixes(self, starts: np.ndarray) -> np.ndarray:
        """``starts`` in the order of their suffixes, as far as 512 bytes tell."""
        order, group = _ranks(self.first_bytes(starts))
        at, group = starts[order], group[order]
        done = np.zeros(len(at), bool)
        while True:
            first = np.searchsorted(group, group)
            size = np.bincount(group, minlength=len(at) + 1)[group]
            open_ = np.flatnonzero((size > 1) & ~done)
            if not len(open_):
                return at
            # Three parts around each group's first suffix: before it, the same, after it.
            pivot, own = at[first[open_]], at[open_]
            shift = SHIFT[own % PERIOD, pivot % PERIOD]
            side = np.sign(self.rank[512][own + shift] - self.rank[512][pivot + shift])
            order = np.lexsort([side, group[open_]])
            at[open_], side, was = own[order], side[order], group[open_]
            new = np.ones(len(open_), bool)
            new[1:] = (side[1:] != side[:-1]) | (was[1:] != was[:-1])
            begins = np.maximum.accumulate(np.where(new, open_, 0))
            group = first.copy()
            group[open_] = begins
            done[open_] = side == 0

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffixes share their first 400 bytes, told by ranks and the first and last bytes."""
        shift = SHIFT[a % PERIOD, b % PERIOD]
        more = shift + np.where(shift <= 16, 128, 96)
        rank = self.rank[256]
        out = (rank[a + shift] == rank[b + shift]) & (rank[a + more] == rank[b + more])
        for k in (*range(0, PERIOD, 8), *range(400 - PERIOD, 400, 8)):
            out &= self.words[a + k] == self.words[b + k]
        return out

    def repeated(self, starts: np.ndarray) -> np.ndarray:
        """Which of ``starts`` begin 400 bytes that another of them begins too, in ascending order of start."""
        if len(starts) < 2:
            return starts[:0]
        at = self.sorted_suffixes(starts)
        same = self.same(at[1:], at[:-1])
        return np.sort(at[np.append(same, False) | np.insert(same, 0, False)])
