"""A compressed full-text index (FM-index) over passages, searched for repeated windows.

The Burrows-Wheeler transform of the passages is kept in a wavelet matrix: one packed bit
vector for each bit of a word's code.  All passages are searched side by side, one word a
step from their ends backwards, so every step is a few NumPy calls.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts how often a code stands before a position of a sequence."""

    def __init__(self, codes: np.ndarray) -> None:
        self.levels = []
        for shift in reversed(range(max(1, int(codes.max()).bit_length()))):
            ones = (codes >> shift & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.pad(packed, (0, 16 - len(packed) % 8)).view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((shift, packed, before, len(codes) - int(before[-1])))
            codes = np.concatenate([codes[~ones], codes[ones]])
        begins = np.flatnonzero(np.diff(codes, prepend=-1))
        self.begins = np.zeros(int(codes.max()) + 1, np.int64)
        self.begins[codes[begins]] = begins

    def rank(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        at = ends
        for shift, packed, before, zeros in self.levels:
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & below)
            at = np.where(codes >> shift & 1, zeros + ones, at - ones)
        return at - self.begins[codes]


class PassageIndex:
    """Passages as word codes from 1 up, each closed by a 0, with an owner for every code.

    ``width`` is the window length that searches ask for; it is at least 3.
    """

    def __init__(self, codes: np.ndarray, owners: np.ndarray, width: int) -> None:
        self.width = width
        order, same = self._sorted_suffixes(codes)
        self.wavelet = WaveletMatrix(codes[order - 1])
        self.before = np.concatenate([[0], np.cumsum(np.bincount(codes))])
        self.windows = np.flatnonzero(~same(width))
        self.first_owner = np.minimum.reduceat(owners[order], self.windows)
        self.shorter = np.append(np.flatnonzero(~same(width - 1)), len(codes))

    def _sorted_suffixes(self, codes: np.ndarray):
        """Suffix array by prefix doubling, and a function that tells which suffixes share
        their first words with the one before.  Closing zeros count as all different."""
        n, closing = len(codes), codes == 0
        ranks = np.where(closing, np.cumsum(closing) - 1, codes + closing.sum())
        known, half = 1, 1 << ((self.width - 1).bit_length() - 1)
        coarse = None
        while True:
            if known == half:
                coarse = ranks
            keys = ranks * (2 * n + 2)
            keys[:n - known] += ranks[known:]
            order = np.argsort(keys)
            keys = keys[order]
            ranks = np.empty(n, np.int64)
            ranks[order] = np.cumsum(np.diff(keys, prepend=keys[0]) != 0)
            known *= 2
            if coarse is not None and ranks[order[-1]] == n - 1:
                break

        def same(length: int) -> np.ndarray:
            shared = np.zeros(n, bool)
            tail = coarse[np.minimum(order + length - half, n - 1)]
            shared[1:] = (coarse[order[1:]] == coarse[order[:-1]]) & (tail[1:] == tail[:-1])
            return shared

        return order, same

    def first_owners(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For every position of ``codes`` where a window of a passage starts, the least
        owner of an equal window in the index; -1 elsewhere.

        The passages must be among those indexed, so every window is found.  After each
        full window the match is shortened by its last word, which widens the interval of
        matching suffixes to the group that shares one word less.
        """
        found = np.full(len(codes), -1, np.int64)
        longest_first = np.argsort(-lengths, kind="stable")
        ends, lengths = (starts + lengths)[longest_first], lengths[longest_first]
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.before[-1])
        for step in range(1, int(lengths.max(initial=0)) + 1):
            active = int(np.searchsorted(-lengths, -step, "right"))
            at = ends[:active] - step
            word = codes[at]
            both = self.wavelet.rank(np.tile(word, 2), np.concatenate([low[:active], high[:active]]))
            low, high = both[:active] + self.before[word], both[active:] + self.before[word]
            if step >= self.width:
                found[at] = self.first_owner[np.searchsorted(self.windows, low, "right") - 1]
                group = np.searchsorted(self.shorter, low, "right")
                low, high = self.shorter[group - 1], self.shorter[group]
        return found
