"""A compressed full-text index over sequences of words.

The index keeps the Burrows-Wheeler transform of its text in a wavelet matrix: one bit per word and level, with
counts of set bits. A pattern is searched from its last word to its first; each step narrows a range of suffixes.
Suffixes are sorted by their first ``span`` words only, which is exact for patterns up to that length.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts how often a symbol occurs before a place, for many symbols and places at once."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels, self.bits, self.ones, self.zeros = levels, [], [], []
        for level in range(levels - 1, -1, -1):
            bit = (symbols >> level & 1).astype(bool)
            packed = np.packbits(np.concatenate([bit, np.zeros(-len(bit) % 64 + 64, dtype=bool)]), bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.ones.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]))
            self.zeros.append(int(len(bit) - bit.sum()))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def ranks(self, symbols: np.ndarray, *places: np.ndarray) -> list[np.ndarray]:
        """For each of the places, how often each symbol occurs before it."""
        places, begin = list(places), np.zeros(len(symbols), dtype=np.int64)
        for k, level in enumerate(range(self.levels - 1, -1, -1)):
            bit = (symbols >> level & 1).astype(bool)
            for i, place in enumerate([begin, *places]):
                word = place >> 6
                below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
                ones = self.ones[k][word] + np.bitwise_count(self.bits[k][word] & below)
                moved = np.where(bit, self.zeros[k] + ones, place - ones)
                if i:
                    places[i - 1] = moved
                else:
                    begin = moved
        return [place - begin for place in places]


class FmIndex:
    """Index over sequences of positive word numbers, laid end to end with a 0 after each.

    ``values`` holds a number for each place of the text. ``least`` finds the smallest one among all places where
    the same ``span`` words begin.
    """

    def __init__(self, text: np.ndarray, values: np.ndarray, span: int):
        self.text, self.span = text, span
        order, self.longest = self._sort(text, span)
        shorter = self._sort(text, span - 1)[1][order]
        self.first_of = np.concatenate([np.searchsorted(text[order], np.arange(int(text.max()) + 2))])
        self.last_words = WaveletMatrix(text[order - 1], max(1, int(text.max()).bit_length()))
        # Where the suffixes that share span - 1 words begin and end: forgetting a pattern's last word widens its range to these.
        edge = np.flatnonzero(np.concatenate([[True], shorter[1:] != shorter[:-1], [True]]))
        size = np.diff(edge)
        self.wide_begin, self.wide_end = np.repeat(edge[:-1], size), np.repeat(edge[1:], size)
        same = self.longest[order]
        edge = np.flatnonzero(np.concatenate([[True], same[1:] != same[:-1]]))
        self.smallest = np.repeat(np.minimum.reduceat(values[order], edge), np.diff(np.append(edge, len(text))))

    @staticmethod
    def _sort(text: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
        """Order of the suffixes by their first ``span`` words, and each suffix's rank; equal words, equal rank."""
        rank, known = np.unique(text, return_inverse=True)[1], 1
        while known < span:
            step = min(known, span - known)
            rank = np.unique(rank * (len(text) + 1) + np.roll(rank, -step), return_inverse=True)[1]
            known += step
        return np.argsort(rank, kind="stable"), rank

    def extend(self, words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: ranges of the patterns with one more word in front."""
        before, within = self.last_words.ranks(words, begin, end)
        return self.first_of[words] + before, self.first_of[words] + within

    def least(self, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For sequences of the indexed text, ``span`` words long at least: for every place where ``span`` words begin,
        the smallest value of any place in the text where the same words begin. Results of a sequence follow each other.

        Sequences are streamed side by side from their last word to their first, and the search remembers the last ``span`` words.
        """
        found = np.empty(int((lengths - self.span + 1).sum()), dtype=self.smallest.dtype)
        base = np.cumsum(lengths - self.span + 1) - (lengths - self.span + 1)
        order = np.argsort(-lengths, kind="stable")
        first, lengths, base = first[order], lengths[order], base[order]
        begin, end = np.zeros(len(first), dtype=np.int64), np.full(len(first), len(self.text), dtype=np.int64)
        for step in range(int(lengths.max(initial=0))):
            active = int(np.searchsorted(-lengths, -step, side="left"))
            begin, end = begin[:active], end[:active]
            if step >= self.span:
                begin, end = self.wide_begin[begin], self.wide_end[begin]
            place = first[:active] + lengths[:active] - 1 - step
            begin, end = self.extend(self.text[place], begin, end)
            if step >= self.span - 1:
                found[base[:active] + lengths[:active] - 1 - step] = self.smallest[begin]
        return found
