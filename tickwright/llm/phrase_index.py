"""Counts of all short phrases of a text by an FM-index over word numbers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass
class Intervals:
    """Phrases of ``size`` words, each the rows ``begin`` to ``end`` of the index, which start with it."""

    size: int
    begin: np.ndarray
    end: np.ndarray

    def where(self, keep: np.ndarray | slice) -> Intervals:
        return Intervals(self.size, self.begin[keep], self.end[keep])

    def steps(self, rows: int) -> Iterator[Intervals]:
        """Consecutive parts of at most ``rows`` phrases."""
        for at in range(0, len(self.begin), rows):
            yield self.where(slice(at, at + rows))

    @property
    def count(self) -> np.ndarray:
        return (self.end - self.begin).astype(np.int64)


def _intervals(size: int, begin: np.ndarray, rows: int, keep: np.ndarray) -> Intervals:
    """Those to ``keep`` of the intervals that start at ``begin`` and fill all ``rows``."""
    begin = begin.astype(np.int32)
    return Intervals(size, begin, np.append(begin[1:], np.int32(rows))).where(keep)


class PhraseIndex:
    """The positions of a text ordered by the ``depth`` words that start there, and the word before each.

    Words are numbers from 1 up; 0 separates pieces, and no phrase crosses it.  Since phrases have at most ``depth``
    words, no longer context needs ordering.  Words and positions take 32 bits each.
    """

    def __init__(self, words: np.ndarray, depth: int):
        # A separator at both ends: as many rows begin with a word as have it before them.
        self.words = np.zeros(len(words) + depth + 2, np.int32)
        self.words[1 : len(words) + 1] = words
        self.order = self._ordered(len(words) + 2, depth)
        self.before = self.words[self.order - 1]
        self.before[self.order == 0] = 0
        # Row i of the rows grouped by the word before them leads to row i of the index: its place one word earlier.
        self.back = np.argsort(self.before, kind="stable").astype(np.int32)

    def _ordered(self, n: int, depth: int) -> np.ndarray:
        """The first ``n`` positions in the order of the words that start there."""
        bits = max(1, int(self.words.max()).bit_length())
        if bits * depth >= 64:
            return np.lexsort([self.words[k : k + n] for k in reversed(range(depth))]).astype(np.int32)
        key = np.zeros(n, np.int64)
        for k in range(depth):
            key <<= bits
            key |= self.words[k : k + n]
        return np.argsort(key, kind="stable").astype(np.int32)

    def single_words(self) -> Intervals:
        first = self.words[self.order]
        begin = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
        return _intervals(1, begin, len(first), first[begin] > 0)

    def extend_left(self, phrases: Intervals) -> Intervals:
        """Every phrase with one word more in front; each interval splits by the words before its rows."""
        return self._runs(self.before[self.back], self._phrase_of_row(phrases)[self.back], phrases.size + 1)

    def extend_right(self, phrases: Intervals) -> Intervals:
        """Every phrase with one word more at its end; rows with the same next word stand side by side."""
        return self._runs(self.words[self.order + phrases.size], self._phrase_of_row(phrases), phrases.size + 1)

    def _phrase_of_row(self, phrases: Intervals) -> np.ndarray:
        """The number of the phrase, from 1 up, that each row starts with; 0 if it is none of them."""
        number = np.arange(1, len(phrases.begin) + 1, dtype=np.int32)
        inside = np.zeros(len(self.order) + 1, np.int32)
        inside[phrases.begin] += number
        inside[phrases.end] -= number
        return np.cumsum(inside[:-1], dtype=np.int32)

    def _runs(self, word: np.ndarray, phrase: np.ndarray, size: int) -> Intervals:
        begin = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (phrase[1:] != phrase[:-1])]))
        return _intervals(size, begin, len(word), (word[begin] > 0) & (phrase[begin] > 0))

    def spelled(self, phrases: Intervals) -> np.ndarray:
        """The words of each phrase, one row per phrase."""
        return self.words[self.order[phrases.begin][:, None] + np.arange(phrases.size)]
