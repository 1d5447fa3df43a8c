"""A bidirectional FM-index over a delimited vocabulary, searched for words one edit away.

The vocabulary is one circular text with a delimiter in front of every word. Any string in
it is an interval of sorted suffixes, and another of the reversed text; the index extends a
string by one symbol on either side and keeps both intervals in step. Searches run for many
words at once, one numpy step per symbol.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEFT, RIGHT = 0, 1
_QUERIES = 8_192


class WaveletMatrix:
    """A sequence of symbols that counts them in any of its ranges, bit by bit."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        for bit in reversed(range(bits)):
            one = (symbols >> bit & 1).astype(bool)
            zeros = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(~one, out=zeros[1:])
            self.levels.append((bit, zeros))
            symbols = np.concatenate([symbols[~one], symbols[one]])
        self.start = np.zeros(1 << bits, np.int64)
        heads = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        self.start[symbols[heads]] = heads

    def count(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each range: how many of ``symbol`` stand before it and in it, and how many smaller symbols in it."""
        smaller = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            one, a, b = (symbol >> bit & 1).astype(bool), zeros[low], zeros[high]
            smaller += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return low - self.start[symbol], high - low, smaller

    def distinct(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """(range, symbol, before, within, smaller) for every distinct symbol of each range."""
        which, symbol, smaller = np.arange(len(low)), np.zeros(len(low), np.int64), np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            none, some = np.flatnonzero(b > a), np.flatnonzero(high - low > b - a)
            low, high = (np.concatenate([z[none], zeros[-1] + (x - z)[some]]) for x, z in ((low, a), (high, b)))
            smaller = np.concatenate([smaller[none], (smaller + b - a)[some]])
            symbol = np.concatenate([symbol[none], symbol[some] | 1 << bit])
            which = np.concatenate([which[none], which[some]])
        return which, symbol, low - self.start[symbol], high - low, smaller


class States(NamedTuple):
    """Partial matches: the query's number, its next symbol's place, and the match's
    intervals: their starts among the suffixes and the reversed ones, and their size."""

    query: np.ndarray
    at: np.ndarray
    low: np.ndarray
    size: np.ndarray

    def take(self, some: np.ndarray) -> States:
        return States(self.query[some], self.at[some], self.low[:, some], self.size[some])


def _joined(parts: list[States]) -> States:
    return States(*(np.concatenate(x, axis=-1) for x in zip(*parts, strict=True)))


def sorted_rotations(symbols: np.ndarray) -> np.ndarray:
    """Starts of a circular text's rotations in order, by doubling the length compared."""
    size, length, key = len(symbols), 1, symbols.astype(np.int64)
    while True:
        order = np.argsort(key, kind="stable")
        rank = np.zeros(size, np.int64)
        rank[order] = np.cumsum(np.append(0, key[order][1:] != key[order][:-1]))
        if length >= size or rank[order[-1]] == size - 1:
            return order
        key = rank * size + np.roll(rank, -length)
        length *= 2


class WordIndex:
    """The index of ``words``: sorted, distinct and not empty, of one byte a letter, none of them a line end."""

    def __init__(self, words: list[bytes]) -> None:
        data = np.frombuffer(b"\n" + b"\n".join(words), np.uint8)
        used = np.unique(data)
        self.codes = np.full(256, -1, np.int64)
        self.codes[used] = np.arange(len(used))
        text, bits = self.codes[data], max(1, int(len(used) - 1).bit_length())
        self.starts = np.flatnonzero(text == 0)
        self.first = np.searchsorted(np.sort(text), np.arange(1 << bits))
        self.suffixes = sorted_rotations(text)
        back = text[::-1]
        self.ranks = (WaveletMatrix(text[self.suffixes - 1], bits), WaveletMatrix(back[sorted_rotations(back) - 1], bits))
        self.size = len(text)

    def _moved(self, way: int, low: np.ndarray, symbol: np.ndarray, before: np.ndarray, smaller: np.ndarray) -> np.ndarray:
        low = low.copy()
        low[way] = self.first[symbol] + before
        low[1 - way] += smaller
        return low

    def extended(self, way: int, states: States, symbol: np.ndarray) -> States:
        """The states whose match goes on with ``symbol`` on side ``way``, one place further."""
        known = np.flatnonzero(symbol >= 0)
        states, symbol = states.take(known), symbol[known]
        before, size, smaller = self.ranks[way].count(states.low[way], states.low[way] + states.size, symbol)
        low = self._moved(way, states.low, symbol, before, smaller)
        return States(states.query, states.at + 1, low, size).take(np.flatnonzero(size))

    def branched(self, way: int, states: States) -> tuple[States, np.ndarray]:
        """The states extended by every letter that occurs there, at the same place, and the letters."""
        which, symbol, before, size, smaller = self.ranks[way].distinct(states.low[way], states.low[way] + states.size)
        old = states.take(which)
        out = States(old.query, old.at, self._moved(way, old.low, symbol, before, smaller), size)
        letters = np.flatnonzero(symbol > 0)
        return out.take(letters), symbol[letters]

    def one_edit_away(self, words: list[bytes], half: np.ndarray, way: int, same_or_longer: np.ndarray,
                      shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) of all words that differ from a query by one edit and share its half.

        The half is its first ``half`` letters for ``way`` RIGHT and its last ones for LEFT;
        the search matches it with its delimiter, turns, and extends over the rest in
        direction ``way`` with one error. The flags say, for each query, whether replaced
        and inserted letters count, and whether deleted ones do.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for a in range(0, len(words), _QUERIES):
            b = a + _QUERIES
            query, word = self._search(words[a:b], half[a:b], way, same_or_longer[a:b], shorter[a:b])
            found.append((query + a, word))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _search(self, words: list[bytes], half: np.ndarray, way: int, same_or_longer: np.ndarray,
                shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        texts = [w if way == RIGHT else w[::-1] for w in words]
        length = np.array([len(t) for t in texts])
        flat = np.append(self.codes[np.frombuffer(b"\n".join(texts), np.uint8)], 0)
        start = np.cumsum(length + 1) - length - 1

        def symbol(states: States, ahead: int = 0) -> np.ndarray:
            """The letter that a state's query has next, or 0, the delimiter, at its end."""
            return flat[start[states.query] + np.minimum(states.at + ahead, length[states.query])]

        exact = States(np.arange(len(words)), half - 1, np.zeros((2, len(words)), np.int64), np.full(len(words), self.size))
        done = []
        while len(exact.query):
            outside = exact.at < 0
            exact = self.extended(1 - way, exact, np.where(outside, 0, flat[start[exact.query] + np.maximum(exact.at, 0)]))
            exact = exact._replace(at=exact.at - 2)
            done.append(exact.take(np.flatnonzero(exact.at == -2)))
            exact = exact.take(np.flatnonzero(exact.at > -2))
        exact = _joined([exact, *done])
        exact, wrong, found = exact._replace(at=half[exact.query]), exact.take(np.zeros(0, np.int64)), []
        while len(exact.query) or len(wrong.query):
            new = []
            if len(exact.query):
                other, letter = self.branched(way, exact.take(np.flatnonzero(same_or_longer[exact.query])))
                # A letter inserted into a run of its own kind counts at the run's end alone; likewise below.
                other = other.take(np.flatnonzero(letter != symbol(other)))
                new += [other, other._replace(at=other.at + 1).take(np.flatnonzero(other.at < length[other.query]))]
                gone = shorter[exact.query] & (exact.at < length[exact.query]) & (symbol(exact) != symbol(exact, 1))
                new.append(exact._replace(at=exact.at + 1).take(np.flatnonzero(gone)))
                exact = exact.take(np.flatnonzero(exact.at < length[exact.query]))
                exact = self.extended(way, exact, symbol(exact))
            if len(wrong.query):
                wrong = self.extended(way, wrong, symbol(wrong))
                whole = wrong.at > length[wrong.query]
                found.append(wrong.take(np.flatnonzero(whole)))
                wrong = wrong.take(np.flatnonzero(~whole))
            wrong = _joined([wrong, *new])
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        ends = _joined(found)
        # The whole match begins with the delimiter in front of its word.
        return ends.query, np.searchsorted(self.starts, self.suffixes[ends.low[LEFT]])
