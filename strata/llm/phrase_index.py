"""An FM-index over the words of a block of documents."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    ``symbols`` are below 2^31 and no suffix is the prefix of another, which a
    separator of its own after every document ensures.  The first sort compares
    as many symbols as fit into one number: three below 2^21, otherwise two.
    After it, only positions whose order is still open are sorted again.
    """
    n = len(symbols)
    padded = np.concatenate([symbols, np.zeros(2, symbols.dtype)]).astype(np.int64)
    if symbols.max(initial=0) < 1 << 21:
        key, compared = (padded[:-2] << 42) | (padded[1:-1] << 21) | padded[2:], 3
    else:
        key, compared = (padded[:-2] << 31) | padded[1:-1], 2
    order = np.argsort(key)
    rank, slots = np.zeros(n + 1, np.int64), np.arange(n)
    part, key = order, key[order]
    while True:
        new = np.append(True, key[1:] != key[:-1])
        rank[part] = slots[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))] + 1
        open_ = ~(new & np.append(new[1:], True))
        slots, part = slots[open_], part[open_]
        if not len(slots):
            return order
        key = (rank[part] << 32) | rank[np.minimum(part + compared, n)]
        again = np.argsort(key, kind="stable")
        part, key = part[again], key[again]
        order[slots] = part
        compared *= 2


class WaveletMatrix:
    """Ranks of symbols in a sequence: one bitmap per bit of the symbols, each
    level sorted by the bits above it, with running counts per 64 bits."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.levels = []
        for level in reversed(range(max(1, int(symbols - 1).bit_length()))):
            bits = (sequence >> level) & 1 == 1
            words = np.zeros(len(bits) // 64 + 1, np.uint64)
            packed = np.packbits(bits, bitorder="little")
            words.view(np.uint8)[:len(packed)] = packed
            counts = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self.levels.append((level, words, np.append(0, counts[:-1]), int((~bits).sum())))
            sequence = np.concatenate([sequence[~bits], sequence[bits]])
        present, begins = np.unique(sequence, return_index=True)
        self.first = np.zeros(symbols, np.int64)
        self.first[present] = begins

    @staticmethod
    def _ones(words: np.ndarray, counts: np.ndarray, at: np.ndarray) -> np.ndarray:
        block, bit = at >> 6, (at & 63).astype(np.uint64)
        return counts[block] + np.bitwise_count(words[block] & ((np.uint64(1) << bit) - np.uint64(1)))

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each position."""
        for level, words, counts, zeros in self.levels:
            ones = self._ones(words, counts, at)
            at = np.where((symbols >> level) & 1 == 1, zeros + ones, at - ones)
        return at - self.first[symbols]

    def read(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position, and how often it stands before."""
        symbols = np.zeros(len(at), np.int64)
        for level, words, counts, zeros in self.levels:
            one = (words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
            ones = self._ones(words, counts, at)
            symbols |= one.astype(np.int64) << level
            at = np.where(one, zeros + ones, at - ones)
        return symbols, at - self.first[symbols]


class PhraseIndex:
    """Find phrases in documents by backward search.

    ``words`` are the hashed words of all documents in turn and ``bounds`` the
    documents' limits among them.
    """

    SAMPLED = 16

    def __init__(self, words: np.ndarray, bounds: np.ndarray):
        documents = len(bounds) - 1
        self.vocabulary, codes = np.unique(words, return_inverse=True)
        # Separators 1 to n sort before all words; each document ends with its own.
        symbols = np.insert(codes + documents + 1, bounds[1:], np.arange(1, documents + 1))
        self.shift, self.bounds = documents + 1, bounds
        order = suffix_order(symbols)
        self.starts = np.append(0, np.cumsum(np.bincount(symbols, minlength=self.shift + len(self.vocabulary))))
        self.before = WaveletMatrix(symbols[order - 1], self.shift + len(self.vocabulary))
        self.rows = np.flatnonzero(order % self.SAMPLED == 0)
        self.positions = order[self.rows]

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All occurrences of phrases, given as rows of hashed words that end in
        the last column.  Returns phrase, document and first word of each."""
        codes = np.minimum(np.searchsorted(self.vocabulary, phrases), max(0, len(self.vocabulary) - 1))
        width = phrases.shape[1]
        used = np.arange(width) >= width - lengths[:, None]
        live = np.flatnonzero(((self.vocabulary[codes] == phrases) | ~used).all(axis=1)) if len(self.vocabulary) else []
        found, codes = [], codes + self.shift
        low, high = np.zeros(len(live), np.int64), np.full(len(live), self.starts[-1])
        for step in range(width + 1):
            done = lengths[live] == step
            found.append((live[done], low[done], high[done]))
            live, low, high = live[~done], low[~done], high[~done]
            if step == width or not len(live):
                break
            symbol = codes[live, width - 1 - step]
            low, high = (self.starts[symbol] + self.before.rank(symbol, x) for x in (low, high))
            some = low < high
            live, low, high = live[some], low[some], high[some]
        phrase, low, high = (np.concatenate(x).astype(np.int64) for x in zip(*found))
        rows = np.repeat(low, high - low) + self._within(high - low)
        phrase = np.repeat(phrase, high - low)
        places = self._locate(rows)
        document = np.searchsorted(self.bounds[1:] + np.arange(1, len(self.bounds)), places, "right")
        return phrase, document, places - document

    @staticmethod
    def _within(counts: np.ndarray) -> np.ndarray:
        return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Step back through the text from each row to a sampled position."""
        places, walking, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(rows):
            at = np.minimum(np.searchsorted(self.rows, rows), len(self.rows) - 1)
            known = self.rows[at] == rows
            places[walking[known]] = self.positions[at[known]] + steps
            walking, rows = walking[~known], rows[~known]
            symbols, before = self.before.read(rows)
            rows, steps = self.starts[symbols] + before, steps + 1
        return places
