"""Vectorised word splitting and hashing of text batches, for use inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of the bytes that separate words, from ranges of byte values."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


WHITE_SPACE = separators((0x20, 0x20), (0x09, 0x0D))
#: Everything in ASCII but letters and digits.
PUNCTUATION = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


@dataclass
class Words:
    """The words of several texts, one after another."""

    hashes: np.ndarray  # uint64 of each word
    starts: np.ndarray  # byte positions in the joined texts
    ends: np.ndarray
    bounds: np.ndarray  # text i has words bounds[i] to bounds[i + 1]
    offsets: np.ndarray  # and bytes offsets[i] to offsets[i + 1]
    data: np.ndarray


class WordHasher:
    """Split UTF-8 texts at separator bytes and hash every word to 64 bits.

    A word's hash is a polynomial over random values of its bytes, taken from
    running sums over the whole batch.  With ``fold_case``, A-Z count as a-z.
    """

    BASE = 0x9E3779B97F4A7C15 | 1

    def __init__(self, separator: np.ndarray, fold_case: bool = False):
        self.separator = separator
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(self.BASE))
        if fold_case:
            values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
        self.values = values
        self.powers = self.inverses = np.ones(0, np.uint64)

    def _prepare(self, n: int) -> None:
        if n > len(self.powers):
            n = max(n, 1 << 21)
            for name, base in (("powers", self.BASE), ("inverses", pow(self.BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))

    def __call__(self, texts: pa.Array) -> Words:
        texts = texts.cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = (np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
                if offsets[-1] > offsets[0] else np.zeros(0, np.uint8))
        offsets = offsets - offsets[0]
        inside = ~self.separator[data]
        # A word starts where the byte before is a separator or another text's.
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self._prepare(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))
        return Words(hashes, starts, ends, np.searchsorted(starts, offsets), offsets, data)


def rolling(hashes: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    factor, out = np.uint64(seed | 1), np.zeros(count, np.uint64)
    for i in range(length):
        out = out * factor + hashes[i:i + count]
    return mix(out)
