"""Remove long passages that repeat earlier text, found by recompression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import slices
from strata.llm.tables import saved
from strata.llm.words import WHITE_SPACE, WordHasher, mix, rolling

ROUNDS = 6
_K = np.uint64(0x9E3779B97F4A7C15)


def symbol_levels(words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parse a sequence into ever longer symbols, equal text into equal symbols.

    The first round names runs of one word.  In each later round a symbol's name
    puts it on the left or right side, and every left symbol joins a right one
    that follows.  Names depend on content alone, so they agree over the whole
    corpus.  Each level is (names, low, high): a symbol is certain to arise
    wherever the words from low to high stand."""
    n = len(words)
    low, high = np.arange(n), np.arange(1, n + 1)
    levels = [(words, low, high)]
    starts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
    lengths = np.diff(np.append(starts, n))
    names = np.where(lengths > 1, mix(words[starts] * _K + lengths.astype(np.uint64)), words[starts])
    low, high = starts - 1, starts + lengths + 1  # a run ends where other words stand
    levels.append((names, low, high))
    for round_ in range(ROUNDS):
        right = mix((names ^ np.uint64(round_ + 1)) * _K) & np.uint64(1) == 1
        joins = np.append(~right[:-1] & right[1:], False)
        first = np.flatnonzero(~np.append(False, joins[:-1]))
        joined, after, before = joins[first], np.minimum(first + 1, len(names) - 1), np.maximum(first - 1, 0)
        # A left symbol stays single because of its follower, a right one because of its forerunner.
        alone_right = right[first]
        new_low = np.where(alone_right, np.where(first > 0, low[before], -1), low[first])
        new_high = np.where(alone_right, high[first], np.where(first + 1 < len(names), high[after], n + 1))
        names = np.where(joined, mix(names[first] * _K + mix(names[after])), names[first])
        low, high = new_low, new_high
        levels.append((names, low, high))
    return levels


def anchors(words: np.ndarray, windows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window start, the name of one symbol that the window's words make
    certain, from the highest level that has one, and a number for its place.
    Equal windows get equal names."""
    names, places = np.zeros(len(windows), np.uint64), np.zeros(len(windows), np.int64)
    missing = np.arange(len(windows))
    for level, (symbols, low, high) in reversed(list(enumerate(symbol_levels(words)))):
        at = np.searchsorted(low, windows[missing])
        inside = (at < len(low)) & (high[np.minimum(at, len(low) - 1)] <= windows[missing] + width)
        names[missing[inside]] = mix(symbols[at[inside]] + np.uint64(level))
        places[missing[inside]] = (at[inside] << 4) | level
        missing = missing[~inside]
        if not len(missing):
            break
    return names, places


def _parsed(batch: pa.RecordBatch, hasher: WordHasher, width: int):
    """All windows of a batch: start, owner, word position there, anchor, place, hash."""
    words = hasher(batch["text"])
    counts = np.diff(words.bounds)
    # A separator after each document keeps symbols that reach beyond it out of its windows.
    sequence = np.insert(words.hashes, words.bounds[1:], np.uint64(0))
    begins = words.bounds[:-1] + np.arange(len(counts))
    held = np.maximum(counts - width + 1, 0)
    owner = np.repeat(np.arange(len(counts)), held)
    start = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
    at = begins[owner] + start
    names, places = anchors(sequence, at, width) if len(at) else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    return owner, start, names, places, rolling(sequence, width, width)[at] if len(at) else names


def _anchor_names(width: int):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WHITE_SPACE)
        for batch in slices(batches, "text"):
            owner, _, names, places, _ = _parsed(batch, hasher, width)
            new = np.append(True, (places[1:] != places[:-1]) | (owner[1:] != owner[:-1]))[:len(names)]
            owner, names = owner[new], names[new]
            order = np.lexsort((names, owner))
            owner, names = owner[order], names[order]
            new = np.append(True, (names[1:] != names[:-1]) | (owner[1:] != owner[:-1]))[:len(names)]
            yield pa.RecordBatch.from_arrays([pa.array(names[new].view(np.int64))], ["anchor"])
    return name


def _stretches(width: int, wanted, single: bool):
    """Windows with a wanted anchor: stretches of those that share it, or each by itself."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, bits = WordHasher(WHITE_SPACE), wanted.value
        for batch in slices(batches, "text"):
            owner, start, names, places, hashes = _parsed(batch, hasher, width)
            if not len(names):
                continue
            bit = names % np.uint64(64 * len(bits))
            found = (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
            first = np.flatnonzero(np.append(True, (places[1:] != places[:-1]) | (owner[1:] != owner[:-1])))
            last = np.append(first[1:], len(names)) - 1
            if single:
                first = last = np.flatnonzero(found)
            else:
                first, last = first[found[first]], last[found[first]]
            # A stretch is no longer than a window, so its first and last window hold all its words.
            content = mix(mix(hashes[first] + (last - first).astype(np.uint64)) * _K + hashes[last])
            rows = pa.array(owner[first])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[first].view(np.int64)), pa.array(content.view(np.int64)),
                 batch["place"].take(rows), batch["text_key"].take(rows), pa.array(start[first].astype(np.int32)),
                 pa.array((last - first + 1).astype(np.int32))],
                ["anchor", "content", "place", "text_key", "start", "windows"])
    return cut


def _rest(width: int):
    """Drop the words of repeated windows: those given, and those met earlier in the text itself."""
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WHITE_SPACE)
        for batch in slices(batches, "text"):
            words = hasher(batch["text"])
            hashes = rolling(words.hashes, width, width)
            texts, removed = [], []
            repeats = batch["repeats"].to_pylist()
            for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                covered = np.zeros(b - a + 1, np.int64)
                if b - a >= width:
                    own = hashes[a:b - width + 1]
                    again = np.ones(len(own), bool)
                    again[np.unique(own, return_index=True)[1]] = False
                    again = np.flatnonzero(again)
                    np.add.at(covered, again, 1)
                    np.add.at(covered, again + width, -1)
                if repeats[i]:
                    given = np.array(repeats[i], np.int64)
                    np.add.at(covered, given >> 32, 1)
                    np.add.at(covered, (given >> 32) + (given & 0xFFFFFFFF) + width - 1, -1)
                keep = np.cumsum(covered[:-1]) == 0
                removed.append(int((~keep).sum()))
                kept = a + np.flatnonzero(keep)
                texts.append(_join(words, kept))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(words.bounds), pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])
    return drop


def _join(words, kept: np.ndarray) -> bytes:
    data = words.data.data
    return b" ".join([data[a:b] for a, b in zip(words.starts[kept].tolist(), words.ends[kept].tolist())])


def _bitmap(names: DataFrame, longs: int) -> np.ndarray:
    """A filter of fixed size that holds every name of the column ``anchor``."""
    bit = F.pmod(F.col("anchor"), F.lit(64 * longs))
    words = (names.groupBy(F.shiftright(bit, 6).alias("at"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits"))
             .toArrow())
    out = np.zeros(longs, np.uint64)
    out[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def remove_repeats(documents: DataFrame, width: int = 20, filter_longs: int = 1 << 21) -> DataFrame:
    """Remove from ``documents`` (doc_id, text) each word inside a window of
    ``width`` words that also starts earlier: in a document with a smaller
    doc_id, or further up in the same one.  Words are separated by white space.

    1. Every text is parsed into symbols that equal passages share.  A window is
       known by one symbol inside it, its anchor.
    2. Anchors found in a single document rule out all their windows.
    3. For the others, whole stretches of windows with a common anchor are
       compared first, which settles the inside of long copies.
    4. Where one anchor stands in different stretches, each window is compared.

    Steps 3 and 4 read the texts again, with a filter of the wanted anchors that
    has a fixed size of ``filter_longs`` 64-bit words.  A fuller filter lets more
    windows through to be compared, but never loses one.

    Returns a row per input row: doc_id, n_words, n_removed and text (the words
    that stay, joined by one space).  A null text has no words.  A null doc_id
    counts as the smallest.  Rows that share a doc_id are not earlier than each
    other.  Other columns are ignored.
    """
    spark = documents.sparkSession
    keyed = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_key"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"))
    rows = "anchor long, content long, place long, text_key long, start int, windows int"

    def repeated(anchor_names: DataFrame, single: bool) -> tuple[DataFrame, DataFrame]:
        wanted = spark.sparkContext.broadcast(_bitmap(anchor_names, filter_longs))
        found = saved(keyed.select("text", "place", "text_key").mapInArrow(_stretches(width, wanted, single), rows),
                      "stretches")
        first = found.groupBy("anchor", "content").agg(F.min("place").alias("first"))
        return found, (found.join(first, ["anchor", "content"]).where("place > first")
                       .select("place", "text_key", "start", "windows"))

    names = keyed.select("text").mapInArrow(_anchor_names(width), "anchor long")
    shared = names.groupBy("anchor").agg(F.count("*").alias("texts")).where("texts > 1")
    stretches, in_stretches = repeated(shared, False)
    differing = stretches.groupBy("anchor").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a < b")
    _, in_windows = repeated(differing, True)
    repeats = in_stretches.unionAll(in_windows).groupBy("place", "text_key").agg(
        F.collect_set(F.shiftleft(F.col("start").cast("long"), 32) + F.col("windows")).alias("repeats"))
    return (keyed.join(repeats, ["place", "text_key"], "left").select("doc_id", "text", "repeats")
            .mapInArrow(_rest(width), "doc_id long, n_words long, n_removed long, text string"))
