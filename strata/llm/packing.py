"""Pack tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import slices
from strata.llm.subwords import encoder_of_worker
from strata.llm.tables import saved

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, row long"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def place_by_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Give each length a bin and an offset there by the sum-of-squares rule.

    ``open_bins[g]`` counts the open bins with ``g`` free places.  Each item,
    longest first, goes into the open bin for which the sum of the squared
    counts becomes smallest; equal choices take the smallest gap.  A new bin is
    opened only when the item fits in none.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        fits = size + np.flatnonzero(open_bins[size:])
        if len(fits):
            # One bin leaves gap g, and one enters gap g - size unless it is full.
            change = 2 * np.where(fits > size, open_bins[fits - size] + 1, 0) - 2 * open_bins[fits]
            change[fits == size] += 1
            gap = int(fits[np.argmin(change)])
            bins[i] = waiting[gap].pop()
            open_bins[gap] -= 1
        else:
            gap, bins[i], made = capacity, made, made + 1
        offsets[i] = capacity - gap
        if gap > size:
            waiting[gap - size].append(int(bins[i]))
            open_bins[gap - size] += 1
    return bins, offsets


def pack_documents(documents: DataFrame, tokenizer_path: str, sequence_length: int = 2048,
                   end_id: int = 0, group_rows: int = 100_000) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) and place them in sequences.

    Each document is its token ids and ``end_id``; a null or empty text is
    ``end_id`` alone.  A document longer than a sequence is cut into full
    sequences after a first piece that takes the remainder.  The shorter pieces
    are packed in groups of about ``group_rows``, dealt out by row number, so
    that repeated ids or texts never gather in one task.

    Returns a row per piece: its document's id (null stays null), its number,
    start and length in the document, the CRC-32 of its ids as little-endian
    32-bit integers, and its sequence and offset there.  Repeated rows are
    packed once each; other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of_worker(tokenizer_path)
        end = np.array([end_id], np.uint32)
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                ids = np.concatenate([ids, end])
                first = (len(ids) - 1) % sequence_length + 1
                starts = [0, *range(first, len(ids), sequence_length)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), row))
                    row += 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "row"])

    pieces = saved(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES), "pieces")
    full = F.col("length") == sequence_length
    groups = pieces.where(~full).count() // group_rows + 1

    columns = [c.split()[0] for c in PLACED.split(", ")]

    def place(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = place_by_squares(part["length"].to_numpy(), sequence_length)
        return part.assign(sequence_id=(key[0] << 32) + bins, offset=offsets)[columns]

    packed = (pieces.where(~full)
              .withColumn("packing_group", F.pmod(F.xxhash64("row"), F.lit(groups)))
              .groupBy("packing_group").applyInPandas(place, PLACED))
    alone = pieces.where(full).select("doc_id", "piece", "start", "length", "ids_crc32",
                                      (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return alone.unionByName(packed)
