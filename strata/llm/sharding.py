"""Assign rows to shards by jump consistent hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The jump consistent hash of each unsigned 64-bit key.

    A key walks forward through shard counts, always to the next count at which
    it would move.  With one more shard, a key stays or moves to the new shard.
    """
    shard = np.zeros(len(keys), np.int64)
    moving, at, state = np.arange(len(keys)), np.zeros(len(keys), np.int64), keys.astype(np.uint64)
    while len(moving):
        shard[moving] = at
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        at = ((at + 1) * (2.0**31 / ((state >> np.uint64(33)).astype(np.float64) + 1))).astype(np.int64)
        stays = at < shards
        moving, at, state = moving[stays], at[stays], state[stays]
    return shard


def assign_shards(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Give every row of ``documents`` (doc_id, text) a shard and a slot in it.

    The shard follows from the document id and the number of shards alone.
    ``grown_shard`` is the shard with one more of them: it differs only for rows
    that move into the added shard.  A row without an id takes its text in place
    of it.  ``size`` is the text's UTF-8 bytes (null: none) plus 8, for a length
    field; ``text_crc32`` is the CRC-32 of the text (null: of no bytes).

    Slots run from 0 without gaps in each shard.  They are counted within each
    input partition first, then moved by what earlier partitions hold, so a
    large shard needs no single task.  Repeated rows get a slot each.
    """
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    keyed = documents.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text:"), "text"))).alias("key"))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, taken = TaskContext.get().partitionId(), np.zeros(shards, np.int64)
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            shard, grown = jump_hash(keys, shards), jump_hash(keys, shards + 1)
            order = np.argsort(shard, kind="stable")
            counts = np.bincount(shard, minlength=shards)
            place = np.empty(len(keys), np.int64)
            place[order] = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts)
            place += taken[shard]
            taken += counts
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["size"], batch["text_crc32"], pa.array(shard, pa.int32()),
                 pa.array(grown, pa.int32()), pa.array(place), pa.array(np.full(len(keys), part), pa.int32())],
                ["doc_id", "size", "text_crc32", "shard", "grown_shard", "place", "part"])

    rows = saved(keyed.mapInArrow(assign, "doc_id long, size long, text_crc32 long, shard int, grown_shard int, "
                                          "place long, part int"), "shards")
    # One row per shard and input partition, added up along the partitions.
    held = rows.groupBy("shard", "part").agg(F.count("*").alias("held"))
    before = held.selectExpr(
        "shard", "part", "sum(held) OVER (PARTITION BY shard ORDER BY part) - held AS before")
    return rows.join(before, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("before") + F.col("place")).alias("slot"), "grown_shard")
