"""Token-id files compressed by pair-replacement grammars (Re-Pair)."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import slices
from strata.llm.subwords import encoder_of_worker
from strata.session import new_workspace

BLOCKS = ("part int, start long, doc_ids array<long>, symbol_ends array<long>, token_ends array<long>, "
          "symbols binary, rules binary, expansion_lengths binary, first_rule long")


def compress(ids: np.ndarray, ends: np.ndarray, least: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Replace frequent pairs of ids by new symbols, round after round.

    Each round counts all adjacent pairs within documents (``ends`` are their
    end positions) and replaces those found ``least`` times or more.  Where two
    such pairs overlap, the more frequent one is taken.  Rounds end when no pair
    is frequent.  A rule is stored as three numbers and each replacement saves
    one, so a rule pays from four replacements on.

    Returns the symbols, the documents' ends among them, the rules (two symbols
    each) and the number of the first rule's symbol.
    """
    first = int(ids.max(initial=0)) + 1
    symbols, rules = ids.astype(np.int64), [np.zeros((0, 2), np.int64)]
    made = first
    while len(symbols) > 1:
        pairs = (symbols[:-1] << 32) | symbols[1:]
        inner = np.ones(len(pairs), bool)
        inner[ends[(ends > 0) & (ends <= len(pairs))] - 1] = False
        # Equal pairs overlap only in runs of one id, where every other one counts.
        twin, place = inner & (symbols[:-1] == symbols[1:]), np.arange(len(pairs))
        begin = np.maximum.accumulate(np.where(twin & ~np.append(False, twin[:-1]), place, 0))
        inner &= ~(twin & ((place - begin) & 1 == 1))
        ordered = np.sort(pairs[inner])
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, int)
        counts = np.diff(np.append(starts, len(ordered)))
        frequent, often = ordered[starts][counts >= least], counts[counts >= least]
        if not len(frequent):
            break
        at = np.minimum(np.searchsorted(frequent, pairs), len(frequent) - 1)
        found = inner & (frequent[at] == pairs)
        # Of two overlapping pairs, the one with the higher rank is replaced.
        rank = np.empty(len(frequent), np.int64)
        rank[np.argsort(often, kind="stable")] = np.arange(1, len(frequent) + 1)
        weight = np.where(found, rank[at], 0)
        padded = np.concatenate([[0], weight, [0]])
        take = np.flatnonzero(found & (weight > padded[:-2]) & (weight > padded[2:]))
        # Pairs that lost too many places to others are counted again in the next round.
        take = take[np.bincount(at[take], minlength=len(frequent))[at[take]] >= least]
        used, number = np.unique(at[take], return_inverse=True)
        rules.append(np.stack([frequent[used] >> 32, frequent[used] & 0xFFFFFFFF], 1))
        symbols[take] = made + number
        made += len(used)
        keep = np.ones(len(symbols), bool)
        keep[take + 1] = False
        ends = np.append(0, np.cumsum(keep))[ends]
        symbols = symbols[keep]
    return symbols.astype(np.uint32), ends, np.concatenate(rules).astype(np.uint32), first


def rule_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    lengths = np.ones(first + len(rules), np.int64)
    for i, (a, b) in enumerate(rules.tolist(), first):
        lengths[i] = lengths[a] + lengths[b]
    return lengths[first:]


def expand(symbols: np.ndarray, rules: np.ndarray, first: int) -> np.ndarray:
    """The ids that ``symbols`` stand for.  Any run of symbols can be expanded
    by itself, so one document is read without its neighbours."""
    while len(symbols) and symbols.max() >= first:
        pair = symbols >= first
        size = 1 + pair
        at = np.cumsum(size) - size
        out = np.empty(int(size.sum()), np.uint32)
        out[at[~pair]] = symbols[~pair]
        out[at[pair]], out[at[pair] + 1] = rules[symbols[pair] - first].T
        symbols = out
    return symbols


def write_token_files(documents: DataFrame, tokenizer_path: str, path: str, end_id: int = 2,
                      block_bytes: int = 4 << 20) -> None:
    """Tokenize ``documents`` (doc_id, text) and write them to ``path`` in
    ascending order of doc_id, nulls first.

    The files are Parquet.  A row is a block of consecutive documents: their
    ids, where each ends among the block's symbols and tokens, the symbols, and
    the grammar with the length of each rule's expansion.  Every document ends
    with ``end_id``; a null or empty text is that id alone.  Rows with equal ids
    stand next to each other, and large groups of them are split over tasks.
    """
    ordered = (documents.select(F.col("doc_id").cast("long"), "text",
                                F.monotonically_increasing_id().alias("row"))
               .repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = encoder_of_worker(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.uint32)
        for block in slices(batches, "text", block_bytes):
            docs = []
            for some in slices([block], "text"):
                docs += [np.concatenate([ids, end]) for ids in encoder.encode(some["text"].to_pylist())]
            token_ends = np.cumsum([len(d) for d in docs])
            symbols, ends, rules, first = compress(np.concatenate(docs), token_ends)
            yield pa.RecordBatch.from_pylist([{
                "part": part, "start": start, "doc_ids": block["doc_id"].to_pylist(),
                "symbol_ends": ends, "token_ends": token_ends, "symbols": symbols.tobytes(),
                "rules": rules.tobytes(), "first_rule": first,
                "expansion_lengths": rule_lengths(rules, first).astype(np.uint32).tobytes()}],
                schema=BLOCK_SCHEMA)
            start += int(token_ends[-1])

    ordered.mapInArrow(encode, BLOCKS).write.parquet(path)


BLOCK_SCHEMA = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("symbol_ends", pa.list_(pa.int64())), ("token_ends", pa.list_(pa.int64())), ("symbols", pa.binary()),
    ("rules", pa.binary()), ("expansion_lengths", pa.binary()), ("first_rule", pa.int64())])


def _part_starts(blocks: DataFrame) -> DataFrame:
    """One row per written partition; each starts where the ones before it end."""
    parts = blocks.groupBy("part").agg(F.max(F.col("start") + F.element_at("token_ends", -1)).alias("tokens"))
    return parts.selectExpr("part", "sum(tokens) OVER (ORDER BY part) - tokens AS before")


def read_token_files(spark, path: str) -> DataFrame:
    """Decode the documents of ``write_token_files``: a row per document with
    its id, the number of ids in all documents before it, its number of ids with
    the end id, the ids themselves and their CRC-32 as little-endian 32-bit
    integers."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    starts = _part_starts(blocks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                symbols, rules = np.frombuffer(b["symbols"], np.uint32), np.frombuffer(b["rules"], np.uint32)
                ids = expand(symbols, rules.reshape(-1, 2), b["first_rule"])
                ends = b["token_ends"]
                begins = [0, *ends[:-1]]
                docs = [ids[a:z].tobytes() for a, z in zip(begins, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b["part"]] * len(docs), pa.int32()), pa.array(b["doc_ids"], pa.int64()),
                     pa.array([b["start"] + a for a in begins], pa.int64()),
                     pa.array([len(d) // 4 for d in docs], pa.int64()),
                     pa.array([zlib.crc32(d) for d in docs], pa.int64()), pa.array(docs, pa.binary())],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    decoded = blocks.mapInArrow(decode, "part int, doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
    return decoded.join(starts, "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32", "ids")


def read_token_range(spark, path: str, begin: int = 0, end: int = 1 << 62,
                     doc_ids: list[int] | None = None) -> DataFrame:
    """Decode only the ids at positions ``begin`` to ``end`` (exclusive) of all
    documents of ``write_token_files`` in turn, and with ``doc_ids`` only those
    of these documents.  Nothing but the symbols that hold them is expanded.

    Returns a row per document with ids there: doc_id, start (position of the
    first id returned), n_tokens and the ids."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    placed = (blocks.join(_part_starts(blocks), "part").withColumn("start", F.col("before") + F.col("start"))
              .where((F.col("start") < end) & (F.col("start") + F.element_at("token_ends", -1) > begin)))
    wanted = None if doc_ids is None else set(doc_ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                symbols, rules, lengths = (np.frombuffer(b[c], np.uint32) for c in ("symbols", "rules", "expansion_lengths"))
                first, start, found = b["first_rule"], b["start"], []
                limits = zip(b["doc_ids"], [0, *b["symbol_ends"]], b["symbol_ends"], [0, *b["token_ends"]], b["token_ends"])
                for doc_id, symbol, symbol_end, token, token_end in limits:
                    low, high = max(begin - start, token), min(end - start, token_end)
                    if low >= high or wanted is not None and doc_id not in wanted:
                        continue
                    own = symbols[symbol:symbol_end]
                    sizes = np.ones(len(own), np.int64)
                    sizes[own >= first] = lengths[own[own >= first] - first]
                    ends = token + np.cumsum(sizes)
                    a, z = np.searchsorted(ends, low, "right"), np.searchsorted(ends, high) + 1
                    skipped = low - (ends[a] - sizes[a])
                    ids = expand(own[a:z], rules.reshape(-1, 2), first)[skipped:skipped + high - low]
                    found.append({"doc_id": doc_id, "start": start + low, "n_tokens": high - low, "ids": ids.tobytes()})
                yield pa.RecordBatch.from_pylist(found, schema=pa.schema(
                    [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]))

    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_file_folder(spark) -> str:
    """A fresh folder for token files under the shared checkpoint folder."""
    return new_workspace(spark, "tokens")
