"""Find and cut out passages of benchmark items in training documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from strata.llm.batches import slices
from strata.llm.phrase_index import PhraseIndex
from strata.llm.tables import with_others_apart
from strata.llm.words import PUNCTUATION, WordHasher

FOUND = "n_words long, n_hit long, item_ids array<long>"


def phrases_of(rows: list, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct windows of items: words (right-aligned), lengths, and which
    window belongs to which item id."""
    words = WordHasher(PUNCTUATION, fold_case=True)(pa.array([r["text"] for r in rows], pa.string()))
    seen: dict[bytes, int] = {}
    lengths, pairs = [], set()
    for row, a, b in zip(rows, words.bounds[:-1], words.bounds[1:]):
        for at in range(a, max(a + (b > a), b - window + 1)):
            phrase = words.hashes[at:min(b, at + window)]
            number = seen.setdefault(phrase.tobytes(), len(seen))
            if number == len(lengths):
                lengths.append(len(phrase))
            if row["item_id"] is not None:
                pairs.add((number, row["item_id"]))
    table = np.zeros((len(seen), window), np.uint64)
    for phrase, i in seen.items():
        values = np.frombuffer(phrase, np.uint64)
        table[i, window - len(values):] = values
    pairs = np.array(sorted(pairs), np.int64).reshape(-1, 2)
    return table, np.array(lengths, np.int64), pairs[:, 0], pairs[:, 1]


@with_others_apart("text")
def remove_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, keep_text: bool = True,
                    block_bytes: int = 32 << 20, shard_bytes: int = 4 << 20) -> DataFrame:
    """Search ``documents`` (text and any other columns) for windows of
    ``benchmark`` (item_id, text) and cut them out.

    Words are runs of ASCII letters (A-Z as a-z), digits and non-ASCII
    characters.  A window is ``window`` consecutive words of an item, or the
    whole of a shorter one.  Each task indexes its documents in shards of about
    ``shard_bytes`` and looks up all windows there.  A benchmark larger than
    ``block_bytes`` is searched for block by block.

    Adds n_words, n_hit (words inside any window), item_ids (items with windows
    found, distinct) and, with ``keep_text``, the text without its hit passages,
    each replaced by a space.  Otherwise text is dropped.  A null text has no
    words and stays null; benchmark rows without text have no windows, and one
    without an id cuts its windows but isn't named.  Other columns pass
    unchanged, unless their names are those that are added: those are replaced.
    """
    spark = documents.sparkSession
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").distinct()
    others = [c for c in documents.columns if c not in ("text", "n_words", "n_hit", "item_ids", "spans")]
    found = documents.select(*others, "text", F.array().cast("array<long>").alias("spans"),
                             F.array().cast("array<long>").alias("item_ids"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        phrases = spark.sparkContext.broadcast(phrases_of(rows, window))
        last = block == blocks - 1
        kept = found.select(*others, *(["text"] if keep_text or not last else []))
        added = FOUND if last else "spans array<long>, item_ids array<long>"
        schema = StructType([*kept.schema, *DataType.fromDDL(added)])
        found = found.mapInArrow(_search(phrases, last, keep_text, shard_bytes), schema)
    return found


def _search(phrases, last: bool, keep_text: bool, shard_bytes: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(PUNCTUATION, fold_case=True)
        table, lengths, pair_phrase, pair_item = phrases.value
        for batch in slices(batches, "text", shard_bytes):
            words = hasher(batch["text"])
            bounds, count = words.bounds, len(batch)
            index = PhraseIndex(words.hashes, bounds)
            phrase, document, start = index.find(table, lengths)
            # Words covered by the new occurrences and by those of earlier blocks.
            covered = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(covered, start, 1)
            np.add.at(covered, start + lengths[phrase], -1)
            earlier = batch["spans"]
            if len(earlier.flatten()):
                spans = earlier.flatten().to_numpy().reshape(-1, 2)
                base = np.repeat(bounds[:-1], earlier.value_lengths().to_numpy() // 2)
                np.add.at(covered, base + spans[:, 0], 1)
                np.add.at(covered, base + spans[:, 1], -1)
            hit = np.cumsum(covered[:-1]) > 0
            # Items by document: each phrase counts once there, for all its items.
            once = np.unique(document * len(table) + phrase) if len(phrase) else np.zeros(0, np.int64)
            by_phrase = once % max(1, len(table))
            first, end = np.searchsorted(pair_phrase, by_phrase), np.searchsorted(pair_phrase, by_phrase, "right")
            items = [set(x or ()) for x in batch["item_ids"].to_pylist()]
            for d, a, b in zip((once // max(1, len(table))).tolist(), first.tolist(), end.tolist()):
                items[d].update(pair_item[a:b].tolist())
            edges = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
            # Runs of hit words, cut at the documents' limits.
            begins = np.flatnonzero((edges[:-1] == 1) | (hit & np.isin(np.arange(len(hit)), bounds)))
            ends = np.flatnonzero((edges[1:] == -1) | (hit & np.isin(np.arange(1, len(hit) + 1), bounds))) + 1
            owner = np.searchsorted(bounds, begins, "right") - 1
            runs = np.searchsorted(owner, np.arange(count + 1))
            out = {c: batch[c] for c in batch.schema.names if c not in ("spans", "item_ids", "text")}
            if keep_text or not last:
                out["text"] = _cut(batch["text"], words, begins, ends, runs) if last else batch["text"]
            if last:
                sums = np.append(0, np.cumsum(hit))
                out["n_words"] = pa.array(np.diff(bounds), pa.int64())
                out["n_hit"] = pa.array(sums[bounds[1:]] - sums[bounds[:-1]], pa.int64())
            else:
                flat = np.stack([begins - bounds[owner], ends - bounds[owner]], 1).ravel()
                out["spans"] = pa.ListArray.from_arrays(pa.array(2 * runs, pa.int32()), pa.array(flat, pa.int64()))
            out["item_ids"] = pa.array([sorted(x) for x in items], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(list(out.values()), list(out))
    return search


def _cut(texts: pa.Array, words, begins: np.ndarray, ends: np.ndarray, runs: np.ndarray) -> pa.Array:
    """The texts without the bytes from the first to the last word of each run."""
    if not len(begins):
        return texts
    out = texts.to_pylist()
    for i in np.flatnonzero(np.diff(runs)):
        at, parts = words.offsets[i], []
        for r in range(runs[i], runs[i + 1]):
            parts.append(words.data[at:words.starts[begins[r]]].tobytes())
            at = words.ends[ends[r] - 1]
        parts.append(words.data[at:words.offsets[i + 1]].tobytes())
        out[i] = b" ".join(parts).decode()
    return pa.array(out, texts.type)
