"""Near-duplicate documents by banded MinHash, odd sketches and exact comparison."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import slices
from strata.llm.components import connected_components, merged_components
from strata.llm.tables import saved
from strata.llm.words import WHITE_SPACE, WordHasher, mix, rolling

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 4
SAMPLES = 512  # the first of them make up the bands
SKETCH_BITS = 2048
SET_BITS = 512  # parities of the whole set
LEADERS = 16  # members of a band with whom all others are compared

_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))
_XORS = (_SEEDS >> np.uint64(32)).astype(np.uint32)
_FACTORS = _SEEDS.astype(np.uint32) | np.uint32(1)


def shingle_sets(hasher: WordHasher, texts: pa.Array) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles.  A text with fewer
    words than a shingle is one shingle; without words it has none."""
    words = hasher(texts)
    runs = rolling(words.hashes, SHINGLE_WORDS, SHINGLE_WORDS)
    sets = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(runs[a:b - SHINGLE_WORDS + 1]))
        else:
            sets.append(rolling(words.hashes[a:b], b - a, b - a) if b > a else np.zeros(0, np.uint64))
    return sets


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the sample's hash functions."""
    high, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(high), 256):
        least = np.minimum(least, ((high[at:at + 256, None] ^ _XORS) * _FACTORS).min(axis=0))
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key per band for each row of samples."""
    values = samples[:, :BANDS * BAND_ROWS].astype(np.uint64).reshape(len(samples), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
    for i in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, i])
    return keys


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Fold each row of samples into a bitmap of parities: every sample flips one bit."""
    places = mix((np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)) + samples) % np.uint64(SKETCH_BITS)
    rows = np.arange(len(samples))[:, None] * SKETCH_BITS + places.astype(np.int64)
    odd = np.bincount(rows.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(samples), SKETCH_BITS // 64)


def set_parities(shingles: np.ndarray) -> np.ndarray:
    """A bitmap in which every shingle of the set flips one bit.  Two sets differ
    in at least as many shingles as their bitmaps do in bits."""
    odd = np.bincount((shingles % np.uint64(SET_BITS)).astype(np.int64), minlength=SET_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def differing_bits(a: str, b: str, bits: int) -> Column:
    """In how many places two bitmaps, held as arrays of longs, differ."""
    return sum(F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(bits // 64))


def most_flips(similarity: float) -> int:
    """Bits that differ between two sketches at an estimated similarity.

    Sets of k samples with similarity J differ in 2k(1 - J) flips, of which
    pairs on one bit cancel out."""
    return int(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS)))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, row = WordHasher(WHITE_SPACE, fold_case=True), TaskContext.get().partitionId() << 33
    for batch in slices(batches, "text"):
        sets = shingle_sets(hasher, batch["text"])
        samples = np.stack([minhashes(s) for s in sets])
        nodes = [int(mix(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets]
        rows = pa.array(np.arange(row, row + len(sets)))
        row += len(sets)
        yield pa.RecordBatch.from_arrays(
            [rows, batch["doc_id"], batch["text_key"], pa.array(nodes, pa.int64()),
             pa.array([len(s) for s in sets], pa.int64()),
             pa.array(list(band_keys(samples).view(np.int64)), pa.list_(pa.int64())),
             pa.array(list(odd_sketches(samples)), pa.list_(pa.int64())),
             pa.array([set_parities(s) for s in sets], pa.list_(pa.int64()))],
            ["row", "doc_id", "text_key", "node", "n_shingles", "bands", "sketch", "parities"])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(WHITE_SPACE, fold_case=True)
    for batch in slices(batches, "text"):
        sets = shingle_sets(hasher, batch["text"])
        yield pa.RecordBatch.from_arrays(
            [batch["node"], pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])


def _confirmed(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["a_shingles"], batch["b_shingles"]):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([a, b]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return confirm


def near_duplicates(documents: DataFrame, percent: int = 85, slack: float = 0.075) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets are ``percent`` % alike.

    Texts are lower-cased (A-Z) and split at white space; their sets hold the
    distinct five-word shingles, and similarity is intersection over union.
    Documents with equal sets form one class, and classes are compared once:

    1. 128 of 512 MinHash samples are cut into 32 bands.  Classes that share a band are
       candidates; two sets at 85 % miss all bands once in 10^10 pairs, at 80 % once in 10^7.
    2. Each candidate is first compared with the first class of its band.
    3. Where a band still holds several components, its members are compared with
       up to 16 others of the band, which joins most of a large and loose group.
    4. Where there are several components even then, members outside the largest
       one are compared with all members of other components, so no link is lost,
       and a large group of near copies never meets itself in full.

    A comparison first looks at the sizes of the sets and at a bitmap of parities of all
    their shingles, which never rejects a similar pair and settles most short texts.  Then it
    counts the differing bits of the odd sketches, which rejects pairs estimated more than
    ``slack`` below the threshold, then uses full sets.  The estimate of a pair at 85 % strays
    so far 12 times in a million.  Estimates at lower thresholds stray further: 80 % needs a
    slack of 0.09, which a pair exceeds 7 times in a million.

    Returns a row per input row: doc_id, n_shingles (size of the set),
    component_id (the smallest doc_id reachable), kept (whether that is the
    row's own), text_key (xxhash64 of the text) and group_key (equal within a
    group, also where ids are missing).  Null texts and texts without words have empty sets and stand
    alone.  A null doc_id is never the smallest unless all of its group are null.
    Rows with a repeated doc_id are documents of their own; equal rows are alike.
    """
    keyed = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    rows = saved(keyed.mapInArrow(
        _described, "row long, doc_id long, text_key long, node long, n_shingles long, "
                    "bands array<long>, sketch array<long>, parities array<long>"), "sketches")
    firsts = rows.where("n_shingles > 0").groupBy("node").agg(F.min("row").alias("row"))
    classes = saved(rows.join(firsts, ["node", "row"]).drop("row"), "classes")
    members = classes.select("node", F.posexplode("bands").alias("at", "band"))
    sizes = F.col("a_size"), F.col("b_size")
    alike = ((100 * F.least(*sizes) >= percent * F.greatest(*sizes))
             & ((100 + percent) * differing_bits("a_parities", "b_parities", SET_BITS) <= (100 - percent) * sum(sizes))
             & (differing_bits("a_sketch", "b_sketch", SKETCH_BITS) <= most_flips(percent / 100 - slack)))

    def links(pairs: DataFrame) -> DataFrame:
        """Of pairs of classes (a, b), those whose full sets are similar enough."""
        pairs = saved(pairs, "candidates")
        wanted = pairs.selectExpr("explode(array(a, b)) AS node").distinct()
        texts = (keyed.join(classes.join(wanted, "node").select("node", F.col("doc_id").alias("id"), F.col("text_key").alias("key")),
                            F.col("text_key").eqNullSafe(F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")))
                 .select("node", "text").dropDuplicates(["node"]))
        sets = texts.mapInArrow(_with_sets, "node long, shingles binary")
        return saved(pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_shingles")), "a")
                     .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_shingles")), "b")
                     .mapInArrow(_confirmed(percent), "a long, b long"), "similar")

    def sketched(side: str) -> DataFrame:
        return classes.select(F.col("node").alias(side), F.col("n_shingles").alias(f"{side}_size"),
                              F.col("sketch").alias(f"{side}_sketch"), F.col("parities").alias(f"{side}_parities"))

    leaders = (members.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("last"))
               .where("a < last").drop("last"))
    to_leaders = members.join(leaders, "band").where("a < node").select("a", F.col("node").alias("b")).distinct()
    found = links(to_leaders.join(sketched("a"), "a").join(sketched("b"), "b").where(alike).select("a", "b"))
    groups = saved(connected_components(found), "groups")

    def split_bands(of: DataFrame) -> DataFrame:
        """Members of the bands that still hold several components, with the largest of these."""
        labelled = of.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        largest = (labelled.groupBy("band", "component").agg(F.count("*").alias("held"))
                   .groupBy("band").agg(F.max_by("component", "held").alias("largest"), F.count("*").alias("parts"))
                   .where("parts > 1").drop("parts"))
        return labelled.join(largest, "band")

    def member(side: str, *more: Column | str) -> DataFrame:
        return split.select("band", *more, *(F.col(c).alias(f"{side}_{name}") for c, name in (
            ("node", "node"), ("component", "component"), ("n_shingles", "size"), ("sketch", "sketch"),
            ("parities", "parities"), ("bands", "bands"))))

    pair = F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")
    apart = F.col("a_component") != F.col("b_component")
    split = saved(split_bands(members).join(
        classes.select("node", "n_shingles", "sketch", "parities", "bands"), "node"), "split-bands")

    # Leaders of every band: the first of each bucket, in an order of the band's own.
    bucket = F.pmod("node", F.lit(LEADERS))
    chosen = (split.groupBy("band", bucket.alias("bucket")).agg(F.min(F.col("node").bitwiseXOR(F.col("band"))).alias("least"))
              .select("band", F.col("least").bitwiseXOR(F.col("band")).alias("a_node")))
    more = links(member("a").join(chosen, ["band", "a_node"]).join(member("b"), "band").where(apart & alike)
                 .select(*pair).distinct())
    if not more.isEmpty():
        groups = saved(merged_components(groups, more), "groups")
        split = saved(split_bands(split.drop("component", "largest")), "split-bands")

    strays = member("a", "at", "largest").where("a_component != largest").drop("largest")
    others = member("b", (F.col("component") == F.col("largest")).alias("b_largest"))
    # A pair that shares several bands is taken in the first of them.
    first_shared = F.coalesce(*(F.when(F.col("a_bands")[i] == F.col("b_bands")[i], F.lit(i)) for i in range(BANDS)))
    more = links(strays.join(others, (strays.band == others.band) & apart & alike & (first_shared == F.col("at"))
                             & (F.col("b_largest") | (F.col("a_node") < F.col("b_node")))).select(*pair))
    if not more.isEmpty():
        groups = merged_components(groups, more)

    labelled_rows = rows.join(groups, "node", "left").select(
        "doc_id", "n_shingles", "text_key", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("group"))
    smallest = labelled_rows.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return labelled_rows.join(smallest, "group", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"),
        "text_key", F.coalesce("group", "text_key").alias("group_key")
    ).select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
             "text_key", "group_key")
