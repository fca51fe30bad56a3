"""A quality classifier trained on the combined votes of simple heuristics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import slices
from strata.llm.divergence import COMMON_WORDS, class_counts, common_counts, total

FEATURES = 1 << 18
ABSTAINS = 2


def votes(documents: DataFrame) -> DataFrame:
    """Add ``votes``, one per labeller: 1 for good, 0 for bad, 2 for neither.

    The labellers look at signs, capitals, punctuation, variety of words, common
    words of the language, and length."""
    def vote(value: Column, good: float, bad: float) -> Column:
        better, worse = (value <= good, value >= bad) if good < bad else (value >= good, value <= bad)
        return F.when(better, 1).when(worse, 0).otherwise(ABSTAINS)

    text = F.coalesce("text", F.lit(""))
    c, words, common = F.col("classes"), F.col("words"), F.col("common")
    length, n = F.greatest(F.length(text), F.lit(1)), F.greatest(F.size("words"), F.lit(1))
    return (documents.withColumns({"classes": class_counts(text), "common": common_counts(text, F.col("lang")),
                                   "words": F.array_remove(F.split(text, " "), "")})
            .withColumn("votes", F.array(
                vote(c[6] / length, 0.005, 0.03),
                vote(c[2] / F.greatest(c[0] + c[2], F.lit(1)), 0.1, 0.4),
                vote(c[4] / length, 0.05, 0.1),
                vote(F.size(F.array_distinct(words)) / n, 0.4, 0.1),
                F.when(F.size(common) > 0, vote(total(common) / n, 0.1, 0.03)).otherwise(ABSTAINS),
                vote(n, 1e9, 10)))
            .drop("classes", "common", "words"))


def combine_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that documents with each pattern of votes are good.

    Expectation-maximisation estimates how often each labeller votes good, bad
    or not at all on good and on bad documents, and how many are good, from the
    counts of the patterns.  It starts from the share of good votes."""
    good = ((patterns == 1).sum(1) + 1) / ((patterns != ABSTAINS).sum(1) + 2)
    for _ in range(rounds):
        chance = []
        for weight in (counts * (1 - good), counts * good):
            sides = [np.bincount(v, weight, 3) + 0.1 for v in patterns.T]
            chance.append(np.log(weight.sum() + 1) + sum(np.log(s / s.sum())[v] for s, v in zip(sides, patterns.T)))
        before, good = good, 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -500, 500)))
        if np.abs(good - before).max(initial=0) < 1e-6:
            break
    return good


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of three bytes of each text, and the texts' limits among them.
    Texts of one or two bytes have their single run padded."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.zeros(offsets[-1] - offsets[0] + 2, np.uint32)
    if offsets[-1] > offsets[0]:
        data[:-2] = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    runs = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(14)
    return runs, offsets - offsets[0]


def train(runs: list[np.ndarray], good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of a linear scorer for hashed runs, and its constant.

    The weights are log ratios of how often good and bad documents use a run;
    their mean over a document is then scaled by logistic regression."""
    use = np.ones((2, FEATURES))
    for r, g in zip(runs, good):
        n = np.bincount(r, minlength=FEATURES) / max(1, len(r)) * 1000
        use[0] += (1 - g) * n
        use[1] += g * n
    weights = np.log(use[1] / use[1].sum()) - np.log(use[0] / use[0].sum())
    x = np.array([weights[r].mean() if len(r) else 0.0 for r in runs])
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w, e = p * (1 - p) + 1e-6, good - p
        h = np.array([[(w * x * x).sum() + 1, (w * x).sum()], [(w * x).sum(), w.sum() + 1]])
        step = np.linalg.solve(h, [(e * x).sum() - a, e.sum() - b])
        a, b = a + step[0], b + step[1]
    return a * weights, b


def score_quality(documents: DataFrame, training_rows: int = 6000, least: float = 0.5) -> DataFrame:
    """Score the quality of ``documents`` (doc_id, text, lang) from 0 to 1.

    Labellers vote on every document; their accuracies, and with them the
    probability that a document is good, follow from how often each pattern of
    votes occurs in the whole corpus.  A linear scorer over hashed runs of three
    bytes then learns these probabilities from about ``training_rows`` documents,
    chosen by a hash of their text and gathered at the driver, and scores all.

    Returns doc_id, score, and kept (score of ``least`` or more) per input row.
    A null or empty text has no runs and gets the scorer's constant; a null or
    unlisted language silences the labeller of common words.  Repeated rows score
    alike.  Other columns are ignored.
    """
    spark = documents.sparkSession
    voted = votes(documents.select("text", "lang"))
    patterns = voted.groupBy("votes").agg(F.count("*").alias("n")).collect()
    counts = np.array([r["n"] for r in patterns], float)
    good = combine_votes(np.array([r["votes"] for r in patterns], np.int64).reshape(-1, 6), counts)
    labels = {tuple(r["votes"]): float(g) for r, g in zip(patterns, good)}
    parts = 1 << 30
    chosen = int(min(1.0, training_rows / max(1.0, counts.sum())) * parts)
    sample = votes(documents.select("text", "lang").where(F.pmod(F.xxhash64("text"), F.lit(parts)) < chosen)
                   .distinct()).select("votes", "text").toArrow()
    runs, bounds = features(sample["text"].combine_chunks() if sample.num_rows else pa.array([], pa.string()))
    weights, constant = train([runs[a:b] for a, b in zip(bounds[:-1], bounds[1:])],
                              np.array([labels[tuple(v)] for v in sample["votes"].to_pylist()]))
    scorer = spark.sparkContext.broadcast((weights, constant))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, constant = scorer.value
        for batch in slices(batches, "text"):
            runs, bounds = features(batch["text"])
            sums = np.append(0, np.cumsum(weights[runs]))
            mean = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(mean + constant, -500, 500))))], ["doc_id", "score"])

    return (documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
            .withColumn("kept", F.col("score") >= least))
