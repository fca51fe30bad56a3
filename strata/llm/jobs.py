"""Corpus jobs over a folder of Parquet tables.

Each function takes the session and the folder that holds ``documents.parquet``
(and ``benchmark.parquet``, ``conversations.parquet`` or ``embeddings.parquet``
where it is needed) and returns its result as a DataFrame.  The byte-level
tokenizer file is read from the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (decontamination, divergence, fill_middle, grammar, line_duplicates, near_duplicates, packing,
                        recompression, sharding, snapshots, vector_clusters, weak_labels)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and a verdict on the quality of every document."""
    return divergence.judge_quality(documents(spark, folder).select("doc_id", "text", "lang"),
                                    keep_text=False).drop("lang")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten-word passages of benchmark items, and how much."""
    found = decontamination.remove_passages(documents(spark, folder).select("doc_id", "text"),
                                            spark.read.parquet(f"{folder}/benchmark.parquet"), keep_text=False)
    names = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier one."""
    return line_duplicates.remove_similar_lines(documents(spark, folder).select("doc_id", "text"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from heuristic labellers."""
    return weak_labels.score_quality(documents(spark, folder))


def longest_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations without the snapshots that longer ones continue, as text."""
    return snapshots.longest_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 85 % alike."""
    return near_duplicates.near_duplicates(documents(spark, folder)).drop("text_key", "group_key")


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier passages of 20 words, and a
    digest of what stays."""
    return recompression.remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def stable_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of 24 for every document, which changes little when one is added."""
    return sharding.assign_shards(documents(spark, folder))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token ids and return what the files hold."""
    path = grammar.token_file_folder(spark)
    grammar.write_token_files(documents(spark, folder), byte_tokenizer(), path)
    return grammar.read_token_files(spark, path).drop("ids")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    return packing.pack_documents(documents(spark, folder), byte_tokenizer())


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle forms of all documents, as digests of the output and of
    the text restored from it."""
    turned = fill_middle.fill_in_middle(documents(spark, folder))
    return turned.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                         F.sha2("output", 256).alias("output_sha256"),
                         F.sha2(fill_middle.restored(), 256).alias("restored_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of eight centroids for every whole embedding."""
    found = vector_clusters.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(centroid, 256).alias("centroid_sha256"))
