"""Turn a folder of raw documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before has kept, and the folder of tables, and returns documents with
the same columns; the last returns the packed pieces.  ``run`` applies them all,
writing every result to the cluster's shared folder and reading it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, divergence, line_duplicates, near_duplicates, packing
from strata.llm.jobs import byte_tokenizer, documents
from strata.llm.tables import quoted, saved


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage works on, and the whole row but for its text as one
    struct, so that no name of the row can clash with those of the stage."""
    return docs.select(*used, F.struct(*(F.col(quoted(c)) for c in docs.columns if c != "text")).alias("document"))


def _whole(result: DataFrame, docs: DataFrame, cut: bool = False) -> DataFrame:
    """The documents' own columns again.  If words were ``cut``, the length is
    counted again, and texts without any words left are gone."""
    if cut:
        result = result.where(r"text RLIKE '[^\\x20\\x09-\\x0D]'")
    fresh = {"text": F.col("text")} | ({"n_chars": F.length("text").cast("long")} if cut else {})
    return result.select(*(fresh.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike their language."""
    return _whole(divergence.judge_quality(_apart(docs, "text", "lang")).where("kept"), docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that nearly repeat an earlier one."""
    return _whole(line_duplicates.remove_similar_lines(_apart(docs, "doc_id", "text")), docs, cut=True)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, which are 80 % alike or more:
    the one with the smallest id.  Rows without an id go if any other row of their
    group has one; else one text stays.  Rows repeated with the same id and text are
    kept once."""
    groups = near_duplicates.near_duplicates(docs, percent=80, slack=0.09)
    kept = (groups.where("kept").groupBy("group_key", F.col("doc_id").alias("kept_id"))
            .agg(F.min("text_key").alias("kept_text")))
    rows = _apart(docs, "doc_id", "text")
    same = rows.doc_id.eqNullSafe(kept.kept_id) & (F.xxhash64(rows.text) == kept.kept_text)
    return _whole(rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"]), docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out of the documents."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _whole(decontamination.remove_passages(_apart(docs, "text"), benchmark), docs, cut=True)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokenized documents in sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, byte_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
