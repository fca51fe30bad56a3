"""The pipeline's stages on small, made-up documents with awkward columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from strata.llm import decontamination, divergence, line_duplicates, near_duplicates

#: Names that the operators use themselves, inside or for what they add.
CLASHING = ["words", "language", "classes", "common", "of", "chars", "spans", "item_ids", "n_hit", "removed_lines",
            "line_owner", "Kept", "others", "document", "text_key", "component", "a.dotted name"]
SCHEMA = "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)


def invented(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(900)) for _ in range(n))


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    """Documents and a folder with a benchmark item that one of them holds."""
    rng = random.Random(3)
    line, passage = invented(rng, 12), invented(rng, 14)
    texts = [(1, invented(rng, 80)), (2, invented(rng, 70) + "\n" + line), (3, line + "\n" + invented(rng, 70)),
             (4, invented(rng, 60) + " " + passage + " " + invented(rng, 9)), (5, None), (6, "")]
    alike = invented(rng, 90)
    texts += [(None, alike), (None, alike + " end"), (None, alike), (7, texts[0][1] + " end"), (1, texts[0][1])]
    rows = [(i, t, "en", len(t or ""), *(f"own {c}" for c in CLASHING)) for i, t in texts]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(9, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.createDataFrame(rows, SCHEMA), folder, line, passage


def after(spark, case, stage):
    docs, folder = case[:2]
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(r[c] == f"own {c}" for r in rows for c in CLASHING)
    return rows


def ids(rows) -> list:
    return sorted((r.doc_id for r in rows), key=lambda i: (i is None, i))


def test_quality_rules_drop_rejected_documents(spark, case):
    assert ids(after(spark, case, corpus_pipeline.quality_rules)) == [1, 1, 2, 3, 4, 7, None, None, None]


def test_repeated_lines_go_and_lengths_are_counted_again(spark, case):
    rows = {r.doc_id: r for r in after(spark, case, corpus_pipeline.line_dedup) if r.doc_id}
    assert case[2] in rows[2].text and case[2] not in rows[3].text
    assert all(r.n_chars == len(r.text) for r in rows.values()) and not {5, 6} & set(rows)


def test_one_document_of_a_group_stays_with_or_without_ids(spark, case):
    assert ids(after(spark, case, corpus_pipeline.near_dedup)) == [1, 2, 3, 4, 5, 6, None]


def test_benchmark_passages_are_cut(spark, case):
    rows = {r.doc_id: r for r in after(spark, case, corpus_pipeline.decontaminate)}
    assert case[3] not in rows[4].text and len(rows[4].text.split()) == 69 and rows[4].n_chars == len(rows[4].text)


def test_every_document_is_packed(spark, case):
    docs, folder = case[:2]
    pieces = corpus_pipeline.pack(spark, docs, folder).collect()
    assert len(pieces) == docs.count() and len({(p.sequence_id, p.offset) for p in pieces}) == len(pieces)


def test_stages_take_empty_tables(spark, case):
    docs, folder = case[0].limit(0), case[1]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_operators_keep_other_columns(spark, case):
    docs = case[0]
    benchmark = spark.read.parquet(f"{case[1]}/benchmark.parquet")
    for result, replaced in ((divergence.judge_quality(docs), {"Kept"}),
                             (line_duplicates.remove_similar_lines(docs), set()),
                             (decontamination.remove_passages(docs, benchmark), {"item_ids", "n_hit"})):
        rows = result.collect()
        assert len(rows) == docs.count()
        assert all(r[c] == f"own {c}" for r in rows for c in set(CLASHING) - replaced)


def test_a_loose_group_is_joined_through_any_member(spark):
    """A chain in which only neighbours are similar enough, so no member is like all others."""
    rng = random.Random(8)
    words = invented(rng, 400).split()
    texts = [(i, " ".join(words[4 * i:4 * i + 200])) for i in range(50)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0} and [r.doc_id for r in got if r.kept] == [0]
