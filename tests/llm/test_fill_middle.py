"""Fill-in-the-middle forms against a loop over units."""

import hashlib
import re

from pyspark.sql import functions as F

from strata.llm import fill_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made-up texts with odd white space, marks and code points beyond 16 bits.
TEXTS = [None, "", " ", "one", "one two\tthree\n", "\x0b\x0c  é 🙂🙂 x", "holds <M> a mark", "< P> <P", "word " * 3000,
         "x" * 5000, " no break ", "a b c d e f g"]


def expected(doc_id, text, seed=42):
    text = text or ""
    ends = [0, *(m.end() for m in UNIT.finditer(text))]
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(ends[d % len(ends)] for d in draws[:2])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(ends) - 1, "plain", None, None, text
    if draws[3] % 100 < 80:
        return len(ends) - 1, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(ends) - 1, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_forms_equal_a_loop_over_units_and_texts_come_back(spark):
    rows = [(None if i == 7 else i, TEXTS[i % len(TEXTS)], "own", "own") for i in range(20 * len(TEXTS))]
    rows += [rows[4], rows[9]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, form string").repartition(3)
    out = fill_middle.fill_in_middle(docs).withColumn("restored", fill_middle.restored())
    got = sorted(map(tuple, out.collect()), key=repr)
    assert got == sorted(((i, *expected(i, text), text or "") for i, text, *_ in rows), key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_share_of_texts_cut_follows_the_parameters(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("some words here").alias("text"))
    forms = {r.form: r["count"] for r in fill_middle.fill_in_middle(docs, percent=100, suffix_first=25).groupBy("form").count().collect()}
    assert "plain" not in forms and 400 < forms["spm"] < 600


def test_long_texts_are_matched_in_stretches():
    for text in ("some words\n and more  " * 40, "y" * 999 + " z", " " * 999, "word"):
        ends = [m.end() for m in UNIT.finditer(text)]
        assert all(fill_middle.unit_ends(text, span) == ends for span in (1, 7, 100, 10_000))
