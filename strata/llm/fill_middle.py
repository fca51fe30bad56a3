"""Rearrange documents for fill-in-the-middle training."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: A word with the white space before it, or white space at the end of the text.
#: The classes exclude each other, so no quantifier ever has to give way.
UNIT = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++"
UNITS = regex.compile(f"({UNIT})*+")
WORD_END = regex.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D])")

REARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def unit_ends(text: str, span: int = 1 << 20) -> list[int]:
    """Where each unit of ``text`` ends.

    One match of repeated units keeps every repetition, so there is no loop over
    units.  A match needs about 230 bytes for each, so a text longer than
    ``span`` characters is matched in several stretches, each up to the first
    word end after that many characters."""
    ends, at = [], 0
    while at < len(text):
        word = WORD_END.search(text, at + span)
        stop = word.end() if word else len(text)
        ends += UNITS.fullmatch(text, at, stop).ends(1)
        at = stop
    return ends


def rearrange(doc_id: int | None, text: str, seed: int, percent: int, suffix_first: int) -> tuple:
    """One document's number of units, form, lengths and output."""
    ends = unit_ends(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, chosen, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or chosen % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return len(ends), "plain", None, None, text
    first, second = sorted((one % (len(ends) + 1), other % (len(ends) + 1)))
    a, b = (ends[cut - 1] if cut else 0 for cut in (first, second))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return len(ends), form, len(prefix), len(middle), output


def fill_in_middle(documents: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Cut ``percent`` % of ``documents`` (doc_id, text) in three and move the middle to the end.

    Both cuts fall between units, at places that depend on ``seed`` and doc_id
    alone, so any run and any partitioning gives the same output.  Of the texts
    cut, ``suffix_first`` % start with their suffix (form ``spm``), the others
    with their prefix (``psm``).  Texts that are empty or hold one of the marks
    themselves stay as they are (``plain``).

    Returns a row per input row: doc_id, n (units), form, prefix_chars and
    middle_chars (null if plain) and output.  A null text counts as empty.  A
    null doc_id is drawn like an id without digits; rows with equal ids are cut
    by the same draw.  Other columns are ignored.
    """
    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [rearrange(doc_id, text or "", seed, percent, suffix_first)
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())]
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(turn, REARRANGED)


def restored(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The original text, put together again from an output and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
            .when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
            .otherwise(output))
