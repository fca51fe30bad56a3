"""Keyed upsert of a change batch onto a stored table, as DataFrame algebra.

Semantics: stored rows whose key matches batch rows take every column of one
chosen batch row (even an older one); batch rows whose key is new or NULL are
all inserted; nothing is deleted.  Keys compare by plain equality, so a NULL
key never matches.  When several batch rows share a matched key, one is
chosen by an ordering: by default the latest ``updated_at`` (NULL last), then
the smallest row by the other columns compared as text (NULL first).

Plan: one grouped reduction of the batch, a left join of the stored table to
the reduced batch, and the batch rows whose key the stored table lacks (an
anti join against the matched keys, which a semi join of the stored keys to
the batch keys finds), unioned by name.  When the batch is small both joins
broadcast it, so the stored table is streamed once and never shuffled.  When it
is larger, the stored rows that surely share no key with it are told apart by a
broadcast bitmap of hashed keys, so that only the others are shuffled.  A replaced
row keeps its place in the stored order (``_record_order``) so "first row of a key"
stays stable.

Several batches can be upserted at once, which gives the rows that upserting
them one after another gives: a key that only the batches hold has the rows of
the first of them, and the last one that holds it decides the other columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from ..contracts import ContractError
from ..functions.text import parse_timestamp
from ..sources.readers import ORDER_COL

# Batches of so few rows are small enough to be broadcast whole.
FEW_CHANGES = 100_000

# The bitmap of a batch has 8 bits for each row, so this keeps it below 100 MB.
MOST_MAPPED = 20_000_000


def latest_first_ordering(recency_col: str, other_cols: list[str],
                          kind: DataType = StringType()) -> list[Column]:
    """Sort key (ascending = preferred): latest recency first, NULL last, then the
    other columns as text, NULL first.  ``kind`` is the type of the recency
    column: text and dates are read as timestamps, numbers are versions."""
    if isinstance(kind, NumericType):
        latest = F.col(recency_col)
    else:
        latest = F.unix_micros(parse_timestamp(recency_col) if isinstance(kind, StringType)
                               else F.col(recency_col).cast("timestamp"))
    return [latest.isNull().alias("_o_null"), (-latest).alias("_o_ts")] + \
        [F.col(c).cast("string").alias(f"_o_{i}") for i, c in enumerate(other_cols)]


def reduce_batch(batch: DataFrame, key: list[str], ordering: list[Column]) -> DataFrame:
    """One row per non-NULL key: the batch row that sorts first by ``ordering``."""
    cols = batch.columns
    packed = F.struct(*ordering, F.struct(*[F.col(c) for c in cols]).alias("_row"))
    keyed = batch.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
    reduced = keyed.groupBy(*key).agg(F.min(packed).alias("_pick"))
    return reduced.select(*[F.col(f"_pick._row.{c}").alias(c) for c in cols])


def split_by_keys(target: DataFrame, batch: DataFrame, key: list[str],
                  few: int = FEW_CHANGES) -> tuple[DataFrame, DataFrame | None]:
    """The stored rows that may share a key with the batch, and those that do not.

    A bit is set for the hash of every key of the batch.  Rows whose bit is not set
    match nothing; some others match nothing either.  There is no second part if the
    batch has few rows, or too many for most stored rows to be told apart."""
    if [target.schema[k].dataType for k in key] != [batch.schema[k].dataType for k in key]:
        return target, None
    rows = batch.count()
    if not few < rows <= MOST_MAPPED or 2 * rows > target.count():
        return target, None
    words = rows // 8 + 1
    place = F.pmod(F.xxhash64(*key), F.lit(64 * words))
    word, bit = F.shiftrightunsigned(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    bits = batch.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word") \
        .agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    mapped = target.withColumn("_place", word).join(F.broadcast(bits), F.col("_place") == F.col("_word"), "left")
    hit = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return mapped.where(hit).select(*target.columns), mapped.where(~hit).select(*target.columns)


def upsert_by_key(target: DataFrame, batch: DataFrame, key: list[str] | tuple[str, ...],
                  ordering: list[Column] | None = None, recency: str = "updated_at",
                  keep_target: tuple[str, ...] = (ORDER_COL,), step: str | None = None,
                  few: int = FEW_CHANGES) -> DataFrame:
    """Return the stored table after the batch is upserted onto it.

    ``batch`` must have the target's columns.  Columns named in ``keep_target``
    keep the stored value on a match (the stored row's place in order).
    Of several batch rows with one key, the latest by ``recency`` wins.
    ``step`` names a further column of ``batch`` that numbers several batches in
    the order in which they are applied.  Batches of more than ``few`` rows are not
    expected to be broadcast.
    """
    key = list(key)
    if not key:
        raise ContractError("an upsert needs at least one key column")
    missing = [k for k in key if k not in target.columns or k not in batch.columns]
    if missing:
        raise ContractError(f"upsert key column(s) missing: {', '.join(missing)}")
    batch = batch.select(*target.columns, *([step] if step else []))
    if ordering is None:
        other = [c for c in target.columns if c not in key and c not in keep_target]
        ordering = latest_first_ordering(recency, other, batch.schema[recency].dataType) \
            if recency in target.columns else \
            [F.col(c).cast("string").alias(f"_o_{i}") for i, c in enumerate(other)]
    if step:
        ordering = [(-F.col(step)).alias("_o_step"), *ordering]
    target, untouched = split_by_keys(target, batch, key, few)
    chosen = reduce_batch(batch, key, ordering)
    renamed = chosen.select(*[F.col(c).alias(f"_new_{c}") for c in chosen.columns],
                            F.lit(True).alias("_matched"))
    cond = [target[k] == renamed[f"_new_{k}"] for k in key]
    updated = target.join(renamed, cond, "left").select(*[
        F.col(c) if c in keep_target else
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        for c in target.columns])
    # Keys of the batch that the stored table holds: a semi join of the stored
    # keys against the (small) batch keys, so the stored side is only streamed.
    batch_keys = chosen.select(*[F.col(k).alias(f"_b_{k}") for k in key])
    matched = target.select(*key).join(
        batch_keys, [target[k] == batch_keys[f"_b_{k}"] for k in key], "left_semi") \
        .select(*[F.col(k).alias(f"_t_{k}") for k in key]).distinct()
    inserted = batch.join(matched, [batch[k] == matched[f"_t_{k}"] for k in key],
                          "left_anti")
    result = updated.unionByName(_applied_in_steps(inserted, key, renamed, keep_target, step) if step else inserted)
    return result if untouched is None else result.unionByName(untouched)


def _applied_in_steps(rows: DataFrame, key: list[str], chosen: DataFrame, keep: tuple[str, ...],
                      step: str) -> DataFrame:
    """What several batches make of the keys that only they hold: the rows of a
    key's first batch, with the columns of the row chosen from its last one."""
    firsts = rows.groupBy(*[F.col(k).alias(f"_f_{k}") for k in key]).agg(F.min(step).alias("_first"))
    new = rows.join(firsts, [rows[k] == firsts[f"_f_{k}"] for k in key], "left") \
        .where(F.col("_first").isNull() | (F.col(step) == F.col("_first")))
    changed = F.col(f"_new_{step}") > F.col(step)
    return new.join(chosen, [new[k] == chosen[f"_new_{k}"] for k in key], "left").select(*[
        F.col(c) if c in keep else F.when(changed, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        for c in rows.columns if c != step])
