"""Weekly change batches: keyed upserts in batch order, resumable, plus the
history views built from the extract (batch 0) and the change batches.

Each change batch becomes one bronze load: its rows are stored by the parts that
hold their keys and committed to the load log with the batch's high-water mark.
From then on they count as upserted.  After the last batch all of them are merged
into the stored parts in one pass, so the table is not rewritten for every batch.
A restart reads the log, skips committed batches and applies the rest, each exactly
once; an uncommitted write is never visible.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..contracts import DatasetContract
from ..functions.text import parse_timestamp, trim_spaces
from ..operators.normalize import normalize
from ..operators.validate import TAGS_COL, tag_rows
from ..sources.layers import LOADED, MERGED, STEP_COL, UNDONE, Lakehouse, part_of
from ..sources.readers import ORDER_COL, scan_with_lineage_columns
from .stages import LoadResult, add_lineage, add_waiting, load_bronze_frame, mark_of, merge_waiting, write_parts

BATCH_COL = "batch_id"


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Change rows with their batch number, source file and record order
    (load = batch number, so later batches sort after earlier ones)."""
    raw = spark.read.parquet(path)
    return scan_with_lineage_columns(raw, F.col(BATCH_COL), "parquet")


def batch_numbers(changes: DataFrame) -> list[int]:
    """The distinct batch numbers, ascending (one small value per batch)."""
    return sorted(r[0] for r in changes.select(BATCH_COL).distinct().collect()
                  if r[0] is not None)


def apply_change_batches(spark: SparkSession, lake: Lakehouse, contract: DatasetContract,
                         changes: DataFrame, run_id: str, run_time: datetime,
                         batches: list[int] | None = None) -> list[LoadResult]:
    """Upsert each not yet committed batch onto bronze, strictly in batch order.

    Rows read, the high-water mark and the touched parts of every batch come from
    one grouped aggregate over the change table (one small row per batch)."""
    stats = batch_stats(changes, contract)
    wanted = batches if batches is not None else sorted(stats)
    done = set(lake.committed_loads(spark, contract.name))
    results = []
    for b in sorted(wanted):
        if b in done:
            continue
        frame = changes.where(F.col(BATCH_COL) == b).drop(BATCH_COL)
        results.append(load_bronze_frame(spark, lake, contract, frame, b, run_id, run_time,
                                         stats.get(b, {"n": 0, "mark": None, "parts": []}), merge=False))
    if lake.has_bronze(spark, contract.name):
        merge_waiting(spark, lake, contract, run_id)
    return results


def batch_stats(changes: DataFrame, contract: DatasetContract) -> dict[int, dict]:
    """Per batch: its rows ``n``, its ``mark`` and the ``parts`` of bronze that hold its keys."""
    rows = changes.groupBy(BATCH_COL).agg(
        F.count(F.lit(1)).alias("n"), mark_of(changes, contract)[0].alias("mark"),
        F.collect_set(part_of(contract.primary_key, contract.parts)).alias("parts")).collect()
    return {r[BATCH_COL]: r.asDict() for r in rows if r[BATCH_COL] is not None}


def stage_uncommitted_batch(spark: SparkSession, lake: Lakehouse, contract: DatasetContract,
                            changes: DataFrame, batch: int, run_id: str, run_time: datetime) -> None:
    """Store a batch's rows without committing them, as a load that stops before
    its commit leaves them."""
    frame = changes.where(F.col(BATCH_COL) == batch).drop(BATCH_COL)
    add_waiting(spark, lake, contract, lake.versions(spark, contract.name)[-1],
                add_lineage(frame, run_id, run_time), batch_stats(changes, contract)[batch]["parts"], batch)


def undo_batch(spark: SparkSession, lake: Lakehouse, contract: DatasetContract, changes: DataFrame,
               batch: int, run_id: str, run_time: datetime) -> list[int]:
    """Make bronze as if one committed change batch had never come.

    Only the parts that the batch touched are rebuilt: they go back to the version
    before it, and the later batches' rows with keys in them are upserted again, in
    one pass with those that waited then, but for batches undone earlier.  The result becomes current in one
    commit.  Returns the rebuilt parts; undoing a batch without rows, or one undone
    before, changes nothing."""
    versions = lake.readable_versions(spark, contract.name)
    loads = {v.load_id: i for i, v in enumerate(versions) if v.kind == LOADED}
    if loads.get(batch, 0) == 0:
        raise ValueError(f"batch {batch} of '{contract.name}' is no change batch that can be undone")
    undone = {v.load_id for v in versions if v.kind == UNDONE}
    if batch in undone:
        return []

    stats, left_out = batch_stats(changes, contract), undone | {batch}
    if not stats.get(batch, {}).get("parts"):
        return []
    wrong = sorted({p for b in left_out for p in stats.get(b, {"parts": []})["parts"]})
    first = min(loads[b] for b in left_out)
    later = [b for b, i in sorted(loads.items(), key=lambda x: x[1]) if i > first and b not in left_out]
    again = changes.where(F.col(BATCH_COL).isin(later) & part_of(contract.primary_key, contract.parts).isin(wrong))
    step = F.array_position(F.array(*[F.lit(b).cast("bigint") for b in later]), F.col(BATCH_COL).cast("bigint")) \
        if later else F.lit(0).cast("bigint")
    # Waiting rows carry the place of their version as their step, so these come after them.
    numbered = add_lineage(again.withColumn(STEP_COL, step + len(lake.versions(spark, contract.name)))
                           .drop(BATCH_COL), run_id, run_time)
    before = replace(versions[first - 1], key=tuple(contract.primary_key),
                     recency=contract.incremental_column or "updated_at")
    rows = lake.read_version(spark, before, wrong, later=numbered)
    version, _ = write_parts(spark, lake, contract, versions[-1], rows, wrong, batch)
    lake.commit_bronze(spark, contract.name, replace(version, kind=UNDONE), run_id)
    return wrong


def version_history(spark: SparkSession, lake: Lakehouse, contract: DatasetContract,
                    changes: DataFrame) -> DataFrame:
    """Per load of a dataset: the stored rows it replaced, the rows it added, and the
    size and newest change of the version it left.

    A key's rows are all added by the first load that brings it and stay as many.
    What a load brings for a key stands until the next load that brings the key, so
    the loads of every key, reduced to one row each, give the figures of all versions
    without reading each of them.  Loads must be in order, with none undone or erased."""
    versions, key = lake.readable_versions(spark, contract.name), list(contract.primary_key)
    if any(v.kind not in (LOADED, MERGED) for v in versions):
        raise ValueError(f"'{contract.name}' holds versions that are no loads")
    loads = sorted({v.load_id for v in versions})
    time = parse_timestamp(contract.incremental_column).alias("t")
    brought = lake.read_version(spark, versions[0]).select(*key, F.lit(loads[0]).cast("bigint").alias("load"), time) \
        .unionByName(changes.where(F.col(BATCH_COL).isin(loads[1:]))
                     .select(*key, F.col(BATCH_COL).cast("bigint").alias("load"), time)) \
        .groupBy(*key, "load").agg(F.count(F.lit(1)).alias("n"), F.max("t").alias("t"))
    whole = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    in_order = Window.partitionBy(*key).orderBy("load")
    keyed = brought.where(whole).select("load", "n", "t", F.lead("load").over(in_order).alias("until"),
                                        F.first("n").over(in_order).alias("held"),
                                        F.lag("load").over(in_order).isNull().alias("is_new"))
    # Rows without a whole key match nothing: each is added and stays.
    loose = brought.where(~whole).select("load", "n", "t", F.lit(None).cast("bigint").alias("until"),
                                         F.col("n").alias("held"), F.lit(True).alias("is_new"))
    spans = keyed.unionByName(loose).groupBy("load", "until").agg(
        F.sum(F.when(F.col("is_new"), F.col("n")).otherwise(0)).alias("added"),
        F.sum(F.when(F.col("is_new"), 0).otherwise(F.col("held"))).alias("replaced"), F.max("t").alias("t"))
    every = spark.createDataFrame([(n,) for n in loads], "version bigint")
    now, own = F.col("until").isNull() | (F.col("until") > F.col("version")), F.col("load") == F.col("version")

    def total(of: Column) -> Column:
        return F.coalesce(F.sum(of), F.lit(0)).cast("bigint")

    return every.join(F.broadcast(spans), F.col("load") <= F.col("version"), "left").groupBy("version").agg(
        total(F.when(own, F.col("replaced"))).alias("rows_replaced"),
        total(F.when(own, F.col("added"))).alias("rows_inserted"), total(F.col("added")).alias("row_count"),
        F.max(F.when(now, F.col("t"))).alias("latest_update")) \
        .select(F.lit(contract.name).alias("dataset"), "version", "rows_replaced", "rows_inserted", "row_count",
                "latest_update")


def watermark_state(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Per dataset: the mark of its latest load that recorded one, a time or a
    number, and how many marks were recorded."""
    marks = lake.load_log(spark).where(F.col("mark_type").isNotNull())
    return marks.groupBy("dataset").agg(
        F.max_by("high_water_mark", "commit_seq").alias("high_water_mark"),
        F.max_by("mark_number", "commit_seq").alias("mark_number"),
        F.max_by("mark_type", "commit_seq").alias("mark_type"),
        F.count(F.lit(1)).alias("marks_recorded"))


def rows_past_mark(changes: DataFrame, mark: datetime | None,
                   column: str = "updated_at") -> DataFrame:
    """Change rows whose time is strictly after the mark; unreadable times are
    left out."""
    ts = parse_timestamp(column)
    return changes.where(ts.isNotNull() & (ts > F.lit(mark).cast("timestamp")))


# ---- history views over the extract and the batches --------------------------------

def with_batch_zero(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """The extract as batch 0 followed by the change batches, in load order."""
    first = scan_with_lineage_columns(extract, F.lit(0), "parquet") \
        .withColumn(BATCH_COL, F.lit(0).cast("bigint"))
    cols = [c for c in first.columns]
    return first.unionByName(changes.select(*cols))


def late_rows(all_rows: DataFrame, key: str, dataset: str) -> DataFrame:
    """Rows older than the latest time already known for their key from
    earlier batches.  Batches are reduced to one maximum per key first, so the
    running maximum is taken over at most one row per key and batch."""
    rows = all_rows.select(trim_spaces(key).alias("record_key"), F.col(BATCH_COL),
                           parse_timestamp("updated_at").alias("updated_at")) \
        .where((F.col("record_key") != "") & F.col("updated_at").isNotNull())
    per_batch = rows.groupBy("record_key", BATCH_COL).agg(F.max("updated_at").alias("m"))
    before = Window.partitionBy("record_key").orderBy(BATCH_COL) \
        .rowsBetween(Window.unboundedPreceding, -1)
    known = per_batch.withColumn("known_updated_at", F.max("m").over(before)) \
        .where(F.col("known_updated_at").isNotNull()).drop("m")
    late = rows.join(known, ["record_key", BATCH_COL]) \
        .where(F.col("updated_at") < F.col("known_updated_at"))
    return late.select(F.lit(dataset).alias("dataset"), BATCH_COL, "record_key", "updated_at",
                       "known_updated_at")


def latest_state(all_rows: DataFrame, contract: DatasetContract, key: str,
                 columns: list[str]) -> DataFrame:
    """Each key's newest normalised row: latest updated_at, then the higher
    batch, then the later row in source order.  An older row never wins."""
    norm = normalize(all_rows, contract)
    valid = norm.where((F.col(key).isNotNull()) & (F.col(key) != "")
                       & F.col("updated_at").isNotNull())
    pick = F.struct(F.col("updated_at"), F.col(BATCH_COL), F.col(ORDER_COL),
                    F.struct(*[F.col(c) for c in columns + [BATCH_COL]]).alias("row"))
    best = valid.groupBy(key).agg(F.max(pick).alias("p"))
    return best.select(*[F.col(f"p.row.{c}").alias(c) for c in columns + [BATCH_COL]])


def valid_per_load(all_rows: DataFrame, contract: DatasetContract) -> DataFrame:
    """Rows that pass validation within their own load (duplicates are judged
    per load, in source order)."""
    per_load = DatasetContract(
        name=contract.name, required_columns=contract.required_columns,
        primary_key=(BATCH_COL, *contract.primary_key), type_casts=contract.type_casts,
        lowercase_columns=contract.lowercase_columns, quality_rules=contract.quality_rules)
    tagged = tag_rows(normalize(all_rows, contract), per_load)
    return tagged.where(F.size(TAGS_COL) == 0).drop(TAGS_COL)


def scd2_history(valid_rows: DataFrame, key: str, tracked: list[str],
                 time_col: str = "updated_at") -> DataFrame:
    """Type-2 versions: rows in time order per key (the later load wins a tie
    on time), a row equal in its tracked columns to the version before it
    makes no version, and each version is valid until the next one starts."""
    latest_load = valid_rows.groupBy(key, time_col).agg(
        F.max(F.struct(F.col(BATCH_COL), F.col(ORDER_COL),
                       F.struct(*[F.col(c) for c in tracked]).alias("t"))).alias("p"))
    rows = latest_load.select(key, time_col, *[F.col(f"p.t.{c}").alias(c) for c in tracked])
    order = Window.partitionBy(key).orderBy(time_col)
    same_as_prev = F.lit(True)
    for c in tracked:
        same_as_prev = same_as_prev & F.col(c).eqNullSafe(F.lag(c).over(order))
    is_first = F.lag(time_col).over(order).isNull()
    versions = rows.withColumn("_new_version", is_first | ~same_as_prev) \
        .where(F.col("_new_version")).drop("_new_version")
    nxt = F.lead(time_col).over(order)
    return versions.select(key, *tracked, F.col(time_col).alias("valid_from"),
                           nxt.alias("valid_to"), nxt.isNull().alias("is_current"))


def status_history(all_rows: DataFrame) -> DataFrame:
    """Each order's statuses in time order (NULL time last, then batch, then
    status), consecutive repeats collapsed."""
    rows = all_rows.select(trim_spaces("order_id").alias("order_id"),
                           F.lower(trim_spaces("status")).alias("status"),
                           parse_timestamp("updated_at").alias("ts"), F.col(BATCH_COL)) \
        .where((F.col("order_id") != "") & (F.col("status") != ""))
    order = Window.partitionBy("order_id").orderBy(F.col("ts").asc_nulls_last(),
                                                   F.col(BATCH_COL), F.col("status"))
    changes = rows.withColumn("_prev", F.lag("status").over(order)) \
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("status")))
    seq = F.struct(F.col("ts").isNull().alias("n"), F.col("ts"), F.col(BATCH_COL),
                   F.col("status"))
    per_order = changes.groupBy("order_id").agg(F.sort_array(F.collect_list(seq)).alias("s"))
    statuses = F.transform("s", lambda x: x["status"])
    return per_order.select("order_id", statuses.alias("statuses"),
                            (F.size(statuses) - 1).cast("int").alias("transitions"),
                            F.element_at(statuses, -1).alias("final_status"))


def fulfilment_times(extract: DataFrame, all_rows: DataFrame) -> DataFrame:
    """Hours from placement to the first 'shipped' and 'completed' rows."""
    placed = extract.select(trim_spaces("order_id").alias("order_id"),
                            parse_timestamp("order_timestamp").alias("t")) \
        .where(F.col("t").isNotNull()).groupBy("order_id").agg(F.min("t").alias("placed_at"))
    rows = all_rows.select(trim_spaces("order_id").alias("order_id"),
                           F.lower(trim_spaces("status")).alias("status"),
                           parse_timestamp("updated_at").alias("u"))
    joined = rows.join(placed, "order_id").where(F.col("u") >= F.col("placed_at"))
    firsts = joined.groupBy("order_id", "placed_at").agg(
        F.min(F.when(F.col("status") == "shipped", F.col("u"))).alias("shipped_at"),
        F.min(F.when(F.col("status") == "completed", F.col("u"))).alias("completed_at"))
    def hours(c: str) -> Column:
        return (F.unix_micros(c) - F.unix_micros("placed_at")) / 3.6e9

    return firsts.where(F.col("shipped_at").isNotNull() | F.col("completed_at").isNotNull()) \
        .select("order_id", "placed_at", "shipped_at", "completed_at",
                hours("shipped_at").alias("hours_to_ship"),
                hours("completed_at").alias("hours_to_complete"))


def change_counts(changes: DataFrame, key: str) -> DataFrame:
    keyed = changes.select(trim_spaces(key).alias(key), BATCH_COL) \
        .where(F.col(key).isNotNull() & (F.col(key) != ""))
    return keyed.groupBy(key).agg(
        F.count(F.lit(1)).alias("change_rows"), F.countDistinct(BATCH_COL).alias("batches"),
        F.min(BATCH_COL).alias("first_batch"), F.max(BATCH_COL).alias("last_batch"))


def price_history(products: DataFrame, contract: DatasetContract) -> DataFrame:
    norm = normalize(products, contract).select("product_id", "updated_at", "price") \
        .where(F.col("product_id").isNotNull() & F.col("price").isNotNull()
               & F.col("updated_at").isNotNull()).distinct()
    order = Window.partitionBy("product_id").orderBy("updated_at", "price")
    prev = F.lag("price").over(order)
    return norm.select("product_id", "updated_at", "price", prev.alias("previous_price"),
                       (F.col("price") - prev).cast("decimal(12,2)").alias("change"))
