"""Structured Streaming over landed change batches.

Change batches land as Parquet files in a folder, in batch order.  Streams take
many files at once, as every micro-batch rewrites the state that it keeps.  Where a batch only counts as a whole (upserts,
validation, watermarks), its first file brings in all its files, which must
have landed by then, and the later ones change nothing.  Streams run until the folder is drained
(``availableNow``).  Progress lives in the stream checkpoint; writes made by
``foreachBatch`` are idempotent (a replayed micro-batch finds its batch
already committed, or overwrites its own partition), so a restart from the
checkpoint applies nothing twice.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..contracts import DatasetContract
from ..functions.text import parse_decimal, parse_timestamp, trim_spaces
from ..operators.normalize import normalize
from ..operators.validate import TAGS_COL, failed_rule, tag_rows
from ..plans.stages import load_bronze_frame, merge_waiting
from ..sources.layers import Lakehouse
from ..sources.readers import ORDER_COL, record_order

BATCH_COL = "batch_id"


def change_stream(spark: SparkSession, landing: str, schema: StructType,
                  files_per_trigger: int = 1000) -> DataFrame:
    """Stream of landed change rows with source file and record order."""
    return _with_order(spark.readStream.schema(schema)
                       .option("maxFilesPerTrigger", files_per_trigger)
                       .option("recursiveFileLookup", "true")
                       .parquet(landing))


def _with_order(raw: DataFrame) -> DataFrame:
    return raw.select("*", F.col("_metadata.file_path").alias("_source_file"),
                      record_order(F.col(BATCH_COL), "parquet").alias(ORDER_COL))


def landed(spark: SparkSession, landing: str, schema: StructType, batches: list[int]) -> DataFrame:
    """All rows of the given change batches.  A batch may be landed as several
    files, of which a micro-batch brings only some; its files must all be there
    when the first is streamed."""
    raw = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
    return _with_order(raw.where(F.col(BATCH_COL).isin(batches)))


def _run(stream: DataFrame, checkpoint: str, handler, output_mode: str = "append") -> None:
    query = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batches_in(df: DataFrame) -> list[int]:
    return sorted(r[0] for r in df.select(BATCH_COL).distinct().collect())


def stream_upserts(spark: SparkSession, lake: Lakehouse, contract: DatasetContract,
                   landing: str, schema: StructType, run_id: str, run_time: datetime,
                   checkpoint: str) -> None:
    """Upsert each arriving change batch onto bronze, in batch order, with its
    high-water mark.  A micro-batch whose batch is already in the load log (a
    replay after a restart) is skipped."""
    def handle(df: DataFrame, epoch: int) -> None:
        committed = set(lake.committed_loads(df.sparkSession, contract.name))
        last = max(committed) if committed else 0
        for b in batches_in(df):
            if b in committed:
                continue
            if b < last:
                raise RuntimeError(f"batch {b} arrived after batch {last}")
            frame = landed(df.sparkSession, landing, schema, [b]).drop(BATCH_COL)
            load_bronze_frame(df.sparkSession, lake, contract, frame, b, run_id, run_time, merge=False)
            last = b
    _run(change_stream(spark, landing, schema), checkpoint, handle)
    merge_waiting(spark, lake, contract, run_id)


# ---- latest order state and monthly revenue -----------------------------------

LATEST_COLUMNS = ["order_id", "status", "order_total", "updated_at", BATCH_COL,
                  "order_timestamp"]


def latest_order_versions(changes: DataFrame) -> DataFrame:
    """Reduce order change rows to one row per order: latest updated_at, then
    the later batch, then the larger status."""
    rows = changes.select(
        trim_spaces("order_id").alias("order_id"),
        F.lower(trim_spaces("status")).alias("status"),
        parse_decimal("order_total").alias("order_total"),
        parse_timestamp("updated_at").alias("updated_at"),
        F.col(BATCH_COL),
        parse_timestamp("order_timestamp").alias("order_timestamp"))
    rows = rows.where((F.col("order_id") != "") & F.col("updated_at").isNotNull())
    pick = F.struct("updated_at", BATCH_COL, "status",
                    F.struct(*[F.col(c) for c in LATEST_COLUMNS]).alias("row"))
    best = rows.groupBy("order_id").agg(F.max(pick).alias("p"))
    return best.select(*[F.col(f"p.row.{c}").alias(c) for c in LATEST_COLUMNS])


def newer(candidate: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of ``candidate`` that beat the current row of their order."""
    cur = current.select(F.col("order_id").alias("_id"),
                         F.struct("updated_at", BATCH_COL, "status").alias("_cur"))
    joined = candidate.join(cur, candidate["order_id"] == cur["_id"], "left")
    mine = F.struct("updated_at", BATCH_COL, "status")
    return joined.where(F.col("_cur").isNull() | (mine > F.col("_cur"))) \
        .drop("_id", "_cur")


def month_totals(versions: DataFrame, sign: int) -> DataFrame:
    valid = versions.where(F.col("order_timestamp").isNotNull()
                           & F.col("order_total").isNotNull())
    return valid.groupBy(F.year("order_timestamp").alias("year"),
                         F.month("order_timestamp").alias("month")).agg(
        (F.count(F.lit(1)) * sign).alias("orders"),
        (F.sum("order_total") * sign).cast("decimal(22,2)").alias("revenue"))


class VersionedTable:
    """A small table rewritten per micro-batch into a new folder; the current
    folder is recorded in the load log under its name."""

    def __init__(self, lake: Lakehouse, name: str) -> None:
        self.lake, self.name = lake, name

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return (self.lake.bronze(spark, self.name) if self.lake.has_bronze(spark, self.name)
                else spark.createDataFrame([], schema))

    def write(self, df: DataFrame, load_id: int) -> str:
        path = self.lake.new_bronze_version(self.name, load_id)
        df.write.parquet(path)
        return path

    def replace(self, spark: SparkSession, df: DataFrame, load_id: int, run_id: str) -> None:
        self.lake.commit_versions(spark, [(self.name, load_id, self.write(df, load_id))],
                                  run_id)


STATE_SCHEMA = ("order_id string, status string, order_total decimal(12,2), "
                "updated_at timestamp, batch_id bigint, order_timestamp timestamp")
MONTHS_SCHEMA = "year int, month int, orders bigint, revenue decimal(22,2)"


def stream_order_state(spark: SparkSession, lake: Lakehouse, landing: str, schema: StructType,
                       run_id: str, checkpoint: str, keep_months: bool = True) -> None:
    """Keep each order's latest version, and monthly revenue over those
    versions, up to date per micro-batch.

    Revenue is maintained by deltas: for the orders whose version changed, the
    old version's (month, total) is subtracted and the new one's added, so a
    micro-batch touches only the orders and months it changes."""
    state, months = VersionedTable(lake, "order_state"), VersionedTable(lake, "order_months")

    def handle(df: DataFrame, epoch: int) -> None:
        # A replayed micro-batch has the same epoch and the same rows, so the
        # epoch number is the load id that makes the write idempotent.
        s = df.sparkSession
        if epoch in set(lake.committed_loads(s, state.name)):
            return
        current = state.read(s, STATE_SCHEMA)
        changed = newer(latest_order_versions(df), current).cache()
        old = current.join(changed.select("order_id"), "order_id", "left_semi")
        load_id = epoch
        written = []
        if keep_months:
            delta = month_totals(changed, 1).unionByName(month_totals(old, -1))
            merged = months.read(s, MONTHS_SCHEMA).unionByName(delta) \
                .groupBy("year", "month").agg(F.sum("orders").cast("bigint").alias("orders"),
                                              F.sum("revenue").cast("decimal(22,2)")
                                              .alias("revenue")) \
                .where(F.col("orders") != 0)
            written.append((months.name, load_id, months.write(merged, load_id)))
        updated = current.join(changed.select("order_id"), "order_id", "left_anti") \
            .unionByName(changed.select(*LATEST_COLUMNS))
        written.append((state.name, load_id, state.write(updated, load_id)))
        # Both tables become current in one append to the load log.
        lake.commit_versions(s, written, run_id)
        changed.unpersist()

    _run(change_stream(spark, landing, schema), checkpoint, handle)


# ---- daily change counts with an event-time watermark ---------------------------

def stream_daily_changes(spark: SparkSession, lake: Lakehouse, landing: str,
                         schema: StructType, checkpoint: str, delay_days: int = 7,
                         run_id: str = "") -> None:
    """Count change rows per event day, dropping rows that arrive more than
    ``delay_days`` behind the largest event time of earlier change batches.

    The watermark is applied per change batch rather than by a stateful
    aggregation: in update mode a late row for an already evicted day window
    would re-create that window with a fresh count instead of being dropped.
    The largest event time so far is kept in a one-row table, the day counts
    in a table with one row per day; both become current in one commit keyed
    by the change batch.  A batch landed as several files is counted whole when
    its first file arrives, so later files and replays change nothing."""
    counts = VersionedTable(lake, "daily_changes")
    latest = VersionedTable(lake, "daily_changes_max")

    def handle(df: DataFrame, epoch: int) -> None:
        s = df.sparkSession
        for b in batches_in(df):
            if b not in lake.committed_loads(s, counts.name):
                count(landed(s, landing, schema, [b]), b)

    def count(changes: DataFrame, batch: int) -> None:
        s = changes.sparkSession
        times = changes.select(parse_timestamp("updated_at").alias("t")) \
            .where(F.col("t").isNotNull())
        seen = latest.read(s, "max_time timestamp").agg(F.max("max_time")).first()[0]
        kept = times if seen is None else times.where(
            F.col("t") >= F.lit(seen - timedelta(days=delay_days)))
        per_day = kept.groupBy(F.to_date("t").alias("day")) \
            .agg(F.count(F.lit(1)).alias("changes"))
        merged = counts.read(s, "day date, changes bigint").unionByName(per_day) \
            .groupBy("day").agg(F.sum("changes").cast("bigint").alias("changes"))
        batch_max = times.agg(F.max("t")).first()[0]
        new_max = max([t for t in (seen, batch_max) if t is not None], default=None)
        written = [(counts.name, batch, counts.write(merged, batch)),
                   (latest.name, batch, latest.write(
                       s.createDataFrame([(new_max,)], "max_time timestamp"), batch))]
        lake.commit_versions(s, written, run_id)

    _run(change_stream(spark, landing, schema), checkpoint, handle)


# ---- validation per arriving batch ---------------------------------------------------

def stream_validation(spark: SparkSession, lake: Lakehouse, contract: DatasetContract,
                      landing: str, schema: StructType, run_id: str, run_time: datetime,
                      checkpoint: str) -> None:
    """Validate each arriving batch on its own (duplicates judged within the
    batch) and write its valid and quarantined rows into the batch's own
    partition, so a replayed micro-batch overwrites rather than appends."""
    def handle(df: DataFrame, epoch: int) -> None:
        df = landed(df.sparkSession, landing, schema, batches_in(df))
        tagged = tag_rows(normalize(df, contract), _per_batch(contract))
        out = tagged.select(
            *[c for c in df.columns if not c.startswith("_")],
            F.when(F.size(TAGS_COL) > 0, failed_rule()).alias("failed_rule"),
            F.lit(run_time).cast("timestamp").alias("validation_timestamp"),
            F.when(F.size(TAGS_COL) > 0, "quarantined").otherwise("valid").alias("outcome"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("outcome", BATCH_COL).parquet(lake.path("stream_validated",
                                                                contract.name)))
    _run(change_stream(spark, landing, schema), checkpoint, handle)


def _per_batch(contract: DatasetContract) -> DatasetContract:
    return DatasetContract(
        name=contract.name, required_columns=contract.required_columns,
        primary_key=(BATCH_COL, *contract.primary_key), type_casts=contract.type_casts,
        lowercase_columns=contract.lowercase_columns, quality_rules=contract.quality_rules)


def failure_counts(lake: Lakehouse, spark: SparkSession, dataset: str) -> DataFrame:
    """Per tag: quarantined rows carrying it and batches where it occurs."""
    rows = spark.read.parquet(lake.path("stream_validated", dataset)) \
        .where(F.col("outcome") == "quarantined")
    tags = rows.select(BATCH_COL, F.explode(F.split("failed_rule", ";")).alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("failed_rows"),
                                   F.countDistinct(BATCH_COL).alias("batches"))


__all__ = ["change_stream", "stream_upserts", "stream_order_state", "stream_daily_changes",
           "stream_validation", "failure_counts"]
