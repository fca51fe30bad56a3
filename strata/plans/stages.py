"""Stage jobs: bronze ingest, silver refine, gold build, and the full flow.

Each stage reads its input tables, writes its outputs and records one run
record, SUCCESS or FAILED (the error is raised again).  Counts are taken
while writing (``DataFrame.observe``), so no table is scanned twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ..contracts import ContractError, DatasetContract, Registry
from ..functions.text import cast_value
from ..operators.normalize import normalize
from ..operators.upsert import upsert_by_key
from ..operators.validate import METRIC_NAMES, TAGS_COL, failed_rule, metric_columns, repeated_keys, tag_rows
from ..session import in_parallel, job_session
from ..sources.layers import LOADED, MERGED, OUTCOME_COL, PART_COL, QUARANTINED, STEP_COL, VALID, Lakehouse, \
    Version, part_in, part_of
from ..sources.readers import ORDER_COL, read_contract_source
from . import gold

STAGES = ("bronze", "silver", "gold")

# So many folders of waiting rows are merged even if more loads follow at once.
MOST_WAITING = 400

# So many repeated keys are sent to every executor, which saves shuffling the rows.
MOST_REPEATED = 1_000_000


def new_run_id() -> str:
    return f"run-{uuid.uuid4().hex[:12]}"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


@dataclass(frozen=True)
class LoadResult:
    dataset: str
    load_id: int
    rows_read: int
    rows_written: int
    high_water_mark: datetime | int | float | None


def add_lineage(df: DataFrame, run_id: str, run_time: datetime) -> DataFrame:
    """Bronze lineage: ingestion time (the run time), source file, run id."""
    cols = [c for c in df.columns if c not in ("_source_file", ORDER_COL)]
    return df.select(*cols,
                     F.lit(run_time).cast("timestamp").alias("ingestion_timestamp"),
                     F.col("_source_file").alias("source_file"),
                     F.lit(run_id).alias("pipeline_run_id"),
                     F.col(ORDER_COL))


def mark_of(frame: DataFrame, contract: DatasetContract) -> tuple[Column, str | None]:
    """The largest value of the contract's incremental column in a load, and its
    type.  Text is read as the type that the contract casts it to, or as a time."""
    name = contract.incremental_column if contract.incremental else None
    if name is None or name not in frame.columns:
        return F.lit(None).cast("timestamp"), None
    value, kind = F.col(name), frame.schema[name].dataType
    if isinstance(kind, StringType):
        value = cast_value(value, kind, contract.casts.get(name, "timestamp"), contract.fractions)
        kind = frame.select(value.alias(name)).schema[name].dataType
    if isinstance(kind, NumericType):
        return F.max(value), kind.simpleString()
    return F.max(value.try_cast("timestamp")), "timestamp"


def load_bronze_frame(spark: SparkSession, lake: Lakehouse, contract: DatasetContract,
                      frame: DataFrame, load_id: int, run_id: str,
                      run_time: datetime, stats: dict[str, Any] | None = None,
                      merge: bool = True) -> LoadResult:
    """Write one load of ``frame`` (source rows with ``_source_file`` and
    ``_record_order``) to bronze: keyed upsert for incremental datasets that
    already hold rows, otherwise the rows as they are.  ``stats`` (rows read
    ``n``, the ``mark`` and the ``parts`` touched) may be passed when they were
    measured already.  With ``merge=False`` the rows of an upsert are stored and
    committed but wait for ``merge_waiting``, so that the table is rewritten once
    for many loads."""
    mark, mark_type = mark_of(frame, contract)
    measures = [F.count(F.lit(1)).alias("n"), mark.alias("mark")]
    split = contract.incremental and contract.primary_key
    batch = add_lineage(frame, run_id, run_time)
    if split and lake.has_bronze(spark, contract.name):
        stats = stats if stats is not None else frame.agg(
            *measures, F.collect_set(part_of(contract.primary_key, contract.parts)).alias("parts")).first().asDict()
        current, rows_read = lake.versions(spark, contract.name)[-1], int(stats["n"])
        if merge:
            version, rows_written = upsert_version(spark, lake, contract, current, batch, stats["parts"], load_id)
        else:
            version = add_waiting(spark, lake, contract, current, batch, stats["parts"], load_id)
            rows_written = rows_read
    else:
        # A plain load writes the batch as is: one pass counts and marks it.
        path = lake.new_bronze_version(contract.name, load_id)
        obs = Observation(f"bronze_{contract.name}_{load_id}_{uuid.uuid4().hex[:6]}")
        if split:
            parted = batch.withColumn(PART_COL, part_of(contract.primary_key, contract.parts))
            parted.observe(obs, *measures).write.partitionBy(PART_COL).parquet(path)
            paths = list(lake.written_parts(spark, path, batch.schema).values())
        else:
            spread(batch, spark).observe(obs, *measures).write.parquet(path)
            paths = [path]
        version, stats = Version(load_id, tuple(paths), batch.schema), obs.get
        rows_read = rows_written = int(stats["n"])
    mark = stats.get("mark")
    lake.commit_bronze(spark, contract.name, version, run_id, rows_written, mark, mark_type)
    if len(version.waiting) >= MOST_WAITING:
        merge_waiting(spark, lake, contract, run_id)
    return LoadResult(contract.name, load_id, rows_read, rows_written, mark)


def upsert_version(spark: SparkSession, lake: Lakehouse, contract: DatasetContract, version: Version,
                   batch: DataFrame, parts: list[int], load_id: int) -> tuple[Version, int]:
    """Upsert a batch onto a stored version, without committing the result.

    ``parts`` are those that hold the batch's keys.  Only they are read and
    written; the folders of all others are taken over.  Returns the new version
    and the number of rows written."""
    if not parts:
        return replace(version, load_id=load_id, kind=LOADED), 0
    merged = upsert_by_key(lake.read_version(spark, version, sorted(parts)), batch, contract.primary_key,
                           recency=contract.incremental_column or "updated_at")
    return write_parts(spark, lake, contract, version, merged, parts, load_id)


def add_waiting(spark: SparkSession, lake: Lakehouse, contract: DatasetContract, version: Version,
                batch: DataFrame, parts: list[int], load_id: int) -> Version:
    """Store a batch's rows beside a version, without committing the result: they
    count as upserted onto it, after the rows that wait there already."""
    if not parts:
        return replace(version, load_id=load_id, kind=LOADED)
    path = lake.new_bronze_version(contract.name, load_id)
    step = len(lake.versions(spark, contract.name))
    (batch.select(*version.schema.names, F.lit(step).cast("bigint").alias(STEP_COL),
                  part_of(contract.primary_key, contract.parts).alias(PART_COL))
     .write.partitionBy(PART_COL).parquet(path))
    return replace(version, load_id=load_id, kind=LOADED, key=tuple(contract.primary_key),
                   recency=contract.incremental_column or "updated_at",
                   waiting=(*version.waiting, *(f"{path}/{PART_COL}={p}" for p in sorted(parts))))


def merge_waiting(spark: SparkSession, lake: Lakehouse, contract: DatasetContract, run_id: str) -> None:
    """Upsert all waiting rows onto the parts that hold their keys, in one pass."""
    version = lake.versions(spark, contract.name)[-1]
    parts = sorted({part_in(p) for p in version.waiting})
    if parts:
        merged, rows = write_parts(spark, lake, contract, version, lake.read_version(spark, version, parts),
                                   parts, version.load_id)
        lake.commit_bronze(spark, contract.name, replace(merged, kind=MERGED), run_id, rows)


def write_parts(spark: SparkSession, lake: Lakehouse, contract: DatasetContract, version: Version,
                rows: DataFrame, parts: list[int], load_id: int) -> tuple[Version, int]:
    """Write new contents of some parts of a stored version to a folder of their own."""
    path = lake.new_bronze_version(contract.name, load_id)
    obs = Observation(f"bronze_{contract.name}_{load_id}_{uuid.uuid4().hex[:6]}")
    (rows.withColumn(PART_COL, part_of(contract.primary_key, contract.parts))
     .observe(obs, F.count(F.lit(1)).alias("rows")).write.partitionBy(PART_COL).parquet(path))
    held = {p: folder for p, folder in version.part_paths().items() if p not in parts}
    held |= lake.written_parts(spark, path, version.schema)
    done = set(version.waiting_in(parts))
    return replace(version, load_id=load_id, kind=LOADED, paths=tuple(held[p] for p in sorted(held)),
                   waiting=tuple(p for p in version.waiting if p not in done)), int(obs.get["rows"])


def spread(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Spread a source read in fewer tasks than the cluster runs at once (a
    small extract in one or two files) over that many tasks, so the bronze
    table and every later stage read it in parallel.  Larger sources already
    have enough splits and are written as they are read, without a shuffle.
    The record order was captured at the scan, so it is unaffected."""
    slots = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def check_sources(spark: SparkSession, contracts: list[DatasetContract]) -> None:
    """Fail before any write if a contract is incomplete or its source is absent."""
    for c in contracts:
        if not c.source_path:
            raise ContractError(f"dataset '{c.name}' has no source path")
        if c.incremental and not c.primary_key:
            raise ContractError(f"dataset '{c.name}' is upserted but has no key")
        read_contract_source(spark, c).schema  # analysis resolves the path


def run_bronze(spark: SparkSession, lake: Lakehouse, registry: Registry, run_id: str,
               run_time: datetime, datasets: list[str] | None = None) -> list[LoadResult]:
    contracts = registry.select(datasets)
    check_sources(spark, contracts)
    return in_parallel([
        (lambda c=c: load_bronze_frame(spark, lake, c, read_contract_source(spark, c, 0), 0,
                                       run_id, run_time))
        for c in contracts])


def validated_frame(bronze: DataFrame, contract: DatasetContract, run_id: str,
                    run_time: datetime, repeated: DataFrame | None = None) -> DataFrame:
    """Normalised bronze rows tagged and labelled valid or quarantined.

    Quarantined rows carry ``failed_rule``, the validation time and this run's
    id; valid rows keep the bronze lineage.  The record order has served its purpose
    once duplicates are found, so it is neither shuffled with the rows nor kept.
    """
    tagged = tag_rows(normalize(bronze, contract), contract, repeated=repeated).drop(ORDER_COL)
    return with_outcome(tagged, run_id, run_time)


def with_outcome(tagged: DataFrame, run_id: str, run_time: datetime) -> DataFrame:
    bad = F.size(TAGS_COL) > 0
    cols = [c for c in tagged.columns if c not in (TAGS_COL, "pipeline_run_id")]
    run_col = [F.when(bad, F.lit(run_id)).otherwise(F.col("pipeline_run_id"))
               .alias("pipeline_run_id")] if "pipeline_run_id" in tagged.columns else []
    ordered = []
    for c in cols:
        ordered.append(F.col(c))
        if c == "source_file":
            ordered.extend(run_col)
    if "source_file" not in cols:
        ordered.extend(run_col)
    return tagged.select(
        *ordered,
        F.when(bad, failed_rule()).alias("failed_rule"),
        F.when(bad, F.lit(run_time).cast("timestamp")).alias("validation_timestamp"),
        F.when(bad, F.lit(QUARANTINED)).otherwise(F.lit(VALID)).alias(OUTCOME_COL),
        F.col(TAGS_COL))


def silver_at(spark: SparkSession, lake: Lakehouse, contract: DatasetContract,
              load_id: int | None = None) -> DataFrame:
    """The silver rows that bronze gives now, or gave right after a load, as a
    plan: only the repeated keys are written, so that no row is shuffled to find them."""
    rows = normalize(lake.bronze(spark, contract.name, load_id), contract)
    repeated = None
    if contract.primary_key:
        path = lake.path("repeated_keys", f"{contract.name}-{uuid.uuid4().hex[:8]}")
        found = repeated_keys(rows, contract.primary_key)
        found.write.parquet(path)
        repeated = spark.read.schema(found.schema).parquet(path)
        if repeated.count() <= MOST_REPEATED:
            repeated = F.broadcast(repeated)
    tagged = tag_rows(rows, contract, repeated=repeated)
    return tagged.where(F.size(TAGS_COL) == 0).drop(TAGS_COL)


def refine(spark: SparkSession, lake: Lakehouse, contract: DatasetContract, run_id: str,
           run_time: datetime, bronze: DataFrame | None = None) -> dict[str, int]:
    """Silver refine of one dataset: one pass writes silver and quarantine (the
    two partitions of the validated table) and returns the six quality counts.

    Repeated keys are found first, from the keys alone.  They are few, so the rows
    are then validated where they are read."""
    source = bronze if bronze is not None else lake.bronze(spark, contract.name)
    if not contract.primary_key:
        return write_validated(spark, lake, contract, validated_frame(source, contract, run_id, run_time))
    repeated = repeated_keys(normalize(source, contract), contract.primary_key).persist()
    try:
        few = repeated.count() <= MOST_REPEATED
        return write_validated(spark, lake, contract, validated_frame(
            source, contract, run_id, run_time, F.broadcast(repeated) if few else repeated))
    finally:
        repeated.unpersist()


def write_validated(spark: SparkSession, lake: Lakehouse, contract: DatasetContract,
                    labelled: DataFrame) -> dict[str, int]:
    """Write labelled rows as silver and quarantine; returns the six quality counts."""
    obs = Observation(f"quality_{contract.name}_{uuid.uuid4().hex[:6]}")
    observed = labelled.observe(obs, *metric_columns()).drop(TAGS_COL)
    path = lake.validated_path(contract.name)
    observed.write.mode("overwrite").partitionBy(OUTCOME_COL).parquet(path)
    lake.remember_validated_schema(contract.name, observed.schema)
    metrics = {k: int(obs.get.get(k) or 0) for k in METRIC_NAMES}
    if metrics["input_rows"] == 0:
        # No data files were written; keep the schema so the empty table reads.
        spark.createDataFrame([(observed.schema.json(),)], "schema string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/_schema")
    return metrics


def run_silver(spark: SparkSession, lake: Lakehouse, registry: Registry, run_id: str,
               run_time: datetime,
               datasets: list[str] | None = None) -> dict[str, dict[str, int]]:
    contracts = registry.select(datasets)
    # Every input must exist and every contract must fit its table before
    # anything is written (planning the validation resolves all columns).
    inputs = {c.name: lake.bronze(spark, c.name) for c in contracts}
    for c in contracts:
        validated_frame(inputs[c.name].limit(0), c, run_id, run_time).schema
    results = in_parallel([
        (lambda c=c: refine(spark, lake, c, run_id, run_time, inputs[c.name]))
        for c in contracts])
    return {c.name: r for c, r in zip(contracts, results)}


def build_gold(spark: SparkSession, lake: Lakehouse,
               tables_wanted: tuple[str, ...] = gold.GOLD_TABLES) -> dict[str, int]:
    """Rebuild gold tables (all five by default) from silver, register them as
    views and return each table's row count.  Fails before writing if an
    input is missing."""
    needed = gold.silver_inputs(tables_wanted)
    silver = {name: lake.silver(spark, name) for name in needed}
    tables = gold.star_tables(silver, tables_wanted)
    def write(name: str, df: DataFrame) -> int:
        obs = Observation(f"gold_{name}_{uuid.uuid4().hex[:6]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")) \
            .write.mode("overwrite").parquet(lake.gold_path(name))
        return int(obs.get["rows"])

    counts = in_parallel([(lambda n=n, d=d: write(n, d)) for n, d in tables.items()])
    expose_gold(spark, lake, tuple(tables))
    return dict(zip(tables, counts))


def expose_gold(spark: SparkSession, lake: Lakehouse,
                names: tuple[str, ...] = gold.GOLD_TABLES) -> None:
    for name in names:
        lake.gold(spark, name).createOrReplaceTempView(name)


def run_stage(spark: SparkSession, lake: Lakehouse, run_id: str, stage: str,
              work: Callable[[SparkSession], Any]) -> Any:
    """Run one stage in its own session and append its run record, success or
    failure alike; a failure is raised again after it is recorded."""
    started = datetime.now(timezone.utc)
    session = job_session(spark)
    try:
        result = work(session)
    except BaseException as exc:
        lake.append_run_record(spark, run_id, stage, "FAILED", started,
                               datetime.now(timezone.utc), f"{type(exc).__name__}: {exc}")
        raise
    finally:
        for view in session.catalog.listTables():
            if view.isTemporary:
                session.catalog.dropTempView(view.name)
    lake.append_run_record(spark, run_id, stage, "SUCCESS", started, datetime.now(timezone.utc))
    return result


def run_medallion(spark: SparkSession, lake: Lakehouse, registry: Registry,
                  run_id: str | None = None, run_time: datetime | None = None,
                  stage: str = "all", datasets: list[str] | None = None) -> dict[str, Any]:
    """The whole flow as one entry point: bronze, silver and gold, or one stage."""
    if stage not in (*STAGES, "all"):
        raise ValueError(f"unknown stage '{stage}'")
    run_id = run_id or new_run_id()
    run_time = run_time or utc_now()
    registry.select(datasets)  # unknown names fail before any work
    results: dict[str, Any] = {}
    if stage in ("bronze", "all"):
        results["bronze"] = run_stage(spark, lake, run_id, "bronze", lambda s: run_bronze(
            s, lake, registry, run_id, run_time, datasets))
    if stage in ("silver", "all"):
        results["silver"] = run_stage(spark, lake, run_id, "silver", lambda s: run_silver(
            s, lake, registry, run_id, run_time, datasets))
    if stage in ("gold", "all"):
        results["gold"] = run_stage(spark, lake, run_id, "gold",
                                    lambda s: build_gold_and_reports(s, lake))
        expose_gold(spark, lake)  # the stage's own session took its views with it
    return results


def build_gold_and_reports(spark: SparkSession, lake: Lakehouse) -> dict[str, int]:
    """Gold tables, then the two headline reports written beside them."""
    counts = build_gold(spark, lake)
    write_reports(spark, lake)
    return counts


def write_reports(spark: SparkSession, lake: Lakehouse) -> None:
    from . import reports
    facts, dates = lake.gold(spark, "fact_orders"), lake.gold(spark, "dim_date")
    customers = lake.gold(spark, "dim_customer")
    in_parallel([
        lambda: reports.revenue_by_month(facts, dates).write.mode("overwrite")
        .parquet(lake.path("reports", "revenue_by_month")),
        lambda: reports.top_customers(facts, customers).write.mode("overwrite")
        .parquet(lake.path("reports", "top_customers"))])
