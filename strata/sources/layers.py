"""Layer tables of one lakehouse: bronze, validated (silver + quarantine), gold
and the state tables (load log with high-water marks, run history).

Bronze is upserted by rewriting, so a table is never read and overwritten in
place.  A dataset that is upserted is split into parts by a hash of its key.
A load writes the parts that it changes to a new version folder, or only its own
rows, which wait there until they are merged into the parts together with those
of other loads.  Whoever reads a version sees its waiting rows upserted.  A load
becomes visible only when a row naming all its folders is appended to the load log.
A stopped write therefore leaves nothing visible, and every version stays
readable by its load id.  Silver and quarantine are the two partitions of one
validated table written in a single pass; gold tables are overwritten.
"""

from __future__ import annotations

import json
import re
import threading
import time
import uuid
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, LongType, StringType, StructField, \
    StructType, TimestampType
from pyspark.sql.utils import AnalysisException

from ..operators.upsert import upsert_by_key
from ..session import in_parallel

OUTCOME_COL = "outcome"
VALID = "valid"
QUARANTINED = "quarantined"
PART_COL = "_part"
STEP_COL = "_step"

# What a version is: a load; the same rows after waiting ones were merged; one that
# leaves out the load whose id it carries; or one after which no earlier version can
# be read any more.
LOADED, MERGED, UNDONE, ERASED = "loaded", "merged", "undone", "erased"

LOAD_LOG_SCHEMA = StructType([
    StructField("dataset", StringType(), False),
    StructField("load_id", LongType(), False),
    StructField("paths", ArrayType(StringType(), False), False),
    StructField("table_schema", StringType(), True),
    StructField("kind", StringType(), False),
    StructField("waiting", ArrayType(StringType(), False), True),
    StructField("upsert_key", ArrayType(StringType(), False), True),
    StructField("recency", StringType(), True),
    StructField("rows_written", LongType(), True),
    StructField("high_water_mark", TimestampType(), True),
    StructField("mark_number", DecimalType(38, 12), True),
    StructField("mark_type", StringType(), True),
    StructField("pipeline_run_id", StringType(), True),
    StructField("commit_seq", LongType(), False),
    StructField("committed_at", TimestampType(), False),
])

RUN_HISTORY_SCHEMA = StructType([
    StructField("pipeline_run_id", StringType(), False),
    StructField("stage", StringType(), False),
    StructField("status", StringType(), False),
    StructField("started_at", TimestampType(), False),
    StructField("finished_at", TimestampType(), False),
    StructField("duration_seconds", DoubleType(), False),
    StructField("error", StringType(), True),
])


class LayerMissing(RuntimeError):
    """A stage's input table has not been written yet."""


@dataclass(frozen=True)
class Version:
    """One committed state of a bronze table: the folders that hold its rows, and
    those of later loads whose rows wait to be upserted onto them by ``key``."""

    load_id: int
    paths: tuple[str, ...]
    schema: StructType | None = None
    kind: str = LOADED
    waiting: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    recency: str | None = None

    def part_paths(self) -> dict[int, str]:
        return {part_in(p): p for p in self.paths if f"/{PART_COL}=" in p}

    def waiting_in(self, parts: list[int] | None = None) -> list[str]:
        """The waiting folders of some parts.  A version that is not split has no
        parts of its own, so all of them belong together."""
        split = parts is not None and self.part_paths()
        return [p for p in self.waiting if not split or part_in(p) in parts]


def part_in(folder: str) -> int:
    return int(folder.rsplit("=", 1)[1])


def part_of(key: tuple[str, ...], parts: int) -> Column:
    """The part that holds a row's key.  Equal keys share one; rows without a
    whole key match nothing, so they count as part 0 or any other."""
    return F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in key]), F.lit(parts)).cast("int")


class Lakehouse:
    """Table locations under one root folder (any Hadoop URI).

    Commits and schemas written through this object are remembered, so the
    usual flow does not re-read the load log; a new object (for example after
    a restart) reads it from storage.
    """

    def __init__(self, root: str, fresh: bool = False) -> None:
        self.root = root
        # A fresh lakehouse was created empty by this process: nothing is
        # committed that this object has not seen.
        self.fresh = fresh
        self._versions: dict[str, list[Version]] | None = {} if fresh else None
        self._schemas: dict[str, StructType] = {}
        self._written: set[str] = set()
        self._lock = threading.Lock()

    def __repr__(self) -> str:
        return f"Lakehouse({self.root!r})"

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    # ---- state tables -------------------------------------------------
    @property
    def load_log_path(self) -> str:
        return self.path("state", "loads")

    @property
    def run_history_path(self) -> str:
        return self.path("state", "run_history")

    def load_log(self, spark: SparkSession) -> DataFrame:
        return _read_or_empty(spark, self.load_log_path, LOAD_LOG_SCHEMA)

    def run_history(self, spark: SparkSession) -> DataFrame:
        return _read_or_empty(spark, self.run_history_path, RUN_HISTORY_SCHEMA)

    def _append(self, spark: SparkSession, table: str, rows: list[tuple],
                schema: StructType) -> None:
        """Append rows to a log table as a folder of their own: appends from
        concurrent jobs never share a temporary folder, and each append
        appears whole or not at all."""
        folder = f"{table}/part-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)

    def append_run_record(self, spark: SparkSession, run_id: str, stage: str, status: str,
                          started: datetime, finished: datetime,
                          error: str | None = None) -> None:
        row = (run_id, stage, status, started, finished,
               max(0.0, (finished - started).total_seconds()), error)
        self._append(spark, self.run_history_path, [row], RUN_HISTORY_SCHEMA)

    # ---- bronze -------------------------------------------------------
    def new_bronze_version(self, dataset: str, load_id: int) -> str:
        path = self.path("bronze", dataset, f"load-{load_id:06d}-{uuid.uuid4().hex[:8]}")
        self._written.add(path)
        return path

    def written_parts(self, spark: SparkSession, path: str, schema: StructType) -> dict[int, str]:
        """The parts that a version folder holds, with their folders."""
        files = spark.read.schema(schema).parquet(path).inputFiles()
        parts = {int(m[1]) for m in (re.search(rf"/{PART_COL}=(\d+)/[^/]*$", f) for f in files) if m}
        return {p: f"{path}/{PART_COL}={p}" for p in sorted(parts)}

    def commit_bronze(self, spark: SparkSession, dataset: str, version: Version, run_id: str,
                      rows_written: int | None = None, mark: object = None, mark_type: str | None = None) -> None:
        """Make a bronze version current by appending it to the load log, with
        its high-water mark, a time or a number."""
        number = Decimal(str(mark)) if mark is not None and not isinstance(mark, datetime) else None
        self._commit(spark, [(version, dataset, rows_written, mark if number is None else None, number,
                              mark_type if mark is not None else None)], run_id)

    def commit_versions(self, spark: SparkSession, entries: list[tuple[str, int, str]],
                        run_id: str) -> None:
        """Make several written versions current at once: their log rows are
        appended in one file, so either all or none become visible."""
        self._commit(spark, [(Version(int(load_id), (path,)), name, None, None, None, None)
                             for name, load_id, path in entries], run_id)

    def _commit(self, spark: SparkSession, entries: list[tuple], run_id: str) -> None:
        seq, now = time.time_ns(), datetime.now()
        self.versions(spark, entries[0][1])  # read the log before it grows
        self._append(spark, self.load_log_path, [
            (name, v.load_id, list(v.paths), v.schema.json() if v.schema else None, v.kind, list(v.waiting),
             list(v.key), v.recency, *rest, run_id, seq, now)
            for v, name, *rest in entries], LOAD_LOG_SCHEMA)
        with self._lock:
            for v, name, *_ in entries:
                self._versions.setdefault(name, []).append(v)

    def versions(self, spark: SparkSession, dataset: str) -> list[Version]:
        """A dataset's committed versions, oldest first.  The log is read once per
        object (one row per load, naming at most one folder per part); later
        commits update the copy."""
        with self._lock:
            if self._versions is None:
                self._versions = {}
                for r in self.load_log(spark).orderBy("commit_seq").collect():
                    schema = StructType.fromJson(json.loads(r["table_schema"])) if r["table_schema"] else None
                    self._versions.setdefault(r["dataset"], []).append(
                        Version(r["load_id"], tuple(r["paths"]), schema, r["kind"], tuple(r["waiting"] or ()),
                                tuple(r["upsert_key"] or ()), r["recency"]))
            return list(self._versions.get(dataset, ()))

    def committed_loads(self, spark: SparkSession, dataset: str) -> list[int]:
        """Load ids committed for a dataset."""
        return sorted({v.load_id for v in self.versions(spark, dataset)})

    def readable_versions(self, spark: SparkSession, dataset: str) -> list[Version]:
        """The versions since rows were last erased from the dataset."""
        versions = self.versions(spark, dataset)
        return versions[max((i for i, v in enumerate(versions) if v.kind == ERASED), default=0):]

    def read_version(self, spark: SparkSession, version: Version, parts: list[int] | None = None,
                     later: DataFrame | None = None) -> DataFrame:
        """The rows of a version, or of some of its parts, with waiting rows upserted.
        A version that is not split is always read whole.  ``later`` are rows of further
        batches, numbered after those that wait, to be upserted in the same pass."""
        stored, waiting = self._read_parts(spark, version, parts), version.waiting_in(parts)
        if not waiting and later is None:
            return stored
        schema = StructType([*version.schema.fields, StructField(STEP_COL, LongType())])
        batches = [spark.read.schema(schema).parquet(*waiting)] if waiting else []
        if later is not None:
            batches.append(later.select(*schema.names))
        return upsert_by_key(stored, reduce(DataFrame.unionByName, batches), version.key,
                             recency=version.recency, step=STEP_COL)

    def _read_parts(self, spark: SparkSession, version: Version, parts: list[int] | None) -> DataFrame:
        paths = list(version.paths)
        held = version.part_paths()
        if parts is not None and held:
            paths = [held[p] for p in parts if p in held]
        if not paths:
            return spark.createDataFrame([], version.schema)
        reader = spark.read if version.schema is None else spark.read.schema(version.schema)
        return reader.parquet(*paths)

    def bronze(self, spark: SparkSession, dataset: str, load_id: int | None = None) -> DataFrame:
        """The current bronze table, or its state right after the load ``load_id``."""
        versions = [v for v in self.readable_versions(spark, dataset)
                    if load_id is None or v.load_id == load_id and v.kind != UNDONE]
        if not versions:
            raise LayerMissing(f"bronze table '{dataset}' has not been loaded" if load_id is None
                               else f"bronze table '{dataset}' has no version {load_id}")
        return self.read_version(spark, versions[-1])

    def has_bronze(self, spark: SparkSession, dataset: str) -> bool:
        return bool(self.versions(spark, dataset))

    def forget_versions(self, spark: SparkSession, dataset: str) -> list[str]:
        """Empty all folders of a dataset that no readable version uses, those of
        loads that were never committed included.

        Only folders that this object wrote are emptied.  The paths of others are
        returned, for their owner to remove."""
        versions = self.versions(spark, dataset)
        schema = versions[-1].schema
        stale = {p for v in versions for p in (*v.paths, *v.waiting)}
        home = self.path("bronze", dataset) + "/"
        for folder in [f for f in self._written if f.startswith(home)]:
            stale.update(self.written_parts(spark, folder, schema).values())
        stale -= {p for v in self.readable_versions(spark, dataset) for p in (*v.paths, *v.waiting)}
        own = {p for p in stale if p.split(f"/{PART_COL}=")[0] in self._written}
        empty = spark.createDataFrame([], schema)
        in_parallel([lambda p=p: empty.write.mode("overwrite").parquet(p) for p in sorted(own)])
        return sorted(stale - own)

    # ---- silver and quarantine -----------------------------------------
    def validated_path(self, dataset: str) -> str:
        return self.path("validated", dataset)

    def validated(self, spark: SparkSession, dataset: str,
                  schema: StructType | None = None) -> DataFrame:
        path = self.validated_path(dataset)
        try:
            schema = schema or self._schemas.get(dataset)
            if schema is not None:
                return spark.read.schema(schema).parquet(path)
            try:
                return spark.read.parquet(path)
            except AnalysisException:
                # An empty table keeps its schema beside the (absent) data.
                text = spark.read.text(f"{path}/_schema").first()
                schema = StructType.fromJson(json.loads(text[0]))
                return spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            raise LayerMissing(f"silver table '{dataset}' has not been written") from exc

    def remember_validated_schema(self, dataset: str, schema: StructType) -> None:
        self._schemas[dataset] = schema

    def silver(self, spark: SparkSession, dataset: str,
               schema: StructType | None = None) -> DataFrame:
        df = self.validated(spark, dataset, schema)
        return (df.where(F.col(OUTCOME_COL) == VALID)
                .drop(OUTCOME_COL, "failed_rule", "validation_timestamp"))

    def quarantine(self, spark: SparkSession, dataset: str,
                   schema: StructType | None = None) -> DataFrame:
        df = self.validated(spark, dataset, schema)
        return df.where(F.col(OUTCOME_COL) == QUARANTINED).drop(OUTCOME_COL)

    # ---- gold -----------------------------------------------------------
    def gold_path(self, table: str) -> str:
        return self.path("gold", table)

    def gold(self, spark: SparkSession, table: str) -> DataFrame:
        try:
            return spark.read.parquet(self.gold_path(table))
        except AnalysisException as exc:
            raise LayerMissing(f"gold table '{table}' has not been written") from exc


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
