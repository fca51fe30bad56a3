"""One pipeline run over the shop extracts in a source folder.

``ShopRun`` opens a job session and a fresh workspace under the cluster's
shared folder, and builds as many layers as a job needs: bronze, silver,
gold.  Jobs in ``strata.plans.jobs`` use it and return result DataFrames.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contracts import Registry, shop_registry
from ..session import job_session, new_workspace
from ..sources.layers import Lakehouse
from . import stages
from .gold import GOLD_TABLES, silver_inputs

SILVER_COLUMNS = {
    "customers": ["customer_id", "first_name", "last_name", "email", "city", "state",
                  "country", "signup_date", "updated_at"],
    "products": ["product_id", "product_name", "category", "price", "created_at",
                 "updated_at", "attributes", "tags"],
    "orders": ["order_id", "customer_id", "order_timestamp", "status", "order_total",
               "updated_at"],
    "order_items": ["order_item_id", "order_id", "product_id", "quantity", "unit_price",
                    "line_total"],
    "payments": ["payment_id", "order_id", "payment_method", "payment_status", "amount",
                 "payment_timestamp"],
}
LINEAGE = ["ingestion_timestamp", "source_file", "pipeline_run_id"]


class ShopRun:
    def __init__(self, spark: SparkSession, source_dir: str, label: str = "run",
                 lake: Lakehouse | None = None, registry: Registry | None = None,
                 run_id: str | None = None, run_time: datetime | None = None) -> None:
        self.caller = spark
        self.spark = job_session(spark)
        self.source_dir = source_dir.rstrip("/")
        self.lake = lake or Lakehouse(new_workspace(spark, label), fresh=True)
        self.registry = registry or shop_registry(self.source_dir)
        self.run_id = run_id or stages.new_run_id()
        self.run_time = run_time or stages.utc_now()
        self.loads: dict[str, stages.LoadResult] = {}
        self.metrics: dict[str, dict[str, int]] = {}

    def source(self, dataset: str) -> DataFrame:
        """The raw extract of a dataset, as delivered."""
        c = self.registry.get(dataset)
        return self.spark.read.format(c.source_format).load(c.source_path)

    def bronze(self, datasets: list[str] | None = None) -> list[stages.LoadResult]:
        results = stages.run_bronze(self.spark, self.lake, self.registry, self.run_id,
                                    self.run_time, datasets)
        self.loads.update({r.dataset: r for r in results})
        return results

    def bronze_stage(self, datasets: list[str] | None = None) -> list[stages.LoadResult]:
        """Bronze as a recorded stage: one run record, SUCCESS or FAILED."""
        def work(session: SparkSession) -> list[stages.LoadResult]:
            return stages.run_bronze(session, self.lake, self.registry, self.run_id,
                                     self.run_time, datasets)
        results = stages.run_stage(self.spark, self.lake, self.run_id, "bronze", work)
        self.loads.update({r.dataset: r for r in results})
        return results

    def silver(self, datasets: list[str] | None = None) -> dict[str, dict[str, int]]:
        names = datasets or self.registry.names()
        todo = [n for n in names if n not in self.loads]
        if todo:
            self.bronze(todo)
        metrics = stages.run_silver(self.spark, self.lake, self.registry, self.run_id,
                                    self.run_time, names)
        self.metrics.update(metrics)
        return metrics

    def silver_table(self, dataset: str, lineage: bool = False) -> DataFrame:
        cols = SILVER_COLUMNS[dataset] + (LINEAGE if lineage else [])
        return self.lake.silver(self.spark, dataset).select(*cols)

    def silver_tables(self, datasets: list[str]) -> dict[str, DataFrame]:
        missing = [d for d in datasets if d not in self.metrics]
        if missing:
            self.silver(missing)
        return {d: self.silver_table(d) for d in datasets}

    def gold(self, tables: tuple[str, ...] = GOLD_TABLES) -> dict[str, DataFrame]:
        """Build the requested gold tables (all five by default) and the silver
        tables they need, and return them read back from storage."""
        missing = [d for d in silver_inputs(tables) if d not in self.metrics]
        if missing:
            self.silver(missing)
        self.gold_counts = stages.build_gold(self.spark, self.lake, tables)
        return {t: self.lake.gold(self.spark, t) for t in tables}

    def frame(self, rows: list[tuple], schema: str) -> DataFrame:
        return self.spark.createDataFrame(rows, schema)

    def quarantine_table(self, dataset: str) -> DataFrame:
        key = self.registry.get(dataset).primary_key
        record_key = F.col(key[0]) if len(key) == 1 else F.concat_ws("|", *key)
        return self.lake.quarantine(self.spark, dataset).select(
            F.lit(dataset).alias("dataset"), record_key.cast("string").alias("record_key"),
            "failed_rule", "validation_timestamp")
