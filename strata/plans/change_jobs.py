"""Runnable jobs on the weekly change batches: undoing one, erasing customers,
and reading or comparing the states that the loads left.

Like those in ``jobs``, each takes ``(spark, source_dir)``, builds the layers it
needs in a fresh workspace and returns its result as a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contracts import change_path
from ..operators.states import changed_rows, with_valid_version
from . import gold, incremental, reports, stages
from .erasure import erase_customers as erase
from .jobs import SCD2_TRACKED
from .shop import SILVER_COLUMNS, ShopRun


def load_batches(run: ShopRun, dataset: str) -> DataFrame:
    """Load the extract and all change batches onto bronze; returns the changes."""
    run.bronze([dataset])
    changes = incremental.read_changes(run.spark, change_path(run.source_dir, dataset))
    incremental.apply_change_batches(run.spark, run.lake, run.registry.get(dataset), changes,
                                     run.run_id, run.run_time)
    return changes


def monthly_revenue(orders: DataFrame) -> DataFrame:
    facts = orders.withColumn("date_key", gold.date_key("order_timestamp"))
    return reports.revenue_by_month(facts, gold.dim_date(orders))


def undo_order_batch(spark: SparkSession, source_dir: str, batch: int = 7) -> DataFrame:
    """Undo one weekly order batch after all were loaded; monthly revenue before and after."""
    run = ShopRun(spark, source_dir, "undo")
    contract, changes = run.registry.get("orders"), load_batches(run, "orders")
    run.silver(["orders"])
    kept = run.lake.path("reports", "revenue_before_undo")
    monthly_revenue(run.silver_table("orders")).withColumnRenamed("revenue", "revenue_before").write.parquet(kept)
    incremental.undo_batch(run.spark, run.lake, contract, changes, batch, run.run_id, run.run_time)
    run.silver(["orders"])
    after = monthly_revenue(run.silver_table("orders")).withColumnRenamed("revenue", "revenue_after")
    return run.spark.read.parquet(kept).join(after, ["year", "month"], "full") \
        .select("year", "month", "revenue_before", "revenue_after")


def erase_customers(spark: SparkSession, source_dir: str, batch: int = 12) -> DataFrame:
    """Erase customers from every layer, keeping their orders.  The customers of
    one change batch stand in for those who asked for it."""
    run = ShopRun(spark, source_dir, "erase")
    run.gold(("dim_customer", "fact_orders"))
    requests = run.spark.read.parquet(change_path(source_dir, "customers")).where(F.col("batch_id") == batch)
    rows = erase(run.spark, run.lake, run.registry.get("customers"), requests, run.run_id, run.run_time)
    return run.frame(rows, "table_name string, rows_affected bigint, rows_left bigint")


def silver_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which silver customers and orders the weekly batches added, changed or removed."""
    run = ShopRun(spark, source_dir, "feed")

    def feed(dataset: str, key: str) -> DataFrame:
        load_batches(run, dataset)
        before, after = (stages.silver_at(run.spark, run.lake, run.registry.get(dataset), load) for load in (0, None))
        return changed_rows(before, after, key, SILVER_COLUMNS[dataset]) \
            .select(F.lit(dataset).alias("dataset"), "record_key", "change_type", "changed_columns")

    return feed("customers", "customer_id").unionByName(feed("orders", "order_id"))


def fact_orders_at_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each silver order with its customer's place of residence when it was placed."""
    run = ShopRun(spark, source_dir, "order-time")
    load_batches(run, "orders")
    orders = stages.silver_at(run.spark, run.lake, run.registry.get("orders")) \
        .select("order_id", "customer_id", "order_timestamp", "order_total")
    changes = incremental.read_changes(run.spark, change_path(source_dir, "customers"))
    valid = incremental.valid_per_load(incremental.with_batch_zero(run.source("customers"), changes),
                                       run.registry.get("customers"))
    return with_valid_version(orders, incremental.scd2_history(valid, "customer_id", SCD2_TRACKED),
                              "customer_id", "order_timestamp", ["city", "state", "country"])


def bronze_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each weekly load changed in bronze customers and orders, and the size
    and newest change of every stored version."""
    run = ShopRun(spark, source_dir, "versions")
    return reduce(DataFrame.unionByName, [
        incremental.version_history(run.spark, run.lake, run.registry.get(d), load_batches(run, d))
        for d in ("customers", "orders")])
