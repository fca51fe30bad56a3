"""Runnable jobs over a folder of shop extracts.

Every job takes ``(spark, source_dir)``, runs the layers it needs from the raw
extracts (writing bronze, silver and gold tables in a fresh workspace under
the cluster's shared folder) and returns its result as a DataFrame.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contracts import ContractError, QualityRule, change_path
from ..functions.text import parse_timestamp
from ..operators.dedupe import first_rows
from ..operators.normalize import normalize
from ..sources import readers
from ..sources.layers import Lakehouse
from ..sources.readers import read_contract_source
from . import gold, incremental, layout, profiling, reports, sql_reports, stages
from .shop import LINEAGE, SILVER_COLUMNS, ShopRun

DATASETS = ["customers", "products", "orders", "order_items", "payments"]


# ---- bronze, silver, quality ---------------------------------------------------

def bronze_ingest_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the five extracts into bronze with lineage; one row per dataset with
    rows read, rows in bronze afterwards and the high-water mark."""
    run = ShopRun(spark, source_dir, "bronze")
    results = run.bronze_stage()
    rows = [(r.dataset, r.rows_read, r.rows_written, r.high_water_mark) for r in results]
    return run.frame(rows, "dataset string, rows_read bigint, rows_written bigint, "
                           "high_water_mark timestamp")


def _silver_job(dataset: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        run = ShopRun(spark, source_dir, f"silver-{dataset}")
        run.silver([dataset])
        return run.silver_table(dataset, lineage=True)
    job.__name__ = f"silver_refine_{dataset}"
    job.__doc__ = (f"Normalise and validate bronze {dataset} into silver, quarantining "
                   f"failing rows with their reasons; returns the silver rows.")
    return job


silver_refine_customers = _silver_job("customers")
silver_refine_products = _silver_job("products")
silver_refine_orders = _silver_job("orders")
silver_refine_order_items = _silver_job("order_items")
silver_refine_payments = _silver_job("payments")


def quarantine_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every failing bronze row of the five datasets with its key and reasons."""
    run = ShopRun(spark, source_dir, "quarantine")
    run.silver(DATASETS)
    return reduce(DataFrame.unionByName, [run.quarantine_table(d) for d in DATASETS])


def quality_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six validation counts per dataset, taken while silver is written."""
    run = ShopRun(spark, source_dir, "quality")
    metrics = run.silver(DATASETS)
    rows = [(d, *[metrics[d][k] for k in ("input_rows", "valid_rows", "invalid_rows",
                                          "duplicate_rows", "null_failures",
                                          "rule_failures")]) for d in DATASETS]
    return run.frame(rows, "dataset string, input_rows bigint, valid_rows bigint, "
                           "invalid_rows bigint, duplicate_rows bigint, "
                           "null_failures bigint, rule_failures bigint")


def quarantine_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined rows per dataset and failure tag."""
    rows = quarantine_rows(spark, source_dir)
    tags = rows.select("dataset", F.explode(F.split("failed_rule", ";")).alias("tag"))
    return tags.groupBy("dataset", "tag").agg(F.count(F.lit(1)).alias("failed_rows"))


# ---- gold --------------------------------------------------------------------------

def gold_star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the five gold tables from silver and register them by name in the
    caller's session; one row per table with its size."""
    run = ShopRun(spark, source_dir, "gold")
    run.gold()
    stages.expose_gold(spark, run.lake)
    rows = [(name, count) for name, count in run.gold_counts.items()]
    return run.frame(rows, "table_name string, row_count bigint")


def gold_sql_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the headline reports as SQL over the gold tables, which the caller can
    then query by name; one row per result row, with its position and values as text."""
    run = ShopRun(spark, source_dir, "sql-reports")
    run.gold()
    stages.expose_gold(spark, run.lake)
    return sql_reports.run_sql_reports(run.spark, run.lake, {
        "revenue_by_month": sql_reports.REVENUE_BY_MONTH, "top_customers": sql_reports.TOP_CUSTOMERS})


def _gold_table_job(table: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        run = ShopRun(spark, source_dir, table)
        return run.gold((table,))[table]
    job.__name__ = table
    job.__doc__ = f"Build the gold table {table} from the raw extracts."
    return job


dim_customer = _gold_table_job("dim_customer")
dim_product = _gold_table_job("dim_product")
dim_date = _gold_table_job("dim_date")
fact_orders = _gold_table_job("fact_orders")
fact_order_items = _gold_table_job("fact_order_items")


# Gold tables of the order reports; line reports also need the product side.
ORDER_STAR = ("dim_customer", "dim_date", "fact_orders")


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue over gold fact orders, end to end from the raw extracts."""
    g = ShopRun(spark, source_dir, "revenue").gold(ORDER_STAR)
    return reports.revenue_by_month(g["fact_orders"], g["dim_date"])


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the largest lifetime revenue."""
    g = ShopRun(spark, source_dir, "top-customers").gold(ORDER_STAR)
    return reports.top_customers(g["fact_orders"], g["dim_customer"])


def average_order_value_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue, average and largest order per month of placement."""
    g = ShopRun(spark, source_dir, "aov").gold(ORDER_STAR)
    return reports.average_order_value_by_month(g["fact_orders"], g["dim_date"])


def daily_revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per order date with running totals overall and month to date."""
    g = ShopRun(spark, source_dir, "daily").gold(ORDER_STAR)
    return reports.daily_revenue_running_total(g["fact_orders"], g["dim_date"])


def revenue_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line revenue, lines and units per product category and order month."""
    g = ShopRun(spark, source_dir, "category").gold(
        ("dim_product", "dim_date", "fact_orders", "fact_order_items"))
    return reports.revenue_by_category_month(g["fact_order_items"], g["dim_product"],
                                             g["fact_orders"], g["dim_date"])


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three products with the most line revenue in each category."""
    g = ShopRun(spark, source_dir, "top-products").gold(("dim_product", "fact_order_items"))
    return reports.top_products_per_category(g["fact_order_items"], g["dim_product"])


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue, first and last order and cancellations per customer."""
    g = ShopRun(spark, source_dir, "customer-summary").gold(ORDER_STAR)
    return reports.customer_order_summary(g["dim_customer"], g["fact_orders"])


def revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with orders, orders and revenue per customer country and state."""
    g = ShopRun(spark, source_dir, "state").gold(ORDER_STAR)
    return reports.revenue_by_state(g["fact_orders"], g["dim_customer"])


# ---- silver reports ------------------------------------------------------------------

def _silver(spark: SparkSession, source_dir: str, label: str,
            datasets: list[str]) -> tuple[ShopRun, dict[str, DataFrame]]:
    run = ShopRun(spark, source_dir, label)
    return run, run.silver_tables(datasets)


def order_status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders and their totals per month of placement and status."""
    _, s = _silver(spark, source_dir, "status-month", ["orders"])
    return reports.order_status_by_month(s["orders"])


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each payment method's share of payments and of the amount paid."""
    _, s = _silver(spark, source_dir, "method-mix", ["payments"])
    return reports.payment_method_mix(s["payments"])


def refund_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of payments refunded, per month of payment."""
    _, s = _silver(spark, source_dir, "refunds", ["payments"])
    return reports.refund_rate_by_month(s["payments"])


def new_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """New silver customers per signup month, with a running total."""
    _, s = _silver(spark, source_dir, "new-customers", ["customers"])
    return reports.new_customers_by_month(s["customers"])


def email_domain_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers per e-mail domain."""
    _, s = _silver(spark, source_dir, "domains", ["customers"])
    return reports.email_domain_counts(s["customers"])


def duplicate_emails_across_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-mail addresses held by several customer ids, as merge candidates."""
    _, s = _silver(spark, source_dir, "shared-emails", ["customers"])
    return reports.duplicate_emails_across_ids(s["customers"])


def signup_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each signup-month cohort ordering in each later month."""
    _, s = _silver(spark, source_dir, "cohorts", ["customers", "orders"])
    return reports.signup_cohort_retention(s["customers"], s["orders"])


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders have each number of order lines."""
    _, s = _silver(spark, source_dir, "baskets", ["orders", "order_items"])
    return reports.basket_size_distribution(s["orders"], s["order_items"])


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers who never placed a silver order."""
    _, s = _silver(spark, source_dir, "no-orders", ["customers", "orders"])
    return reports.customers_without_orders(s["customers"], s["orders"])


def payment_delay_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes from order to paid payment, per order month and method."""
    _, s = _silver(spark, source_dir, "payment-delay", ["orders", "payments"])
    return reports.payment_delay_stats(s["orders"], s["payments"])


def orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders whose customer is quarantined or unknown."""
    run, s = _silver(spark, source_dir, "orphan-orders", ["customers", "orders"])
    return reports.orphan_orders(s["orders"], s["customers"], run.source("customers"))


def orphan_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver order lines pointing to no silver order or product."""
    _, s = _silver(spark, source_dir, "orphan-items", ["orders", "products", "order_items"])
    return reports.orphan_order_items(s["order_items"], s["orders"], s["products"])


def unpaid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders without a payment whose status is 'paid'."""
    _, s = _silver(spark, source_dir, "unpaid", ["orders", "payments"])
    return reports.unpaid_orders(s["orders"], s["payments"])


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each paid order's total against the amounts paid and refunded."""
    _, s = _silver(spark, source_dir, "reconcile", ["orders", "payments"])
    return reports.payment_reconciliation(s["orders"], s["payments"])


def order_items_total_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's stated total against the sum of its lines."""
    _, s = _silver(spark, source_dir, "items-total", ["orders", "order_items"])
    return reports.order_items_total_check(s["orders"], s["order_items"])


def line_total_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose total is not quantity times unit price."""
    _, s = _silver(spark, source_dir, "line-total", ["order_items"])
    return reports.line_total_check(s["order_items"])


def referential_integrity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan rates of the four foreign-key relations between silver tables."""
    _, s = _silver(spark, source_dir, "integrity", DATASETS)
    return reports.referential_integrity_summary(s)



# ---- incremental loads ---------------------------------------------------------

BRONZE_COLUMNS = {d: SILVER_COLUMNS[d] + LINEAGE for d in ("customers", "orders")}


def _apply_all_batches(run: ShopRun, dataset: str) -> list:
    """Load the extract, then every change batch in order, onto bronze."""
    run.bronze([dataset])
    changes = incremental.read_changes(run.spark, change_path(run.source_dir, dataset))
    return incremental.apply_change_batches(run.spark, run.lake, run.registry.get(dataset),
                                            changes, run.run_id, run.run_time)


def bronze_upsert_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze customers after the twelve weekly change batches, applied in order."""
    run = ShopRun(spark, source_dir, "upsert-customers")
    _apply_all_batches(run, "customers")
    return run.lake.bronze(run.spark, "customers").select(*BRONZE_COLUMNS["customers"])


def bronze_upsert_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze orders after the twelve weekly change batches, applied in order."""
    run = ShopRun(spark, source_dir, "upsert-orders")
    _apply_all_batches(run, "orders")
    return run.lake.bronze(run.spark, "orders").select(*BRONZE_COLUMNS["orders"])


def incremental_resume_after_stop(spark: SparkSession, source_dir: str,
                                  committed: int = 5) -> DataFrame:
    """Customer batches stop after ``committed`` batches, with the next batch
    written but not committed; a restart with a new view of the workspace
    finds the committed batches in the load log and applies only the rest."""
    first = ShopRun(spark, source_dir, "resume")
    first.bronze(["customers"])
    contract = first.registry.get("customers")
    changes = incremental.read_changes(first.spark, change_path(source_dir, "customers"))
    numbers = incremental.batch_numbers(changes)
    incremental.apply_change_batches(first.spark, first.lake, contract, changes,
                                     first.run_id, first.run_time, numbers[:committed])
    if committed < len(numbers):
        incremental.stage_uncommitted_batch(first.spark, first.lake, contract, changes,
                                            numbers[committed], first.run_id, first.run_time)
    restarted = ShopRun(spark, source_dir, lake=Lakehouse(first.lake.root))
    incremental.apply_change_batches(restarted.spark, restarted.lake, contract, changes,
                                     restarted.run_id, restarted.run_time)
    return restarted.lake.bronze(restarted.spark, "customers") \
        .select(*BRONZE_COLUMNS["customers"])


def watermark_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-water marks after the three incremental extracts and all batches."""
    run = ShopRun(spark, source_dir, "marks")
    run.bronze(["customers", "products", "orders"])
    for dataset in ("customers", "orders"):
        changes = incremental.read_changes(run.spark, change_path(source_dir, dataset))
        incremental.apply_change_batches(run.spark, run.lake, run.registry.get(dataset),
                                         changes, run.run_id, run.run_time)
    return incremental.watermark_state(run.spark, run.lake).select("dataset", "high_water_mark", "marks_recorded")


def read_past_mark(spark: SparkSession, source_dir: str, through_batch: int = 6) -> DataFrame:
    """Order change rows newer than the mark of batches 1..through_batch."""
    run = ShopRun(spark, source_dir, "past-mark")
    changes = run.spark.read.parquet(change_path(source_dir, "orders"))
    mark = changes.where(F.col("batch_id") <= through_batch) \
        .agg(F.max(parse_timestamp("updated_at"))).first()[0]
    return incremental.rows_past_mark(changes, mark)


def silver_customers_after_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers refined from bronze after all twelve change batches."""
    run = ShopRun(spark, source_dir, "silver-after")
    _apply_all_batches(run, "customers")
    run.silver(["customers"])
    return run.silver_table("customers", lineage=True)


def revenue_by_month_after_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue once the order change batches are merged and refined."""
    run = ShopRun(spark, source_dir, "revenue-after")
    _apply_all_batches(run, "orders")
    run.silver(["customers", "orders"])
    customers = run.silver_table("customers")
    orders = run.silver_table("orders")
    facts = gold.fact_orders(orders, gold.dim_customer(customers))
    return reports.revenue_by_month(facts, gold.dim_date(orders))


def _history_rows(run: ShopRun, dataset: str) -> DataFrame:
    extract = run.source(dataset)
    changes = incremental.read_changes(run.spark, change_path(run.source_dir, dataset))
    return incremental.with_batch_zero(extract, changes)


def late_update_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change rows older than a version of their key already known."""
    run = ShopRun(spark, source_dir, "late")
    return incremental.late_rows(_history_rows(run, "customers"), "customer_id",
                                 "customers").unionByName(
        incremental.late_rows(_history_rows(run, "orders"), "order_id", "orders"))


def latest_customer_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's newest record over the extract and all batches."""
    run = ShopRun(spark, source_dir, "latest")
    return incremental.latest_state(_history_rows(run, "customers"),
                                    run.registry.get("customers"), "customer_id",
                                    SILVER_COLUMNS["customers"])


def scd2_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 customer versions with validity intervals."""
    run = ShopRun(spark, source_dir, "scd2")
    valid = incremental.valid_per_load(_history_rows(run, "customers"),
                                       run.registry.get("customers"))
    return incremental.scd2_history(valid, "customer_id", SCD2_TRACKED)


SCD2_TRACKED = ["first_name", "last_name", "email", "city", "state", "country"]


def customer_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each customer appears in the weekly change batches."""
    run = ShopRun(spark, source_dir, "change-counts")
    changes = run.spark.read.parquet(change_path(source_dir, "customers"))
    return incremental.change_counts(changes, "customer_id")


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's sequence of statuses over the extract and the batches."""
    run = ShopRun(spark, source_dir, "status-history")
    return incremental.status_history(_history_rows(run, "orders"))


def order_fulfilment_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from placement to the first shipped and completed states."""
    run = ShopRun(spark, source_dir, "fulfilment")
    return incremental.fulfilment_times(run.source("orders"), _history_rows(run, "orders"))


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's price changes over its feed versions."""
    run = ShopRun(spark, source_dir, "price-history")
    return incremental.price_history(run.source("products"), run.registry.get("products"))


# ---- profiles ---------------------------------------------------------------------

RAW_TABLES = {"shop_customers": "customers", "shop_products": "products",
              "shop_orders": "orders", "shop_order_items": "order_items",
              "shop_payments": "payments"}


def _raw_tables(run: ShopRun, with_changes: bool) -> dict[str, DataFrame]:
    tables = {name: run.source(d) for name, d in RAW_TABLES.items()}
    if with_changes:
        tables["customer_updates"] = run.spark.read.parquet(
            change_path(run.source_dir, "customers"))
        tables["order_updates"] = run.spark.read.parquet(change_path(run.source_dir, "orders"))
    return tables


def null_rate_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and blank counts of every column of the seven raw tables."""
    run = ShopRun(spark, source_dir, "null-rates")
    return reduce(DataFrame.unionByName, [profiling.null_rate_profile(n, df)
                                          for n, df in _raw_tables(run, True).items()])


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact row and NULL counts and estimated distinct values per column."""
    run = ShopRun(spark, source_dir, "column-profile")
    return reduce(DataFrame.unionByName, [profiling.approx_column_profile(n, df)
                                          for n, df in _raw_tables(run, False).items()])


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys held by several rows of an extract: exact repeats or conflicts."""
    run = ShopRun(spark, source_dir, "duplicate-keys")
    parts = [profiling.duplicate_keys(d, run.source(d), run.registry.get(d).primary_key[0])
             for d in DATASETS]
    return reduce(DataFrame.unionByName, parts)


def freshness_report(spark: SparkSession, source_dir: str,
                     as_of: str = "2026-04-01 00:00:00") -> DataFrame:
    """Newest change per dataset and its lag behind a reference time."""
    run = ShopRun(spark, source_dir, "freshness")
    t = _raw_tables(run, True)
    parts = [
        profiling.freshness("customers", [profiling.change_times(t["shop_customers"],
                                                                 "updated_at"),
                                          profiling.change_times(t["customer_updates"],
                                                                 "updated_at")], as_of),
        profiling.freshness("products", [profiling.change_times(t["shop_products"],
                                                                "updated_at")], as_of),
        profiling.freshness("orders", [profiling.change_times(t["shop_orders"], "updated_at"),
                                       profiling.change_times(t["order_updates"],
                                                              "updated_at")], as_of),
        profiling.freshness("payments", [profiling.change_times(t["shop_payments"],
                                                                "payment_timestamp")], as_of),
    ]
    return reduce(DataFrame.unionByName, parts)


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month."""
    _, s = _silver(spark, source_dir, "approx-distinct", ["orders"])
    return profiling.approx_distinct_by_month(s["orders"])


def approx_order_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile order totals per year."""
    _, s = _silver(spark, source_dir, "quantiles", ["orders"])
    return profiling.approx_quantiles(s["orders"])


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least one percent of all order lines, with line counts."""
    run = ShopRun(spark, source_dir, "frequent-products")
    return profiling.frequent_products(run.source("order_items"))


def dedupe_on_columns(spark: SparkSession, source_dir: str,
                      columns: tuple[str, ...] = ("customer_id", "email")) -> DataFrame:
    """Normalised customers, first row (source order) of each combination of
    the declared columns."""
    run = ShopRun(spark, source_dir, "dedupe")
    contract = run.registry.get("customers")
    rows = normalize(read_contract_source(run.spark, contract), contract)
    return first_rows(rows, columns).select(*SILVER_COLUMNS["customers"])


def partitioned_silver_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders written partitioned by order date; rows per partition, read
    back from the written table.  The newest date is also read on its own, as a
    date-bounded reader does, and must hold the same rows."""
    run, s = _silver(spark, source_dir, "partitioned", ["orders"])
    path = run.lake.path("partitioned", "orders")
    layout.write_by_date(s["orders"], "order_timestamp", "order_date", path)
    counts = layout.rows_per_partition(run.spark, path, "order_date")
    newest = counts.where("order_date IS NOT NULL").orderBy(F.desc("order_date")).first()
    if newest is not None:
        alone = layout.read_dates(run.spark, path, "order_date", str(newest["order_date"])).count()
        if alone != newest["rows"]:
            raise RuntimeError(f"{newest['order_date']} holds {newest['rows']} rows, but {alone} were read")
    return counts


def source_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns, row count and the first twenty rows of the order extract."""
    run = ShopRun(spark, source_dir, "preview")
    c = run.registry.get("orders")
    return readers.source_preview(run.spark, c.source_path, c.source_format)




# ---- whole flow, reruns and run history ---------------------------------------------

RUN_COLUMNS = ["pipeline_run_id", "stage", "status", "started_at", "finished_at",
               "duration_seconds"]


def medallion_full_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze, silver and gold for all datasets plus both reports, each stage in
    its own session and recorded; returns this run's stage records."""
    run = ShopRun(spark, source_dir, "medallion")
    stages.run_medallion(run.spark, run.lake, run.registry, run.run_id, run.run_time)
    stages.expose_gold(spark, run.lake)
    return run.lake.run_history(run.spark).where(F.col("pipeline_run_id") == run.run_id) \
        .orderBy("started_at").select("stage", "status", "pipeline_run_id", "started_at",
                                      "finished_at", "duration_seconds")


class StopRequested(RuntimeError):
    """Raised to stop a run part way, as an interrupted job would."""


def rerun_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """A first run stops during gold after writing one gold table; the whole
    flow then runs again from the start in the same workspace.  Returns the
    size of every table afterwards."""
    first = ShopRun(spark, source_dir, "rerun")
    stages.run_medallion(first.spark, first.lake, first.registry, first.run_id,
                         first.run_time, stage="bronze")
    stages.run_medallion(first.spark, first.lake, first.registry, first.run_id,
                         first.run_time, stage="silver")

    def partial_gold(session: SparkSession) -> None:
        silver_customers = first.lake.silver(session, "customers")
        gold.dim_customer(silver_customers).write.mode("overwrite") \
            .parquet(first.lake.gold_path("dim_customer"))
        raise StopRequested("stopped after writing dim_customer")

    try:
        stages.run_stage(first.spark, first.lake, first.run_id, "gold", partial_gold)
    except StopRequested:
        pass
    again = ShopRun(spark, source_dir, lake=first.lake)
    stages.run_medallion(again.spark, again.lake, again.registry, again.run_id,
                         again.run_time)
    return table_sizes(again)


def table_sizes(run: ShopRun) -> DataFrame:
    """Row counts of every bronze, silver, quarantine and gold table."""
    parts = []
    for d in DATASETS:
        parts.append(run.lake.bronze(run.spark, d).select(F.lit(f"bronze_{d}").alias("t")))
        parts.append(run.lake.silver(run.spark, d).select(F.lit(f"silver_{d}").alias("t")))
        parts.append(run.lake.quarantine(run.spark, d)
                     .select(F.lit(f"quarantine_{d}").alias("t")))
    for t in gold.GOLD_TABLES:
        parts.append(run.lake.gold(run.spark, t).select(F.lit(t).alias("t")))
    rows = reduce(DataFrame.unionByName, parts).groupBy("t").agg(
        F.count(F.lit(1)).alias("row_count"))
    names = run.frame([(f"{z}_{d}",) for d in DATASETS for z in ("bronze", "silver",
                                                                 "quarantine")]
                      + [(t,) for t in gold.GOLD_TABLES], "table_name string")
    return names.join(rows, names["table_name"] == rows["t"], "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three runs in one workspace: A succeeds, B's silver stage gets a rule on a
    missing column and fails (gold is not attempted), C succeeds.  Returns the
    run history, one record per stage attempt in the order appended."""
    base = ShopRun(spark, source_dir, "history")
    broken = base.registry.replace(replace(
        base.registry.get("orders"),
        quality_rules=base.registry.get("orders").quality_rules + (
            QualityRule("total_present", "no_such_column", "greater_than", 0),)))
    for registry in (base.registry, broken, base.registry):
        run = ShopRun(spark, source_dir, lake=base.lake, registry=registry)
        try:
            stages.run_medallion(run.spark, run.lake, run.registry, run.run_id, run.run_time)
        except ContractError:
            pass
    return base.lake.run_history(base.spark).orderBy("started_at").select(*RUN_COLUMNS)
