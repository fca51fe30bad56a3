"""Plan shape: built-in expressions only, top-k without a global sort, hash
aggregation (not sort-based) for the first-row check."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from strata.operators.normalize import normalize
from strata.operators.upsert import upsert_by_key
from strata.operators.validate import tag_rows
from strata.plans import jobs, reports, stages
from strata.plans.shop import ShopRun
from strata.session import job_session


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def run(spark, sample_dir):
    r = ShopRun(spark, sample_dir, "plans")
    r.gold()
    return r


def test_validation_uses_hash_aggregation_and_no_python(run):
    contract = run.registry.get("order_items")
    df = tag_rows(normalize(run.lake.bronze(run.spark, "order_items"), contract), contract)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert "EvalPython" not in plan


def test_top_customers_is_a_top_k(run):
    g = {t: run.lake.gold(run.spark, t) for t in ("fact_orders", "dim_customer")}
    plan = reports.top_customers(g["fact_orders"], g["dim_customer"]) \
        ._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_reports_stay_on_the_jvm(spark, sample_dir):
    for job in (jobs.revenue_by_month, jobs.order_status_history, jobs.null_rate_profile):
        assert "EvalPython" not in plan_of(job(spark, sample_dir))


def test_report_filters_reach_the_scan(run):
    orders = run.lake.silver(run.spark, "orders")
    plan = orders._jdf.queryExecution().sparkPlan().toString()
    assert "PartitionFilters: [isnotnull(outcome" in plan


def test_record_order_is_not_carried_into_silver(spark):
    from strata.plans.shop import ShopRun
    from tests.conftest import data_dir
    run = ShopRun(spark, data_dir("sf0.001"), "silver-columns")
    run.silver(["products"])
    assert "_record_order" not in run.lake.silver(run.spark, "products").columns


def test_large_change_batches_are_hashed_not_sorted(spark):
    session = job_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    stored, batch = (session.range(a, b).select(F.col("id").cast("string").alias("k"), F.lit(v).alias("v"))
                     for a, b, v in ((0, 2000, "old"), (1900, 2100, "new")))
    merged = upsert_by_key(stored, batch, ["k"])
    assert sorted(r["v"] for r in merged.collect()) == ["new"] * 200 + ["old"] * 1900
    final = plan_of(merged).split("== Initial Plan ==")[0]
    kinds = dict(re.findall(r"(\w+Join) .*(LeftOuter|LeftSemi)", final))  # the joins that read stored rows
    assert set(kinds) == {"ShuffledHashJoin"}


def test_silver_of_a_load_is_planned_without_shuffling_rows(run):
    for dataset in ("customers", "order_items"):
        silver = stages.silver_at(run.spark, run.lake, run.registry.get(dataset))
        assert "Exchange hashpartitioning" not in plan_of(silver)
        assert silver.count() == run.silver_table(dataset).count()
