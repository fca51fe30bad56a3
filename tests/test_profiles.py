"""Estimates stay within their stated error against exact counts, and the
profiles count every row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import jobs
from strata.plans.shop import ShopRun


@pytest.fixture(scope="module")
def orders(spark, sample_dir):
    run = ShopRun(spark, sample_dir, "profile-tests")
    return run.silver_tables(["orders"])["orders"]


def test_distinct_customers_estimate(spark, sample_dir, orders):
    exact = {(r[0], r[1]): r[2] for r in orders.groupBy(
        F.year("order_timestamp"), F.month("order_timestamp")).agg(
        F.countDistinct("customer_id")).collect()}
    got = {(r[0], r[1]): r[2] for r in
           jobs.approx_distinct_customers_by_month(spark, sample_dir).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n < 1000:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_quantiles_have_rank_error_within_one_percent(spark, sample_dir, orders):
    got = jobs.approx_order_total_quantiles(spark, sample_dir).collect()
    totals = {}
    for r in orders.where(F.col("order_total").isNotNull()).select(
            F.year("order_timestamp").alias("y"), "order_total").collect():
        totals.setdefault(r["y"], []).append(r["order_total"])
    for r in got:
        values = sorted(totals[r["year"]])
        n = len(values)
        below = sum(v < r["order_total_estimate"] for v in values)
        at_or_below = sum(v <= r["order_total_estimate"] for v in values)
        target = r["q"] * n
        assert below - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_frequent_products(spark, sample_dir):
    items = spark.read.parquet(f"{sample_dir}/shop_order_items.parquet")
    ids = items.select(F.btrim("product_id", F.lit(" ")).alias("p")) \
        .where(F.col("p").isNotNull() & (F.col("p") != ""))
    n = ids.count()
    exact = {r[0]: r[1] for r in ids.groupBy("p").count().collect()}
    got = {r[0]: r[1] for r in jobs.approx_top_products(spark, sample_dir).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[p] >= 0.009 * n and abs(c - exact[p]) <= 0.001 * n
               for p, c in got.items())


def test_column_profile(spark, sample_dir):
    got = {(r["table_name"], r["column_name"]): r for r in
           jobs.approx_column_profile(spark, sample_dir).collect()}
    close = 0
    for table in ("shop_customers", "shop_orders"):
        df = spark.read.parquet(f"{sample_dir}/{table}.parquet")
        for c in df.columns:
            exact = df.select(c).where(F.col(c).isNotNull()).distinct().count()
            row = got[(table, c)]
            assert row["rows"] == df.count()
            assert row["null_rows"] == df.where(F.col(c).isNull()).count()
            close += abs(row["distinct_estimate"] - exact) <= 0.05 * max(exact, 1)
    assert close >= 0.95 * 15


def test_null_rate_profile(spark, sample_dir):
    got = {(r["table_name"], r["column_name"]): r for r in
           jobs.null_rate_profile(spark, sample_dir).collect()}
    df = spark.read.parquet(f"{sample_dir}/shop_customers.parquet")
    blank = df.where(F.btrim("email", F.lit(" ")) == "").count()
    assert got[("shop_customers", "email")]["blank_rows"] == blank
    assert got[("shop_payments", "amount")]["blank_rows"] == 0
    assert len(got) == 9 + 8 + 6 + 6 + 6 + 10 + 7


def test_freshness(spark, sample_dir):
    got = {r["dataset"]: r for r in jobs.freshness_report(spark, sample_dir).collect()}
    pay = spark.read.parquet(f"{sample_dir}/shop_payments.parquet")
    assert got["payments"]["rows"] == pay.count()
    assert got["payments"]["missing_rows"] == pay.where(
        F.col("payment_timestamp").isNull()).count()
    r = got["customers"]
    assert r["lag_hours"] == pytest.approx(
        (r["latest_change"].__class__(2026, 4, 1) - r["latest_change"]).total_seconds() / 3600)
