"""A user's own dataset from its contract, and reports written as SQL."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.contracts import ContractError, contract_from_mapping
from strata.plans import reports, sql_reports
from strata.plans.onboarding import onboard
from strata.plans.shop import ShopRun
from strata.sources.layers import Lakehouse

# Sensor readings made up for the test: a repeated key, a bad time, a missing value.
READINGS = """sensor,taken_at,version,label
007,2024-05-01T10:00:00.123456,3,first
008,2024-05-01 10:00:01.5,12, padded
007,2024-05-02T00:00:00,4,repeated key
009,yesterday,5,bad time
010,2024-05-03T00:00:00.25,,
"""


def readings(**changes):
    folder = tempfile.mkdtemp(prefix="readings-")
    with open(f"{folder}/r.csv", "w", encoding="utf-8") as file:
        file.write(READINGS)
    return contract_from_mapping({
        "dataset_name": "readings", "source": {"path": folder, "format": "csv"}, "primary_key": ["sensor"],
        "required_columns": ["sensor", "taken_at"], "type_casts": {"taken_at": "timestamp", "version": "bigint"},
        "incremental": {"enabled": True, "column": "version"}} | changes)


@pytest.fixture
def lake():
    return Lakehouse(tempfile.mkdtemp(prefix="onboard-"))


def test_own_dataset_reaches_silver_with_fractions_and_zeros(spark, lake):
    loaded, counts = onboard(spark, lake, readings())
    assert (loaded.rows_read, loaded.high_water_mark) == (5, 12)
    assert (counts["input_rows"], counts["valid_rows"], counts["duplicate_rows"]) == (5, 3, 1)
    rows = {r.sensor: r for r in lake.silver(spark, "readings").withColumn("time", F.col("taken_at").cast("string"))
            .collect()}
    assert {s: r.time for s, r in rows.items()} == {
        "007": "2024-05-01 10:00:00.123456", "008": "2024-05-01 10:00:01.5", "010": "2024-05-03 00:00:00.25"}
    assert rows["008"].label == "padded" and rows["010"].version is None
    assert {(r.stage, r.status) for r in lake.run_history(spark).collect()} == {("bronze", "SUCCESS"), ("silver", "SUCCESS")}


def test_time_marks_keep_their_fraction(spark, lake):
    loaded, _ = onboard(spark, lake, readings(
        incremental={"enabled": True, "column": "taken_at"}, type_casts={}, required_columns=["sensor"]))
    assert loaded.high_water_mark == dt.datetime(2024, 5, 3, 0, 0, 0, 250000)


def test_contract_with_a_missing_column_fails_before_any_write(spark, lake):
    with pytest.raises(ContractError, match="pressure"):
        onboard(spark, lake, readings(required_columns=["sensor", "pressure"]))
    assert not lake.has_bronze(spark, "readings") and lake.run_history(spark).count() == 0


@pytest.fixture(scope="module")
def star(spark, sample_dir):
    run = ShopRun(spark, sample_dir, "sql-report-test")
    run.gold()
    return run


def test_sql_reports_equal_the_built_in_ones(spark, star):
    queries = {"top": sql_reports.TOP_CUSTOMERS, "months": sql_reports.REVENUE_BY_MONTH}
    rows = sql_reports.run_sql_reports(star.spark, star.lake, queries).collect()
    for name, expected in (
            ("months", reports.revenue_by_month(*(star.lake.gold(star.spark, t) for t in ("fact_orders", "dim_date")))),
            ("top", reports.top_customers(*(star.lake.gold(star.spark, t) for t in ("fact_orders", "dim_customer"))))):
        got = sorted((r for r in rows if r.report == name), key=lambda r: r.position)
        want = expected.collect()
        assert [r.position for r in got] == list(range(1, len(want) + 1))
        assert [r["values"] for r in got] == [[None if v is None else str(v) for v in w] for w in want]
        assert got[0].column_names == expected.columns


def test_any_sql_over_gold_tables_keeps_its_order_across_tasks(spark, star):
    query = "SELECT order_id, order_total FROM fact_orders ORDER BY order_total DESC, order_id"
    sql_reports.write_sql_report(star.spark, star.lake, "orders", "SELECT 1 AS earlier")
    star.spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sql_reports.run_sql_reports(star.spark, star.lake, {"orders": query})
    finally:
        star.spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = sql_reports.read_sql_report(star.spark, star.lake, "orders")
    assert stored.count() == star.lake.gold(star.spark, "fact_orders").count()
    got = sorted(stored.collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, len(got) + 1))
    keys = [(-r.order_total, r.order_id) for r in got]
    assert keys == sorted(keys)
