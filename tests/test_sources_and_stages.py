"""Source readers on hand-written files, the partitioned layout, and stage
behaviour: failures are recorded, inputs are checked before work."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.contracts import ContractError, registry_from_mapping
from strata.plans import jobs, layout, stages
from strata.plans.shop import ShopRun
from strata.sources.layers import LayerMissing, Lakehouse
from strata.sources.readers import (ORDER_COLUMNS, PRODUCT_SCHEMA, read_csv_source,
                                    read_json_source, text_schema)


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_keeps_text_and_spaces(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    write(folder, "a.csv", "order_id,customer_id,order_timestamp,status,order_total,updated_at\n"
                           '007," C1 ",2024-01-01T00:00:00,"a, b","1""2",\n'
                           '008,C2,,"two\nlines",3.0,x\n')
    got = read_csv_source(spark, folder, text_schema(ORDER_COLUMNS)).orderBy("order_id")
    rows = [tuple(r)[:6] for r in got.collect()]
    assert rows[0] == ("007", " C1 ", "2024-01-01T00:00:00", "a, b", '1"2', None)
    assert rows[1][3] == "two\nlines"
    assert got.first()["source_file"].endswith("a.csv")


def test_csv_with_unknown_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    write(folder, "a.csv", "order_id,customer_id,when,status,order_total,updated_at\n1,2,3,4,5,6\n")
    with pytest.raises(Exception):
        read_csv_source(spark, folder, text_schema(ORDER_COLUMNS)).collect()


def test_json_arrays_and_lines_give_the_same_rows(spark):
    arrays, lines = tempfile.mkdtemp(prefix="ja-"), tempfile.mkdtemp(prefix="jl-")
    # invented products, made up for the test
    write(arrays, "p.json", '[\n  {"product_id": "P1", "product_name": "Café ☕",\n'
                            '   "attributes": {"color": "red", "weight_kg": 1.5},\n'
                            '   "tags": []},\n  {"product_id": "P2", "tags": ["a"]}\n]\n')
    write(lines, "p.json", '{"product_id": "P1", "product_name": "Café ☕", '
                           '"attributes": {"color": "red", "weight_kg": 1.5}, "tags": []}\n'
                           '{"product_id": "P2", "tags": ["a"]}\n')
    cols = PRODUCT_SCHEMA.fieldNames()
    a = read_json_source(spark, arrays, PRODUCT_SCHEMA, "array").select(*cols)
    b = read_json_source(spark, lines, PRODUCT_SCHEMA, "lines").select(*cols)
    assert a.count() == 2 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.where(F.col("product_id") == "P2").first()["price"] is None


def test_source_preview(spark, sample_dir):
    row = jobs.source_preview(spark, sample_dir).first()
    assert row["column_count"] == 6 and len(row["preview_rows"]) == 20
    assert row["row_count"] == spark.read.parquet(f"{sample_dir}/shop_orders.parquet").count()
    assert row["preview_rows"][0].startswith('{"order_id":')


def test_partitioned_write_prunes_dates(spark, sample_dir):
    run = ShopRun(spark, sample_dir, "partition-test")
    orders = run.silver_tables(["orders"])["orders"]
    path = run.lake.path("partitioned", "orders")
    layout.write_by_date(orders, "order_timestamp", "order_date", path)
    one = layout.read_dates(run.spark, path, "order_date", "2024-03-01")
    found = one.collect()
    scan = one._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 1
    assert len(found) == orders.where(F.to_date("order_timestamp") == "2024-03-01").count()
    counts = layout.rows_per_partition(run.spark, path, "order_date")
    assert counts.agg(F.sum("rows")).first()[0] == orders.count()


def test_unknown_dataset_and_incomplete_contract_fail_before_work(spark, sample_dir):
    run = ShopRun(spark, sample_dir, "reject")
    with pytest.raises(ContractError):
        stages.run_medallion(run.spark, run.lake, run.registry, datasets=["nope"])
    with pytest.raises(ContractError):
        registry_from_mapping({"dataset_name": "x", "source": {"path": "p"}})
    with pytest.raises(ContractError):
        registry_from_mapping({"dataset_name": "x", "source": {"path": "p", "format": "xml"},
                               "required_columns": []})
    assert run.lake.run_history(run.spark).count() == 0


def test_contract_shapes(sample_dir):
    flat = registry_from_mapping({
        "dataset_name": "customers", "source": {"path": "c.csv", "format": "CSV"},
        "required_columns": ["id"], "primary_key": ["id"],
        "quality_rules": [{"name": "r", "column": "a", "operator": "greater_than",
                           "value": 0}]})
    nested = registry_from_mapping({"dataset": {"name": "customers",
                                                "source": {"path": "c.csv", "format": "csv"},
                                                "required_columns": ["id"],
                                                "primary_key": ["id"]}})
    assert flat["customers"].source_format == "csv" == nested["customers"].source_format
    with pytest.raises(ContractError):
        registry_from_mapping({"dataset_name": "x", "source": {"path": "p", "format": "csv"},
                               "required_columns": [], "quality_rules": [{"name": "r"}]})


def test_gold_fails_without_silver(spark, sample_dir):
    lake = Lakehouse(tempfile.mkdtemp(prefix="empty-lake-"))
    with pytest.raises(LayerMissing):
        stages.build_gold(spark, lake)


def test_failed_stage_is_recorded_and_raised(spark, sample_dir):
    run = ShopRun(spark, sample_dir, "failing")
    with pytest.raises(LayerMissing):
        stages.run_medallion(run.spark, run.lake, run.registry, run.run_id, stage="silver")
    hist = run.lake.run_history(run.spark).collect()
    assert [(r["stage"], r["status"]) for r in hist] == [("silver", "FAILED")]


def test_bronze_ingest_counts_and_second_run(spark, sample_dir):
    got = {r["dataset"]: tuple(r)[1:] for r in jobs.bronze_ingest_all(spark, sample_dir)
           .collect()}
    for name, table in (("customers", "shop_customers"), ("order_items", "shop_order_items")):
        n = spark.read.parquet(f"{sample_dir}/{table}.parquet").count()
        assert got[name][:2] == (n, n)
    assert got["order_items"][2] is None and got["customers"][2] is not None
    again = {r["dataset"]: tuple(r)[1:] for r in jobs.bronze_ingest_all(spark, sample_dir)
             .collect()}
    assert again == got


def test_rerun_leaves_no_partial_or_doubled_tables(spark, sample_dir):
    sizes = {r["table_name"]: r["row_count"] for r in
             jobs.rerun_after_stop(spark, sample_dir).collect()}
    metrics = {r["dataset"]: r for r in jobs.quality_metrics(spark, sample_dir).collect()}
    for d in ("order_items", "payments"):
        assert sizes[f"silver_{d}"] == metrics[d]["valid_rows"]
        assert sizes[f"quarantine_{d}"] == metrics[d]["invalid_rows"]
    for d in ("customers", "orders"):
        assert sizes[f"bronze_{d}"] == metrics[d]["input_rows"]
    assert sizes["fact_orders"] == sizes["silver_orders"]
    assert sizes["dim_customer"] == sizes["silver_customers"]


def test_run_history_records_every_attempt(spark, sample_dir):
    hist = [(r["stage"], r["status"]) for r in jobs.run_history(spark, sample_dir).collect()]
    assert hist == [("bronze", "SUCCESS"), ("silver", "SUCCESS"), ("gold", "SUCCESS"),
                    ("bronze", "SUCCESS"), ("silver", "FAILED"),
                    ("bronze", "SUCCESS"), ("silver", "SUCCESS"), ("gold", "SUCCESS")]
