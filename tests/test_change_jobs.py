"""Undoing loads, erasing customers, and reading, comparing and dating states.

Stored states are checked against a direct computation over every row of the
smallest sample; comparisons and dated joins on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import glob

import pandas as pd
import pytest

from strata.contracts import change_path
from strata.operators.states import changed_rows, with_valid_version
from strata.plans import incremental
from strata.plans.erasure import erase_customers
from strata.plans.shop import SILVER_COLUMNS, ShopRun
from tests.conftest import data_dir
from tests.test_incremental import read_ts, spark_rows, table, upsert_model

BATCHES = {"customers": [11, 12], "orders": [6, 7, 8]}
TIME = {"customers": 8, "orders": 5}


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def run(spark, small):
    """Bronze customers and orders after a few change batches."""
    shop = ShopRun(spark, small, "changes")
    shop.bronze(list(BATCHES))
    for dataset, batches in BATCHES.items():
        incremental.apply_change_batches(shop.spark, shop.lake, shop.registry.get(dataset), changes(shop, dataset),
                                         shop.run_id, shop.run_time, batches)
    return shop


def changes(shop, dataset):
    return incremental.read_changes(shop.spark, change_path(shop.source_dir, dataset))


def states(small, dataset, batches):
    """The rows after the extract and after each batch."""
    rows = [table(small, f"shop_{dataset}")]
    updates = table(small, f"{dataset[:-1]}_updates")
    for b in batches:
        rows.append(upsert_model(rows[-1], [r[1:] for r in updates if r[0] == b], ts_col=TIME[dataset]))
    return rows


@pytest.mark.parametrize("dataset", list(BATCHES))
def test_every_version_is_readable_and_measured(run, small, dataset):
    batches = BATCHES[dataset]
    want, before = [], []
    for load, rows in zip([0, *batches], states(small, dataset, batches)):
        brought = {r[1] for r in table(small, f"{dataset[:-1]}_updates") if r[0] == load and r[1] is not None}
        newest = max(t for t in (read_ts(r[TIME[dataset]]) for r in rows) if t)
        want.append((load, sum(r[0] in brought for r in before), len(rows) - len(before), len(rows), newest))
        before = rows
        stored = run.lake.bronze(run.spark, dataset, load)
        assert spark_rows(stored, SILVER_COLUMNS[dataset]) == sorted(rows, key=repr)
    loaded = changes(run, dataset).where(f"batch_id in ({', '.join(map(str, batches))})")
    got = incremental.version_history(run.spark, run.lake, run.registry.get(dataset), loaded)
    assert sorted(tuple(r)[1:] for r in got.collect()) == want
    with pytest.raises(RuntimeError):
        run.lake.bronze(run.spark, dataset, 99)


@pytest.mark.parametrize("dataset", list(BATCHES))
def test_table_is_rewritten_once_for_all_batches(run, dataset):
    first, *later = run.lake.versions(run.spark, dataset)[:len(BATCHES[dataset]) + 2]
    assert {v.paths for v in later[:-1]} == {first.paths}
    assert later[-1].waiting == () and later[-1].load_id == BATCHES[dataset][-1]


def test_undone_batch_never_came(run, small):
    def undo(batch):
        return incremental.undo_batch(run.spark, run.lake, run.registry.get("orders"), changes(run, "orders"),
                                      batch, run.run_id, run.run_time)
    assert undo(7)
    now = run.lake.bronze(run.spark, "orders")
    assert spark_rows(now, SILVER_COLUMNS["orders"]) == sorted(states(small, "orders", [6, 8])[-1], key=repr)
    assert undo(7) == []
    with pytest.raises(ValueError):
        undo(0)


def test_erased_customers_are_in_no_file(run, small):
    run.loads = dict.fromkeys(BATCHES)  # both are loaded: keep the batches in bronze
    run.gold(("dim_customer", "fact_orders"))
    ids = [r[0] for r in states(small, "customers", [11, 12])[-1] if r[0] and r[0].strip()][:4]
    asked = run.spark.createDataFrame([(f" {ids[0].lower()} ",), (ids[1],), (ids[1],), (None,), (" ",), ("nobody",)],
                                      "customer_id string")
    gone = {i.strip().lower() for i in ids[:2]}

    def erase():
        return {name: (n, left) for name, n, left in erase_customers(
            run.spark, run.lake, run.registry.get("customers"), asked, run.run_id, run.run_time)}

    first = erase()
    assert first["bronze_customers"][0] >= 2 and first["dim_customer"][0] <= 2
    files = [f for layer in ("bronze/customers", "validated/customers", "gold/dim_customer")
             for f in glob.glob(f"{run.lake.root}/{layer}/**/*.parquet", recursive=True)]
    found = pd.concat([pd.read_parquet(f, columns=["customer_id"], partitioning=None) for f in files])
    assert len(found) and not gone & set(found.customer_id.dropna().str.strip(" ").str.lower())
    assert erase() == {name: (0, left) for name, (_, left) in first.items()}


def test_changed_rows_treat_null_as_a_value(spark):
    schema = "k string, a string, b int"
    before = spark.createDataFrame([("same", None, 1), ("new value", "x", 1), ("lost", "x", 1)], schema)
    after = spark.createDataFrame([("same", None, 1), ("new value", None, 2), ("found", "x", 1)], schema)
    got = {r[0]: (r[1], r[2]) for r in changed_rows(before, after, "k", ["k", "a", "b"]).collect()}
    assert got == {"new value": ("changed", ["a", "b"]), "lost": ("removed", []), "found": ("added", [])}


def test_version_valid_at_a_time(spark):
    def day(n):
        return dt.datetime(2025, 1, n)
    rows = spark.createDataFrame([(1, "a", day(1)), (2, "a", day(2)), (3, "a", day(5)), (4, "a", day(9)),
                                  (5, "A", day(5)), (6, None, day(5)), (7, "a", None)], "n int, id string, at timestamp")
    versions = spark.createDataFrame([("a", "Bonn", day(2), day(5)), ("a", "Kiel", day(5), None)],
                                     "id string, city string, valid_from timestamp, valid_to timestamp")
    got = with_valid_version(rows, versions, "id", "at", ["city"]).orderBy("n").collect()
    assert [r["city"] for r in got] == [None, "Bonn", "Kiel", "Kiel", None, None, None]
    assert got[1]["version_from"] == day(2)
