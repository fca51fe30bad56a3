"""Batch loads, marks and history views against direct Python computations
over the smallest sample (every row is checked, no sampling)."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest

from strata.plans import jobs
from tests.conftest import data_dir

CUSTOMER_COLS = ["customer_id", "first_name", "last_name", "email", "city", "state",
                 "country", "signup_date", "updated_at"]
TS = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}")


def read_ts(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not TS.fullmatch(t):
        return None
    try:
        return dt.datetime.strptime(t.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def _plain(v):
    if v is None or (not hasattr(v, "__len__") and pd.isna(v)):
        return None
    return v


def table(small, name):
    df = pd.read_parquet(f"{small}/{name}.parquet")
    return [tuple(_plain(v) for v in row) for row in df.itertuples(index=False)]


def upsert_model(stored, batch, key=0, ts_col=8):
    keys = {r[key] for r in stored if r[key] is not None}

    def pref(r):
        ts = read_ts(r[ts_col])
        others = [(x is not None, x or "") for i, x in enumerate(r) if i != key]
        return (ts is None, -(ts.timestamp()) if ts else 0, others)

    chosen = {}
    for r in batch:
        if r[key] in keys and (r[key] not in chosen or pref(r) < pref(chosen[r[key]])):
            chosen[r[key]] = r
    return [chosen.get(r[key], r) for r in stored] + \
        [r for r in batch if r[key] is None or r[key] not in keys]


def final_customers(small):
    stored = table(small, "shop_customers")
    updates = table(small, "customer_updates")
    for b in sorted({r[0] for r in updates}):
        stored = upsert_model(stored, [r[1:] for r in updates if r[0] == b])
    return sorted(stored, key=repr)


def spark_rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def test_upserting_batches_in_order_matches_model(spark, small):
    got = jobs.bronze_upsert_customers(spark, small)
    assert spark_rows(got, CUSTOMER_COLS) == final_customers(small)


@pytest.mark.parametrize("committed", [0, 5, 11])
def test_resume_after_stop_reaches_same_table(spark, small, committed):
    got = jobs.incremental_resume_after_stop(spark, small, committed=committed)
    assert spark_rows(got, CUSTOMER_COLS) == final_customers(small)


def test_watermarks_are_the_latest_loads_maximum(spark, small):
    got = {r["dataset"]: (r["high_water_mark"], r["marks_recorded"])
           for r in jobs.watermark_state(spark, small).collect()}
    for dataset, extract, changes in (("customers", "shop_customers", "customer_updates"),
                                      ("orders", "shop_orders", "order_updates")):
        loads = [[r[-1] for r in table(small, extract)]]
        rows = table(small, changes)
        loads += [[r[-1] for r in rows if r[0] == b] for b in sorted({r[0] for r in rows})]
        marks = [max((t for t in map(read_ts, load) if t), default=None) for load in loads]
        marks = [m for m in marks if m is not None]
        assert got[dataset] == (marks[-1], len(marks))
    products = [read_ts(r[5]) for r in table(small, "shop_products")]
    assert got["products"] == (max(t for t in products if t), 1)


def test_rows_past_mark(spark, small):
    rows = table(small, "order_updates")
    mark = max(t for t in (read_ts(r[-1]) for r in rows if r[0] <= 6) if t)
    want = sorted((r for r in rows if read_ts(r[-1]) and read_ts(r[-1]) > mark), key=repr)
    got = jobs.read_past_mark(spark, small)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == want


def test_late_rows(spark, small):
    want = []
    for dataset, extract, changes, k in (("customers", "shop_customers", "customer_updates", 0),
                                         ("orders", "shop_orders", "order_updates", 0)):
        rows = [(0, *r) for r in table(small, extract)] + table(small, changes)
        known = {}
        for b in sorted({r[0] for r in rows}):
            batch = [(r[1 + k].strip(" ") if r[1 + k] else None, read_ts(r[-1]))
                     for r in rows if r[0] == b]
            batch = [(key, t) for key, t in batch if key and t]
            want += [(dataset, b, key, t, known[key]) for key, t in batch
                     if key in known and t < known[key]]
            for key, t in batch:
                known[key] = max(known.get(key, t), t)
    got = jobs.late_update_report(spark, small).collect()
    assert sorted((tuple(r) for r in got), key=repr) == sorted(want, key=repr)


def test_scd2_intervals_do_not_overlap_and_one_is_current(spark, small):
    rows = jobs.scd2_customer_history(spark, small).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r["customer_id"], []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r["valid_from"])
        assert sum(v["is_current"] for v in versions) == 1
        assert versions[-1]["is_current"] and versions[-1]["valid_to"] is None
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] == b["valid_from"]
            assert any(a[c] != b[c] for c in ("first_name", "last_name", "email", "city",
                                              "state", "country"))


def test_latest_state_never_lets_an_older_row_win(spark, small):
    rows = [(0, i, r) for i, r in enumerate(table(small, "shop_customers"))]
    rows += [(r[0], i, r[1:]) for i, r in enumerate(table(small, "customer_updates"))]
    best = {}
    for b, i, r in rows:
        key = r[0].strip(" ") if r[0] is not None else None
        ts = read_ts(r[8])
        if not key or ts is None:
            continue
        rank = (ts, b, i)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, b)
    got = {r["customer_id"]: (r["updated_at"], r["batch_id"])
           for r in jobs.latest_customer_state(spark, small).collect()}
    assert got == {k: (v[0][0], v[1]) for k, v in best.items()}


def test_customer_change_counts(spark, small):
    rows = table(small, "customer_updates")
    want = {}
    for r in rows:
        key = r[1].strip(" ") if r[1] is not None else None
        if key:
            want.setdefault(key, []).append(r[0])
    got = {r["customer_id"]: (r["change_rows"], r["batches"], r["first_batch"], r["last_batch"])
           for r in jobs.customer_change_counts(spark, small).collect()}
    assert got == {k: (len(v), len(set(v)), min(v), max(v)) for k, v in want.items()}


def customer_tags(rows):
    """Validation tags of customer rows in order, duplicates judged within ``rows``."""
    seen = set()
    out = []
    for r in rows:
        key = r[0].strip(" ") if r[0] is not None else None
        email = r[3].strip(" ").lower() if r[3] is not None else None
        tags = []
        for name, value in (("customer_id", key), ("email", email),
                            ("signup_date", read_ts(r[7])), ("updated_at", read_ts(r[8]))):
            if value is None or (isinstance(value, str) and value.strip(" ") == ""):
                tags.append(f"required_value:{name}")
        if key is None or key == "":
            tags.append("primary_key_null:customer_id")
        if key in seen:
            tags.append("duplicate_primary_key")
        seen.add(key)
        out.append(tags)
    return out


def stored_order_customers(small):
    """Final bronze customers in stored order: replaced rows keep their place,
    inserted rows follow in batch order, then source order."""
    stored = table(small, "shop_customers")
    updates = table(small, "customer_updates")
    for b in sorted({r[0] for r in updates}):
        stored = upsert_model(stored, [r[1:] for r in updates if r[0] == b])
    return stored


def test_silver_after_batches_uses_stored_order(spark, small):
    rows = stored_order_customers(small)
    want = sorted(((r[0].strip(" "), read_ts(r[8])) for r, tags in zip(rows, customer_tags(rows))
                   if not tags), key=repr)
    got = jobs.silver_customers_after_batches(spark, small)
    assert spark_rows(got, ["customer_id", "updated_at"]) == want
