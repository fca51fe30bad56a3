"""Keyed upsert against a plain model of its rules."""

from __future__ import annotations

from functools import reduce

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.upsert import split_by_keys, upsert_by_key
from tests.helpers import ordered_frame

SCHEMA = "k string, v string, updated_at string"


def readable(ts):
    """The model reads only well-formed times; ISO text orders like the time."""
    return ts if ts is not None and ts[:4].isdigit() else None


def preference(row):
    """Sort key, smaller is preferred: latest readable time first (NULL last),
    then the other columns as text, NULL first."""
    ts = readable(row[2])
    time_part = (1, "") if ts is None else (0, "".join(chr(0x10FFFF - ord(c)) for c in ts))
    return (time_part, [(x is not None, x or "") for x in row[1:]])


def model(target, batch):
    """Matched keys take one batch row; new and NULL keys are all inserted."""
    target_keys = {r[0] for r in target if r[0] is not None}
    chosen = {}
    for r in batch:
        if r[0] in target_keys and (r[0] not in chosen
                                    or preference(r) < preference(chosen[r[0]])):
            chosen[r[0]] = r
    out = [chosen.get(r[0], r) for r in target]
    out += [r for r in batch if r[0] is None or r[0] not in target_keys]
    return sorted(out, key=repr)


def run(spark, target, batch):
    t = ordered_frame(spark, target, SCHEMA, load=0)
    b = ordered_frame(spark, batch, SCHEMA, load=1)
    got = upsert_by_key(t, b, ["k"]).select("k", "v", "updated_at").collect()
    return sorted((tuple(r) for r in got), key=repr)


TS = st.sampled_from([None, "2024-01-01T00:00:00", "2024-01-02T00:00:00", "junk"])
ROW = st.tuples(st.sampled_from([None, "a", "b", "c", " a"]),
                st.sampled_from([None, "x", "y", "z"]), TS)


@settings(max_examples=25, deadline=None,
          suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, max_size=6), st.lists(ROW, max_size=6))
def test_upsert_matches_model(spark, target, batch):
    assert run(spark, target, batch) == model(target, batch)


def test_first_load_cases(spark):
    target = [("a", "old", "2024-01-02T00:00:00"), ("a", "old2", "2024-01-02T00:00:00"),
              (None, "n", None), ("b", "keep", None)]
    batch = [("a", "older", "2023-01-01T00:00:00"), (None, "n2", None), ("c", "new", None),
             ("c", "new", None)]
    got = run(spark, target, batch)
    assert got == sorted([("a", "older", "2023-01-01T00:00:00"),
                          ("a", "older", "2023-01-01T00:00:00"), (None, "n", None),
                          ("b", "keep", None), (None, "n2", None), ("c", "new", None),
                          ("c", "new", None)], key=repr)


def test_repeating_an_upsert_with_present_keys_changes_nothing(spark):
    target = [("a", "x", "2024-01-01T00:00:00"), ("b", "y", None)]
    batch = [("a", "z", "2024-01-05T00:00:00")]
    once = run(spark, target, batch)
    assert run(spark, once, batch) == once


def test_latest_row_follows_the_declared_recency_column(spark):
    stored = spark.createDataFrame([("a", "old", 1)], "k string, v string, version int")
    batch = spark.createDataFrame([("a", "second", 2), ("a", "tenth", 10)], stored.schema)
    assert upsert_by_key(stored, batch, ["k"], recency="version").collect() == [("a", "tenth", 10)]
    kind = "k string, v string, modified_at timestamp"
    times = [("a", "late", "2026-01-01 00:00:00.7"), ("a", "early", "2026-01-01 00:00:00.2")]
    typed = spark.createDataFrame(times, "k string, v string, t string").selectExpr("k", "v", "timestamp(t) AS modified_at")
    stored = spark.createDataFrame([("a", "old", None)], kind)
    got = upsert_by_key(stored, typed, ["k"], recency="modified_at").collect()
    assert [r.v for r in got] == ["late"]


def test_batches_upserted_at_once_equal_one_after_another(spark):
    schema, times = "k string, v string, updated_at string", [f"2025-01-0{n} 00:00:00" for n in (1, 2, 3)]
    stored = ordered_frame(spark, [("a", "a0", times[0]), ("a", "a0 again", times[1]), ("b", "b0", None),
                                   (None, "loose", None)], schema)
    batches = [[("a", "a1", times[0]), ("new", "n1", times[2]), ("new", "n1 again", times[0]), (None, "l1", None)],
               [("late", "m2", None), ("late", "m2 again", None), ("b", "b2", times[0]), ("b", "b2 newer", times[1])],
               [("a", "a3", None), ("new", "n3", times[0]), ("new", "n3 newer", times[1]), (None, "l1", None)]]
    frames = [ordered_frame(spark, rows, schema, load=n) for n, rows in enumerate(batches, 1)]
    want = stored
    for frame in frames:
        want = upsert_by_key(want, frame, ["k"])
    numbered = reduce(DataFrame.unionByName, [f.withColumn("n", F.lit(n)) for n, f in enumerate(frames)])
    got = upsert_by_key(stored, numbered, ["k"], step="n")
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_large_batches_leave_most_stored_rows_where_they_are(spark):
    stored = ordered_frame(spark, [(f"k{n}", "old", None) for n in range(2000)] + [(None, "loose", None)], SCHEMA)
    batch = ordered_frame(spark, [(f"k{n}", "new", None) for n in range(1900, 2100)] + [(None, "more", None)],
                          SCHEMA, load=1)
    shared, untouched = split_by_keys(stored, batch, ["k"], few=0)
    assert shared.where("v = 'old' AND int(substr(k, 2)) >= 1900").count() == 100
    assert untouched.count() > 1500 and shared.count() + untouched.count() == 2001
    got, want = (upsert_by_key(stored, batch, ["k"], few=few) for few in (0, 1000))
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
