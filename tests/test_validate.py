from __future__ import annotations

import math

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from strata.contracts import ContractError, DatasetContract, QualityRule
from strata.operators.normalize import normalize
from strata.operators.validate import TAGS_COL, failed_rule, metric_columns, tag_rows
from tests.helpers import ordered_frame

# Rows below are invented for the test.
PEOPLE = DatasetContract(
    name="people", required_columns=("id", "email", "seen"), primary_key=("id",),
    type_casts=(("seen", "timestamp"), ("score", "double")), lowercase_columns=("email",),
    quality_rules=(QualityRule("score_positive", "score", "greater_than", 0),
                   QualityRule("score_not_negative", "score", "greater_than_or_equal", 0)))
SCHEMA = "id string, email string, seen string, born string, score string"
T = "2024-01-01T00:00:00"


def tags_of(spark, rows, contract=PEOPLE, schema=SCHEMA):
    df = normalize(ordered_frame(spark, rows, schema), contract)
    tagged = tag_rows(df, contract)
    out = tagged.orderBy("_record_order").select(failed_rule().alias("f")).collect()
    return [r["f"] for r in out]


def test_blank_required_values_and_tab(spark):
    got = tags_of(spark, [("1", None, T, None, "1"), ("2", "", T, None, "1"),
                          ("3", "   ", T, None, "1"), ("4", "\t", T, None, "1")])
    assert got == ["required_value:email", "required_value:email", "required_value:email", ""]


def test_bad_timestamp_required_versus_optional(spark):
    contract = DatasetContract(name="p", required_columns=("id", "seen"), primary_key=("id",),
                               type_casts=(("seen", "timestamp"), ("born", "timestamp")))
    got = tags_of(spark, [("1", "a", "n/a", T, "1"), ("2", "a", T, "yesterday", "1")],
                  contract)
    assert got == ["required_value:seen", ""]


def test_trimmed_keys_collide_and_first_row_counts_even_when_it_fails(spark):
    got = tags_of(spark, [(" A", None, T, None, "1"), ("A", "a@x", T, None, "1"),
                          ("B", "b@x", T, None, "1")])
    assert got == ["required_value:email", "duplicate_primary_key", ""]


def test_null_keys_form_one_group(spark):
    got = tags_of(spark, [(None, "a", T, None, "1"), (None, "b", T, None, "1")])
    assert got == ["required_value:id;primary_key_null:id",
                   "required_value:id;primary_key_null:id;duplicate_primary_key"]


def test_rule_threshold_null_and_nan(spark):
    got = tags_of(spark, [("1", "a", T, None, "0"), ("2", "a", T, None, "-1"),
                          ("3", "a", T, None, None), ("4", "a", T, None, "NaN")])
    assert got == ["business_rule:score_positive",
                   "business_rule:score_positive;business_rule:score_not_negative", "", ""]


def test_tag_order_is_required_key_duplicate_rules(spark):
    got = tags_of(spark, [("", "a", T, None, "1"), ("", None, T, None, "-5")])
    assert got[1] == ("required_value:id;required_value:email;primary_key_null:id;"
                      "duplicate_primary_key;business_rule:score_positive;"
                      "business_rule:score_not_negative")


def test_no_checks_and_empty_input(spark):
    bare = DatasetContract(name="bare")
    assert tags_of(spark, [("1", None, None, None, None)], bare) == [""]
    empty = normalize(ordered_frame(spark, [], SCHEMA), PEOPLE)
    obs = Observation("empty")
    tag_rows(empty, PEOPLE).observe(obs, *metric_columns()).count()
    assert set(obs.get.values()) == {0}


def test_metrics_count_rows_by_exact_tag_prefix(spark):
    rule_named_like_tag = DatasetContract(
        name="p", required_columns=("id",), primary_key=("id",),
        quality_rules=(QualityRule("duplicate_primary_key_check", "score", "greater_than", 0),))
    df = normalize(ordered_frame(spark, [("1", "a", T, None, "-1"), ("2", "a", T, None, "1"),
                                         ("2", "a", T, None, "1"), (" ", "a", T, None, "1")],
                                 SCHEMA), rule_named_like_tag)
    obs = Observation("m")
    tag_rows(df, rule_named_like_tag).observe(obs, *metric_columns()).count()
    assert obs.get == {"input_rows": 4, "valid_rows": 1, "invalid_rows": 3,
                       "duplicate_rows": 1, "null_failures": 1, "rule_failures": 1}


def test_missing_configured_column_fails_before_running(spark):
    broken = DatasetContract(name="p", required_columns=("id", "nope"))
    df = ordered_frame(spark, [("1", "a", T, None, "1")], SCHEMA)
    with pytest.raises(ContractError):
        tag_rows(df, broken)


def test_unknown_operator_is_rejected():
    with pytest.raises(ContractError):
        QualityRule("r", "c", "equals", 1)


def test_valid_and_invalid_partition_the_input(spark):
    rows = [(str(i % 7) if i % 5 else None, "e" if i % 3 else "", T, None, str(i - 10))
            for i in range(40)]
    df = normalize(ordered_frame(spark, rows, SCHEMA), PEOPLE)
    tagged = tag_rows(df, PEOPLE).repartition(3)
    valid = tagged.where(F.size(TAGS_COL) == 0).count()
    invalid = tagged.where(F.size(TAGS_COL) > 0).count()
    assert valid + invalid == 40
    keys = [r["id"] for r in tagged.where(F.size(TAGS_COL) == 0).select("id").collect()]
    assert len(keys) == len(set(keys))
    assert not math.isnan(valid)


def test_first_row_follows_load_then_file_then_row(spark):
    from strata.operators.validate import first_row_flags
    # the same key in two files of load 1 and in load 0; load 0 comes first,
    # then file "a" before file "b" whatever the row positions
    parts = [ordered_frame(spark, [("k", "b1"), ("k", "b2")], "id string, v string",
                           load=1, file="b"),
             ordered_frame(spark, [("k", "a1"), ("j", "a2")], "id string, v string",
                           load=1, file="a")]
    later = parts[0].unionByName(parts[1])
    first = first_row_flags(later, ("id",)).where("_is_first").select("id", "v").collect()
    assert sorted(tuple(r) for r in first) == [("j", "a2"), ("k", "a1")]
    earlier = ordered_frame(spark, [("x", "z0"), ("k", "z1")], "id string, v string",
                            load=0, file="z")
    first = first_row_flags(later.unionByName(earlier), ("id",)).where("_is_first") \
        .select("id", "v").collect()
    assert sorted(tuple(r) for r in first) == [("j", "a2"), ("k", "z1"), ("x", "z0")]


def test_rows_are_not_shuffled_once_repeated_keys_are_known(spark):
    from strata.operators.validate import repeated_keys
    df = ordered_frame(spark, [("a", "x", 1), ("b", "x", 2), ("a", "y", -1), (None, "x", 4), (None, "x", 5), ("", "x", 6)],
                       "id string, name string, n int")
    contract = DatasetContract(name="people", required_columns=("name",), primary_key=("id",),
                               quality_rules=(QualityRule("positive", "n", "greater_than", 0),))
    repeated = repeated_keys(df, ("id",)).persist()
    assert repeated.count() == 2
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tagged = tag_rows(df, contract, repeated=F.broadcast(repeated))
        assert "SortMergeJoin" not in tagged._jdf.queryExecution().executedPlan().toString()
        want = {r["n"]: r[TAGS_COL] for r in tag_rows(df, contract).collect()}
        assert {r["n"]: r[TAGS_COL] for r in tagged.collect()} == want
        assert want[-1] == ["duplicate_primary_key", "business_rule:positive"] and want[1] == want[2] == []
        assert want[5] == ["primary_key_null:id", "duplicate_primary_key"] and want[6] == ["primary_key_null:id"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        repeated.unpersist()
