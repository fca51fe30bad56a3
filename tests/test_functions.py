from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions.text import is_blank, parse_decimal, parse_int, parse_timestamp, \
    surrogate_key, trim_spaces


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_trim_removes_spaces_only(spark):
    assert one_column(spark, ["  a  ", "\ta\t", " a", None], trim_spaces) == \
        ["a", "\ta\t", " a", None]


def test_blank_is_null_empty_or_spaces(spark):
    assert one_column(spark, [None, "", "   ", "\t", "x"], is_blank) == \
        [True, True, True, False, False]


def test_timestamps_are_read_strictly(spark):
    got = one_column(spark, ["2024-02-29T23:59:59", " 2024-01-02 03:04:05 ",
                             "2025-02-30T10:00:00", "31/12/2024 10:00", "n/a", "",
                             "2024-01-02T03:04:05.5", "2024-1-02 03:04:05"], parse_timestamp)
    assert got == [dt.datetime(2024, 2, 29, 23, 59, 59), dt.datetime(2024, 1, 2, 3, 4, 5),
                   None, None, None, None, None, None]


def test_decimals_from_plain_text_round_half_up(spark):
    got = one_column(spark, ["12.345", "-0.005", " 7 ", "12,50", "free", " 55.90",
                             "1.", ".5", "+3", None], parse_decimal)
    assert got == [Decimal("12.35"), Decimal("-0.01"), Decimal("7.00"), None, None, None,
                   None, None, None, None]


def test_integers_from_sign_and_digits_only(spark):
    got = one_column(spark, ["3", "-1", "+2", "3.0", "two", " ", "99999999999"], parse_int)
    assert got == [3, -1, 2, None, None, None, None]


def test_surrogate_key_is_sha256_hex(spark):
    assert one_column(spark, ["C1"], surrogate_key) == [
        "ab861dc170dc2e43224e45278d3d31a675b9ebc34c9b0f48c066ca1eeaed8ee6"]


def test_numbers_before_a_line_break_are_not_numbers(spark):
    from strata.functions.text import parse_decimal
    row = spark.createDataFrame([("12.50\n", "12.50")], "a string, b string").select(
        parse_decimal("a").alias("a"), parse_decimal("b").alias("b")).first()
    assert row.a is None and str(row.b) == "12.50"
