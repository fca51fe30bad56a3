"""Profiles of raw extracts: NULL and blank rates, repeated keys, freshness,
and sketch-based estimates (distinct counts, quantiles, frequent products).

Each profile reads a table once: per-column measures are aggregate
expressions of one ``agg`` and are turned into rows afterwards with
``stack``, so a wide table is not scanned once per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.text import parse_timestamp, trim_spaces


def _stack(wide: DataFrame, table: str, columns: list[str], measures: list[str]) -> DataFrame:
    """Turn one aggregate row with ``<measure>__<i>`` fields into one row per column."""
    parts = []
    for i, c in enumerate(columns):
        parts.append(F.struct(F.lit(c).alias("column_name"),
                              *[F.col(f"{m}__{i}").alias(m) for m in measures]))
    return wide.select(F.lit(table).alias("table_name"), "rows",
                       F.explode(F.array(*parts)).alias("p")) \
        .select("table_name", "p.column_name", "rows", *[f"p.{m}" for m in measures])


def null_rate_profile(table: str, df: DataFrame) -> DataFrame:
    """NULL and blank counts of every top-level column, in one pass."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    columns = []
    for i, f in enumerate(df.schema.fields):
        columns.append(f.name)
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"null_rows__{i}"))
        blank = F.count_if(trim_spaces(c) == "") if isinstance(f.dataType, StringType) \
            else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"blank_rows__{i}"))
    out = _stack(df.agg(*aggs), table, columns, ["null_rows", "blank_rows"])
    return out.withColumn("null_rate", F.try_divide(F.col("null_rows"), F.col("rows"))
                          .cast("double"))


def approx_column_profile(table: str, df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row and NULL counts and a HyperLogLog++ distinct estimate per column."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    columns = []
    for i, f in enumerate(df.schema.fields):
        columns.append(f.name)
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"null_rows__{i}"))
        aggs.append(F.approx_count_distinct(c, rsd).alias(f"distinct_estimate__{i}"))
    return _stack(df.agg(*aggs), table, columns, ["null_rows", "distinct_estimate"])


def duplicate_keys(dataset: str, df: DataFrame, key: str) -> DataFrame:
    """Keys (trimmed; NULL and empty together as NULL) held by two or more rows,
    with the number of distinct whole rows among them.  Rows are first counted
    per (key, whole row), which also combines a hot key map-side."""
    k = trim_spaces(key)
    norm_key = F.when(k != "", k)
    whole = F.struct(*[F.col(c) for c in df.columns])
    per_row = df.groupBy(norm_key.alias("record_key"), whole.alias("_row")) \
        .agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy("record_key").agg(F.sum("n").cast("bigint").alias("rows"),
                                                F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("rows") >= 2).select(
        F.lit(dataset).alias("dataset"), "record_key", "rows", "distinct_rows")


def change_times(df: DataFrame, column: str) -> DataFrame:
    """(time, state) of each row's change time: readable, unparseable or missing."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, StringType):
        ts = parse_timestamp(column)
        state = F.when(F.col(column).isNull(), F.lit("missing")) \
            .when(ts.isNull(), F.lit("unparseable")).otherwise(F.lit("ok"))
    else:
        ts = F.col(column).cast("timestamp")
        state = F.when(F.col(column).isNull(), F.lit("missing")).otherwise(F.lit("ok"))
    return df.select(ts.alias("t"), state.alias("state"))


def freshness(dataset: str, parts: list[DataFrame], as_of: str) -> DataFrame:
    times = reduce(DataFrame.unionByName, parts)
    agg = times.agg(F.max("t").alias("latest_change"), F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("state") == "unparseable").alias("unparseable_rows"),
                    F.count_if(F.col("state") == "missing").alias("missing_rows"))
    lag = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("latest_change")) / 3.6e9
    return agg.select(F.lit(dataset).alias("dataset"), "latest_change",
                      lag.cast("double").alias("lag_hours"), "rows", "unparseable_rows",
                      "missing_rows")


def approx_distinct_by_month(orders: DataFrame, exact_below: int = 1000,
                             rsd: float = 0.01) -> DataFrame:
    """Distinct customers per month: a HyperLogLog++ estimate, replaced by an
    exact count for months whose estimate is small.  The exact pass reads only
    the rows of those months (a broadcast list of at most one entry per
    month) and counts distinct (month, customer) pairs in two aggregations."""
    months = orders.select(F.year("order_timestamp").alias("year"),
                           F.month("order_timestamp").alias("month"), "customer_id")
    est = months.groupBy("year", "month").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"))
    # 20 standard errors of margin: a month near the threshold is always recounted.
    small = est.where(F.col("customers_estimate") < int(exact_below * (1 + 20 * rsd)))
    exact = months.join(F.broadcast(small.select("year", "month")), ["year", "month"]) \
        .where(F.col("customer_id").isNotNull()) \
        .select("year", "month", "customer_id").distinct() \
        .groupBy("year", "month").agg(F.count(F.lit(1)).alias("exact"))
    return est.join(exact, ["year", "month"], "left").select(
        "year", "month",
        F.coalesce(F.col("exact"), F.col("customers_estimate")).cast("bigint")
        .alias("customers_estimate"))


def approx_quantiles(orders: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Per year, order totals at the given quantiles (rank error 1/accuracy)."""
    per_year = orders.where(F.col("order_total").isNotNull()).groupBy(
        F.year("order_timestamp").alias("year")).agg(
        F.percentile_approx("order_total", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("e"))
    return per_year.select("year", F.explode(pairs).alias("p")).select(
        "year", F.col("p.q").cast("double").alias("q"),
        F.col("p.e").cast("decimal(12,2)").alias("order_total_estimate"))


def frequent_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all lines, with their line counts.

    Counts come from one grouped count (combined map-side, so a product on a
    large share of lines costs no more than any other); the total is one
    scalar aggregate, which keeps the filter a literal."""
    ids = items.select(trim_spaces("product_id").alias("product_id")) \
        .where(F.col("product_id").isNotNull() & (F.col("product_id") != ""))
    total = ids.agg(F.count(F.lit(1))).first()[0]
    counts = ids.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    return counts.where(F.col("lines_estimate") >= F.lit(share * total))
