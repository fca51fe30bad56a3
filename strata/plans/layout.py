"""Partitioned table layout: write by a derived date, read with pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_by_date(df: DataFrame, ts_col: str, date_col: str, path: str) -> None:
    """Write ``df`` partitioned by the calendar date of ``ts_col`` (never by the
    raw timestamp, which would make one folder per instant).  Rows are
    gathered by date first so each task writes few files; adaptive execution
    splits a date that is too large for one task.  A rerun replaces the table."""
    dated = df.withColumn(date_col, F.to_date(ts_col))
    dated.hint("rebalance", F.col(date_col)).write.mode("overwrite").partitionBy(date_col).parquet(path)


def read_dates(spark: SparkSession, path: str, date_col: str, first: str,
               last: str | None = None) -> DataFrame:
    """Read only the partitions between two dates; the filter on the partition
    column prunes folders before any file is opened."""
    df = spark.read.parquet(path)
    last = last or first
    return df.where(F.col(date_col).between(F.lit(first).cast("date"),
                                            F.lit(last).cast("date")))


def rows_per_partition(spark: SparkSession, path: str, date_col: str) -> DataFrame:
    return spark.read.parquet(path).groupBy(date_col).agg(F.count(F.lit(1)).alias("rows"))
