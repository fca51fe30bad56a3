"""Builders for small hand-written inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.readers import ORDER_COL


def ordered_frame(spark: SparkSession, rows: list[tuple], schema: str, load: int = 0,
                  file: str = "f") -> DataFrame:
    """Rows in the given order, with the record order a scan would attach."""
    indexed = [(*r, i) for i, r in enumerate(rows)]
    df = spark.createDataFrame(indexed, f"{schema}, _pos bigint")
    return df.withColumn(ORDER_COL, F.struct(F.lit(load).cast("bigint").alias("load"),
                                             F.lit(file).alias("file"),
                                             F.col("_pos").alias("row"))).drop("_pos")
