"""Erase customers from every layer of a lakehouse."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..contracts import DatasetContract
from ..functions.text import trim_spaces
from ..sources.layers import ERASED, OUTCOME_COL, QUARANTINED, VALID, Lakehouse, part_of
from . import stages


def erase_customers(spark: SparkSession, lake: Lakehouse, contract: DatasetContract, requests: DataFrame,
                    run_id: str, run_time: datetime) -> list[tuple[str, int, int]]:
    """Remove every row of the customers whose ``customer_id`` is in ``requests``.

    Ids match without the spaces around them and whatever their letter case; NULL
    and blank requests are ignored.  Only the parts of bronze that hold such rows
    are rewritten, and earlier versions lose their files.  Silver, quarantine and
    the customer dimension are refreshed from what is left.  Orders stay, without a
    link to the customer.  Stored reports are written again if there are any.

    Returns, per table, its name, the rows removed (for ``fact_orders``: unlinked)
    and the rows left."""
    name = contract.name
    plain = F.lower(trim_spaces("customer_id"))
    ids = requests.select(plain.alias("_id")).where(F.col("_id") != "").distinct()

    def requested(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return df.join(ids, plain == F.col("_id"), how)

    def linked() -> int:
        return lake.gold(spark, "fact_orders").where(F.col("customer_key").isNotNull()).count()

    part = part_of(contract.primary_key, contract.parts).alias("part")
    in_parts = {r["part"]: r["count"] for r in requested(lake.bronze(spark, name)).groupBy(part).count().collect()}
    refined = {r[OUTCOME_COL]: r["count"]
               for r in requested(lake.validated(spark, name)).groupBy(OUTCOME_COL).count().collect()}
    in_dimension, linked_before = requested(lake.gold(spark, "dim_customer")).count(), linked()

    if in_parts:
        version = lake.versions(spark, name)[-1]
        rest = requested(lake.read_version(spark, version, sorted(in_parts)), "left_anti")
        cleaned, _ = stages.write_parts(spark, lake, contract, version, rest, list(in_parts), version.load_id)
        lake.commit_bronze(spark, name, replace(cleaned, kind=ERASED), run_id)
    if any(v.kind == ERASED for v in lake.versions(spark, name)):
        lake.forget_versions(spark, name)
    left = stages.refine(spark, lake, contract, run_id, run_time)
    gold = stages.build_gold(spark, lake, ("dim_customer", "fact_orders"))
    if _has_reports(spark, lake):
        stages.write_reports(spark, lake)
    return [("bronze_customers", sum(in_parts.values()), left["input_rows"]),
            ("silver_customers", refined.get(VALID, 0), left["valid_rows"]),
            ("quarantine_customers", refined.get(QUARANTINED, 0), left["invalid_rows"]),
            ("dim_customer", in_dimension, gold["dim_customer"]),
            ("fact_orders", linked_before - linked(), gold["fact_orders"])]


def _has_reports(spark: SparkSession, lake: Lakehouse) -> bool:
    try:
        return bool(spark.read.parquet(lake.path("reports", "top_customers")).columns)
    except AnalysisException:
        return False
