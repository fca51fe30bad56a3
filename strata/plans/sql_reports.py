"""Reports written as SQL over the gold tables, each stored as a table of its own."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.layers import Lakehouse
from .stages import expose_gold

REVENUE_BY_MONTH = """
    SELECT d.year, d.month, CAST(SUM(o.order_total) AS DECIMAL(22, 2)) AS revenue
    FROM fact_orders o JOIN dim_date d ON o.date_key = d.date_key
    GROUP BY d.year, d.month
    ORDER BY d.year, d.month"""

TOP_CUSTOMERS = """
    SELECT c.customer_id, c.first_name, c.last_name, CAST(SUM(o.order_total) AS DECIMAL(22, 2)) AS lifetime_revenue
    FROM fact_orders o JOIN dim_customer c ON o.customer_key = c.customer_key
    GROUP BY c.customer_id, c.first_name, c.last_name
    ORDER BY lifetime_revenue DESC, c.customer_id
    LIMIT 10"""

#: Holds each stored row's task and its number there, which together give the report's order.
ROW_COL = "_report_row"


def write_sql_report(spark: SparkSession, lake: Lakehouse, name: str, query: str) -> None:
    """Run a query that names gold tables and store its rows, replacing an earlier result."""
    spark.sql(query).withColumn(ROW_COL, F.monotonically_increasing_id()) \
        .write.mode("overwrite").parquet(lake.path("reports", name))


def read_sql_report(spark: SparkSession, lake: Lakehouse, name: str) -> DataFrame:
    """A stored report with ``position``, counted from 1 in the report's order.

    Rows were numbered within the tasks that wrote them.  One count for each task
    gives the position of its first row, so no task ever sees all rows."""
    stored = spark.read.parquet(lake.path("reports", name))
    task = F.shiftright(ROW_COL, 33)
    counts = stored.groupBy(task.alias("task")).agg(F.count("*").alias("n")).orderBy("task").collect()
    before = accumulate((r["n"] for r in counts), initial=0)
    starts = spark.createDataFrame([(r["task"], b) for r, b in zip(counts, before)], "_task bigint, _before bigint")
    number = F.col(ROW_COL).bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_before") + 1
    return (stored.join(F.broadcast(starts), task == F.col("_task"))
            .select(number.alias("position"), *(c for c in stored.columns if c != ROW_COL)))


def run_sql_reports(spark: SparkSession, lake: Lakehouse, queries: Mapping[str, str]) -> DataFrame:
    """Run named queries over the gold tables and return all their rows as text.

    One row per result row: report, position, column_names and values.  NULL
    stays NULL, and decimals keep their scale."""
    expose_gold(spark, lake)
    for name, query in queries.items():
        write_sql_report(spark, lake, name, query)

    def as_text(name: str) -> DataFrame:
        rows = read_sql_report(spark, lake, name)
        columns = rows.columns[1:]
        return rows.select(F.lit(name).alias("report"), "position", F.array(*map(F.lit, columns)).alias("column_names"),
                           F.array(*(F.col(f"`{c}`").cast("string") for c in columns)).alias("values"))

    return reduce(DataFrame.unionByName, map(as_text, queries))
