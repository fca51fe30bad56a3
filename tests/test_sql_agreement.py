"""The Spark jobs agree with independent SQL statements of the same results,
run by DuckDB over the same sample extracts."""

from __future__ import annotations

import pytest

from strata.plans import jobs
from strata.plans import silver_sql as q
from tests.conftest import rows_of_duck, rows_of_spark

SILVER_CASES = [
    ("customers", jobs.silver_refine_customers),
    ("products", jobs.silver_refine_products),
    ("orders", jobs.silver_refine_orders),
    ("order_items", jobs.silver_refine_order_items),
    ("payments", jobs.silver_refine_payments),
]


@pytest.mark.parametrize("dataset,job", SILVER_CASES, ids=[c[0] for c in SILVER_CASES])
def test_silver_matches_sql(spark, duck, sample_dir, dataset, job):
    got = job(spark, sample_dir)
    cols = [c for c in got.columns
            if c not in ("ingestion_timestamp", "source_file", "pipeline_run_id",
                         "attributes", "tags")]
    assert rows_of_spark(got, cols) == rows_of_duck(duck, q.SILVER_SQL[dataset], cols)


@pytest.mark.parametrize("name,sql,cols", [
    ("quality_metrics", q.QUALITY_METRICS_SQL,
     ["dataset", "input_rows", "valid_rows", "invalid_rows", "duplicate_rows",
      "null_failures", "rule_failures"]),
    ("quarantine_rows", q.QUARANTINE_ROWS_SQL, ["dataset", "record_key", "failed_rule"]),
    ("revenue_by_month", q.REVENUE_BY_MONTH_SQL, ["year", "month", "revenue"]),
    ("top_customers", q.TOP_CUSTOMERS_SQL,
     ["customer_id", "first_name", "last_name", "lifetime_revenue"]),
    ("order_status_by_month", q.ORDER_STATUS_BY_MONTH_SQL,
     ["year", "month", "status", "orders", "order_total_sum"]),
    ("order_items_total_check", q.ORDER_ITEMS_TOTAL_CHECK_SQL,
     ["order_id", "order_total", "items_total", "item_count", "difference"]),
    ("unpaid_orders", q.UNPAID_ORDERS_SQL,
     ["order_id", "customer_id", "status", "order_total", "payments"]),
    ("email_domain_counts", q.EMAIL_DOMAIN_COUNTS_SQL, ["domain", "customers"]),
    ("duplicate_key_report", q.DUPLICATE_KEY_REPORT_SQL,
     ["dataset", "record_key", "rows", "distinct_rows"]),
    ("order_status_history", q.ORDER_STATUS_HISTORY_SQL,
     ["order_id", "statuses", "transitions", "final_status"]),
])
def test_job_matches_sql(spark, duck, sample_dir, name, sql, cols):
    got = getattr(jobs, name)(spark, sample_dir)
    assert rows_of_spark(got, cols) == rows_of_duck(duck, sql, cols)


def test_top_customers_in_rank_order(spark, duck, sample_dir):
    got = [tuple(r) for r in jobs.top_customers(spark, sample_dir).collect()]
    want = duck.execute(q.TOP_CUSTOMERS_SQL).fetchall()
    assert [r[0] for r in got] == [r[0] for r in want]


@pytest.fixture(scope="module")
def odd():
    import duckdb

    from tests.conftest import SHOP_TABLES, data_dir
    folder = data_dir("odd")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name,sql,cols", [
    ("quality_metrics", q.QUALITY_METRICS_SQL,
     ["dataset", "input_rows", "valid_rows", "invalid_rows", "duplicate_rows",
      "null_failures", "rule_failures"]),
    ("quarantine_rows", q.QUARANTINE_ROWS_SQL, ["dataset", "record_key", "failed_rule"]),
    ("revenue_by_month", q.REVENUE_BY_MONTH_SQL, ["year", "month", "revenue"]),
    ("top_customers", q.TOP_CUSTOMERS_SQL,
     ["customer_id", "first_name", "last_name", "lifetime_revenue"]),
    ("duplicate_key_report", q.DUPLICATE_KEY_REPORT_SQL,
     ["dataset", "record_key", "rows", "distinct_rows"]),
    ("order_status_history", q.ORDER_STATUS_HISTORY_SQL,
     ["order_id", "statuses", "transitions", "final_status"]),
])
def test_job_matches_sql_on_odd_rows(spark, odd, name, sql, cols):
    folder, con = odd
    got = getattr(jobs, name)(spark, folder)
    assert rows_of_spark(got, cols) == rows_of_duck(con, sql, cols)
