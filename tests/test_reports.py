"""Reports on small hand-written silver and gold rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from strata.plans import gold, reports

T = dt.datetime


@pytest.fixture
def silver(spark):
    # invented customers, orders and payments, made up for the test
    customers = spark.createDataFrame([
        ("C1", "Ann", "A", "ann@x.org", "c", "NY", "US", T(2024, 1, 5), T(2024, 1, 6)),
        ("C2", "Bob", "B", "bob@y.org", "c", "NY", "US", T(2024, 2, 1), T(2024, 2, 2)),
        ("C3", "Cy", "C", "shared@x.org", "c", None, "Us", T(2024, 2, 9), T(2024, 2, 9)),
        ("C4", "Di", "D", "shared@x.org", "c", "ON", "CA", T(2026, 3, 1), T(2026, 3, 1)),
        ("C5", "Ed", "E", "no-at-sign", "c", "ON", "CA", T(2025, 12, 30, 18), T(2026, 1, 1)),
    ], "customer_id string, first_name string, last_name string, email string, city string, "
       "state string, country string, signup_date timestamp, updated_at timestamp")
    orders = spark.createDataFrame([
        ("O1", "C1", T(2024, 1, 10, 9), "completed", D("100.00")),
        ("O2", "C1", T(2024, 2, 10, 9), "cancelled", D("50.00")),
        ("O3", "C2", T(2024, 2, 11, 9), "shipped", D("150.00")),
        ("O4", "CX", T(2024, 2, 11, 10), "completed", D("10.00")),
        ("O5", "C3", T(2024, 3, 1, 0), "Shipped", D("150.00")),
    ], "order_id string, customer_id string, order_timestamp timestamp, status string, "
       "order_total decimal(12,2)")
    products = spark.createDataFrame([
        ("P1", "Lamp", "Home", D("10.00")), ("P2", "Pan", "Home", D("20.00")),
        ("P3", "Book", "Books", D("5.00")), ("P4", "Rug", "Home", D("1.00")),
        ("P5", "Mat", "home", D("2.00")),
    ], "product_id string, product_name string, category string, price decimal(12,2)")
    items = spark.createDataFrame([
        ("I1", "O1", "P1", 2, D("10.00"), D("20.00")),
        ("I2", "O1", "P2", 1, D("20.00"), D("20.00")),
        ("I3", "O3", "P3", 3, D("5.00"), D("15.01")),
        ("I4", "O3", "P4", 20, D("1.00"), D("20.00")),
        ("I5", "O9", "PX", 1, D("1.00"), D("1.00")),
        ("I6", "O5", "P5", 1, D("2.00"), D("2.00")),
    ], "order_item_id string, order_id string, product_id string, quantity int, "
       "unit_price decimal(12,2), line_total decimal(12,2)")
    payments = spark.createDataFrame([
        ("Y1", "O1", "card", "paid", D("100.00"), T(2024, 1, 10, 10)),
        ("Y2", "O2", "card", "refunded", D("50.00"), T(2024, 2, 10, 9, 30)),
        ("Y3", "O3", "paypal", "failed", D("150.00"), None),
        ("Y4", "O3", "paypal", "paid", D("149.00"), T(2024, 2, 11, 8)),
        ("Y5", "O5", "card", "pending", D("150.00"), T(2024, 3, 2)),
    ], "payment_id string, order_id string, payment_method string, payment_status string, "
       "amount decimal(12,2), payment_timestamp timestamp")
    return {"customers": customers, "orders": orders, "products": products,
            "order_items": items, "payments": payments}


@pytest.fixture
def star(silver):
    return gold.star(silver["customers"], silver["products"], silver["orders"],
                     silver["order_items"])


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_fact_keys_come_from_the_dimension(star):
    keys = {r["order_id"]: r["customer_key"] for r in star["fact_orders"].collect()}
    assert keys["O4"] is None and keys["O1"] is not None
    assert {r["date_key"] for r in star["fact_orders"].collect()} == \
        {20240110, 20240210, 20240211, 20240301}
    assert star["dim_date"].count() == 4


def test_revenue_by_month_counts_every_status_and_orphans(star):
    got = [tuple(r) for r in reports.revenue_by_month(star["fact_orders"],
                                                      star["dim_date"]).collect()]
    assert got == [(2024, 1, D("100.00")), (2024, 2, D("210.00")), (2024, 3, D("150.00"))]


def test_top_customers_ties_go_to_lower_id(star):
    got = [tuple(r) for r in reports.top_customers(star["fact_orders"],
                                                   star["dim_customer"]).collect()]
    assert got == [("C1", "Ann", "A", D("150.00")), ("C2", "Bob", "B", D("150.00")),
                   ("C3", "Cy", "C", D("150.00"))]


def test_average_order_value(star):
    got = as_set(reports.average_order_value_by_month(star["fact_orders"], star["dim_date"]))
    assert (2024, 2, 3, D("210.00"), D("70.00"), D("150.00")) in got


def test_daily_running_totals(star):
    got = [tuple(r) for r in reports.daily_revenue_running_total(star["fact_orders"],
                                                                 star["dim_date"]).collect()]
    assert got == [(dt.date(2024, 1, 10), D("100.00"), D("100.00"), D("100.00")),
                   (dt.date(2024, 2, 10), D("50.00"), D("150.00"), D("50.00")),
                   (dt.date(2024, 2, 11), D("160.00"), D("310.00"), D("210.00")),
                   (dt.date(2024, 3, 1), D("150.00"), D("460.00"), D("150.00"))]


def test_top_products_per_category_keeps_case_and_three(star):
    got = as_set(reports.top_products_per_category(star["fact_order_items"],
                                                   star["dim_product"]))
    assert got == {("Home", 1, "P1", "Lamp", D("20.00"), 2),
                   ("Home", 2, "P2", "Pan", D("20.00"), 1),
                   ("Home", 3, "P4", "Rug", D("20.00"), 20),
                   ("Books", 1, "P3", "Book", D("15.01"), 3),
                   ("home", 1, "P5", "Mat", D("2.00"), 1)}


def test_customer_summary_and_state(star):
    summary = {r["customer_id"]: tuple(r)[1:] for r in
               reports.customer_order_summary(star["dim_customer"],
                                              star["fact_orders"]).collect()}
    assert summary["C1"] == (2, D("150.00"), T(2024, 1, 10, 9), T(2024, 2, 10, 9), 1)
    assert summary["C4"] == (0, D("0.00"), None, None, 0)
    states = as_set(reports.revenue_by_state(star["fact_orders"], star["dim_customer"]))
    assert states == {("US", "NY", 2, 3, D("300.00")), ("Us", None, 1, 1, D("150.00"))}


def test_category_month(star):
    got = as_set(reports.revenue_by_category_month(star["fact_order_items"],
                                                   star["dim_product"], star["fact_orders"],
                                                   star["dim_date"]))
    assert got == {(2024, 1, "Home", D("40.00"), 2, 3), (2024, 2, "Books", D("15.01"), 1, 3),
                   (2024, 2, "Home", D("20.00"), 1, 20), (2024, 3, "home", D("2.00"), 1, 1)}


def test_payment_reports(silver):
    rec = {r["order_id"]: tuple(r)[1:] for r in
           reports.payment_reconciliation(silver["orders"], silver["payments"]).collect()}
    assert rec["O1"] == (D("100.00"), D("100.00"), D("0.00"), 1, True)
    assert rec["O2"] == (D("50.00"), D("0.00"), D("50.00"), 1, True)
    assert rec["O3"] == (D("150.00"), D("149.00"), D("0.00"), 2, False)
    unpaid = {r["order_id"]: r["payments"] for r in
              reports.unpaid_orders(silver["orders"], silver["payments"]).collect()}
    assert unpaid == {"O2": 1, "O4": 0, "O5": 1}
    mix = {r["payment_method"]: tuple(r)[1:] for r in
           reports.payment_method_mix(silver["payments"]).collect()}
    assert mix["card"][:2] == (3, D("300.00")) and mix["card"][2] == pytest.approx(0.6)
    refunds = as_set(reports.refund_rate_by_month(silver["payments"]))
    assert (2024, 2, 2, 1, D("50.00"), 0.5) in refunds
    delays = as_set(reports.payment_delay_stats(silver["orders"], silver["payments"]))
    assert (2024, 2, "paypal", 1, -60.0, -60.0) in delays


def test_customer_reports(silver):
    assert as_set(reports.email_domain_counts(silver["customers"])) == {
        ("x.org", 3), ("y.org", 1), (None, 1)}
    shared = [tuple(r) for r in
              reports.duplicate_emails_across_ids(silver["customers"]).collect()]
    assert shared == [("shared@x.org", ["C3", "C4"], 2)]
    lonely = {r["customer_id"]: r["days_since_signup"] for r in
              reports.customers_without_orders(silver["customers"], silver["orders"]).collect()}
    assert lonely == {"C4": -59, "C5": 1}
    cohorts = as_set(reports.signup_cohort_retention(silver["customers"], silver["orders"]))
    assert cohorts == {("2024-01", 0, 1, 1), ("2024-01", 1, 1, 1), ("2024-02", 0, 1, 2),
                       ("2024-02", 1, 1, 2)}
    new = [tuple(r) for r in reports.new_customers_by_month(silver["customers"]).collect()]
    assert new[:2] == [(2024, 1, 1, 1), (2024, 2, 2, 3)]


def test_integrity_reports(silver):
    orphans = as_set(reports.orphan_order_items(silver["order_items"], silver["orders"],
                                                silver["products"]))
    assert orphans == {("I5", "O9", "PX", True, True)}
    checks = as_set(reports.line_total_check(silver["order_items"]))
    assert checks == {("I3", 3, D("5.00"), D("15.01"), D("15.00"), D("0.01"))}
    totals = as_set(reports.order_items_total_check(silver["orders"], silver["order_items"]))
    assert ("O3", D("150.00"), D("35.01"), 2, D("114.99")) in totals
    baskets = as_set(reports.basket_size_distribution(silver["orders"], silver["order_items"]))
    assert baskets == {(2, 2, 0.4), (0, 2, 0.4), (1, 1, 0.2)}
    ri = {r["relation"]: tuple(r)[1:] for r in
          reports.referential_integrity_summary(silver).collect()}
    assert ri["orders.customer_id->customers"] == (5, 1, 0.2)
    assert ri["order_items.order_id->orders"] == (6, 1, pytest.approx(1 / 6))


def test_orphan_orders_tell_quarantined_from_unknown(spark, silver):
    raw = spark.createDataFrame([(" CX ",), ("C1",)], "customer_id string")
    got = {r["order_id"]: r["reason"] for r in
           reports.orphan_orders(silver["orders"], silver["customers"], raw).collect()}
    assert got == {"O4": "quarantined_customer"}
