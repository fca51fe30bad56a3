"""Reports over the gold star and the silver tables, as lazy DataFrames.

Money is summed as exact decimals: a sum of decimal(12,2) is decimal(22,2).
Aggregations run before joins wherever the grouping allows, so joins see one
row per key instead of one per order or line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.topk import top_k_per_group

MONEY = "decimal(22,2)"


def _money_sum(col: str) -> F.Column:
    return F.sum(col).cast(MONEY)


def _zero_money() -> F.Column:
    return F.lit(0).cast(MONEY)


# ---- gold reports ------------------------------------------------------------

def revenue_by_month(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sum of order totals per calendar month; all statuses; months without
    orders are absent.  Orders are summed per date first, then joined."""
    per_day = fact_orders.groupBy("date_key").agg(F.sum("order_total").alias("revenue"))
    joined = per_day.join(dim_date.select("date_key", "year", "month"), "date_key")
    return (joined.groupBy("year", "month").agg(_money_sum("revenue").alias("revenue"))
            .orderBy("year", "month"))


def top_customers(fact_orders: DataFrame, dim_customer: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the largest lifetime revenue, ties to the lower id."""
    per_key = (fact_orders.where(F.col("customer_key").isNotNull())
               .groupBy("customer_key").agg(_money_sum("order_total").alias("lifetime_revenue")))
    named = per_key.join(dim_customer.select("customer_key", "customer_id", "first_name",
                                             "last_name"), "customer_key")
    return (named.orderBy(F.col("lifetime_revenue").desc(), F.col("customer_id").asc())
            .limit(n).select("customer_id", "first_name", "last_name", "lifetime_revenue"))


def average_order_value_by_month(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    per_day = fact_orders.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue"),
        F.max("order_total").alias("max_order_total"))
    joined = per_day.join(dim_date.select("date_key", "year", "month"), "date_key")
    monthly = joined.groupBy("year", "month").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        _money_sum("revenue").alias("revenue"),
        F.max("max_order_total").alias("max_order_total"))
    return monthly.select(
        "year", "month", "orders", "revenue",
        F.round(F.col("revenue") / F.col("orders"), 2).cast("decimal(12,2)")
        .alias("avg_order_value"),
        F.col("max_order_total").cast("decimal(12,2)").alias("max_order_total"))


def daily_revenue_running_total(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per order date with running totals overall and month to date.

    Days are aggregated first (one row per date); the month-to-date window is
    partitioned by month, and the overall total adds the sum of all earlier
    months, which is a running sum over one row per month.
    """
    per_day = fact_orders.groupBy("date_key").agg(F.sum("order_total").alias("revenue"))
    days = dim_date.select("date", "date_key", "year", "month") \
        .join(per_day, "date_key", "left") \
        .withColumn("revenue", F.coalesce(F.col("revenue"), _zero_money()).cast(MONEY))
    in_month = Window.partitionBy("year", "month").orderBy("date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("month_to_date", F.sum("revenue").over(in_month).cast(MONEY))
    months = days.groupBy("year", "month").agg(F.sum("revenue").alias("m"))
    before = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("earlier", F.coalesce(F.sum("m").over(before), _zero_money()))
    out = days.join(months.select("year", "month", "earlier"), ["year", "month"])
    return out.select("date", "revenue",
                      (F.col("earlier") + F.col("month_to_date")).cast(MONEY)
                      .alias("running_revenue"),
                      "month_to_date").orderBy("date")


def revenue_by_category_month(fact_items: DataFrame, dim_product: DataFrame,
                              fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    lines = fact_items.join(dim_product.select("product_key", "category"), "product_key")
    order_month = fact_orders.select("order_id", "date_key") \
        .join(dim_date.select("date_key", "year", "month"), "date_key")
    joined = lines.join(order_month, "order_id")
    return joined.groupBy("year", "month", "category").agg(
        _money_sum("line_total").alias("revenue"), F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"))


def top_products_per_category(fact_items: DataFrame, dim_product: DataFrame,
                              k: int = 3) -> DataFrame:
    per_product = (fact_items.where(F.col("product_key").isNotNull())
                   .groupBy("product_key")
                   .agg(_money_sum("line_total").alias("revenue"),
                        F.sum("quantity").cast("bigint").alias("units")))
    named = per_product.join(dim_product.select("product_key", "product_id", "product_name",
                                                "category"), "product_key")
    ranked = top_k_per_group(named, ["category"],
                             [F.col("revenue").desc(), F.col("product_id").asc()], k,
                             bucket_key=["product_id"])
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_id",
                         "product_name", "revenue", "units")


def customer_order_summary(dim_customer: DataFrame, fact_orders: DataFrame) -> DataFrame:
    per_key = (fact_orders.where(F.col("customer_key").isNotNull())
               .groupBy("customer_key").agg(
                   F.count(F.lit(1)).alias("orders"),
                   _money_sum("order_total").alias("revenue"),
                   F.min("order_timestamp").alias("first_order_at"),
                   F.max("order_timestamp").alias("last_order_at"),
                   F.count_if(F.col("status") == "cancelled").alias("cancelled_orders")))
    joined = dim_customer.select("customer_id", "customer_key").join(per_key, "customer_key",
                                                                     "left")
    return joined.select(
        "customer_id", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", _zero_money()).cast(MONEY).alias("revenue"),
        "first_order_at", "last_order_at",
        F.coalesce("cancelled_orders", F.lit(0)).cast("bigint").alias("cancelled_orders"))


def revenue_by_state(fact_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    per_key = (fact_orders.where(F.col("customer_key").isNotNull())
               .groupBy("customer_key").agg(F.count(F.lit(1)).alias("orders"),
                                            F.sum("order_total").alias("revenue")))
    joined = per_key.join(dim_customer.select("customer_key", "country", "state"),
                          "customer_key")
    return joined.groupBy("country", "state").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").cast("bigint").alias("orders"),
        _money_sum("revenue").alias("revenue"))


# ---- silver reports -------------------------------------------------------------

def order_status_by_month(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.year("order_timestamp").alias("year"),
                          F.month("order_timestamp").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("orders"), _money_sum("order_total").alias("order_total_sum"))


def payment_method_mix(payments: DataFrame) -> DataFrame:
    per = payments.groupBy("payment_method").agg(F.count(F.lit(1)).alias("payments"),
                                                 _money_sum("amount").alias("amount"))
    whole = Window.partitionBy()
    total_n = F.sum("payments").over(whole)
    total_amount = F.sum("amount").over(whole)
    return per.select(
        "payment_method", "payments", "amount",
        (F.col("payments") / total_n).cast("double").alias("payment_share"),
        F.when(total_amount != 0, (F.col("amount") / total_amount).cast("double"))
        .alias("amount_share"))


def refund_rate_by_month(payments: DataFrame) -> DataFrame:
    dated = payments.where(F.col("payment_timestamp").isNotNull())
    refunded = F.col("payment_status") == "refunded"
    agg = dated.groupBy(F.year("payment_timestamp").alias("year"),
                        F.month("payment_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(refunded).alias("refunded"),
        F.coalesce(F.sum(F.when(refunded, F.col("amount"))), _zero_money()).cast(MONEY)
        .alias("refunded_amount"))
    return agg.withColumn("refund_rate", (F.col("refunded") / F.col("payments")).cast("double"))


def new_customers_by_month(customers: DataFrame) -> DataFrame:
    monthly = customers.where(F.col("signup_date").isNotNull()).groupBy(
        F.year("signup_date").alias("year"), F.month("signup_date").alias("month")).agg(
        F.count(F.lit(1)).alias("new_customers"))
    upto = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding,
                                                       Window.currentRow)
    return monthly.withColumn("cumulative_customers",
                              F.sum("new_customers").over(upto).cast("bigint")) \
        .orderBy("year", "month")


def email_domain_counts(customers: DataFrame) -> DataFrame:
    email = F.col("email")
    domain = F.when(F.instr(email, "@") > 0, F.substring_index(email, "@", -1))
    return customers.groupBy(domain.alias("domain")).agg(F.count(F.lit(1)).alias("customers"))


def duplicate_emails_across_ids(customers: DataFrame) -> DataFrame:
    """Emails held by two or more distinct ids.  Ids are counted first with a
    distinct (email, id) aggregation, and only shared emails gather their ids."""
    pairs = customers.where(F.col("email").isNotNull()).select("email", "customer_id") \
        .distinct()
    shared = pairs.groupBy("email").agg(F.count(F.lit(1)).alias("id_count")) \
        .where(F.col("id_count") >= 2)
    return (pairs.join(shared, "email").groupBy("email", "id_count")
            .agg(F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
            .select("email", "customer_ids", "id_count"))


def signup_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    cust = customers.where(F.col("signup_date").isNotNull()).select(
        "customer_id", F.trunc(F.to_date("signup_date"), "month").alias("cohort"))
    sizes = cust.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = orders.select("customer_id",
                           F.trunc(F.to_date("order_timestamp"), "month").alias("order_month")) \
        .distinct()
    joined = active.join(cust, "customer_id").withColumn(
        "months_since", F.months_between("order_month", "cohort").cast("int")) \
        .where(F.col("months_since") >= 0)
    counts = joined.groupBy("cohort", "months_since").agg(
        F.countDistinct("customer_id").alias("active_customers"))
    return counts.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since",
        "active_customers", "cohort_size")


def basket_size_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    sized = orders.select("order_id").join(per_order, "order_id", "left") \
        .select(F.coalesce("n", F.lit(0)).cast("int").alias("lines"))
    dist = sized.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return dist.withColumn("share", (F.col("orders") / total).cast("double"))


def customers_without_orders(customers: DataFrame, orders: DataFrame,
                             as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    # Distinct buyers first: a customer with a large share of orders is reduced
    # map-side to one row before the anti join.
    buyers = orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    lonely = customers.join(buyers, "customer_id", "left_anti")
    seconds = F.unix_timestamp(F.lit(as_of).cast("timestamp")) - F.unix_timestamp("signup_date")
    days = F.when(seconds >= 0, F.floor(seconds / 86400)).otherwise(-F.floor(-seconds / 86400))
    return lonely.select("customer_id", "email", "signup_date",
                         days.cast("int").alias("days_since_signup"))


def payment_delay_stats(orders: DataFrame, payments: DataFrame) -> DataFrame:
    paid = payments.where((F.col("payment_status") == "paid")
                          & F.col("payment_timestamp").isNotNull()) \
        .select("order_id", "payment_method", "payment_timestamp")
    joined = paid.join(orders.select("order_id", "order_timestamp"), "order_id")
    delay = (F.unix_micros("payment_timestamp") - F.unix_micros("order_timestamp")) / 60e6
    return joined.groupBy(F.year("order_timestamp").alias("year"),
                          F.month("order_timestamp").alias("month"), "payment_method").agg(
        F.count(F.lit(1)).alias("payments"), F.avg(delay).alias("avg_delay_minutes"),
        F.max(delay).cast("double").alias("max_delay_minutes"))


# ---- reconciliation and integrity -----------------------------------------------

def orphan_orders(orders: DataFrame, customers: DataFrame, raw_customers: DataFrame
                  ) -> DataFrame:
    """Silver orders whose customer is not a silver customer; the reason tells a
    customer that exists in the raw extract (so was quarantined) from one that
    does not exist at all."""
    known = customers.select("customer_id")
    orphans = orders.join(known, "customer_id", "left_anti")
    raw_ids = raw_customers.select(F.btrim("customer_id", F.lit(" ")).alias("_rid")) \
        .where(F.col("_rid").isNotNull()).distinct()
    flagged = orphans.join(raw_ids, orphans["customer_id"] == raw_ids["_rid"], "left")
    return flagged.select(
        "order_id", "customer_id", "order_timestamp", "order_total",
        F.when(F.col("_rid").isNotNull(), F.lit("quarantined_customer"))
        .otherwise(F.lit("unknown_customer")).alias("reason"))


def orphan_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    o = orders.select(F.col("order_id").alias("_oid")).distinct()
    p = products.select(F.col("product_id").alias("_pid")).distinct()
    joined = items.join(o, items["order_id"] == o["_oid"], "left") \
        .join(p, items["product_id"] == p["_pid"], "left")
    flagged = joined.select("order_item_id", "order_id", "product_id",
                            F.col("_oid").isNull().alias("missing_order"),
                            F.col("_pid").isNull().alias("missing_product"))
    return flagged.where(F.col("missing_order") | F.col("missing_product"))


def unpaid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    per_order = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("payment_status") == "paid").alias("paid"))
    joined = orders.join(per_order, "order_id", "left")
    return joined.where(F.coalesce(F.col("paid"), F.lit(0)) == 0).select(
        "order_id", "customer_id", "status", "order_total",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"))


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    status = F.col("payment_status")
    per_order = payments.groupBy("order_id").agg(
        F.coalesce(F.sum(F.when(status == "paid", F.col("amount"))), _zero_money())
        .cast(MONEY).alias("paid_amount"),
        F.coalesce(F.sum(F.when(status == "refunded", F.col("amount"))), _zero_money())
        .cast(MONEY).alias("refunded_amount"),
        F.count(F.lit(1)).alias("payment_count"))
    joined = orders.select("order_id", "order_total").join(per_order, "order_id")
    return joined.withColumn(
        "matches", F.coalesce(
            (F.col("paid_amount") + F.col("refunded_amount")) == F.col("order_total"),
            F.lit(False)))


def order_items_total_check(orders: DataFrame, items: DataFrame) -> DataFrame:
    per_order = items.groupBy("order_id").agg(_money_sum("line_total").alias("items_total"),
                                              F.count(F.lit(1)).alias("item_count"))
    joined = orders.select("order_id", "order_total").join(per_order, "order_id")
    return joined.withColumn("difference",
                             (F.col("order_total") - F.col("items_total")).cast(MONEY))


def line_total_check(items: DataFrame) -> DataFrame:
    expected = (F.col("quantity") * F.col("unit_price")).cast(MONEY)
    checked = items.select("order_item_id", "quantity", "unit_price", "line_total",
                           expected.alias("expected"))
    return checked.where(F.col("line_total") != F.col("expected")).withColumn(
        "difference", (F.col("line_total") - F.col("expected")).cast(MONEY))


def referential_integrity_summary(silver: dict[str, DataFrame]) -> DataFrame:
    relations = [
        ("orders.customer_id->customers", "orders", "customer_id", "customers", "customer_id"),
        ("order_items.order_id->orders", "order_items", "order_id", "orders", "order_id"),
        ("order_items.product_id->products", "order_items", "product_id", "products",
         "product_id"),
        ("payments.order_id->orders", "payments", "order_id", "orders", "order_id"),
    ]
    parts = []
    for name, child, fk, parent, pk in relations:
        keys = silver[parent].select(F.col(pk).alias("_pk")).distinct()
        c = silver[child].select(F.col(fk).alias("_fk"))
        joined = c.join(keys, c["_fk"] == keys["_pk"], "left")
        parts.append(joined.agg(F.count(F.lit(1)).alias("child_rows"),
                                F.count_if(F.col("_pk").isNull()).alias("orphan_rows"))
                     .select(F.lit(name).alias("relation"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("orphan_rate", F.when(F.col("child_rows") > 0,
                                                F.col("orphan_rows") / F.col("child_rows"))
                          .otherwise(F.lit(0.0)).cast("double"))
