"""Gold star schema: three dimensions and two facts, as lazy DataFrames.

Facts take surrogate keys from a left join to their dimension, so a fact row
whose customer or product is unknown (or quarantined) gets NULL rather than a
hash of a key that does not exist.  Join strategy is left to the optimizer:
adaptive execution broadcasts a dimension only when its measured size is
under the broadcast threshold and otherwise sort-merges, splitting a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import surrogate_key

GOLD_TABLES = ("dim_customer", "dim_product", "dim_date", "fact_orders", "fact_order_items")


def date_key(ts: Column | str) -> Column:
    """The yyyymmdd integer of a timestamp's calendar date."""
    d = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def dim_customer(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "first_name", "last_name", "email", "city",
                            "state", "country",
                            surrogate_key("customer_id").alias("customer_key"))


def dim_product(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", "category", "price",
                           surrogate_key("product_id").alias("product_key"))


def dim_date(orders: DataFrame) -> DataFrame:
    days = orders.select(F.to_date("order_timestamp").alias("date")) \
        .where(F.col("date").isNotNull()).distinct()
    return days.select("date", date_key("date").alias("date_key"),
                       F.year("date").alias("year"), F.month("date").alias("month"),
                       F.dayofmonth("date").alias("day"))


def fact_orders(orders: DataFrame, customers_dim: DataFrame) -> DataFrame:
    keys = customers_dim.select(F.col("customer_id").alias("_cid"), "customer_key")
    joined = orders.join(keys, orders["customer_id"] == keys["_cid"], "left")
    return joined.select("order_id", "customer_key",
                         date_key("order_timestamp").alias("date_key"),
                         "order_timestamp", "status", "order_total")


def fact_order_items(items: DataFrame, products_dim: DataFrame) -> DataFrame:
    keys = products_dim.select(F.col("product_id").alias("_pid"), "product_key")
    joined = items.join(keys, items["product_id"] == keys["_pid"], "left")
    return joined.select("order_item_id", "order_id", "product_key", "quantity",
                         "unit_price", "line_total")


def star(customers: DataFrame, products: DataFrame, orders: DataFrame,
         items: DataFrame) -> dict[str, DataFrame]:
    """All five gold tables from the four silver tables."""
    dc = dim_customer(customers)
    dp = dim_product(products)
    return {
        "dim_customer": dc,
        "dim_product": dp,
        "dim_date": dim_date(orders),
        "fact_orders": fact_orders(orders, dc),
        "fact_order_items": fact_order_items(items, dp),
    }


# Silver tables each gold table is built from.
GOLD_INPUTS = {
    "dim_customer": ("customers",),
    "dim_product": ("products",),
    "dim_date": ("orders",),
    "fact_orders": ("orders", "customers"),
    "fact_order_items": ("order_items", "products"),
}


def silver_inputs(tables: tuple[str, ...]) -> list[str]:
    names = {d for t in tables for d in GOLD_INPUTS[t]}
    return [d for d in ("customers", "products", "orders", "order_items") if d in names]


def star_tables(silver: dict[str, DataFrame], tables: tuple[str, ...]) -> dict[str, DataFrame]:
    """The requested gold tables, built from the silver tables they need."""
    out: dict[str, DataFrame] = {}
    dc = dim_customer(silver["customers"]) if "customers" in silver else None
    dp = dim_product(silver["products"]) if "products" in silver else None
    for t in tables:
        if t == "dim_customer":
            out[t] = dc
        elif t == "dim_product":
            out[t] = dp
        elif t == "dim_date":
            out[t] = dim_date(silver["orders"])
        elif t == "fact_orders":
            out[t] = fact_orders(silver["orders"], dc)
        elif t == "fact_order_items":
            out[t] = fact_order_items(silver["order_items"], dp)
        else:
            raise ValueError(f"unknown gold table '{t}'")
    return out
