"""Plain SQL statements of the silver, gold and report results, written for
DuckDB over the raw extracts (tables named like the files).  They state what
the Spark jobs compute in a second, independent form; the tests compare the
two.  Source order is the scan order of each extract.
"""

from __future__ import annotations

TS_TEXT = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}"
DEC_TEXT = r"-?\d+(\.\d+)?"
INT_TEXT = r"[+-]?\d+"


def _t(c: str) -> str:
    return f"trim({c}, ' ')"


def _ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({_t(c)}, '{TS_TEXT}') THEN "
            f"try_strptime(replace({_t(c)}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END")


def _dec(c: str) -> str:
    return f"CASE WHEN regexp_full_match({_t(c)}, '{DEC_TEXT}') THEN " \
           f"TRY_CAST({_t(c)} AS DECIMAL(12,2)) END"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({_t(c)}, '{INT_TEXT}') THEN " \
           f"TRY_CAST({_t(c)} AS INTEGER) END"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim(CAST({c} AS VARCHAR), ' ') = '')"


def _silver_sql(table: str, normalized: list[str], required: list[str], key: str,
                rules: list[tuple[str, str]], output: list[str]) -> str:
    tags = [f"CASE WHEN {_blank(c)} THEN 'required_value:{c}' END" for c in required]
    tags.append(f"CASE WHEN {_blank(key)} THEN 'primary_key_null:{key}' END")
    tags.append("CASE WHEN n._rn <> f._first THEN 'duplicate_primary_key' END")
    tags += [f"CASE WHEN {cond} THEN 'business_rule:{name}' END" for name, cond in rules]
    return (
        f"WITH src AS (SELECT *, row_number() OVER () AS _rn FROM {table}),\n"
        f"norm AS (SELECT _rn, {', '.join(normalized)} FROM src),\n"
        f"firsts AS (SELECT {key} AS _k, min(_rn) AS _first FROM norm GROUP BY {key}),\n"
        f"tagged AS (SELECT n.*, list_filter([{', '.join(tags)}], lambda x: x IS NOT NULL) AS _tags\n"
        f"  FROM norm n JOIN firsts f ON n.{key} IS NOT DISTINCT FROM f._k)\n"
        f"SELECT {', '.join(output)}, _tags, _rn FROM tagged")


# Tagged rows of each extract: normalised columns, the list of failed checks
# and the source position.
TAGGED_CUSTOMERS_SQL = _silver_sql(
    "shop_customers",
    [f"{_t(c)} AS {c}" for c in ("customer_id", "first_name", "last_name")]
    + [f"lower({_t('email')}) AS email"]
    + [f"{_t(c)} AS {c}" for c in ("city", "state", "country")]
    + [f"{_ts('signup_date')} AS signup_date", f"{_ts('updated_at')} AS updated_at"],
    ["customer_id", "email", "signup_date", "updated_at"], "customer_id", [],
    ["customer_id", "first_name", "last_name", "email", "city", "state", "country",
     "signup_date", "updated_at"])

TAGGED_PRODUCTS_SQL = _silver_sql(
    "shop_products",
    [f"{_t(c)} AS {c}" for c in ("product_id", "product_name", "category")]
    + [f"{_dec('price')} AS price", f"{_ts('created_at')} AS created_at",
       f"{_ts('updated_at')} AS updated_at", "attributes", "tags"],
    ["product_id", "product_name", "category", "price", "updated_at"], "product_id",
    [("non_negative_price", "price < 0")],
    ["product_id", "product_name", "category", "price", "created_at", "updated_at"])

TAGGED_ORDERS_SQL = _silver_sql(
    "shop_orders",
    [f"{_t(c)} AS {c}" for c in ("order_id", "customer_id")]
    + [f"{_ts('order_timestamp')} AS order_timestamp", f"{_t('status')} AS status",
       f"{_dec('order_total')} AS order_total", f"{_ts('updated_at')} AS updated_at"],
    ["order_id", "customer_id", "order_timestamp", "order_total", "updated_at"], "order_id",
    [("non_negative_order_total", "order_total < 0")],
    ["order_id", "customer_id", "order_timestamp", "status", "order_total", "updated_at"])

TAGGED_ORDER_ITEMS_SQL = _silver_sql(
    "shop_order_items",
    [f"{_t(c)} AS {c}" for c in ("order_item_id", "order_id", "product_id")]
    + [f"{_int('quantity')} AS quantity", f"{_dec('unit_price')} AS unit_price",
       f"{_dec('line_total')} AS line_total"],
    ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "line_total"],
    "order_item_id",
    [("positive_quantity", "quantity <= 0"), ("non_negative_line_total", "line_total < 0")],
    ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "line_total"])

TAGGED_PAYMENTS_SQL = _silver_sql(
    "shop_payments",
    [f"{_t(c)} AS {c}" for c in ("payment_id", "order_id", "payment_method",
                                  "payment_status")]
    + ["CAST(CAST(amount AS VARCHAR) AS DECIMAL(12,2)) AS amount",
       "CAST(payment_timestamp AS TIMESTAMP) AS payment_timestamp"],
    ["payment_id", "order_id", "payment_method", "payment_status", "amount"], "payment_id",
    [("non_negative_payment_amount", "amount < 0")],
    ["payment_id", "order_id", "payment_method", "payment_status", "amount",
     "payment_timestamp"])

TAGGED_SQL = {
    "customers": TAGGED_CUSTOMERS_SQL,
    "products": TAGGED_PRODUCTS_SQL,
    "orders": TAGGED_ORDERS_SQL,
    "order_items": TAGGED_ORDER_ITEMS_SQL,
    "payments": TAGGED_PAYMENTS_SQL,
}

KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id",
        "order_items": "order_item_id", "payments": "payment_id"}


def _silver(dataset: str) -> str:
    return f"(SELECT * EXCLUDE (_tags, _rn) FROM ({TAGGED_SQL[dataset]}) WHERE len(_tags) = 0)"


# Valid rows of each dataset (silver without lineage columns).
SILVER_SQL = {d: f"SELECT * FROM {_silver(d)}" for d in TAGGED_SQL}

# One row per failing row: dataset, normalised key and the joined tags.
QUARANTINE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dataset, CAST({KEYS[d]} AS VARCHAR) AS record_key, "
    f"array_to_string(_tags, ';') AS failed_rule FROM ({TAGGED_SQL[d]}) WHERE len(_tags) > 0"
    for d in TAGGED_SQL)

# Six validation counts per dataset.
QUALITY_METRICS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dataset, count(*) AS input_rows, "
    f"count(*) FILTER (WHERE len(_tags) = 0) AS valid_rows, "
    f"count(*) FILTER (WHERE len(_tags) > 0) AS invalid_rows, "
    f"count(*) FILTER (WHERE list_contains(_tags, 'duplicate_primary_key')) AS duplicate_rows, "
    f"count(*) FILTER (WHERE len(list_filter(_tags, lambda x: starts_with(x, 'required_value:') "
    f"OR starts_with(x, 'primary_key_null:'))) > 0) AS null_failures, "
    f"count(*) FILTER (WHERE len(list_filter(_tags, lambda x: starts_with(x, 'business_rule:')))"
    f" > 0) AS rule_failures FROM ({TAGGED_SQL[d]})" for d in TAGGED_SQL)

_FACT_ORDERS = (
    f"(SELECT o.order_id, c.customer_key, "
    f"CAST(strftime(o.order_timestamp, '%Y%m%d') AS INTEGER) AS date_key, "
    f"o.order_timestamp, o.status, o.order_total FROM {_silver('orders')} o "
    f"LEFT JOIN (SELECT customer_id, sha256(customer_id) AS customer_key "
    f"FROM {_silver('customers')}) c ON o.customer_id = c.customer_id)")

# Monthly revenue over the order fact, all statuses.
REVENUE_BY_MONTH_SQL = (
    f"SELECT CAST(year(order_timestamp) AS INTEGER) AS year, "
    f"CAST(month(order_timestamp) AS INTEGER) AS month, "
    f"CAST(sum(order_total) AS DECIMAL(22,2)) AS revenue FROM {_FACT_ORDERS} "
    f"GROUP BY 1, 2 ORDER BY 1, 2")

# The ten customers with the largest lifetime revenue, ties to the lower id.
TOP_CUSTOMERS_SQL = (
    f"SELECT c.customer_id, c.first_name, c.last_name, "
    f"CAST(sum(f.order_total) AS DECIMAL(22,2)) AS lifetime_revenue "
    f"FROM {_FACT_ORDERS} f JOIN (SELECT *, sha256(customer_id) AS customer_key "
    f"FROM {_silver('customers')}) c ON f.customer_key = c.customer_key "
    f"GROUP BY 1, 2, 3 ORDER BY lifetime_revenue DESC, c.customer_id LIMIT 10")

# Orders and revenue per silver order month and status.
ORDER_STATUS_BY_MONTH_SQL = (
    f"SELECT CAST(year(order_timestamp) AS INTEGER) AS year, "
    f"CAST(month(order_timestamp) AS INTEGER) AS month, status, count(*) AS orders, "
    f"CAST(sum(order_total) AS DECIMAL(22,2)) AS order_total_sum FROM {_silver('orders')} "
    f"GROUP BY 1, 2, 3")

# Silver orders whose line totals do not add up to the stated total.
ORDER_ITEMS_TOTAL_CHECK_SQL = (
    f"SELECT o.order_id, o.order_total, CAST(sum(i.line_total) AS DECIMAL(22,2)) AS items_total, "
    f"count(*) AS item_count, "
    f"CAST(o.order_total - sum(i.line_total) AS DECIMAL(22,2)) AS difference "
    f"FROM {_silver('orders')} o JOIN {_silver('order_items')} i ON o.order_id = i.order_id "
    f"GROUP BY o.order_id, o.order_total")

# Silver orders without a payment whose status is exactly 'paid'.
UNPAID_ORDERS_SQL = (
    f"SELECT o.order_id, o.customer_id, o.status, o.order_total, "
    f"(SELECT count(*) FROM {_silver('payments')} p WHERE p.order_id = o.order_id) AS payments "
    f"FROM {_silver('orders')} o WHERE NOT EXISTS (SELECT 1 FROM {_silver('payments')} p "
    f"WHERE p.order_id = o.order_id AND p.payment_status = 'paid')")

# Customers per e-mail domain (text after the last '@').
EMAIL_DOMAIN_COUNTS_SQL = (
    f"SELECT CASE WHEN strpos(email, '@') > 0 THEN string_split(email, '@')[-1] END AS domain, "
    f"count(*) AS customers FROM {_silver('customers')} GROUP BY 1")

# Rows per repeated raw key, and how many distinct whole rows they hold.
DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dataset, NULLIF(trim({KEYS[d]}, ' '), '') AS record_key, "
    f"count(*) AS rows, count(DISTINCT t) AS distinct_rows "
    f"FROM (SELECT *, {table} AS t FROM {table}) GROUP BY 2 HAVING count(*) >= 2"
    for d, table in (("customers", "shop_customers"), ("products", "shop_products"),
                     ("orders", "shop_orders"), ("order_items", "shop_order_items"),
                     ("payments", "shop_payments")))

# Each order's statuses over the extract and the change batches.
ORDER_STATUS_HISTORY_SQL = r"""
WITH rows AS (
  SELECT trim(order_id, ' ') AS order_id, lower(trim(status, ' ')) AS status,
         CASE WHEN regexp_full_match(trim(updated_at, ' '), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}')
              THEN try_strptime(replace(trim(updated_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts,
         0 AS batch_id FROM shop_orders
  UNION ALL
  SELECT trim(order_id, ' '), lower(trim(status, ' ')),
         CASE WHEN regexp_full_match(trim(updated_at, ' '), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}')
              THEN try_strptime(replace(trim(updated_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END,
         batch_id FROM order_updates),
kept AS (SELECT * FROM rows WHERE order_id <> '' AND status <> ''),
seq AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY ts NULLS LAST, batch_id, status) AS prev
        FROM kept),
ch AS (SELECT * FROM seq WHERE prev IS NULL OR prev <> status)
SELECT order_id, list(status ORDER BY ts NULLS LAST, batch_id, status) AS statuses,
       CAST(count(*) - 1 AS INTEGER) AS transitions,
       last(status ORDER BY ts NULLS LAST, batch_id, status) AS final_status
FROM ch GROUP BY order_id
"""
