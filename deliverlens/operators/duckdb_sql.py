"""The per-order operators restated as DuckDB SQL over the eight source tables (registered as
views under their table names).  Tests run these through DuckDB and compare with the Spark
results; they state what each operator returns independently of the DataFrame code."""

from __future__ import annotations


def money_sum(c: str) -> str:
    """Exact sum of a two-decimal money column, null when all values are null."""
    return f"(SUM(ROUND({c} * 100)::BIGINT)::BIGINT / 100.0)::DOUBLE"


def money_sum0(c: str) -> str:
    return f"COALESCE({money_sum(c)}, 0.0)"


def days(start: str, end: str) -> str:
    """Elapsed fractional days between two timestamps without time zone."""
    return f"((epoch_us({end}) - epoch_us({start})) / 86400000000.0)"


def round4(c: str) -> str:
    return f"(round_even(({c}) * 10000, 0) / 10000 + 0.0)"


def round6(c: str) -> str:
    return f"(round_even(({c}) * 1000000, 0) / 1000000 + 0.0)"


def mode_cte(name: str, source: str, key: str, value: str) -> str:
    """A CTE ``name(key, v)``: the most frequent non-null value per key, smallest on a tie."""
    return f"""{name} AS (
  SELECT {key}, v FROM (
    SELECT {key}, v, ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY n DESC, v ASC) AS rn
    FROM (SELECT {key}, {value} AS v, COUNT(*) AS n FROM {source}
          WHERE {value} IS NOT NULL GROUP BY {key}, {value})
  ) WHERE rn = 1
)"""


CATEGORY_TRANSLATION_SQL = """
SELECT p.product_id, p.product_category_name,
       COALESCE(t.product_category_name_english, p.product_category_name, 'unknown')
         AS product_category_name_english
FROM products p
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
"""

ENRICHED_ITEMS_SQL = f"""
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
       ct.product_category_name_english, s.seller_state
FROM order_items i
LEFT JOIN ({CATEGORY_TRANSLATION_SQL}) ct ON ct.product_id = i.product_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
"""

ITEM_ROLLUP_SQL = f"""
WITH ei AS ({ENRICHED_ITEMS_SQL}),
{mode_cte("cat_mode", "ei", "order_id", "product_category_name_english")},
{mode_cte("state_mode", "ei", "order_id", "seller_state")},
agg AS (
  SELECT order_id, COUNT(*) AS items_count,
         COUNT(DISTINCT product_id) AS products_count,
         COUNT(DISTINCT seller_id) AS sellers_count,
         {money_sum0("price")} AS item_revenue,
         {money_sum0("freight_value")} AS freight_revenue
  FROM ei GROUP BY order_id
)
SELECT a.order_id, a.items_count, a.products_count, a.sellers_count, a.item_revenue,
       a.freight_revenue, COALESCE(c.v, 'unknown') AS primary_category,
       COALESCE(s.v, 'unknown') AS seller_state
FROM agg a
LEFT JOIN cat_mode c ON c.order_id = a.order_id
LEFT JOIN state_mode s ON s.order_id = a.order_id
"""

GROUP_MODE_SQL = f"""
WITH {mode_cte("m", "order_payments", "order_id", "payment_type")}
SELECT k.order_id, COALESCE(m.v, 'unknown') AS primary_payment_type
FROM (SELECT DISTINCT order_id FROM order_payments) k
LEFT JOIN m ON m.order_id = k.order_id
"""

PAYMENT_ROLLUP_SQL = f"""
WITH {mode_cte("m", "order_payments", "order_id", "payment_type")},
agg AS (
  SELECT order_id, {money_sum0("payment_value")} AS payment_value,
         MAX(payment_installments)::INTEGER AS payment_installments
  FROM order_payments GROUP BY order_id
)
SELECT a.order_id, a.payment_value, a.payment_installments,
       COALESCE(m.v, 'unknown') AS primary_payment_type
FROM agg a LEFT JOIN m ON m.order_id = a.order_id
"""

PAYMENT_MIX_SQL = f"""
SELECT order_id, COUNT(*) AS payment_installments_count,
       {money_sum("payment_value")} AS payment_value,
       MAX(payment_installments)::INTEGER AS max_installments,
       string_agg(DISTINCT payment_type, ',' ORDER BY payment_type) AS payment_types
FROM order_payments GROUP BY order_id
"""

REVIEW_ROLLUP_SQL = """
SELECT order_id, AVG(review_score::DOUBLE) AS review_score, COUNT(review_id) AS review_count,
       CASE WHEN AVG(review_score::DOUBLE) <= 2 THEN 1 ELSE 0 END AS low_review_flag
FROM order_reviews GROUP BY order_id
"""

ORDER_DURATIONS_SQL = f"""
SELECT order_id,
       {days("order_purchase_timestamp", "order_delivered_customer_date")} AS delivery_days,
       {days("order_estimated_delivery_date", "order_delivered_customer_date")} AS delay_days,
       {days("order_purchase_timestamp", "order_estimated_delivery_date")} AS promised_days
FROM market_orders
"""

ORDER_FLAGS_SQL = f"""
WITH r AS ({REVIEW_ROLLUP_SQL})
SELECT o.order_id,
       COALESCE(o.order_status = 'delivered', FALSE) AS delivered_flag,
       COALESCE(o.order_status = 'delivered'
                AND o.order_delivered_customer_date > o.order_estimated_delivery_date, FALSE)
         AS late_flag,
       COALESCE(r.review_score <= 2, FALSE) AS low_review_flag
FROM market_orders o LEFT JOIN r ON r.order_id = o.order_id
"""

ROUTE_FLAGS_SQL = f"""
WITH ei AS (SELECT i.order_id, s.seller_state FROM order_items i
            LEFT JOIN sellers s ON s.seller_id = i.seller_id),
{mode_cte("m", "ei", "order_id", "seller_state")},
has_items AS (SELECT DISTINCT order_id FROM order_items)
SELECT o.order_id, c.customer_state,
       CASE WHEN h.order_id IS NULL THEN NULL ELSE COALESCE(m.v, 'unknown') END AS seller_state,
       c.customer_state = (CASE WHEN h.order_id IS NULL THEN NULL ELSE COALESCE(m.v, 'unknown') END)
         AS same_state,
       c.customer_state <> (CASE WHEN h.order_id IS NULL THEN NULL ELSE COALESCE(m.v, 'unknown') END)
         AS cross_state
FROM market_orders o
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN has_items h ON h.order_id = o.order_id
LEFT JOIN m ON m.order_id = o.order_id
"""

ORDER_GMV_SQL = f"""
WITH s AS (SELECT order_id, {money_sum0("price")} AS item_revenue,
                  {money_sum0("freight_value")} AS freight_revenue
           FROM order_items GROUP BY order_id)
SELECT o.order_id, s.item_revenue, s.freight_revenue,
       ((COALESCE(ROUND(s.item_revenue * 100)::BIGINT, 0)
         + COALESCE(ROUND(s.freight_revenue * 100)::BIGINT, 0)) / 100.0)::DOUBLE AS total_gmv
FROM market_orders o LEFT JOIN s ON s.order_id = o.order_id
"""

PURCHASE_MONTH_SQL = """
SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month FROM market_orders
"""

ORDER_DATES_SQL = f"""
SELECT order_id,
       CAST(order_purchase_timestamp AS DATE) AS purchase_date,
       CAST(order_delivered_customer_date AS DATE) AS delivered_date,
       CAST(order_estimated_delivery_date AS DATE) AS estimated_delivery_date,
       {days("order_purchase_timestamp", "order_delivered_customer_date")} AS delivery_days,
       {days("order_estimated_delivery_date", "order_delivered_customer_date")} AS delay_days,
       CASE WHEN order_delivered_customer_date IS NULL THEN NULL
            WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1
            ELSE 0 END AS delayed_flag
FROM market_orders
"""

DELIVERY_SEGMENT_SQL = f"""
SELECT order_id,
       CASE WHEN {days("order_estimated_delivery_date", "order_delivered_customer_date")} > 0
              THEN 'late'
            WHEN {days("order_purchase_timestamp", "order_delivered_customer_date")} > 15
              THEN 'slow_on_time'
            ELSE 'fast_or_expected' END AS delivery_experience_segment
FROM market_orders
"""

DELIVERED_REVIEWED_ORDERS_SQL = """
SELECT o.order_id,
       EXISTS (SELECT 1 FROM order_reviews r
               WHERE r.order_id = o.order_id AND r.review_score IS NOT NULL) AS reviewed
FROM market_orders o WHERE o.order_status = 'delivered'
"""

# --- data quality ---------------------------------------------------------------------------

_TABLES = ("market_orders", "order_items", "order_payments", "order_reviews", "products",
           "customers", "sellers", "category_translation")
_FIRST_COLUMN = {"market_orders": "order_id", "order_items": "order_id",
                 "order_payments": "order_id", "order_reviews": "review_id",
                 "products": "product_id", "customers": "customer_id", "sellers": "seller_id",
                 "category_translation": "product_category_name"}

DUPLICATE_ROWS_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT COUNT(DISTINCT {_FIRST_COLUMN[t]}) FROM {t}) AS distinct_keys"
    for t in _TABLES
)

DEDUPE_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows_in, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_out, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_removed"
    for t in _TABLES
)

_RELATIONS = [
    ("order_items", "order_id", "market_orders", "order_id"),
    ("order_payments", "order_id", "market_orders", "order_id"),
    ("order_reviews", "order_id", "market_orders", "order_id"),
    ("market_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
]

REFERENTIAL_INTEGRITY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{ck}->{p}.{pk}' AS relation, COUNT(*) AS child_rows, "
    f"COUNT(*) FILTER (WHERE x.{ck} IS NULL) AS null_keys, "
    f"COUNT(*) FILTER (WHERE x.{ck} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {p} y WHERE y.{pk} = x.{ck})) AS orphan_rows FROM {c} x"
    for c, ck, p, pk in _RELATIONS
)

ORPHAN_ITEMS_QUARANTINE_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, reason FROM (
  SELECT i.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM market_orders o WHERE o.order_id = i.order_id)
      THEN 'missing_order'
    WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
      THEN 'missing_product'
    WHEN NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id)
      THEN 'missing_seller' END AS reason
  FROM order_items i)
WHERE reason IS NOT NULL
"""

ORDER_TIMELINE_AUDIT_SQL = """
SELECT COUNT(*) AS orders,
  COUNT(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL)
    AS delivered_without_date,
  COUNT(*) FILTER (WHERE order_status <> 'delivered' AND order_delivered_customer_date IS NOT NULL)
    AS date_without_delivered_status,
  COUNT(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp)
    AS delivered_before_purchase,
  COUNT(*) FILTER (WHERE order_approved_at < order_purchase_timestamp) AS approved_before_purchase,
  COUNT(*) FILTER (WHERE order_delivered_carrier_date < order_approved_at)
    AS carrier_before_approval,
  COUNT(*) FILTER (WHERE order_estimated_delivery_date < order_purchase_timestamp)
    AS estimate_before_purchase,
  COUNT(*) FILTER (WHERE order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable',
                                               'invoiced', 'processing', 'created', 'approved'))
    AS unknown_status
FROM market_orders
"""

# --- sampling -------------------------------------------------------------------------------

EARLIEST_ORDERS_SQL = """
SELECT * FROM market_orders
ORDER BY order_purchase_timestamp NULLS LAST, order_id LIMIT 2500
"""

REFERENTIAL_SAMPLE_SQL = f"""
WITH o AS ({EARLIEST_ORDERS_SQL}),
i AS (SELECT * FROM order_items WHERE order_id IN (SELECT order_id FROM o))
SELECT 'market_orders' AS table_name, (SELECT COUNT(*) FROM o) AS rows
UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM i)
UNION ALL SELECT 'order_payments',
  (SELECT COUNT(*) FROM order_payments WHERE order_id IN (SELECT order_id FROM o))
UNION ALL SELECT 'order_reviews',
  (SELECT COUNT(*) FROM order_reviews WHERE order_id IN (SELECT order_id FROM o))
UNION ALL SELECT 'customers',
  (SELECT COUNT(*) FROM customers WHERE customer_id IN (SELECT customer_id FROM o))
UNION ALL SELECT 'sellers', (SELECT COUNT(*) FROM sellers WHERE seller_id IN (SELECT seller_id FROM i))
UNION ALL SELECT 'products',
  (SELECT COUNT(*) FROM products WHERE product_id IN (SELECT product_id FROM i))
UNION ALL SELECT 'category_translation', (SELECT COUNT(*) FROM category_translation)
"""

RAW_TABLE_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows FROM {t}" for t in _TABLES)
