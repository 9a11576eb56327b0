"""What the streaming jobs hold once all input is consumed, as DuckDB SQL over the eight source
tables.  Tests run these through DuckDB and compare with the streamed results."""

from __future__ import annotations

from deliverlens.operators.duckdb_sql import days
from deliverlens.plans.duckdb_sql import ORDER_MART_SQL, PAYMENT_SUMMARY_SQL

STREAMING_PAYMENT_SUMMARY_SQL = PAYMENT_SUMMARY_SQL

STREAMING_REVIEW_ALERTS_SQL = """
SELECT order_id, AVG(review_score::DOUBLE) AS review_score, COUNT(review_id) AS review_count
FROM order_reviews GROUP BY order_id
HAVING COUNT(review_score) > 0 AND AVG(review_score::DOUBLE) <= 2
"""

STREAMING_DAILY_DELIVERY_KPIS_SQL = f"""
SELECT CAST(order_delivered_customer_date AS DATE) AS delivery_date, COUNT(*) AS delivered_orders,
       COUNT(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)
         AS late_orders,
       AVG({days("order_purchase_timestamp", "order_delivered_customer_date")}) AS avg_delivery_days
FROM market_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

STREAMING_REVIEW_DEDUP_SQL = "SELECT DISTINCT * FROM order_reviews"

STREAMING_ORDER_MART_SQL = f"""
SELECT order_id, order_status, items_count, item_revenue, freight_revenue, payment_value,
       review_score, review_count, late_flag, low_review_flag, total_gmv
FROM ({ORDER_MART_SQL}) m
"""
