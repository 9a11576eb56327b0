"""The model frame and its fitted statistics restated as DuckDB SQL over the eight source
tables.  Tests run these through DuckDB and compare with Spark."""

from __future__ import annotations

from deliverlens.plans.duckdb_sql import ORDER_MART_SQL

MODEL_FRAME_SQL = f"""
SELECT order_id, delivery_days, delay_days, promised_days, items_count, sellers_count,
       item_revenue, freight_revenue, freight_ratio, payment_value, payment_installments,
       customer_state, seller_state, same_state, primary_category, label
FROM (
  SELECT order_id, delivery_days, delay_days, promised_days, items_count, sellers_count,
         item_revenue, freight_revenue,
         CASE WHEN item_revenue <> 0 THEN freight_revenue / item_revenue END AS freight_ratio,
         payment_value, payment_installments, customer_state, seller_state,
         CASE WHEN same_state THEN 'same_state' WHEN NOT same_state THEN 'cross_state'
              ELSE 'unknown' END AS same_state,
         primary_category, low_review_flag::INTEGER AS label
  FROM ({ORDER_MART_SQL}) m
  WHERE delivered_flag AND review_score IS NOT NULL
)
WHERE delivery_days IS NOT NULL AND isfinite(delivery_days)
  AND delay_days IS NOT NULL AND isfinite(delay_days)
  AND promised_days IS NOT NULL AND isfinite(promised_days)
  AND items_count IS NOT NULL AND sellers_count IS NOT NULL
  AND item_revenue IS NOT NULL AND isfinite(item_revenue)
  AND freight_revenue IS NOT NULL AND isfinite(freight_revenue)
  AND freight_ratio IS NOT NULL AND isfinite(freight_ratio)
  AND payment_value IS NOT NULL AND isfinite(payment_value)
  AND payment_installments IS NOT NULL
  AND customer_state IS NOT NULL AND seller_state IS NOT NULL
  AND same_state IS NOT NULL AND primary_category IS NOT NULL
"""

_NUMERIC = ["delivery_days", "delay_days", "promised_days", "items_count", "sellers_count",
            "item_revenue", "freight_revenue", "freight_ratio", "payment_value",
            "payment_installments"]
_TEXT = ["customer_state", "seller_state", "same_state", "primary_category"]

STANDARD_SCALE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, AVG({c}::DOUBLE) AS mean, "
    f"CASE WHEN stddev_pop({c}::DOUBLE) = 0 THEN 1.0 ELSE stddev_pop({c}::DOUBLE) END AS scale "
    f"FROM ({MODEL_FRAME_SQL}) f"
    for c in _NUMERIC
)

ONE_HOT_RARE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {c} AS level, COUNT(*) AS rows, "
    f"CASE WHEN COUNT(*) >= 20 THEN {c} ELSE 'infrequent' END AS encoded_as "
    f"FROM ({MODEL_FRAME_SQL}) f GROUP BY {c}"
    for c in _TEXT
)

BALANCED_WEIGHTS_SQL = f"""
WITH c AS (SELECT label, COUNT(*) AS n_label FROM ({MODEL_FRAME_SQL}) f GROUP BY label),
t AS (SELECT label, n_label, SUM(n_label) OVER () AS n,
             (SUM(n_label) OVER () + 4) // 5 AS test_total FROM c),
q AS (SELECT label, n_label, n, test_total, (test_total * n_label) // n AS fl,
             (test_total * n_label) % n AS rem FROM t),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY rem DESC, label) AS rk,
             test_total - SUM(fl) OVER () AS leftover FROM q),
tr AS (SELECT label, n_label - (fl + CASE WHEN rk <= leftover THEN 1 ELSE 0 END) AS train_rows
       FROM r)
SELECT label, train_rows::BIGINT AS train_rows,
       SUM(train_rows) OVER () / (2.0 * train_rows) AS weight
FROM tr ORDER BY label
"""
