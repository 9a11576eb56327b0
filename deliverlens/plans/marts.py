"""Order-grain marts.

Every mart keeps every order and left-joins the customer record plus pre-aggregated item,
payment and review rollups.  The rollups come out of ``groupBy("order_id")`` already
hash-partitioned by ``order_id``, so after the orders are shuffled once by ``order_id`` the three
rollup joins are co-partitioned sort-merge joins without further exchanges.

Three marts exist because their consumers disagree on names and NULL handling:

* ``order_mart`` -- the full mart behind the reports and the models (sums default to 0,
  flags are never null, modal category / seller region / payment type);
* ``order_metrics_mart`` -- a lean 17-column mart with SQL NULL semantics;
* ``order_experience_mart`` -- dates, a three-valued delay flag, payment mix and segments.

``hypothesis_mart`` recodes ``order_mart`` as integers for the hypothesis questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverlens.functions.columns import is_delivered, mode_or_unknown, money_sum
from deliverlens.operators import order_fields as of
from deliverlens.operators.enrich import enriched_items
from deliverlens.operators.rollups import (
    item_metrics,
    item_rollup,
    payment_mix,
    payment_rollup,
    review_rollup,
)
from deliverlens.sources.tables import SCHEMAS, SourceTables

ORDER_COLUMNS = [f.name for f in SCHEMAS["market_orders"].fields]

ORDER_MART_COLUMNS = ORDER_COLUMNS + [
    "customer_unique_id", "customer_city", "customer_state",
    "items_count", "products_count", "sellers_count", "item_revenue", "freight_revenue",
    "primary_category", "seller_state",
    "payment_value", "payment_installments", "primary_payment_type",
    "review_score", "review_count",
    "delivery_days", "delay_days", "promised_days",
    "delivered_flag", "late_flag", "low_review_flag", "same_state", "cross_state",
    "total_gmv", "purchase_month",
]


def _customers(tables: SourceTables, *cols: str) -> DataFrame:
    return tables.customers.select("customer_id", *cols)


def items_enriched(tables: SourceTables) -> DataFrame:
    return enriched_items(tables.order_items, tables.products, tables.category_translation,
                          tables.sellers)


def order_mart(tables: SourceTables, enriched: DataFrame | None = None) -> DataFrame:
    """The full order-grain mart, one row per order (see ``ORDER_MART_COLUMNS``).

    An order without item, payment or review rows has nulls in those rollup columns; its GMV is 0,
    its flags are false and its route is null.
    """
    enriched = items_enriched(tables) if enriched is None else enriched
    items = item_rollup(enriched)
    payments = payment_rollup(tables.order_payments)
    reviews = review_rollup(tables.order_reviews).drop("low_review_flag")
    base = tables.market_orders.select(*ORDER_COLUMNS).join(
        _customers(tables, "customer_unique_id", "customer_city", "customer_state"),
        "customer_id", "left")
    joined = (
        base.join(items, "order_id", "left")
        .join(payments, "order_id", "left")
        .join(reviews, "order_id", "left")
    )
    return joined.select(
        *ORDER_COLUMNS,
        "customer_unique_id", "customer_city", "customer_state",
        "items_count", "products_count", "sellers_count", "item_revenue", "freight_revenue",
        "primary_category", "seller_state",
        "payment_value", "payment_installments", "primary_payment_type",
        "review_score", "review_count",
        of.delivery_days().alias("delivery_days"),
        of.delay_days().alias("delay_days"),
        of.promised_days().alias("promised_days"),
        is_delivered().alias("delivered_flag"),
        of.late_flag().alias("late_flag"),
        of.low_review().alias("low_review_flag"),
        *of.route_columns(),
        of.gmv_col().alias("total_gmv"),
        of.purchase_month_col().alias("purchase_month"),
    )


def seller_regions(tables: SourceTables) -> DataFrame:
    """Per order with item lines: the most frequent region of their sellers, 'unknown' if none has one."""
    regions = tables.order_items.select("order_id", "seller_id").join(
        tables.sellers.select("seller_id", "seller_state"), "seller_id", "left")
    return regions.groupBy("order_id").agg(mode_or_unknown("seller_state").alias("seller_state"))


def order_routes(tables: SourceTables, *columns: str) -> DataFrame:
    """Per order: customer region and main seller region, with further order ``columns``."""
    return (
        tables.market_orders.select("order_id", "customer_id", *columns)
        .join(_customers(tables, "customer_state"), "customer_id", "left")
        .join(seller_regions(tables), "order_id", "left")
        .select("order_id", "customer_state", "seller_state", *columns)
    )


def route_flags(tables: SourceTables) -> DataFrame:
    """Per order: customer region, modal seller region and the same/cross-state flags."""
    return order_routes(tables).select("order_id", "customer_state", "seller_state", *of.route_columns())


def order_gmv(tables: SourceTables) -> DataFrame:
    """Per order: item revenue, freight revenue (null without items) and their total."""
    sums = item_metrics(tables.order_items).select(
        "order_id",
        F.coalesce("revenue", F.lit(0.0)).alias("item_revenue"),
        F.coalesce("freight", F.lit(0.0)).alias("freight_revenue"),
    )
    return (
        tables.market_orders.select("order_id")
        .join(sums, "order_id", "left")
        .select("order_id", "item_revenue", "freight_revenue", of.gmv_col().alias("total_gmv"))
    )


def order_metrics_mart(tables: SourceTables) -> DataFrame:
    """The lean mart: raw timestamps, SQL sums (null when all values are null), no flags."""
    payments = tables.order_payments.groupBy("order_id").agg(
        money_sum("payment_value").alias("payment_value"),
        F.max("payment_installments").cast("int").alias("payment_installments"),
    )
    reviews = tables.order_reviews.groupBy("order_id").agg(
        F.avg(F.col("review_score").cast("double")).alias("review_score"),
        F.count(F.lit(1)).alias("review_count"),
    )
    return (
        tables.market_orders.select(
            "order_id", "customer_id", "order_status", "order_purchase_timestamp",
            "order_delivered_customer_date", "order_estimated_delivery_date")
        .join(_customers(tables, "customer_unique_id", "customer_state"), "customer_id", "left")
        .join(item_metrics(tables.order_items), "order_id", "left")
        .join(payments, "order_id", "left")
        .join(reviews, "order_id", "left")
        .select(
            "order_id", "customer_id", "customer_unique_id", "customer_state", "order_status",
            "order_purchase_timestamp", "order_delivered_customer_date",
            "order_estimated_delivery_date", "items_count", "unique_products", "sellers_count",
            "revenue", "freight", "payment_value", "payment_installments", "review_score",
            "review_count",
        )
    )


def order_experience_mart(tables: SourceTables) -> DataFrame:
    """The delivery-experience mart: dates, durations, a 1/0/null delayed flag, item sums,
    payment mix, review mean with a 1/0/null low-review flag, and the delivery segment."""
    items = item_metrics(tables.order_items).select(
        "order_id", "items_count", F.col("unique_products").alias("products_count"),
        "sellers_count", F.col("revenue").alias("product_value"),
        F.col("freight").alias("freight_value"))
    reviews = review_rollup(tables.order_reviews).select(
        "order_id", "review_score", "low_review_flag")
    delivery = of.delivery_days()
    delay = of.delay_days()
    return (
        tables.market_orders
        .join(_customers(tables, "customer_state", "customer_city"), "customer_id", "left")
        .join(items, "order_id", "left")
        .join(payment_mix(tables.order_payments), "order_id", "left")
        .join(reviews, "order_id", "left")
        .select(
            "order_id", "customer_id", "customer_state", "customer_city", "order_status",
            F.to_date(of.PURCHASE).alias("purchase_date"),
            F.to_date(of.DELIVERED_AT).alias("delivered_date"),
            F.to_date(of.ESTIMATE).alias("estimated_delivery_date"),
            delivery.alias("delivery_days"),
            delay.alias("delay_days"),
            of.arrived_after_estimate().cast("int").alias("delayed_flag"),
            "items_count", "products_count", "sellers_count", "product_value", "freight_value",
            "payment_value", "payment_installments_count", "max_installments", "payment_types",
            "review_score", "low_review_flag",
            of.segment(delivery, delay).alias("delivery_experience_segment"),
        )
    )


def hypothesis_mart(mart: DataFrame) -> DataFrame:
    """``order_mart`` recoded as integers for the hypothesis questions.

    cross_state stays null when the route is unknown; the questions then file such orders under
    'same_state' (an ``ELSE`` branch), which the question docstrings point out.
    """
    return mart.select(
        "order_id",
        F.col("delivered_flag").cast("int").alias("delivered"),
        F.col("late_flag").cast("int").alias("late"),
        F.col("low_review_flag").cast("int").alias("low_review"),
        F.col("cross_state").cast("int").alias("cross_state"),
        F.col("freight_revenue").alias("freight"),
        "review_score", "delivery_days", "primary_category", "sellers_count",
    )


def order_outcomes(tables: SourceTables) -> DataFrame:
    """The columns of ``order_mart`` that reports per item line need.  They do without products and payments, and the
    item lines are only read for the order's main seller region."""
    rows = order_routes(tables, of.PURCHASE, of.DELIVERED_AT, of.ESTIMATE, "order_status").join(
        review_rollup(tables.order_reviews).drop("low_review_flag"), "order_id", "left")
    return rows.select(
        "order_id", "customer_state", of.delivery_days().alias("delivery_days"), is_delivered().alias("delivered_flag"),
        of.late_flag().alias("late_flag"), *of.route_columns(), "review_score", of.low_review().alias("low_review_flag"),
        of.purchase_month_col().alias("purchase_month"))


def item_order_facts(enriched: DataFrame, mart: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each item line with its order's delivery, lateness, modal route and review outcome, plus
    any ``extra`` columns of ``mart`` (``order_mart`` or ``order_outcomes``).

    Null outcomes when the order has no row.  Item-weighted reports group this table, so a
    three-line order weighs three.  The output is partitioned by ``order_id``.
    """
    outcomes = mart.select(
        "order_id", "delivery_days", "delivered_flag", "late_flag", "same_state",
        "review_score", "low_review_flag", *extra)
    return enriched.join(outcomes, "order_id", "left")


def mart_views(spark: SparkSession, tables: SourceTables,
               names: tuple[str, str] = ("order_mart", "order_experience_mart")) -> DataFrame:
    """Register the lean and experience marts as temporary views (replacing earlier ones) and
    report each view's name and the row count a full SQL read returns."""
    lean, experience = names
    order_metrics_mart(tables).createOrReplaceTempView(lean)
    order_experience_mart(tables).createOrReplaceTempView(experience)
    return spark.sql(
        f"SELECT '{lean}' AS view_name, COUNT(*) AS rows FROM {lean} "
        f"UNION ALL SELECT '{experience}' AS view_name, COUNT(*) AS rows FROM {experience}"
    )
