"""Further delivery and customer analyses over the mart and the item facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverlens.functions.columns import cents, delivered_rows, from_cents
from deliverlens.functions.frames import join_null_safe
from deliverlens.functions.ranking import DAYS_BUCKET, exact_percentiles
from deliverlens.operators import order_fields as of


def _per_order_then(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Fold item facts per (keys, order): the facts are partitioned by order, so this step needs
    no shuffle, and the next grouping counts each order once as one row."""
    return facts.groupBy(*keys, "order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(cents("price")).alias("price_cents"),
        F.sum(cents("freight_value")).alias("freight_cents"),
        F.count_if("late_flag").alias("late_items"),
        F.count_if(F.col("review_score").isNotNull()).alias("reviewed_items"),
        F.sum(F.when(F.col("review_score").isNotNull(), F.col("review_score"))).alias("score_sum"),
        F.count_if(F.col("review_score").isNotNull() & F.col("low_review_flag")).alias("low_items"),
        F.sum("delivery_days").alias("days_sum"),
        F.count("delivery_days").alias("days_items"),
    )


def seller_scorecard(facts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller (registered or not), item-weighted outcomes of delivered orders.

    The outcomes are the whole order's, so both sellers of a two-seller order share them.
    A seller holding a large share of all lines is handled by partial aggregation.
    """
    per_order = _per_order_then(facts.where("delivered_flag"), ["seller_id"])
    grouped = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").alias("items"),
        from_cents(F.coalesce(F.sum("price_cents"), F.lit(0))).alias("revenue"),
        from_cents(F.sum("freight_cents")).alias("freight"),
        (F.sum("late_items") / F.sum("items")).alias("delay_rate"),
        F.sum("reviewed_items").alias("reviewed_items"),
        F.try_divide(F.sum("score_sum"), F.sum("reviewed_items")).alias("avg_review"),
        F.try_divide(F.sum("low_items"), F.sum("reviewed_items")).alias("low_review_rate"),
    )
    return (
        grouped.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .select("seller_id", "seller_state", "orders", "items", "revenue", "freight",
                "delay_rate", "reviewed_items", "avg_review", "low_review_rate")
    )


def category_monthly_trend(facts: DataFrame) -> DataFrame:
    """Per (purchase month, category) of delivered orders: item lines, orders, item revenue and
    the share of lines from late orders.  ``facts`` carry the order's ``purchase_month``."""
    rows = facts.where(
        F.col("delivered_flag") & F.col("product_category_name_english").isNotNull())
    per_order = _per_order_then(rows, ["purchase_month", "product_category_name_english"])
    return per_order.groupBy("purchase_month", "product_category_name_english").agg(
        F.sum("items").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        from_cents(F.coalesce(F.sum("price_cents"), F.lit(0))).alias("revenue"),
        (F.sum("late_items") / F.sum("items")).alias("late_share"),
    )


def state_route_matrix(facts: DataFrame) -> DataFrame:
    """Item flows of delivered orders from the item's own seller region to the customer region
    (null and case variants are their own values): lines, orders, delivery days, delay rate and
    freight.  ``facts`` carry the order's ``customer_state``."""
    rows = facts.where("delivered_flag")
    per_order = _per_order_then(rows, ["seller_state", "customer_state"])
    return per_order.groupBy("seller_state", "customer_state").agg(
        F.sum("items").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.try_divide(F.sum("days_sum"), F.sum("days_items")).alias("avg_delivery_days"),
        (F.sum("late_items") / F.sum("items")).alias("delay_rate"),
        from_cents(F.sum("freight_cents")).alias("freight"),
    )


def repeat_customer_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How many people (customer_unique_id) placed 1, 2, ... orders of any status; orders whose
    customer record is missing are left out."""
    per_person = (
        orders.select("customer_id")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("orders_per_customer"))
    )
    return (
        per_person.groupBy("orders_per_customer")
        .agg(F.count(F.lit(1)).alias("customers"),
             F.sum("orders_per_customer").alias("orders"))
        .orderBy("orders_per_customer")
    )


def _delivered_with_date(orders: DataFrame) -> DataFrame:
    return orders.where(delivered_rows() & F.col(of.DELIVERED_AT).isNotNull())


def delivery_days_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact delivery-time distribution per customer region of delivered orders with a date:
    mean, interpolated median and 90th percentile.  The percentiles are computed with the
    bucketed prefix counts of ``exact_percentiles``, so the largest region is not sorted in one
    task."""
    rows = (
        _delivered_with_date(orders)
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .select("customer_state", of.delivery_days().alias("delivery_days"))
    )
    summary = rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("delivery_days").alias("avg_delivery_days"))
    pct = exact_percentiles(rows, ["customer_state"], "delivery_days", [0.5, 0.9], DAYS_BUCKET)
    wide = pct.groupBy("customer_state").agg(
        F.max(F.when(F.col("prob") == 0.5, F.col("delivery_days"))).alias("median_delivery_days"),
        F.max(F.when(F.col("prob") == 0.9, F.col("delivery_days"))).alias("p90_delivery_days"),
    )
    return join_null_safe(summary, wide, ["customer_state"], "left").select(
        "customer_state", "orders", "avg_delivery_days", "median_delivery_days",
        "p90_delivery_days")


def promise_accuracy_by_month(orders: DataFrame) -> DataFrame:
    """Per purchase month of delivered orders with a date: promised versus actual delivery time,
    mean delay and the share delivered after the estimate."""
    return (
        _delivered_with_date(orders)
        .groupBy(of.purchase_month_col().alias("purchase_month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg(of.promised_days()).alias("avg_promised_days"),
            F.avg(of.delivery_days()).alias("avg_delivery_days"),
            F.avg(of.delay_days()).alias("avg_delay_days"),
            F.avg((of.delay_days() > 0).cast("double")).alias("late_share"),
        )
        .orderBy("purchase_month")
    )


def repurchase_after_low_review(mart: DataFrame, orders: DataFrame,
                                customers: DataFrame) -> DataFrame:
    """Do people who left a low review buy again less often?

    An order counts as repurchased when the same person (customer_unique_id) has an order of any
    status purchased strictly later -- i.e. when the order's purchase time is below the person's
    latest purchase time.  That latest time is one grouped maximum, so no order is paired with
    every other order of its buyer.
    """
    latest = (
        orders.select("customer_id", "order_purchase_timestamp")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.max("order_purchase_timestamp").alias("_latest"))
    )
    population = mart.where(
        F.col("delivered_flag") & F.col("review_score").isNotNull()
        & F.col("customer_unique_id").isNotNull()
    ).select("customer_unique_id", "order_purchase_timestamp", "low_review_flag")
    return (
        population.join(latest, "customer_unique_id", "left")
        .groupBy("low_review_flag")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("order_purchase_timestamp") < F.col("_latest")).alias("repurchased"),
        )
        .withColumn("repurchase_rate", F.col("repurchased") / F.col("orders"))
        .orderBy("low_review_flag")
    )



def review_answer_time_by_month(reviews: DataFrame) -> DataFrame:
    """How fast reviews are answered: per month in which reviews were created, the reviews,
    how many were answered, the answered share and the mean hours from creation to answer."""
    hours = ((F.col("review_answer_timestamp") - F.col("review_creation_date"))
             .cast("decimal(20,6)").cast("double") / F.lit(3600.0))
    return (
        reviews.where(F.col("review_creation_date").isNotNull())
        .groupBy(F.date_format("review_creation_date", "yyyy-MM").alias("review_month"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("review_answer_timestamp").alias("answered"),
            F.avg(hours).alias("avg_hours_to_answer"),
        )
        .withColumn("answered_share", F.col("answered") / F.col("reviews"))
        .select("review_month", "reviews", "answered", "answered_share", "avg_hours_to_answer")
        .orderBy("review_month")
    )


def untranslated_categories(products: DataFrame, translation: DataFrame,
                            items: DataFrame) -> DataFrame:
    """Category names that products use but the translation table lacks (exact match), with
    how many products carry each and how many item lines sell them, largest first, so the
    name table can be completed."""
    names = translation.select("product_category_name").distinct()
    missing = (
        products.where(F.col("product_category_name").isNotNull())
        .join(names, "product_category_name", "left_anti")
        .select("product_id", "product_category_name")
    )
    lines = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
    return (
        missing.join(lines, "product_id", "left")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("products"),
             F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("item_lines"))
        .orderBy(F.desc("item_lines"), F.asc("product_category_name"))
    )


def seller_monthly_late_share(facts: DataFrame) -> DataFrame:
    """Per seller and purchase month of delivered orders: item lines, orders and the share of
    lines from late orders, to tell a seller's recent lateness from a chronic one.  ``facts``
    carry the order's ``purchase_month``."""
    per_order = _per_order_then(facts.where("delivered_flag"), ["seller_id", "purchase_month"])
    return per_order.groupBy("seller_id", "purchase_month").agg(
        F.sum("items").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        (F.sum("late_items") / F.sum("items")).alias("late_share"),
    )


def category_review_gap(facts: DataFrame) -> DataFrame:
    """Per item category, the mean review of its on-time and of its late delivered orders (each
    order counted once per category) and the gap between them: where lateness hurts most."""
    per_order = (
        facts.where(F.col("delivered_flag") & F.col("review_score").isNotNull()
                    & F.col("product_category_name_english").isNotNull())
        .groupBy("product_category_name_english", "order_id")
        .agg(F.max("review_score").alias("review_score"), F.max("late_flag").alias("late"))
    )
    grouped = per_order.groupBy("product_category_name_english").agg(
        F.count_if(~F.col("late")).alias("on_time_orders"),
        F.count_if(F.col("late")).alias("late_orders"),
        F.avg(F.when(~F.col("late"), F.col("review_score"))).alias("avg_review_on_time"),
        F.avg(F.when(F.col("late"), F.col("review_score"))).alias("avg_review_late"),
    )
    return grouped.withColumn(
        "review_gap", F.col("avg_review_on_time") - F.col("avg_review_late"))


def freight_share_by_route(facts: DataFrame) -> DataFrame:
    """Per seller region (the item's own seller) and customer region of delivered orders: item
    lines, item revenue, freight and freight as a share of item revenue (null without revenue).
    ``facts`` carry the order's ``customer_state``."""
    per_order = _per_order_then(facts.where("delivered_flag"), ["seller_state", "customer_state"])
    grouped = per_order.groupBy("seller_state", "customer_state").agg(
        F.sum("items").alias("items"),
        F.coalesce(F.sum("price_cents"), F.lit(0)).alias("_price"),
        F.coalesce(F.sum("freight_cents"), F.lit(0)).alias("_freight"),
    )
    return grouped.select(
        "seller_state", "customer_state", "items",
        from_cents("_price").alias("revenue"), from_cents("_freight").alias("freight"),
        F.try_divide(F.col("_freight").cast("double"), F.col("_price").cast("double"))
        .alias("freight_share"),
    )
