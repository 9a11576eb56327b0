"""What drives low reviews and delays: comparisons of otherwise equal orders, and the part of a change that comes from
another mix of routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverlens.functions.columns import LOW_REVIEW_MAX, cents, delivered_rows, from_cents
from deliverlens.functions.frames import join_null_safe
from deliverlens.functions.ranking import DAYS_BUCKET, exact_percentiles
from deliverlens.operators import order_fields as of
from deliverlens.plans.marts import order_routes
from deliverlens.sources.tables import SourceTables

DRIVERS = ["late", "cross_state", "multi_seller"]
CUBE_KEYS = {"by_month": "purchase_month", "by_state": "customer_state", "by_category": "primary_category"}


def low_review_drivers(hypothesis: DataFrame) -> DataFrame:
    """Per driver (lateness, a cross-region route, several sellers): the low-review rate of delivered, reviewed orders
    with it minus that of all others, and the same difference between orders that agree in category and in the other
    drivers.

    The orders are reduced to counts per combination first; everything after that works on this small table.  The
    adjusted difference weighs each combination by its orders with the driver, and leaves out those that lack either
    side.
    """
    applies = {"late": F.col("late") == 1, "cross_state": F.col("cross_state") == 1,
               "multi_seller": F.col("sellers_count") > 1}
    cells = (
        hypothesis.where((F.col("delivered") == 1) & F.col("review_score").isNotNull())
        .groupBy(*[F.coalesce(flag, F.lit(False)).alias(name) for name, flag in applies.items()], "primary_category")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("low_review").alias("low"))
    )
    others = lambda driver: F.array(*[F.col(name) for name in DRIVERS if name != driver])
    compared = cells.select("primary_category", "orders", "low", F.explode(F.array(*[
        F.struct(F.lit(name).alias("driver"), F.col(name).alias("with"), others(name).alias("others"))
        for name in DRIVERS])).alias("_d")).select("_d.*", "primary_category", "orders", "low")
    side = lambda name, chosen: F.sum(F.when(F.col("with") == chosen, F.col(name)).otherwise(0))
    sides = compared.groupBy("driver", "others", "primary_category").agg(
        side("orders", True).alias("n1"), side("low", True).alias("low1"),
        side("orders", False).alias("n0"), side("low", False).alias("low0"))
    difference = F.try_divide("low1", "n1") - F.try_divide("low0", "n0")
    both = difference.isNotNull()
    # Every driver has a row, also when no order is left.
    always = hypothesis.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(name) for name in DRIVERS])).alias("driver"),
        *[F.lit(0).alias(name) for name in ("n1", "low1", "n0", "low0")])
    return sides.unionByName(always, allowMissingColumns=True).groupBy("driver").agg(
        F.sum("n1").alias("orders"),
        (F.try_divide(F.sum("low1"), F.sum("n1")) - F.try_divide(F.sum("low0"), F.sum("n0"))).alias("raw_difference"),
        F.coalesce(F.sum(F.when(both, F.col("n1"))), F.lit(0)).alias("compared_orders"),
        F.try_divide(F.sum(difference * F.col("n1")), F.sum(F.when(both, F.col("n1")))).alias("adjusted_difference"))


def delay_rate_change_by_month(tables: SourceTables) -> DataFrame:
    """Per purchase month of delivered orders: the delay rate, its change from the month before, and the parts of the
    change due to another mix of routes and to routes getting better or worse.

    Both parts use the mean of the two months for what they hold fixed, so they add up to the change.  Only counts
    per month and route are compared.
    """
    route = ["seller_state", "customer_state"]
    counts = (
        order_routes(tables, of.PURCHASE, of.DELIVERED_AT, of.ESTIMATE, "order_status").where(delivered_rows())
        .groupBy(of.purchase_month_col().alias("purchase_month"), *route)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(of.late_flag()).alias("late"))
    )
    # One row per month, so this window is tiny.
    months = counts.groupBy("purchase_month").agg(F.sum("n").alias("orders"), F.sum("late").alias("late_orders"))
    ordered = Window.orderBy("purchase_month")
    months = months.select("*", F.lead("purchase_month").over(ordered).alias("_next"),
                           F.lag("orders").over(ordered).alias("_orders0"),
                           F.lag("late_orders").over(ordered).alias("_late0"))
    following = months.where(F.col("_next").isNotNull()).select("purchase_month", "_next")
    zero = lambda *names: [F.lit(0).alias(name) for name in names]
    pairs = (
        counts.select("purchase_month", *route, F.col("n").alias("n1"), F.col("late").alias("late1"), *zero("n0", "late0"))
        .unionByName(counts.join(following, "purchase_month").select(
            F.col("_next").alias("purchase_month"), *route, *zero("n1", "late1"), F.col("n").alias("n0"),
            F.col("late").alias("late0")))
        .groupBy("purchase_month", *route).agg(*[F.sum(name).alias(name) for name in ("n1", "late1", "n0", "late0")])
    )
    share1, share0 = F.col("n1") / F.col("orders"), F.col("n0") / F.col("_orders0")
    rate1, rate0 = F.try_divide("late1", "n1"), F.try_divide("late0", "n0")
    rate1, rate0 = F.coalesce(rate1, rate0), F.coalesce(rate0, rate1)
    effects = pairs.join(months, "purchase_month").groupBy("purchase_month").agg(
        F.sum((share1 - share0) * (rate1 + rate0) / 2).alias("mix_effect"),
        F.sum((rate1 - rate0) * (share1 + share0) / 2).alias("performance_effect"))
    rate = F.col("late_orders") / F.col("orders")
    return months.join(effects, "purchase_month").select(
        "purchase_month", "orders", rate.alias("delay_rate"), (rate - F.col("_late0") / F.col("_orders0")).alias("change"),
        "mix_effect", "performance_effect")


def dashboard_cube(mart: DataFrame) -> DataFrame:
    """Headline measures of delivered orders for every combination of purchase month, customer region and main category,
    with all subtotals and the total.

    ``by_month``, ``by_state`` and ``by_category`` tell which columns a row is grouped by; the others are null.  The
    median is exact and found without sorting a group in one task.
    """
    subsets = F.array(*[F.struct(*[F.lit(bool(subset >> place & 1)).alias(flag)
                                   for place, flag in enumerate(CUBE_KEYS)]) for subset in range(2 ** len(CUBE_KEYS))])
    groups = [*CUBE_KEYS, *CUBE_KEYS.values()]
    rows = mart.where("delivered_flag").select(
        *CUBE_KEYS.values(), "customer_unique_id", cents("total_gmv").alias("_cents"), "review_score", "low_review_flag",
        "late_flag", "delivery_days", F.explode(subsets).alias("_by")).select("*", "_by.*").withColumns(
        {key: F.when(F.col(flag), F.col(key)) for flag, key in CUBE_KEYS.items()})
    # Customers are counted apart, so that the other measures need no expanded rows.
    customers = rows.select(*groups, "customer_unique_id").distinct().groupBy(*groups).agg(F.count("customer_unique_id").alias("customers"))
    measures = rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("orders"), from_cents(F.sum("_cents")).alias("revenue"),
        F.avg("review_score").alias("avg_review"),
        F.avg(F.when(F.col("review_score").isNotNull(), F.col("low_review_flag").cast("int"))).alias("low_review_rate"),
        F.avg(F.col("late_flag").cast("int")).alias("delay_rate"))
    medians = exact_percentiles(rows, groups, "delivery_days", [0.5], DAYS_BUCKET).select(
        *groups, F.col("delivery_days").alias("median_delivery_days"))
    return join_null_safe(join_null_safe(measures, customers, groups), medians, groups, "left").select(
        *groups, "orders", "customers", "revenue", "avg_review", "low_review_rate", "delay_rate", "median_delivery_days")


def review_after_redelivery(orders: DataFrame, review_scores: DataFrame, low_max: int = LOW_REVIEW_MAX) -> DataFrame:
    """Low-review rate of reviewed orders by whether their delivery record contradicts itself: delivered before the
    purchase, a status that does not fit the delivery date, or clean.

    ``review_scores`` is the review rollup (order_id, review_score).
    """
    delivered = F.col(of.DELIVERED_AT).isNotNull()
    timeline = F.when(F.col(of.DELIVERED_AT) < F.col(of.PURCHASE), "delivered_before_purchase") \
        .when(F.coalesce(delivered_rows(), F.lit(False)) != delivered, "status_mismatch").otherwise("clean")
    low = F.count_if(F.col("review_score") <= low_max)
    return (
        orders.join(review_scores.where(F.col("review_score").isNotNull()).select("order_id", "review_score"), "order_id")
        .groupBy(timeline.alias("timeline"))
        .agg(F.count(F.lit(1)).alias("orders"), low.alias("low_reviews"), (low / F.count(F.lit(1))).alias("low_review_rate"))
    )
