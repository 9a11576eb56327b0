"""Delivery promises: kept or broken as they fall due, how long they should be per route, and who causes the
delay, the seller or the carrier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverlens.functions.columns import days_between, delivered_rows
from deliverlens.functions.frames import join_null_safe
from deliverlens.operators import order_fields as of
from deliverlens.plans.marts import order_routes, seller_regions
from deliverlens.sources.tables import SourceTables

# Orders that were called off promise nothing.
CALLED_OFF = ["canceled", "unavailable"]
USUAL_WEEKS = 8
# One order in this many may arrive after a promise that counts as kept.
LATE_ONE_IN = 20


def broken_promises_by_week(orders: DataFrame, customers: DataFrame, usual_weeks: int = USUAL_WEEKS) -> DataFrame:
    """Per customer region and week in which promises fell due: orders due, late and never delivered, the broken
    share, and the share usual for the region.

    An order is due in the week (from Monday) of its estimated delivery; estimates after the latest purchase are not
    due yet.  The usual share pools all due orders of the ``usual_weeks`` calendar weeks before, so a week without
    orders neither counts nor makes room for an older one.  Only the weekly totals of a region are put in order.
    """
    latest = orders.agg(F.max(of.PURCHASE)).scalar()
    due = orders.where(~F.col("order_status").isin(CALLED_OFF) & (F.col(of.ESTIMATE) <= latest))
    weekly = (
        due.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .groupBy(F.trunc(F.to_date(of.ESTIMATE), "week").alias("due_week"), "customer_state")
        .agg(F.count(F.lit(1)).alias("orders_due"), F.count_if(of.arrived_after_estimate()).alias("late"),
             F.count_if(F.col(of.DELIVERED_AT).isNull()).alias("undelivered"))
    )
    before = Window.partitionBy("customer_state").orderBy(F.unix_date("due_week")) \
        .rangeBetween(-7 * usual_weeks, -7)
    broken = F.col("late") + F.col("undelivered")
    return weekly.select(
        "*", (broken / F.col("orders_due")).alias("broken_rate"),
        (F.sum(broken).over(before) / F.sum("orders_due").over(before)).alias("usual_rate"))


def delivery_promise_by_route(tables: SourceTables, late_one_in: int = LATE_ONE_IN) -> DataFrame:
    """Per route of delivered orders: what is promised, how often it is broken, and the fewest whole days that, counted
    from midnight of the purchase date, all but one order in ``late_one_in`` would have met.

    Each order needs some number of days; the answer for a route follows from how many of its orders need each number,
    a table that is bounded by the longest delivery.
    """
    route = ["seller_state", "customer_state"]
    delivered, purchase = F.to_date(of.DELIVERED_AT), F.to_date(of.PURCHASE)
    past_midnight = (F.col(of.DELIVERED_AT) > delivered.cast("timestamp_ntz")).cast("int")
    rows = order_routes(tables, of.PURCHASE, of.DELIVERED_AT, of.ESTIMATE, "order_status") \
        .where(delivered_rows() & F.col(of.DELIVERED_AT).isNotNull()) \
        .withColumn("_needs", F.greatest(F.lit(0), F.date_diff(delivered, purchase) + past_midnight))
    by_need = rows.groupBy(*route, "_needs").agg(
        F.count(F.lit(1)).alias("_orders"), F.count_if(of.arrived_after_estimate()).alias("_late"),
        F.sum(F.date_diff(F.to_date(of.ESTIMATE), purchase)).alias("_promised"))
    total = by_need.groupBy(*route).agg(
        F.sum("_orders").alias("orders"), (F.sum("_promised") / F.sum("_orders")).alias("avg_promised_days"),
        (F.sum("_late") / F.sum("_orders")).alias("late_share"))
    longer = Window.partitionBy(*route).orderBy("_needs").rowsBetween(1, Window.unboundedFollowing)
    later = by_need.select(*route, "_needs", F.coalesce(F.sum("_orders").over(longer), F.lit(0)).alias("_later"))
    needed = join_null_safe(later, total, route).where(late_one_in * F.col("_later") <= F.col("orders"))
    return needed.groupBy(*route, "orders", "avg_promised_days", "late_share") \
        .agg(F.min("_needs").cast("int").alias("needed_days"))


def carrier_handoff_by_seller_region(tables: SourceTables) -> DataFrame:
    """Per main seller region and purchase month of orders that were approved and handed to a carrier: mean days up to
    the hand-off, the seller's part, and from there to the customer, the carrier's part.

    An order counts once, whatever its status and number of sellers; one without item lines has a null region.
    """
    approved, handed = "order_approved_at", "order_delivered_carrier_date"
    rows = tables.market_orders.where(F.col(approved).isNotNull() & F.col(handed).isNotNull())
    return (
        rows.join(seller_regions(tables), "order_id", "left")
        .groupBy("seller_state", of.purchase_month_col().alias("purchase_month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.avg(days_between(approved, handed)).alias("avg_handoff_days"),
             F.avg(days_between(handed, of.DELIVERED_AT)).alias("avg_carrier_days"))
    )
