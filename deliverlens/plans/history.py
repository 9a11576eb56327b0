"""What was known when: a seller's record at the moment of a purchase, and a month's figures at later month-ends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deliverlens.functions.columns import LOW_REVIEW_MAX, SECONDS_PER_DAY, delivered_rows, epoch_seconds
from deliverlens.functions.ranking import prefix_sums
from deliverlens.operators import order_fields as of

CREATED = "review_creation_date"


def seller_history_at_purchase(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                               low_max: int = LOW_REVIEW_MAX) -> DataFrame:
    """Per order and seller: the seller's other orders that were delivered, and of them late, and the reviews of its
    other orders, and of them low, all strictly before this order was placed.

    Purchases, deliveries and reviews of a seller lie on one time line, and every purchase takes the totals before it.
    The time line is summed by day first, so that the largest seller never lies in one task.
    """
    pairs = items.select("order_id", "seller_id").distinct().join(orders, "order_id").select(
        "order_id", "seller_id", of.PURCHASE, of.DELIVERED_AT,
        F.coalesce(delivered_rows() & F.col(of.DELIVERED_AT).isNotNull(), F.lit(False)).alias("_delivered"),
        of.late_flag().alias("_late"))
    scored = reviews.where(F.col("review_score").isNotNull()).groupBy("order_id", CREATED).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("review_score") <= low_max).alias("low_reviews"))
    reviewed = pairs.join(scored, "order_id")
    measures = ["delivered", "late", "reviews", "low_reviews"]

    def at(time: str, **counts: Column) -> list[Column]:
        return ["seller_id", epoch_seconds(time).alias("_time"),
                *[counts.get(name, F.lit(0)).cast("long").alias(name) for name in measures]]

    events = (
        pairs.select(at(of.PURCHASE))
        .unionByName(pairs.where("_delivered").select(at(of.DELIVERED_AT, delivered=F.lit(1), late=F.col("_late"))))
        .unionByName(reviewed.select(at(CREATED, reviews=F.col("reviews"), low_reviews=F.col("low_reviews"))))
    )
    before = prefix_sums(events, ["seller_id"], "_time", {name: F.sum(name) for name in measures}, SECONDS_PER_DAY)
    # An order is no part of its own history, even where its delivery or review is dated before the purchase.
    own_reviews = reviewed.where(F.col(CREATED) < F.col(of.PURCHASE)).groupBy("order_id", "seller_id").agg(
        F.sum("reviews").alias("_own_reviews"), F.sum("low_reviews").alias("_own_low_reviews"))
    own_delivery = F.col("_delivered") & (F.col(of.DELIVERED_AT) < F.col(of.PURCHASE))
    own = {"delivered": own_delivery.cast("long"), "late": (own_delivery & F.col("_late")).cast("long"),
           "reviews": F.col("_own_reviews"), "low_reviews": F.col("_own_low_reviews")}
    return (
        pairs.withColumn("_time", epoch_seconds(of.PURCHASE))
        .join(before, ["seller_id", "_time"]).join(own_reviews, ["order_id", "seller_id"], "left")
        .select("order_id", "seller_id", *[(F.col(f"{name}_before") - F.coalesce(own[name], F.lit(0)))
                                           .alias(f"{name}_before") for name in measures])
    )


def _month_number(date: str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def monthly_figures_as_known(orders: DataFrame, reviews: DataFrame, low_max: int = LOW_REVIEW_MAX) -> DataFrame:
    """Per purchase month and number of months later: delivered orders, their delay rate and their low-review rate, as
    known when that later month ended.

    A parcel or review enters with the month of its date.  An order whose mean score moves over the limit with a later
    review moves as well.  Orders are counted by the month in which something changes and summed up afterwards, so
    no order is repeated for every later month.  Month-ends after the latest purchase are left out.
    """
    month = _month_number(of.PURCHASE)
    known = orders.where(delivered_rows() & F.col(of.DELIVERED_AT).isNotNull()).select(
        "order_id", month.alias("_month"), of.late_flag().alias("_late"),
        F.greatest(F.lit(0), _month_number(of.DELIVERED_AT) - month).alias("_delivered_later"))
    scores = reviews.where(F.col("review_score").isNotNull()).groupBy("order_id", _month_number(CREATED).alias("_reviewed")) \
        .agg(F.sum("review_score").alias("_score"), F.count(F.lit(1)).alias("_scores"))
    changes = known.join(scores, "order_id").groupBy(
        "order_id", "_month", F.greatest("_delivered_later", F.col("_reviewed") - F.col("_month")).alias("_later")) \
        .agg(F.sum("_score").alias("_score"), F.sum("_scores").alias("_scores"))
    by_order = Window.partitionBy("order_id").orderBy("_later")
    low = (F.sum("_score").over(by_order) <= low_max * F.sum("_scores").over(by_order)).cast("int")
    reviewed = changes.select("order_id", "_month", "_later", low.alias("_low")).select(
        "_month", "_later", F.lit(0).alias("delivered"), F.lit(0).alias("late"),
        (F.lag("_low").over(by_order).isNull()).cast("int").alias("reviewed"),
        (F.col("_low") - F.coalesce(F.lag("_low").over(by_order), F.lit(0))).alias("low"))
    delivered = known.select("_month", F.col("_delivered_later").alias("_later"), F.lit(1).alias("delivered"),
                             F.col("_late").cast("int").alias("late"), F.lit(0).alias("reviewed"), F.lit(0).alias("low"))
    names = ["delivered", "late", "reviewed", "low"]
    new = delivered.unionByName(reviewed).groupBy("_month", "_later").agg(*[F.sum(name).alias(name) for name in names])
    # One row for every purchase month and later month-end; running sums over them are tiny.
    last = orders.agg(F.max(month)).scalar()
    ends = new.select("_month").distinct().where(F.col("_month") < last).select(
        "_month", F.explode(F.sequence(F.lit(0), last - F.col("_month") - 1)).alias("_later"))
    up_to_now = Window.partitionBy("_month").orderBy("_later")
    totals = ends.join(new, ["_month", "_later"], "left").select(
        "_month", "_later", *[F.coalesce(F.sum(name).over(up_to_now), F.lit(0)).alias(name) for name in names])
    first_day = F.make_date(F.floor(F.col("_month") / 12).cast("int"), F.col("_month") % 12 + 1, F.lit(1))
    return totals.where("delivered > 0").select(
        F.date_format(first_day, "yyyy-MM").alias("purchase_month"), F.col("_later").alias("months_later"),
        F.col("delivered").alias("delivered_orders"), (F.col("late") / F.col("delivered")).alias("delay_rate"),
        F.col("reviewed").alias("reviewed_orders"), F.try_divide("low", "reviewed").alias("low_review_rate"))
