"""Exact order statistics computed without gathering a whole group into one task.

Ranks, exact percentiles and the exact ROC area all need, for every value, the number of rows
that sort before it.  A window ordered over a whole group would put the group, and a hot group
can hold a third of all rows, into one task.  Instead the work is split in two levels:

1. rows collapse to distinct ``(group, value)`` pairs with their counts (partial aggregation);
2. the values are cut into fixed-width buckets; a window over the *bucket totals* (bounded by
   the value range divided by the bucket width, not by the data) gives each bucket's offset;
3. a window inside each ``(group, bucket)`` adds the offset within the bucket.

Every window therefore spans either a bounded grid or one narrow bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deliverlens.functions.frames import join_null_safe

BUCKET = "_bucket"

# Default bucket widths for the value kinds used in this library.
DAYS_BUCKET = 1.0 / 1440.0          # one minute, for durations in days
PROBABILITY_BUCKET = 1.0 / 65536.0  # for scores in [0, 1]
HASH_BUCKET = float(2 ** 44)        # for 64-bit hashes: 2**20 buckets


def prefix_sums(df: DataFrame, groups: Sequence[str], order: str, measures: dict[str, Column],
                bucket_width: float, ties: Sequence[str] = ()) -> DataFrame:
    """Per distinct ``(groups, order, ties)``: each measure, and ``<measure>_before``, its total
    over the rows of the same group that sort strictly before (by ``order`` then ``ties``).

    ``order`` must be a non-null numeric column; ``measures`` are aggregate expressions.
    """
    groups = list(groups)
    ties = list(ties)
    names = list(measures)
    distinct = (
        df.groupBy(*groups, order, *ties)
        .agg(*[expr.alias(name) for name, expr in measures.items()])
        .withColumn(BUCKET, F.floor(F.col(order) / F.lit(bucket_width)))
    )
    bucket_totals = distinct.groupBy(*groups, BUCKET).agg(
        *[F.sum(name).alias(f"_t_{name}") for name in names]
    )
    grid = Window.partitionBy(*groups).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1) \
        if groups else Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_totals.select(
        *groups, BUCKET,
        *[F.coalesce(F.sum(f"_t_{name}").over(grid), F.lit(0)).alias(f"_o_{name}") for name in names],
    )
    inside = Window.partitionBy(*groups, BUCKET).orderBy(order, *ties) \
        .rowsBetween(Window.unboundedPreceding, -1)
    within = distinct.select(
        *groups, order, *ties, BUCKET, *names,
        *[F.coalesce(F.sum(name).over(inside), F.lit(0)).alias(f"_w_{name}") for name in names],
    )
    return join_null_safe(within, offsets, [*groups, BUCKET]).select(
        *groups, order, *ties, *names,
        *[(F.col(f"_o_{name}") + F.col(f"_w_{name}")).alias(f"{name}_before") for name in names],
    )


def row_ranks(df: DataFrame, groups: Sequence[str], order: str, ties: Sequence[str],
              bucket_width: float, rank_col: str = "rank") -> DataFrame:
    """1-based position of every row within its group (see ``ranks_and_bucket_totals``)."""
    return ranks_and_bucket_totals(df, groups, order, ties, bucket_width, rank_col)[0]


def ranks_and_bucket_totals(df: DataFrame, groups: Sequence[str], order: str,
                            ties: Sequence[str], bucket_width: float,
                            rank_col: str = "rank") -> tuple[DataFrame, DataFrame]:
    """1-based position of every row within its group, by ``order`` then ``ties`` ascending.

    ``(groups, order, ties)`` must identify a row and the group values must not be null; rows
    keep all of their columns.  The rows are shuffled once, into the window over
    ``(groups, bucket)``; the per-bucket offsets come from a partial aggregation and are joined
    on the same keys with a plain equi-join, so that join reuses the window's partitioning.
    Also returns the small ``(groups, bucket, _t)`` table of rows per bucket, from which group
    sizes follow without another pass over the rows.
    """
    groups = list(groups)
    bucketed = df.withColumn(BUCKET, F.floor(F.col(order) / F.lit(bucket_width)))
    totals = bucketed.groupBy(*groups, BUCKET).agg(F.count(F.lit(1)).alias("_t"))
    grid = (Window.partitionBy(*groups) if groups else Window.partitionBy()) \
        .orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, BUCKET,
                            F.coalesce(F.sum("_t").over(grid), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*groups, BUCKET).orderBy(order, *ties)
    ranked = bucketed.withColumn("_within", F.row_number().over(inside))
    out = (
        ranked.join(offsets, [*groups, BUCKET])
        .withColumn(rank_col, F.col("_offset") + F.col("_within"))
        .drop(BUCKET, "_offset", "_within")
    )
    return out, totals


def exact_percentiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                      bucket_width: float) -> DataFrame:
    """Linearly interpolated percentiles per group (position q * (m - 1) over sorted values).

    Returns one row per group and probability: ``groups..., prob, <value>``.  Null values are
    ignored; a group with no values is absent.
    """
    groups = list(groups)
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value) \
        .agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn(BUCKET, F.floor(F.col(value) / F.lit(bucket_width)))
    # From the bucket totals: the few buckets that hold a wanted rank, and those ranks.
    group = Window.partitionBy(*groups)
    before = Window.unboundedPreceding, -1
    positions = [F.lit(float(p)) * (F.col("_m") - 1) for p in probs]
    wanted = F.array_distinct(F.array(*[f(p) for p in positions for f in (F.floor, F.ceil)]))
    targets = (
        counts.groupBy(*groups, BUCKET).agg(F.sum("_n").alias("_t"))
        .select(*groups, BUCKET, "_t", F.sum("_t").over(group).alias("_m"), F.coalesce(
            F.sum("_t").over(group.orderBy(BUCKET).rowsBetween(*before)), F.lit(0)).alias("_offset"))
        .withColumn("_ranks", F.filter(wanted, lambda r: (r >= F.col("_offset"))
                                       & (r < F.col("_offset") + F.col("_t"))))
        .where(F.size("_ranks") > 0).drop("_t")
    )
    inside = Window.partitionBy(*groups, BUCKET).orderBy(value).rowsBetween(*before)
    located = (
        join_null_safe(counts, targets, [*groups, BUCKET])
        .withColumn("_first", F.col("_offset") + F.coalesce(F.sum("_n").over(inside), F.lit(0)))
        .select(*groups, "_m", value, F.explode(F.filter("_ranks", lambda r: (
            r >= F.col("_first")) & (r < F.col("_first") + F.col("_n")))).alias("_rank"))
    )
    # At most two ranks for each group and probability are left.
    picked = located.groupBy(*groups).agg(
        F.max("_m").alias("_m"),
        F.map_from_entries(F.collect_list(F.struct("_rank", value))).alias("_at"),
    ).where(F.col("_m").isNotNull())
    placed = picked.select(*groups, "_m", "_at", F.explode(
        F.array(*[F.lit(float(p)) for p in probs])).alias("prob")) \
        .withColumn("_pos", F.col("prob") * (F.col("_m") - 1))
    low, high = (F.try_element_at("_at", f("_pos")) for f in (F.floor, F.ceil))
    return placed.select(
        *groups, "prob", (low + (F.col("_pos") - F.floor("_pos")) * (high - low)).alias(value))


def exact_roc_auc(scores: DataFrame, groups: Sequence[str] = ("model",), score: str = "probability",
                  label: str = "label", bucket_width: float = PROBABILITY_BUCKET) -> DataFrame:
    """Exact area under the ROC curve per group: the share of (positive, negative) pairs in which
    the positive scores higher, ties counting one half.  Null when a group lacks a class."""
    groups = list(groups)
    # -0.0 and 0.0 are one score.
    rows = scores.select(*groups, (F.col(score) + F.lit(0.0)).alias(score), label)
    counts = prefix_sums(
        rows, groups, score,
        {"_pos": F.count_if(F.col(label) == 1), "_neg": F.count_if(F.col(label) == 0)},
        bucket_width,
    )
    wins = F.sum(F.col("_pos").cast("double") * (F.col("_neg_before") + F.col("_neg") * F.lit(0.5)))
    pairs = F.sum("_pos").cast("double") * F.sum("_neg").cast("double")
    return counts.groupBy(*groups).agg(
        F.try_divide(wins, pairs).alias("roc_auc")
    )
