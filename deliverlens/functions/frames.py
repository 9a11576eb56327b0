"""Small DataFrame helpers: null-safe equi-joins and combining one-row aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key (``<=>``), keeping one copy of
    each key column.  Spark still plans it as a hash-partitioned equi-join."""
    keys = list(keys)
    renamed = right.select(
        *[F.col(k).alias(f"_rk_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def combine_rows(frames: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Merge one-row aggregates that each fill some of ``columns`` into a single row.

    The parts are stacked with a union and folded by a global aggregate, which avoids joining
    them with a cross join.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def stack_rows(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames that share a schema, by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
