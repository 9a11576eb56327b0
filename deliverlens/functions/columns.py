"""Column expressions shared by the marts, reports and models.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400.0
UNKNOWN = "unknown"
DELIVERED = "delivered"
# A mean review score at or below this is a low review.
LOW_REVIEW_MAX = 2
# An on-time delivery taking longer than this many days is slow.
SLOW_DELIVERY_DAYS = 15

# Options of to_json that keep microseconds; by default it cuts timestamps to milliseconds.
EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: str | Column) -> Column:
    """Money as a whole number of cents (long), so that sums are exact to the cent."""
    return F.round(col(c) * 100).cast("long")


def from_cents(c: str | Column) -> Column:
    """Cents back to a double amount."""
    return (col(c) / F.lit(100.0)).cast("double")


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column; null when every value is null."""
    return from_cents(F.sum(cents(c)))


def money_sum_or_zero(c: str | Column) -> Column:
    """Exact sum of a money column; 0 when every value is null."""
    return F.coalesce(money_sum(c), F.lit(0.0))


def money_avg(c: str | Column) -> Column:
    """Mean of a money column from its exact cent sum; nulls skipped."""
    return (F.sum(cents(c)) / F.count(col(c)) / F.lit(100.0)).cast("double")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed wall-clock seconds from ``start`` to ``end`` (timestamps without time zone).

    Subtracting two TIMESTAMP_NTZ values gives a day-time interval that no session time zone or
    daylight-saving rule touches; the interval is read out as exact decimal seconds.
    """
    return (col(end) - col(start)).cast("decimal(20,6)").cast("double")


def epoch_seconds(time: str | Column) -> Column:
    """A timestamp without time zone as seconds since 1970, to place it on a numeric time line."""
    return seconds_between(F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz"), time)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed time in fractional days (a day is always 86,400 seconds); null if either is null."""
    return seconds_between(start, end) / F.lit(SECONDS_PER_DAY)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimals the way NumPy does, without negative zero.

    ``rint`` works on the binary value of x * 10**digits, which is what NumPy's ``round`` does;
    Spark's ``round``/``bround`` work on the decimal expansion and differ on many inputs.
    """
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def rate(flag: str | Column) -> Column:
    """Share of rows where a boolean is true, nulls counting as false, as a double."""
    return F.avg(F.coalesce(col(flag), F.lit(False)).cast("double"))


def count_true(flag: str | Column) -> Column:
    return F.count_if(F.coalesce(col(flag), F.lit(False)))


def mode_or_unknown(c: str | Column) -> Column:
    """Most frequent non-null value, the smallest (code-point order) on a tie, else 'unknown'.

    ``mode`` keeps a value -> count map per group with partial aggregation, so its state is
    bounded by the number of distinct values, not by the group's row count.
    """
    return F.coalesce(F.mode(col(c), True), F.lit(UNKNOWN))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(col(num).cast("double"), col(den).cast("double")), F.lit(0.0))


def is_delivered(status: str | Column = "order_status") -> Column:
    """Status equals 'delivered' exactly; never null.  A null-safe comparison rather than a
    coalesce, so a filter on the flag is still pushed down to the Parquet scan."""
    return col(status).eqNullSafe(F.lit(DELIVERED))


def delivered_rows(status: str | Column = "order_status") -> Column:
    """Filter for delivered orders.  A plain comparison (a null status fails it), so the
    predicate is pushed down to the Parquet scan."""
    return col(status) == F.lit(DELIVERED)
