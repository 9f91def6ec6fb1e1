"""Aggregate and ratio expressions for market metrics."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    month,
    nvl2,
    try_divide,
    when,
)

DAYS_PER_WEEK = 7
DAYS_PER_MONTH = 30
DAYS_PER_YEAR = 365

SUMMER_MONTHS = (6, 7, 8)
WINTER_MONTHS = (12, 1, 2)


def exact_mean(column: str, weight: str = "1") -> Column:
    """Compute a mean that is independent of row order, so equal means compare as equal.

    Use this wherever means are ranked. Values are summed as decimals; those that could overflow
    are rounded to integers and summed separately. ``weight`` is a frequency weight.
    """
    count = f"sum({weight}) FILTER (WHERE {column} IS NOT NULL)"
    fits_decimal = f"abs({column}) < 1e11"
    decimal_sum = f"sum(cast(if({fits_decimal}, {column}, 0) AS decimal(22, 10)) * cast({weight} AS decimal(14, 0)))"
    overflow_sum = f"sum(if({fits_decimal}, 0, rint({column})) * {weight})"
    mean = expr(
        f"double(cast({decimal_sum} AS decimal(31, 10)) / {count}) + {overflow_sum} / {count}"
    )
    # Clip so that rounding to ten decimal places cannot change the mean of a constant column.
    return clip(mean, F.min(column), F.max(column))


def sample_std(column: str, weight: str | None = None) -> Column:
    """Compute the sample standard deviation: null for a single value, exactly 0 for identical values.

    ``weight`` is an optional frequency weight. The weighted sum of squares is derived from covariances,
    which Spark accumulates without the catastrophic cancellation of a naive sum of squares.
    """
    count = f"count({column})"
    stddev = f"stddev_samp({column})"
    if weight:
        count = f"sum({weight})"
        weighted_value = f"{weight} * double({column})"
        mean = f"sum({weighted_value}) / {count}"
        sum_of_squares = f"regr_sxy({weighted_value}, {column}) - {mean} * regr_sxy({weight}, {column})"
        stddev = f"sqrt(abs({sum_of_squares}) / ({count} - 1))"
    return expr(
        f"CASE WHEN min({column}) < max({column}) THEN {stddev} WHEN {count} > 1 THEN 0 END"
    )


def sum_or_zero(column: str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def weighted_count(value: Column, weight: str | None = None) -> Column:
    """Count the rows where ``value`` is not null, optionally weighted by ``weight``."""
    return F.sum(nvl2(value, weight, lit(0))) if weight else F.count(value)


def mean_from_subtotals(subtotal: Column, weight: str | None = None) -> Column:
    """Compute a mean from pre-aggregated rows, where each ``subtotal`` is the sum of ``weight`` values."""
    return (
        try_divide(F.sum(subtotal), weighted_count(subtotal, weight))
        if weight
        else avg(subtotal)
    )


def occupancy_rate(
    months: Sequence[int] | None = None, weight: str | None = None
) -> Column:
    """Compute the booked fraction of calendar rows with a non-null ``available`` flag.

    ``months`` filters on the month of ``date``, across all years. ``weight`` is an optional frequency weight.
    """
    booked = (~col("available")).cast("int")
    if months is not None:
        booked = when(month("date").isin(*months), booked)
    return mean_from_subtotals(booked * col(weight) if weight else booked, weight)


def zscore(value: Column, mean: Column, std: Column) -> Column:
    """Return the z-score, or null if ``std`` is 0 or null."""
    return try_divide(value - mean, std)


def beyond(score: Column, threshold: float) -> Column:
    """Return whether the absolute z-score, rounded to nine decimal places, exceeds ``threshold``.

    Rounding prevents floating-point error from flagging a value that is exactly at the threshold.
    """
    return F.abs(coalesce(score, lit(0.0))) >= threshold + 0.5e-9


def percent_above(value: Column, baseline: Column) -> Column:
    """Return the percentage by which ``value`` exceeds ``baseline``, or null if the baseline is 0."""
    return try_divide(value - baseline, baseline) * 100


def seasonal_lift(summer_occupancy: Column, winter_occupancy: Column) -> Column:
    """Return the percentage lift of summer over winter occupancy, or 0 if there are no winter bookings."""
    return when(
        winter_occupancy > 0, percent_above(summer_occupancy, winter_occupancy)
    ).otherwise(0.0)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive, otherwise null."""
    return when(value > 0, value)


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clip a value to the range ``[low, high]``. Null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def flush_to_zero(value: Column, threshold: float = 1e-9) -> Column:
    """Replace values of magnitude below ``threshold`` with 0 to suppress floating-point noise."""
    return when(F.abs(value) < threshold, 0.0).otherwise(value)
