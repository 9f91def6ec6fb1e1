"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` merges all of a group's values in one task's memory. This module instead uses
:func:`staylens.distributed.ordering.build_cumulative_histogram` to count and position the values,
then selects the two values around each quantile with a regular aggregate.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from staylens.distributed.ordering import build_cumulative_histogram


def compute_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    weight_column: str | None = None,
) -> DataFrame:
    """Return one row per key, with a quantile column for each entry in ``probabilities``. Nulls are ignored."""
    quantile_aggs = [
        quantile(column, probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        build_cumulative_histogram(df, keys, column, weight_column)
        .groupBy(*keys)
        .agg(*quantile_aggs)
    )


def quantile(column: str, probability: float) -> Column:
    """Return an aggregate expression that computes one quantile from a key's cumulative histogram."""
    position_sql = f"(weight_total - 1) * {float(probability)!r}D"
    lower = value_at_position(column, f"floor({position_sql})")
    upper = value_at_position(column, f"ceil({position_sql})")
    upper_weight = expr(f"max({position_sql} % 1)")
    return when(lower == upper, lower).otherwise(
        lower * (1 - upper_weight) + upper * upper_weight
    )


def value_at_position(column: str, position_sql: str) -> Column:
    """Return an aggregate expression for the value at the zero-based ``position_sql`` in a cumulative histogram."""
    return expr(
        f"max(double({column})) FILTER (WHERE {covers_position_sql(position_sql)})"
    )


def covers_position_sql(position_sql: str) -> str:
    """Return a SQL predicate that checks whether a cumulative histogram row covers the given position."""
    return (
        f"{position_sql} >= weight_before AND {position_sql} < weight_before + weight"
    )
