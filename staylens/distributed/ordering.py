"""Running totals, ranks and lag, without sorting a whole group in one task.

A window partitioned by key sends all rows of that key to one task. These functions split each
key's sort order into *buckets*: contiguous ranges that can be computed from a single row. Rows are
sorted only within their bucket, and the per-key window processes one or two summary rows per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    lag,
    lead,
    lit,
    log1p,
    nvl2,
    signum,
    struct,
    when,
)

from staylens.distributed.joins import skew_join

_BUCKETS_PER_LOG_UNIT = 1024


def log_bucket(value: Column) -> Column:
    """Map ``value`` to a log-scale bucket about 0.1% wide. The mapping is monotonically non-decreasing.

    Values up to a million span 14,000 buckets, and the full double range fewer than 1.5 million.
    """
    return floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def value_counts(
    df: DataFrame, keys: Sequence[str], column: str, weight_column: str | None = None
) -> DataFrame:
    """Return one row per key and non-null value, with its total ``weight`` (the row count by default)."""
    weight_agg = F.sum(weight_column) if weight_column else count("*")
    return (
        df.where(col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(weight_agg.alias("weight"))
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    weight_columns: Sequence[str],
) -> DataFrame:
    """Add ``<weight>_before`` and ``<weight>_total`` for each of the ``weight_columns``.

    These are the exclusive running sum and the total per key. ``bucket`` must be non-decreasing
    along ``order_by``, and ``order_by`` must be unique within each key. Null keys form a group.
    """
    bucketed_df = df.withColumn(
        "_band", struct(*keys, bucket.alias("_number"))
    ).repartition("_band")
    key_window = Window.partitionBy(*[col("_band")[key] for key in keys]).orderBy(
        "_band._number"
    )
    bucket_sums = bucketed_df.groupBy("_band").agg(
        *[F.sum(name).alias(name) for name in weight_columns]
    )
    offsets = _with_window_sums(bucket_sums, key_window, weight_columns).drop(
        *weight_columns
    )
    bucket_window = Window.partitionBy("_band").orderBy(*order_by)
    running_totals = {
        f"{name}_before": col(f"{name}_before")
        + _exclusive_running_sum(name, bucket_window)
        for name in weight_columns
    }
    return bucketed_df.join(offsets, "_band").withColumns(running_totals).drop("_band")


def build_cumulative_histogram(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    weight_column: str | None = None,
    extra_aggs: Sequence[Column] = (),
    *,
    totalled: Sequence[str] = (),
) -> DataFrame:
    """Return each key's distinct values with ``weight``, ``weight_before`` and ``weight_total``.

    In the key's sort order, a value occupies ``weight`` positions starting at the zero-based offset
    ``weight_before``. Nulls have weight 0. ``extra_aggs`` are additional aggregates per value, and
    those named in ``totalled`` also get ``_before`` and ``_total`` columns.
    """
    weight_agg = (
        F.sum(nvl2(column, weight_column, lit(0))) if weight_column else count(column)
    )
    return build_cumulative_histogram_from_counts(
        df.groupBy(*keys, column).agg(weight_agg.alias("weight"), *extra_aggs),
        keys,
        column,
        totalled,
    )


def build_cumulative_histogram_from_counts(
    counts: DataFrame, keys: Sequence[str], column: str, totalled: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`build_cumulative_histogram`, for input pre-aggregated to one ``weight`` per key and value."""
    return with_running_totals(
        counts, keys, log_bucket(col(column)), [column], ["weight", *totalled]
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number per key as ``output_column``, and the key's row count as ``group_size``."""
    counted_df = with_running_totals(
        df.withColumn("_row", lit(1)), keys, bucket, order_by, ["_row"]
    )
    return counted_df.select(
        *df.columns,
        (col("_row_before") + 1).alias(output_column),
        col("_row_total").alias("group_size"),
    )


def with_average_rank(
    df: DataFrame,
    column: str,
    output_column: str,
    keys: Sequence[str] = (),
    among: DataFrame | None = None,
) -> DataFrame:
    """Rank by ``column`` in descending order. Ties get their average rank: 1.5, 1.5, 3.

    Ranks are computed over ``among``, which defaults to ``df``. Null values get a null rank.
    """
    ranks = _ranks(
        df if among is None else among,
        keys,
        column,
        output_column,
        (col("weight") + 1) / 2,
    )
    return skew_join(df, ranks, [*keys, column])


def rank_by_count(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Rank by a count column in descending order. Ties get their minimum rank: 1, 1, 3.

    Counts that sum to n have at most sqrt(2n) distinct values, about a million for 10^12,
    so the rank table is small enough to broadcast.
    """
    return skew_join(
        df, broadcast(_ranks(df, [], column, output_column, lit(1))), [column]
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    column: str,
) -> DataFrame:
    """Add ``previous_<column>``: the value from the key's previous row, or null for its first row.

    ``bucket`` must be non-decreasing along ``order_by``. Only the first and last row of each bucket
    pass through the per-key window.
    """
    lag_column = f"previous_{column}"
    bucket_window = Window.partitionBy(*keys, bucket).orderBy(*order_by)
    lagged_df = df.withColumns(
        {
            lag_column: lag(column).over(bucket_window),
            "_opens_band": lag(lit(False), 1, True).over(bucket_window),
            "_closes_band": lead(lit(False), 1, True).over(bucket_window),
        }
    )
    is_boundary = col("_opens_band") | col("_closes_band")
    cross_bucket_lag = lag(column).over(Window.partitionBy(*keys).orderBy(*order_by))
    boundary_df = lagged_df.where(is_boundary).withColumn(
        lag_column,
        when(col("_opens_band"), cross_bucket_lag).otherwise(col(lag_column)),
    )
    return boundary_df.unionByName(lagged_df.where(~is_boundary)).drop(
        "_opens_band", "_closes_band"
    )


def _ranks(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    output_column: str,
    tie_offset: Column,
) -> DataFrame:
    higher_count = col("weight_total") - col("weight_before") - col("weight")
    return build_cumulative_histogram(df, keys, column).select(
        *keys, column, (higher_count + tie_offset).alias(output_column)
    )


def _with_window_sums(
    df: DataFrame, window: WindowSpec, weight_columns: Sequence[str]
) -> DataFrame:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = {
        f"{name}_before": _exclusive_running_sum(name, window)
        for name in weight_columns
    }
    return df.withColumns(
        running_totals
        | {
            f"{name}_total": F.sum(name).over(unbounded_window)
            for name in weight_columns
        }
    )


def _exclusive_running_sum(weight_column: str, window: WindowSpec) -> Column:
    return F.sum(weight_column).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col(weight_column)
