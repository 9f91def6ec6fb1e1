"""Nightly calendar price analysis: seasonality, revenue estimates and detection of data entry errors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    last,
    lit,
    struct,
    when,
)

from staylens.distributed.joins import salted_join, find_hot_keys
from staylens.distributed.splits import resize_input_splits
from staylens.distributed.ordering import build_cumulative_histogram
from staylens.distributed.quantiles import value_at_position
from staylens.functions.dates import is_weekend_night, month_start
from staylens.functions.labels import ALL
from staylens.functions.measures import beyond, positive_or_null, sample_std, zscore
from staylens.operators.cleaning import drop_unpriced
from staylens.operators.columns import join_neighbourhood
from staylens.operators.nights import deduplicate_nights

PEAK_MONTHS = (6, 7, 8)
OFF_PEAK_MONTHS = (1, 2, 11, 12)


def compare_peak_season_prices(
    listings: DataFrame,
    calendar: DataFrame,
    peak_months: Sequence[int] = PEAK_MONTHS,
    off_peak_months: Sequence[int] = OFF_PEAK_MONTHS,
) -> DataFrame:
    """Compare peak and off-peak prices per neighbourhood, using listings available in both seasons."""
    month = F.month("date")
    return _compare_period_prices(
        listings,
        calendar,
        peak_price=month.isin(*peak_months),
        off_peak_price=month.isin(*off_peak_months),
    )


def compare_weekend_prices(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare weekend (Friday, Saturday) and weekday prices per neighbourhood, using listings available in both."""
    is_weekend = is_weekend_night(col("date"))
    return _compare_period_prices(
        listings, calendar, weekend_price=is_weekend, weekday_price=~is_weekend
    )


def estimate_booked_revenue(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count booked nights and estimate their revenue per listing and month.

    Booked nights rarely have a price, so missing prices are forward-filled within each listing,
    falling back to its listed price. The window input is deduplicated to one row per date.
    """
    valid_calendar = calendar.where(col("available").isNotNull())
    nights = deduplicate_nights(valid_calendar, by_listing=True).select(
        col("listing_id").alias("id"),
        "date",
        "available",
        positive_or_null(col("price")).alias("own_price"),
    )
    ffill_window = (
        Window.partitionBy("id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    imputed_price = coalesce("latest_price", "price")
    return (
        nights.withColumn(
            "latest_price", last("own_price", ignorenulls=True).over(ffill_window)
        )
        .where(~col("available"))
        .join(listings.select("id", "price"), "id")
        .groupBy("id", month_start(col("date")).alias("month_start"))
        .agg(
            count("*").alias("booked_nights"),
            F.sum(imputed_price).alias("revenue"),
            avg(imputed_price).alias("avg_booked_price"),
        )
    )


def find_calendar_price_outliers(calendar: DataFrame, n_std: float = 3.0) -> DataFrame:
    """Return calendar rows priced more than ``n_std`` standard deviations from their listing's mean."""

    def listing_zscore(price_col: str) -> Column:
        return zscore(col(price_col), col("listing_avg_price"), col("std"))

    price_stats = (
        _count_nights_per_price(calendar)
        .groupBy("listing_id")
        .agg(
            (F.sum(col("price") * col("nights")) / F.sum("nights")).alias(
                "listing_avg_price"
            ),
            sample_std("price", "nights").alias("std"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
    )
    candidates = price_stats.where(
        beyond(listing_zscore("lowest"), n_std)
        | beyond(listing_zscore("highest"), n_std)
    )
    hot_keys = find_hot_keys(calendar, "listing_id")
    priced = drop_unpriced(
        resize_input_splits(calendar.select("listing_id", "date", "price"))
    )
    return (
        salted_join(
            priced, candidates, "listing_id", "date", hot=hot_keys, few_facts=True
        )
        .select(
            "listing_id",
            "date",
            "price",
            "listing_avg_price",
            listing_zscore("price").alias("price_zscore"),
        )
        .where(beyond(col("price_zscore"), n_std))
    )


def compute_calendar_price_quantiles(
    listings: DataFrame,
    calendar: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 95),
) -> DataFrame:
    """Compute nightly price percentiles per neighbourhood and for the whole market.

    Each listing has few distinct prices, so pre-aggregating before the join shuffles far less data
    than joining every night to build a quantile sketch. Each percentile is the observed price at
    the nearest rank, without interpolation.
    """
    scopes = array(
        struct(lit("neighbourhood").alias("scope"), col("neighbourhood")),
        struct(lit("market").alias("scope"), lit(ALL).alias("neighbourhood")),
    )
    scoped_counts = join_neighbourhood(
        _count_nights_per_price(calendar), listings
    ).select(inline(scopes), "price", "nights")
    percentile_exprs = [
        struct(
            lit(percentile).alias("percentile"),
            F.sum("weight").alias("price_count"),
            value_at_position(
                "price", f"bigint(rint((weight_total - 1) * {percentile} / 100))"
            ).alias("price"),
        )
        for percentile in percentiles
    ]
    group_keys = ["scope", "neighbourhood"]
    return (
        build_cumulative_histogram(scoped_counts, group_keys, "price", "nights")
        .groupBy(*group_keys)
        .agg(array(*percentile_exprs).alias("picks"))
        .select(*group_keys, inline("picks"))
    )


def _compare_period_prices(
    listings: DataFrame, calendar: DataFrame, **periods: Column
) -> DataFrame:
    """Compute mean prices in two named periods and their ratio (first / second), for listings available in both."""
    (first_name, in_first_period), (second_name, in_second_period) = periods.items()
    listing_prices = (
        calendar.where(col("available") & (in_first_period | in_second_period))
        .groupBy("listing_id")
        .agg(
            *[
                avg(when(in_period, positive_or_null(col("price")))).alias(name)
                for name, in_period in periods.items()
            ]
        )
        .dropna()
    )
    return (
        join_neighbourhood(listing_prices, listings)
        .groupBy("neighbourhood")
        .agg(
            count("*").alias("listing_count"),
            *[avg(name).alias(name) for name in periods],
        )
        .withColumn("price_ratio", col(first_name) / col(second_name))
    )


def _count_nights_per_price(calendar: DataFrame) -> DataFrame:
    """Count rows per listing and positive price. Filtering on the count avoids parsing each price twice."""
    counts = calendar.groupBy("listing_id", "price").agg(
        count_if(col("price") > 0).alias("nights")
    )
    return counts.where(col("nights") > 0)
