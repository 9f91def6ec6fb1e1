"""Queries over the calendar: occupancy, nightly prices and booked revenue."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import nightly_prices, occupancy
from staylens.operators.cleaning import fill_labels
from staylens.queries import inputs


def listing_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's overall, summer and winter occupancy and mean calendar price."""
    return occupancy.compute_listing_occupancy(inputs.calendar(spark, data_dir))


def seasonal_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's summer and winter occupancy."""
    return occupancy.compute_seasonal_occupancy(inputs.calendar(spark, data_dir))


def booked_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's runs of consecutive booked nights."""
    return occupancy.find_booked_runs(inputs.calendar(spark, data_dir))


def unsellable_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between bookings that are shorter than the listing's minimum stay."""
    listings = inputs.load_priced_listings(spark, data_dir, "minimum_nights")
    return occupancy.find_unsellable_gaps(listings, inputs.calendar(spark, data_dir))


def monthly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupancy and asking prices per neighbourhood and month."""
    return occupancy.compute_monthly_availability(
        *_read_priced_listings_and_calendar(spark, data_dir)
    )


def rolling_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, rolling 7-day and rolling 30-day occupancy per neighbourhood."""
    return occupancy.compute_rolling_occupancy(
        *_read_priced_listings_and_calendar(spark, data_dir)
    )


def peak_season_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the like-for-like price premium for peak months, per neighbourhood."""
    return nightly_prices.compare_peak_season_prices(
        *_read_priced_listings_and_calendar(spark, data_dir)
    )


def weekend_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the like-for-like price premium for Friday and Saturday nights, per neighbourhood."""
    return nightly_prices.compare_weekend_prices(
        *_read_priced_listings_and_calendar(spark, data_dir)
    )


def booked_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's monthly revenue and average booked price."""
    return nightly_prices.estimate_booked_revenue(
        *_read_priced_listings_and_calendar(spark, data_dir)
    )


def calendar_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nightly price outliers relative to each listing's mean, such as data entry errors."""
    return nightly_prices.find_calendar_price_outliers(inputs.calendar(spark, data_dir))


def approx_calendar_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nearest-rank percentiles of all nightly prices, per neighbourhood and market-wide."""
    listings = fill_labels(inputs.listings(spark, data_dir, "neighbourhood"))
    return nightly_prices.compute_calendar_price_quantiles(
        listings, inputs.calendar(spark, data_dir)
    )


def _read_priced_listings_and_calendar(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.load_priced_listings(
        spark, data_dir, "neighbourhood"
    ), inputs.calendar(spark, data_dir)
