"""Queries for the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import dashboard
from staylens.operators.cleaning import standardize_room_type
from staylens.operators.enrichment import with_price_tier, with_occupancy
from staylens.plans import dashboard_tables
from staylens.queries import inputs
from staylens.sources.tables import read_raw, read_typed, with_numeric_price


def refresh_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dashboard extract and the five sheet tables, and return the sheets' rows."""
    return dashboard_tables.refresh_dashboard_tables(
        *_read_sources(spark, data_dir), inputs.create_scratch_store(spark)
    )


def listing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each calendar row to its listing's attributes, keeping both the listing and calendar prices."""
    return dashboard.listing_days(*_read_sources(spark, data_dir))


def price_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean listing price per zip code, weighted by calendar row count."""
    return dashboard.price_by_zipcode(_read_weighted_listings(spark, data_dir))


def price_by_selected_zipcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean listing price for the zip codes on the dashboard's map."""
    return dashboard.price_by_selected_zipcodes(
        _read_weighted_listings(spark, data_dir)
    )


def weekly_calendar_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum asking prices per week of the dashboard's reporting year."""
    return dashboard.weekly_calendar_revenue(*_read_sources(spark, data_dir))


def price_by_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean listing price per bedroom count, weighted by calendar row count."""
    return dashboard.price_by_bedrooms(_read_weighted_listings(spark, data_dir))


def listings_by_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that have calendar rows, by bedroom count from one to six."""
    return dashboard.listings_by_bedrooms(_read_weighted_listings(spark, data_dir))


def market_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every combination of the neighbourhood, room type and price tier filters."""
    listings = inputs.load_priced_listings(
        spark, data_dir, "host_id", "neighbourhood", "room_type"
    )
    tiered_listings = with_price_tier(standardize_room_type(listings))
    return dashboard.build_market_drilldown(
        with_occupancy(tiered_listings, inputs.calendar(spark, data_dir))
    )


def _read_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the listings and calendar for the dashboard, which shows uncleaned listings and raw availability flags."""
    calendar = with_numeric_price(read_raw(spark, data_dir, "calendar"))
    return (
        read_typed(spark, data_dir, "listings", *dashboard.LISTING_ATTRIBUTES),
        calendar,
    )


def _read_weighted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.weight_listings_by_days(*_read_sources(spark, data_dir))
