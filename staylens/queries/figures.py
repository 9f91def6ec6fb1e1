"""Queries that produce the report's chart data."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import charts
from staylens.operators.cleaning import clean_listings
from staylens.plans import chart_tables
from staylens.queries import inputs
from staylens.sources.tables import read_typed


def publish_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all nine chart tables and report their control totals."""
    listings = clean_listings(read_typed(spark, data_dir, "listings"))
    return chart_tables.publish_chart_tables(
        listings, inputs.create_scratch_store(spark)
    )


def price_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates and price of each cleaned listing priced up to 500 a night."""
    return charts.price_map_points(
        inputs.load_cleaned_listings(spark, data_dir, "longitude", "latitude")
    )


def reviews_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for the scatter plot of review count against price."""
    return charts.reviews_price_points(
        inputs.load_cleaned_listings(spark, data_dir, "number_of_reviews", "room_type")
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of prices up to 500 in 50 equal-width bins, with their mean and median."""
    return charts.price_histogram(inputs.load_priced_listings(spark, data_dir))


def availability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of reported available days per year in 50 equal-width bins."""
    return charts.availability_histogram(
        inputs.load_cleaned_listings(spark, data_dir, "availability_365")
    )


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return density curves for price and availability, scaled to overlay their histograms."""
    return charts.density_curve(
        inputs.load_cleaned_listings(spark, data_dir, "availability_365")
    )


def room_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each standardised room type's share of the cleaned listings."""
    return charts.room_type_share(
        inputs.load_cleaned_listings(spark, data_dir, "room_type")
    )


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot quartiles, whiskers and outlier counts of prices up to 500 per room type."""
    return charts.price_box_stats(
        inputs.load_cleaned_listings(spark, data_dir, "room_type")
    )


def price_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned listings in each price tier."""
    return charts.price_tier_counts(inputs.load_priced_listings(spark, data_dir))


def neighbourhood_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most expensive neighbourhoods in bar chart order."""
    return charts.neighbourhood_price_bars(
        inputs.load_priced_listings(spark, data_dir, "neighbourhood")
    )
