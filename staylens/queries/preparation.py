"""Queries for each step that cleans and enriches listings."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import cleaning, enrichment
from staylens.operators.columns import numeric_columns, existing_columns
from staylens.operators.enrichment import DERIVED_COLUMNS
from staylens.queries import inputs
from staylens.sources.tables import read_typed


def drop_unpriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings with a positive numeric price."""
    return cleaning.drop_unpriced(inputs.listings(spark, data_dir))


def standardize_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each listing's room type to the standard label used in reports."""
    return cleaning.standardize_room_type(
        inputs.listings(spark, data_dir, "room_type")
    ).drop("price")


def fill_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's neighbourhood and host name, filling missing values with placeholders."""
    return cleaning.fill_labels(
        inputs.listings(spark, data_dir, "neighbourhood", "host_name")
    ).drop("price")


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's numeric columns, filling missing values with 0."""
    listings = read_typed(spark, data_dir, "listings")
    return cleaning.fill_numeric(listings.select(*numeric_columns(listings)))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned listings with all their columns."""
    return cleaning.clean_listings(read_typed(spark, data_dir, "listings"))


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncleaned listings priced within three standard deviations of the market mean."""
    return cleaning.trim_outliers(
        inputs.listings(spark, data_dir, "neighbourhood", "room_type")
    )


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim outliers iteratively per neighbourhood, and report which iteration, if any, removes each listing."""
    return cleaning.trim_outliers_until_stable(
        inputs.load_priced_listings(spark, data_dir, "neighbourhood")
    )


def price_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price per person and log price of each priced listing."""
    return enrichment.with_price_transforms(
        inputs.load_priced_listings(spark, data_dir)
    )


def price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each priced listing a price tier using exact market quartiles."""
    return enrichment.with_price_tier(inputs.load_priced_listings(spark, data_dir))


def approx_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each priced listing a price tier using approximate quartiles."""
    return enrichment.with_approx_price_tier(
        inputs.load_priced_listings(spark, data_dir)
    )


def price_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price's z-score within its neighbourhood."""
    return enrichment.price_zscore(
        inputs.load_priced_listings(spark, data_dir, "neighbourhood")
    )


def global_price_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price's z-score relative to the whole market."""
    return enrichment.global_price_zscore(inputs.load_priced_listings(spark, data_dir))


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price per person, tier, neighbourhood z-score and log price of each priced listing."""
    return _select_derived_columns(
        enrichment.with_price_features(
            inputs.load_priced_listings(spark, data_dir, "neighbourhood")
        )
    )


def with_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced listing with its occupancy and monthly revenue potential."""
    return enrichment.with_occupancy(
        inputs.load_priced_listings(spark, data_dir), inputs.calendar(spark, data_dir)
    )


def with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced listing with its review count and reviews per month."""
    return enrichment.with_reviews(
        inputs.load_priced_listings(spark, data_dir),
        inputs.load_reviews(spark, data_dir),
    )


def with_neighbourhood_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced listing with its neighbourhood's price statistics and rank."""
    listings = inputs.load_priced_listings(spark, data_dir, "neighbourhood")
    return _select_derived_columns(enrichment.with_neighbourhood_benchmarks(listings))


def enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned listing with all 19 derived columns."""
    return enrichment.enrich_listings(
        inputs.listings(spark, data_dir, "neighbourhood", "room_type"),
        inputs.calendar(spark, data_dir),
        inputs.load_reviews(spark, data_dir),
    )


def _select_derived_columns(listings: DataFrame) -> DataFrame:
    return listings.select(
        *existing_columns(listings, "id", "neighbourhood", "price", *DERIVED_COLUMNS)
    )
