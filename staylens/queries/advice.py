"""Queries that support pricing decisions."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import pricing
from staylens.operators.enrichment import with_occupancy, with_reviews
from staylens.queries import inputs
from staylens.sources.tables import read_raw

_POSITION_COLUMNS = (
    "comparable_count",
    "market_avg",
    "market_median",
    "price_percentile",
)


def competitive_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each price probe with the listings in its neighbourhood or of a matching room type."""
    return _compute_probe_positions(spark, data_dir).select(
        "probe_id", *_POSITION_COLUMNS, "price_vs_average", "error"
    )


def price_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a market position label and a recommendation for each price probe."""
    return pricing.price_advice(_compute_probe_positions(spark, data_dir)).select(
        "probe_id", "position", "recommendation"
    )


def listing_market_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's competitive position at its current price."""
    listings = inputs.load_cleaned_listings(
        spark, data_dir, "neighbourhood", "room_type"
    )
    return pricing.compute_listing_market_positions(listings).select(
        "id", "price", *_POSITION_COLUMNS, "position"
    )


def underpriced_in_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find well-reviewed, high-occupancy listings priced far below comparable local listings."""
    listings = inputs.load_priced_listings(
        spark, data_dir, "neighbourhood", "room_type"
    )
    listings_with_occupancy = with_occupancy(listings, inputs.calendar(spark, data_dir))
    return pricing.find_underpriced_listings(
        with_reviews(listings_with_occupancy, inputs.load_reviews(spark, data_dir))
    )


def revenue_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project daily to annual revenue from each probe's price and expected occupancy."""
    probes = read_raw(spark, data_dir, "price_probes")
    return pricing.project_revenue(probes.select("probe_id", "price", "occupancy_rate"))


def _compute_probe_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = inputs.load_cleaned_listings(
        spark, data_dir, "neighbourhood", "room_type"
    )
    return pricing.compute_competitive_position(
        read_raw(spark, data_dir, "price_probes"), listings
    )
