"""Queries for the market report."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import amenities, hosts, market
from staylens.operators.enrichment import enrich_listings, with_occupancy
from staylens.plans import market_report, stages
from staylens.queries import inputs
from staylens.sources.tables import read_typed


def market_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse the delivered CSV files, and return the ten most expensive neighbourhoods and key market metrics."""
    return market_report.run_market_analysis(
        inputs.load_delivery(spark, data_dir), inputs.create_scratch_store(spark)
    )


def staged_delivery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered listings, reviews and calendar in stages, and summarise the report published after each."""
    return stages.run_staged_delivery(
        inputs.load_delivery(spark, data_dir),
        inputs.create_scratch_store(spark),
        inputs.create_scratch_store(spark),
    )


def publish_market_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the enriched listings, overview and top 20 neighbourhoods, and report their control totals."""
    return market_report.publish_market_tables(
        *_read_all_tables(spark, data_dir), inputs.create_scratch_store(spark), top_n=20
    )


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the cleaned listings, with occupancy from the calendar."""
    listings = inputs.load_cleaned_listings(
        spark, data_dir, "host_id", "neighbourhood", "room_type"
    )
    return market.market_overview(
        with_occupancy(listings, inputs.calendar(spark, data_dir))
    )


def market_overview_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the uncleaned listings, with occupancy from their reported availability."""
    return market.market_overview(read_typed(spark, data_dir, "listings"))


def top_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive neighbourhoods with their rank, reviews and occupancy."""
    listings = inputs.load_priced_listings(
        spark, data_dir, "neighbourhood", "number_of_reviews"
    )
    return market.top_neighbourhoods(
        with_occupancy(listings, inputs.calendar(spark, data_dir))
    )


def average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighbourhoods by mean price, assigning the average rank to ties."""
    return market.rank_neighbourhoods(
        inputs.load_priced_listings(spark, data_dir, "neighbourhood")
    )


def neighbourhood_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise prices, reviews and availability of the uncleaned listings per neighbourhood."""
    columns = ("neighbourhood", "number_of_reviews", "availability_365")
    return market.neighbourhood_summary(inputs.listings(spark, data_dir, *columns))


def room_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise count, prices, reviews and market share of the uncleaned listings per room type."""
    return market.room_type_summary(
        inputs.listings(spark, data_dir, "room_type", "number_of_reviews")
    )


def price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the central tendency, dispersion, percentiles and shape of the price distribution."""
    return market.price_profile(inputs.load_priced_listings(spark, data_dir))


def price_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median price per standardised room type."""
    return market.price_by_room_type(
        inputs.load_cleaned_listings(spark, data_dir, "room_type")
    )


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare market-wide summer and winter occupancy."""
    listings = inputs.load_priced_listings(spark, data_dir)
    return market.compute_seasonality(
        with_occupancy(listings, inputs.calendar(spark, data_dir))
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of the enriched listings."""
    return market.compute_correlation_matrix(
        enrich_listings(*_read_all_tables(spark, data_dir))
    )


def price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the numeric columns of the enriched listings that correlate most strongly with price."""
    return market.price_factors(enrich_listings(*_read_all_tables(spark, data_dir)))


def amenity_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices of listings with and without each amenity, relative to their neighbourhood."""
    return amenities.compute_amenity_price_premium(
        inputs.load_priced_listings(spark, data_dir, "neighbourhood", "amenities")
    )


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of listings held by the largest N% of hosts, for each N."""
    return hosts.compute_host_concentration(
        inputs.load_priced_listings(spark, data_dir, "host_id")
    )


def host_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each host's portfolio size, neighbourhood coverage, occupancy and revenue potential."""
    listings = inputs.load_priced_listings(spark, data_dir, "host_id", "neighbourhood")
    return hosts.summarize_host_portfolios(
        with_occupancy(listings, inputs.calendar(spark, data_dir))
    )


def _read_all_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_typed(spark, data_dir, name)
        for name in ("listings", "calendar", "reviews")
    ]
