"""Queries that fit a model of prices or demand."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from staylens.models import (
    demand,
    forecast,
    prediction,
    price_index,
    regression,
    segments,
)
from staylens.queries import inputs
from staylens.sources.tables import read_typed

FIRST_FORECAST_MONTH = datetime.date(2016, 10, 1)


def daily_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily like-for-like price index."""
    return price_index.daily_price_index(inputs.calendar(spark, data_dir))


def price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the within-neighbourhood effect of eight regression terms on log price."""
    columns = ("neighbourhood", "room_type", *regression.NUMERIC_TERMS)
    return regression.price_regression(
        inputs.load_priced_listings(spark, data_dir, *columns)
    )


def price_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for each listing, including unpriced listings."""
    listings = inputs.listings(spark, data_dir, *prediction.FEATURE_COLUMNS)
    return prediction.price_prediction(listings, inputs.create_scratch_store(spark))


def occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each listing's occupancy from October 2016 onwards using the preceding months."""
    return forecast.occupancy_forecast(
        inputs.calendar(spark, data_dir), FIRST_FORECAST_MONTH
    )


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each priced listing to one of six market segments."""
    listings = inputs.load_priced_listings(
        spark, data_dir, "accommodates", "availability_365", "number_of_reviews"
    )
    return segments.assign_market_segments(listings).select("id", "price", "segment")


def best_nightly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price that maximises expected revenue for each listing and available night."""
    return demand.recommend_nightly_prices(
        inputs.listings(spark, data_dir),
        inputs.calendar(spark, data_dir),
        read_typed(spark, data_dir, "calendar_updates"),
        read_typed(spark, data_dir, "night_offers"),
    )
