"""Queries over guest reviews."""

from pyspark.sql import DataFrame, SparkSession

from staylens.models import sentiment, topics
from staylens.operators import reviews
from staylens.operators.cleaning import fill_labels
from staylens.queries import inputs


def review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's review count, active period and reviews per month."""
    return reviews.compute_review_activity(inputs.load_reviews(spark, data_dir))


def review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listing's review volume is rising or falling."""
    return reviews.compute_review_trend(inputs.load_reviews(spark, data_dir))


def approx_distinct_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct guest count per neighbourhood, by year and over all years."""
    return reviews.estimate_distinct_guests(
        _read_labelled_listings(spark, data_dir), inputs.load_reviews(spark, data_dir)
    )


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating from review text for each reviewed listing."""
    listings = inputs.listings(spark, data_dir, "review_scores_rating")
    return sentiment.predict_ratings_from_reviews(
        listings, inputs.load_reviews(spark, data_dir)
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract review topics and their weights in each neighbourhood."""
    return topics.extract_review_topics(
        _read_labelled_listings(spark, data_dir), inputs.load_reviews(spark, data_dir)
    )


def _read_labelled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_labels(inputs.listings(spark, data_dir, "neighbourhood"))
