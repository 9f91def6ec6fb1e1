"""Review metrics: frequency, recency and distinct reviewer counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    when,
    year,
)

from staylens.distributed.joins import salted_join, with_scalar_columns
from staylens.functions.measures import DAYS_PER_MONTH, DAYS_PER_YEAR, percent_above

# 2^14 HyperLogLog registers give a standard error of 0.8%; small groups are counted almost exactly.
_SKETCH_PRECISION = 14


def compute_review_activity(reviews: DataFrame) -> DataFrame:
    """Compute each listing's review count, active period (at least one month) and reviews per month."""
    span_months = datediff("last_review", "first_review") / DAYS_PER_MONTH
    return (
        reviews.groupBy("listing_id")
        .agg(
            count("id").alias("review_count"),
            F.min("date").alias("first_review"),
            F.max("date").alias("last_review"),
        )
        .withColumn("months_active", when(span_months < 1, 1.0).otherwise(span_months))
        .withColumn("review_frequency", col("review_count") / col("months_active"))
    )


def compute_review_trend(reviews: DataFrame) -> DataFrame:
    """Compute each listing's year-over-year trend in deduplicated reviews, as of the table's latest date."""
    dated_reviews = reviews.where(col("date").isNotNull()).select(
        "listing_id", "id", "date"
    )
    review_ages = with_scalar_columns(
        dated_reviews.distinct(), dated_reviews.agg(F.max("date").alias("today"))
    ).select("listing_id", datediff("today", "date").alias("age"))
    age_years = floor(col("age") / DAYS_PER_YEAR)
    recent_count = count_if(age_years == 0)
    prior_count = count_if(age_years == 1)
    trend = (
        when(recent_count > prior_count, "rising")
        .when(recent_count < prior_count, "falling")
        .when(recent_count > 0, "steady")
        .otherwise("dormant")
    )
    return review_ages.groupBy("listing_id").agg(
        recent_count.alias("recent_reviews"),
        prior_count.alias("prior_reviews"),
        percent_above(recent_count, prior_count).alias("growth_pct"),
        trend.alias("trend"),
        F.min("age").alias("days_since_review"),
    )


def estimate_distinct_guests(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per neighbourhood, for each year and across ``all`` years.

    The yearly HyperLogLog sketches are merged for ``all``, so the reviews are scanned only once.
    """
    review_events = reviews.select(
        "listing_id", year("date").alias("year"), "reviewer_id"
    ).dropna()
    neighbourhoods = listings.select(col("id").alias("listing_id"), "neighbourhood")
    yearly_sketches = (
        salted_join(
            review_events,
            neighbourhoods,
            "listing_id",
            spread_by="reviewer_id",
            how="inner",
        )
        .groupBy("neighbourhood", "year")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("reviewer_id", _SKETCH_PRECISION).alias("sketch"),
        )
    )
    merged_sketch = hll_union_agg("sketch")
    # Union the sketch with itself so that the estimate depends only on its registers,
    # not on insertion order.
    guest_estimate = hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))
    return (
        yearly_sketches.withColumn(
            "period", explode(array(format_string("%04d", "year"), lit("all")))
        )
        .groupBy("neighbourhood", "period")
        .agg(F.sum("rows").alias("review_rows"), guest_estimate.alias("guests"))
    )
