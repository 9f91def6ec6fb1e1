"""Data quality checks for issues in scraped tables that would otherwise go unnoticed downstream."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from staylens.functions.measures import positive_or_null
from staylens.operators.nights import FLAG_BLOCKS
from staylens.sources.tables import normalize_types

# A listing is incomplete if any of these columns is null.
ESSENTIAL_COLUMNS = (
    "name",
    "host_id",
    "neighbourhood",
    "latitude",
    "longitude",
    "room_type",
)


def audit_data_quality(
    listings: DataFrame, calendar: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Audit the raw scraped tables and return the checked and failed row counts for each check.

    The calendar and reviews are each scanned once and aggregated to one row per listing. A full
    outer join of the three tables then finds unmatched ids in both directions.
    """
    per_listing = (
        _count_listing_failures(listings)
        .join(_count_calendar_failures(calendar), "listing_id", "full")
        .join(_count_review_failures(reviews), "listing_id", "full")
    )
    is_orphan = col("listings").isNull()
    failure_counts = {
        "listings_unpriced": col("unpriced"),
        "listings_incomplete": col("incomplete"),
        "listings_no_calendar": when(col("calendar").isNull(), col("listings")),
        "calendar_orphan": when(is_orphan, col("calendar")),
        "calendar_undated": col("calendar") - col("dated_rows"),
        "calendar_bad_flag": col("bad_flags"),
        "calendar_bad_price": col("bad_prices"),
        "calendar_repeated_night": col("dated_rows") - col("nights"),
        "reviews_orphan": when(is_orphan, col("reviews")),
        "reviews_undated": col("reviews") - col("dated_reviews"),
        "reviews_repeated": col("reviews") - col("distinct_reviews"),
    }
    return _unpivot_checks(per_listing, failure_counts)


def reconcile_listing_counters(
    listings: DataFrame, calendar: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compare each listing's reported review and available-day counts with the deduplicated actual counts."""
    review_counts = reviews.groupBy("listing_id").agg(
        count_distinct("id").alias("counted_reviews")
    )
    open_day_counts = (
        calendar.groupBy("listing_id", FLAG_BLOCKS.block())
        .agg(FLAG_BLOCKS.dates_where(col("available")).alias("open"))
        .groupBy("listing_id")
        .agg(F.sum(bit_count("open")).alias("counted_open_days"))
    )
    reported_counts = listings.select(
        col("id").alias("listing_id"),
        col("number_of_reviews").alias("stated_reviews"),
        col("availability_365").alias("stated_open_days"),
    )
    return (
        reported_counts.join(review_counts, "listing_id", "left")
        .join(open_day_counts, "listing_id", "left")
        .fillna(0, ["counted_reviews"])
        .select(
            col("listing_id").alias("id"),
            "stated_reviews",
            "counted_reviews",
            (col("stated_reviews") - col("counted_reviews")).alias("review_gap"),
            "stated_open_days",
            "counted_open_days",
            (col("stated_open_days") - col("counted_open_days")).alias("open_days_gap"),
        )
    )


def _count_listing_failures(listings: DataFrame) -> DataFrame:
    is_incomplete = greatest(*[col(name).isNull() for name in ESSENTIAL_COLUMNS])
    return (
        normalize_types(listings)
        .groupBy(col("id").alias("listing_id"))
        .agg(
            count("*").alias("listings"),
            count_if(positive_or_null(col("price")).isNull()).alias("unpriced"),
            count_if(is_incomplete).alias("incomplete"),
        )
    )


def _count_calendar_failures(calendar: DataFrame) -> DataFrame:
    count_exprs = {
        "calendar": count("*"),
        "dated_rows": count("date"),
        "nights": bit_count(FLAG_BLOCKS.dates_where(lit(True))),
        "bad_flags": count_if(col("available").isNull()),
        "bad_prices": count("price_text") - count("price"),
    }
    typed_calendar = normalize_types(calendar.withColumn("price_text", col("price")))
    return _sum_per_listing(typed_calendar, FLAG_BLOCKS.block(), count_exprs)


def _count_review_failures(reviews: DataFrame) -> DataFrame:
    count_exprs = {
        "reviews": count("*"),
        "dated_reviews": count("date"),
        "distinct_reviews": lit(1),
    }
    return _sum_per_listing(reviews, col("id"), count_exprs)


def _sum_per_listing(
    df: DataFrame, subkey: Column, count_exprs: Mapping[str, Column]
) -> DataFrame:
    subtotals = df.groupBy("listing_id", subkey).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    return subtotals.groupBy("listing_id").agg(
        *[F.sum(name).alias(name) for name in count_exprs]
    )


def _unpivot_checks(
    per_listing: DataFrame, failure_counts: Mapping[str, Column]
) -> DataFrame:
    """Return one row of totals per check. Each check's table-name prefix identifies its row count column."""
    checks = [
        struct(
            lit(name).alias("check_name"),
            F.sum(name.partition("_")[0]).alias("rows_checked"),
            F.sum(failure_count).alias("rows_failed"),
        )
        for name, failure_count in failure_counts.items()
    ]
    return (
        per_listing.agg(array(*checks).alias("checks"))
        .select(inline("checks"))
        .fillna(0)
    )
