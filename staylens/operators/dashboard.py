"""Build the dashboard's listing-day extract, the five sheets derived from it, and the drill-down totals.

Sheets summarize the extract, so each listing is weighted by its calendar row count and listings
with no calendar rows are excluded. To avoid scanning the extract, the listing-level sheets take
*weighted listings*: one row per listing, with its calendar row count in ``days``.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from staylens.distributed.joins import salted_join, find_hot_keys
from staylens.distributed.splits import resize_input_splits
from staylens.functions.dates import week_start
from staylens.functions.labels import ALL, UNKNOWN
from staylens.operators.statistics import count_by_price, compute_statistics_from_counts
from staylens.scratch import checkpoint

# The dashboard's default filters: the zip codes on its map and the range of week start dates.
MAP_ZIPCODES = (
    "98101",
    "98102",
    "98103",
    "98104",
    "98105",
    "98106",
    "98107",
    "98108",
    "98109",
    "98112",
    "98115",
    "98116",
    "98117",
    "98118",
    "98119",
    "98121",
    "98122",
    "98125",
    "98126",
    "98133",
    "98134",
    "98136",
    "98144",
    "98146",
    "98177",
    "98178",
    "98199",
)
FIRST_WEEK = datetime.date(2016, 1, 13)
LAST_WEEK = datetime.date(2016, 12, 30)

LISTING_ATTRIBUTES = (
    "id",
    "neighbourhood",
    "zipcode",
    "room_type",
    "bedrooms",
    "price",
)
DRILLDOWN_FILTERS = ("neighbourhood", "room_type", "price_category")


def listing_days(
    listings: DataFrame, calendar: DataFrame, *, in_lots: bool = False
) -> DataFrame:
    """Build the extract: calendar rows inner-joined to listing attributes, with listing and calendar prices.

    ``in_lots`` packs a listing's dates and prices together for the shuffle instead of sending each row;
    see :func:`staylens.distributed.lots.pack_rows` for the settings needed to make this efficient.
    """
    days = calendar.select(
        col("listing_id").alias("id"),
        "date",
        "available",
        col("price").alias("calendar_price"),
    )
    attributes = listings.select(*LISTING_ATTRIBUTES)
    hot_keys = find_hot_keys(days, "id")
    packed_columns = ["date", "calendar_price"] if in_lots else []
    extract = salted_join(
        resize_input_splits(days),
        attributes,
        "id",
        "date",
        how="inner",
        hot=hot_keys,
        few_facts=True,
        in_lots=packed_columns,
    )
    return extract.select(*LISTING_ATTRIBUTES, "date", "available", "calendar_price")


def weight_listings_by_days(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add each listing's calendar row count as ``days``, dropping listings with no calendar rows."""
    day_counts = calendar.groupBy(col("listing_id").alias("id")).agg(
        count("*").alias("days")
    )
    return listings.join(day_counts, "id")


def price_by_zipcode(weighted_listings: DataFrame) -> DataFrame:
    """Return the mean listing price per zip code, highest first. Zip codes are compared as exact strings."""
    prices = _mean_price_by(
        weighted_listings.where(col("zipcode").isNotNull()), "zipcode"
    )
    return prices.orderBy(desc("avg_price"), "zipcode")


def price_by_selected_zipcodes(
    weighted_listings: DataFrame, zipcodes: Sequence[str] = MAP_ZIPCODES
) -> DataFrame:
    """Return the mean listing price for each zip code on the map."""
    return _mean_price_by(
        weighted_listings.where(col("zipcode").isin(*zipcodes)), "zipcode"
    )


def price_by_bedrooms(weighted_listings: DataFrame) -> DataFrame:
    """Return the mean listing price per bedroom count, excluding studios, lowest first."""
    prices = _mean_price_by(weighted_listings.where(col("bedrooms") != 0), "bedrooms")
    return prices.orderBy(asc_nulls_last("avg_price"), "bedrooms")


def listings_by_bedrooms(
    weighted_listings: DataFrame, max_bedrooms: int = 6
) -> DataFrame:
    """Count distinct listings per number of bedrooms from 1 to ``max_bedrooms``."""
    filtered = weighted_listings.where(col("bedrooms").between(1, max_bedrooms))
    return filtered.groupBy("bedrooms").agg(count_distinct("id").alias("listing_count"))


def weekly_calendar_revenue(
    listings: DataFrame,
    calendar: DataFrame,
    first_week: datetime.date = FIRST_WEEK,
    last_week: datetime.date = LAST_WEEK,
    first_day: str = "Monday",
) -> DataFrame:
    """Sum the calendar prices of known listings, booked or not, per week that starts within the bounds."""
    per_listing = weekly_revenue(
        calendar, ["listing_id"], first_week, last_week, first_day
    )
    matched = per_listing.join(
        listings.select(col("id").alias("listing_id")), "listing_id"
    )
    return matched.groupBy("week_start").agg(F.sum("revenue").alias("revenue"))


def weekly_revenue(
    days: DataFrame,
    keys: Sequence[str],
    first_week: datetime.date,
    last_week: datetime.date,
    first_day: str = "Monday",
) -> DataFrame:
    """Sum ``price`` per key and week. The bounds apply to the week's start date, not to ``date``."""
    start = week_start(col("date"), first_day)
    # This redundant filter on the raw date enables predicate pushdown to the Parquet scan.
    in_range = col("date").between(first_week, last_week + datetime.timedelta(days=6))
    return (
        days.where(in_range & start.between(first_week, last_week))
        .groupBy(*keys, start.alias("week_start"))
        .agg(F.sum("price").alias("revenue"))
    )


def build_market_drilldown(enriched_listings: DataFrame) -> DataFrame:
    """Compute totals for every combination of the neighbourhood, room type and price tier filters.

    A rolled-up dimension shows ``All`` and adds 4, 2 or 1 to ``rollup_level``, respectively.
    Listings are pre-aggregated at the finest grain before being expanded to the eight rollup levels.
    """
    labelled = enriched_listings.fillna(UNKNOWN, list(DRILLDOWN_FILTERS))
    keys = ["rollup_level", *DRILLDOWN_FILTERS]
    measures = ["occupancy_rate", "monthly_revenue_potential"]
    hosts = _expand_rollup_levels(
        labelled.select(*DRILLDOWN_FILTERS, "host_id").distinct()
    )
    base_counts = count_by_price(labelled, DRILLDOWN_FILTERS, measures)
    subtotals = [
        F.sum(name).alias(name)
        for name in base_counts.drop(*DRILLDOWN_FILTERS, "price").columns
    ]
    counts = checkpoint(
        _expand_rollup_levels(base_counts).groupBy(*keys, "price").agg(*subtotals)
    )
    host_counts = hosts.groupBy(*keys).agg(
        count_distinct("host_id").alias("host_count")
    )
    return (
        compute_statistics_from_counts(counts, keys, measures)
        .join(host_counts, keys)
        .selectExpr(
            *keys,
            "listing_count",
            "host_count",
            "avg_price",
            "median_price",
            "mean_occupancy_rate AS avg_occupancy",
            "sum_monthly_revenue_potential AS revenue_potential",
        )
    )


def _expand_rollup_levels(df: DataFrame) -> DataFrame:
    dimensions = {
        name: when(col("rollup_level").bitwiseAND(bit) > 0, ALL).otherwise(col(name))
        for name, bit in zip(DRILLDOWN_FILTERS, (4, 2, 1), strict=True)
    }
    return df.withColumn("rollup_level", explode(sequence(lit(0), lit(7)))).withColumns(
        dimensions
    )


def _mean_price_by(weighted_listings: DataFrame, key: str) -> DataFrame:
    priced_days = when(col("price").isNotNull(), col("days"))
    weighted_mean = F.sum(col("price") * col("days")) / F.sum(priced_days)
    return weighted_listings.groupBy(key).agg(weighted_mean.alias("avg_price"))
