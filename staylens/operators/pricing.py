"""Pricing operators: competitive positioning, price recommendations and revenue projections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from staylens.distributed.joins import salted_join, find_hot_keys
from staylens.distributed.quantiles import compute_quantiles
from staylens.functions.labels import (
    NO_COMPARABLES,
    UNDERPRICED_THRESHOLD,
    position_label,
    price_recommendation,
)
from staylens.functions.measures import (
    DAYS_PER_MONTH,
    DAYS_PER_WEEK,
    DAYS_PER_YEAR,
    percent_above,
)
from staylens.functions.parsing import nan_to_null
from staylens.operators.columns import with_missing_as_null
from staylens.operators.comparables import Market

DEFAULT_OCCUPANCY = 0.7


def compute_competitive_position(
    queries: DataFrame, listings: DataFrame | Market
) -> DataFrame:
    """Benchmark the ``price`` in each query row against comparable listings.

    Comparables are priced listings that are in the query's ``neighbourhood`` or whose room type
    contains a match for its ``room_type`` pattern. A query with no comparables is kept, with a
    count of 0 and an ``error``. Pass a prebuilt ``Market`` to reuse it across batches of queries.
    """
    market = listings if isinstance(listings, Market) else Market(listings)
    prepared_queries = queries.withColumns(
        {"price": nan_to_null(col("price")), "selector": col("room_type")}
    )
    positions = market.place(
        prepared_queries, market.room_types_matching(prepared_queries)
    )
    return positions.drop("selector").withColumns(
        {
            "price_vs_average": percent_above(col("price"), col("market_avg")),
            "error": when(col("comparable_count") == 0, NO_COMPARABLES),
        }
    )


def price_advice(positions: DataFrame) -> DataFrame:
    """Add a ``position`` label and a ``recommendation`` to competitive positions."""
    return positions.withColumns(
        {
            "position": position_label(col("price_percentile")),
            "recommendation": price_recommendation(col("price"), col("market_median")),
        }
    )


def compute_listing_market_positions(listings: DataFrame) -> DataFrame:
    """Benchmark each listing against those with the same neighbourhood or exactly the same room type."""
    market = Market(listings)
    positions = market.place(
        listings.withColumn("selector", col("room_type")), market.each_room_type()
    )
    return positions.drop("selector").withColumn(
        "position", position_label(col("price_percentile"))
    )


def find_underpriced_listings(
    listings: DataFrame, min_reviews: int = 5, min_occupancy: float = 0.5
) -> DataFrame:
    """Find high-demand listings priced over 20% below their peer median, with the potential monthly gain.

    High-demand listings meet both ``min_reviews`` and ``min_occupancy``. Peers share a neighbourhood
    and room type. ``listings`` must have the columns added by ``with_occupancy`` and ``with_reviews``.
    """
    listings = listings.withColumn("peers", struct("neighbourhood", "room_type"))
    peer_medians = compute_quantiles(listings, ["peers"], "price", {"peer_median": 0.5})
    candidates = listings.where(
        (col("review_count") >= min_reviews) & (col("occupancy_rate") >= min_occupancy)
    )
    monthly_gain = (
        (col("peer_median") - col("price")) * col("occupancy_rate") * DAYS_PER_MONTH
    )
    return (
        salted_join(
            candidates,
            peer_medians,
            "peers",
            spread_by="id",
            hot=find_hot_keys(listings, "peers"),
        )
        .where(col("price") < col("peer_median") * UNDERPRICED_THRESHOLD)
        .select(
            "id",
            "neighbourhood",
            "price",
            "peer_median",
            "occupancy_rate",
            "review_count",
        )
        .withColumn("monthly_gain", monthly_gain)
    )


def project_revenue(
    scenarios: DataFrame, default_occupancy: float = DEFAULT_OCCUPANCY
) -> DataFrame:
    """Project revenue from each row's ``price`` and expected ``occupancy_rate`` (a fraction from 0 to 1).

    The output reports the price as ``nightly_rate`` and the occupancy as a percentage.
    """
    price = nan_to_null(col("price"))
    occupancy = coalesce(nan_to_null(col("occupancy_rate")), lit(default_occupancy))
    daily_revenue = price * occupancy
    return with_missing_as_null(scenarios, occupancy_rate="double").select(
        *[
            name
            for name in scenarios.columns
            if name not in ("price", "occupancy_rate")
        ],
        price.alias("nightly_rate"),
        (occupancy * 100).alias("occupancy_rate"),
        daily_revenue.alias("daily_revenue"),
        (daily_revenue * DAYS_PER_WEEK).alias("weekly_revenue"),
        (daily_revenue * DAYS_PER_MONTH).alias("monthly_revenue"),
        (daily_revenue * DAYS_PER_YEAR).alias("annual_revenue"),
    )
