"""Market report operators: overview, price profile, seasonality, and neighbourhood and room type summaries.

The operators accept raw, cleaned or enriched listings. Listings with a null grouping key are
excluded from that aggregation, and ties are broken by name in ascending code point order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    sqrt,
    when,
)

from staylens.distributed.correlation import pairwise_correlations
from staylens.distributed.joins import with_scalar_columns
from staylens.distributed.ordering import with_average_rank
from staylens.distributed.quantiles import compute_quantiles
from staylens.functions.labels import NOT_AVAILABLE
from staylens.functions.measures import (
    DAYS_PER_YEAR,
    exact_mean,
    flush_to_zero,
    sample_std,
    seasonal_lift,
)
from staylens.operators.columns import (
    has_columns,
    numeric_columns,
    existing_columns,
    with_missing_as_null,
)
from staylens.operators.statistics import compute_price_statistics
from staylens.scratch import checkpoint

PRICE_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95}

# Identifiers and coordinates are numeric, but they are not measures.
NON_MEASURE_COLUMNS = ("id", "host_id", "latitude", "longitude")

_OVERVIEW_INPUTS = (
    "host_id",
    "neighbourhood",
    "room_type",
    "price",
    "availability_365",
    "occupancy_rate",
    "summer_occupancy",
    "winter_occupancy",
)


def market_overview(listings: DataFrame) -> DataFrame:
    """Build a single-row market summary. Missing input columns yield 0 for metrics and N/A for labels.

    Occupancy is the mean ``occupancy_rate``. If that column is missing, it falls back to the
    fraction of the year that is unavailable according to ``availability_365``.
    """
    listings = listings.select(*existing_columns(listings, *_OVERVIEW_INPUTS))
    host_count = (
        count_distinct("host_id")
        if has_columns(listings, "host_id")
        else lit(0).cast("bigint")
    )
    priced = (
        listings
        if has_columns(listings, "price")
        else listings.withColumn("price", lit(0.0))
    )
    agg_exprs = [
        count("*").alias("total_listings"),
        host_count.alias("total_hosts"),
        avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        _market_occupancy(listings).alias("avg_occupancy"),
        _seasonal_premium(listings).alias("seasonal_premium"),
    ]
    conformed = with_missing_as_null(
        listings, neighbourhood="string", room_type="string", price="double"
    )
    top_neighbourhood = top_neighbourhoods_by_price(conformed, 1).select(
        "neighbourhood"
    )
    room_type_counts = (
        conformed.dropna(subset=["room_type"]).groupBy("room_type").count()
    )
    top_room_type = (
        room_type_counts.orderBy(desc("count"), "room_type")
        .limit(1)
        .select("room_type")
    )
    overview = with_scalar_columns(
        priced.agg(*agg_exprs),
        compute_quantiles(priced, [], "price", {"median_price": 0.5}),
    )
    room_type = coalesce("room_type", lit(NOT_AVAILABLE))
    return with_scalar_columns(
        with_scalar_columns(overview, top_neighbourhood), top_room_type
    ).select(
        "total_listings",
        "total_hosts",
        "avg_price",
        "median_price",
        "min_price",
        "max_price",
        coalesce("neighbourhood", lit(NOT_AVAILABLE)).alias("top_neighborhood"),
        room_type.alias("most_common_room_type"),
        room_type.alias("dominant_room_type"),
        "avg_occupancy",
        "seasonal_premium",
    )


def mean_price_by_neighbourhood(listings: DataFrame) -> DataFrame:
    """Compute the mean price per neighbourhood with enough precision for stable ranking."""
    valid_listings = listings.where(col("neighbourhood").isNotNull())
    return valid_listings.groupBy("neighbourhood").agg(
        exact_mean("price").alias("avg_price")
    )


def rank_neighbourhoods(listings: DataFrame) -> DataFrame:
    """Return each neighbourhood's mean price and ``rank``; ties get their average rank."""
    return with_average_rank(mean_price_by_neighbourhood(listings), "avg_price", "rank")


def top_neighbourhoods_by_price(listings: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` neighbourhoods by mean price, excluding those with a null mean."""
    return _sort_by_price(mean_price_by_neighbourhood(listings).dropna()).limit(top_n)


def top_neighbourhoods(listings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` neighbourhoods by mean price, regardless of size, with their overall rank.

    ``total_reviews`` and ``avg_occupancy`` are included if their source columns exist. The top
    neighbourhoods are selected first, so statistics are computed only for their listings.
    """
    listings = with_missing_as_null(listings, neighbourhood="string")
    optional_exprs = {
        "number_of_reviews": "coalesce(sum_number_of_reviews, 0) AS total_reviews",
        "occupancy_rate": "mean_occupancy_rate AS avg_occupancy",
    }
    measures = existing_columns(listings, *optional_exprs)
    top_ranks = broadcast(_rank_top_n(mean_price_by_neighbourhood(listings), top_n))
    stats = compute_price_statistics(
        listings.join(top_ranks, "neighbourhood", "left_semi"),
        ["neighbourhood"],
        measures,
    )
    ranking = stats.join(top_ranks, "neighbourhood").selectExpr(
        "neighbourhood",
        "avg_price",
        "median_price",
        "price_count AS listing_count",
        "price_std",
        *[optional_exprs[name] for name in measures],
        "rank",
    )
    return _sort_by_price(ranking).limit(top_n)


def neighbourhood_summary(listings: DataFrame) -> DataFrame:
    """Aggregate prices, reviews and availability per neighbourhood, sorted by mean price descending."""
    measure_types = {"number_of_reviews": "bigint", "availability_365": "bigint"}
    conformed = with_missing_as_null(listings, neighbourhood="string", **measure_types)
    reviews_default = "0" if has_columns(listings, "number_of_reviews") else "NULL"
    summary = compute_price_statistics(
        conformed, ["neighbourhood"], list(measure_types)
    ).selectExpr(
        "neighbourhood",
        "listing_count",
        "avg_price",
        "median_price",
        "min_price",
        "max_price",
        "price_std",
        f"coalesce(sum_number_of_reviews, {reviews_default}) AS total_reviews",
        "mean_availability_365 AS avg_availability",
    )
    return _sort_by_price(summary)


def room_type_summary(listings: DataFrame) -> DataFrame:
    """Aggregate listing count, prices, reviews and market share percentage per room type."""
    listings = with_missing_as_null(
        listings, room_type="string", number_of_reviews="bigint"
    )
    stats = compute_price_statistics(listings, ["room_type"], ["number_of_reviews"])
    return with_scalar_columns(
        stats, listings.agg(count("room_type").alias("market_size"))
    ).selectExpr(
        "room_type",
        "listing_count AS count",
        "avg_price",
        "median_price",
        "mean_number_of_reviews AS avg_reviews",
        "listing_count * 100 / market_size AS market_share",
    )


def price_by_room_type(listings: DataFrame) -> DataFrame:
    """Return the mean and median price per room type, or no rows if either input column is missing."""
    conformed = with_missing_as_null(listings, room_type="string", price="double")
    return (
        compute_price_statistics(conformed, ["room_type"])
        .selectExpr(
            "room_type", "avg_price", "median_price", "price_count AS listing_count"
        )
        .where(lit(has_columns(listings, "price")))
    )


def price_profile(listings: DataFrame) -> DataFrame:
    """Profile the price distribution in a single row, with bias-corrected skewness and excess kurtosis."""
    n = count("price").cast("double")
    has_variance = F.min("price") < F.max("price")
    skewness = when(
        has_variance, F.skewness("price") * sqrt(n * (n - 1)) / (n - 2)
    ).otherwise(0.0)
    kurtosis = when(
        has_variance,
        ((n + 1) * F.kurtosis("price") + 6) * (n - 1) / ((n - 2) * (n - 3)),
    ).otherwise(0.0)
    agg_exprs = [
        avg("price").alias("mean_price"),
        sample_std("price").alias("std_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        when(n >= 3, skewness).alias("skewness"),
        when(n >= 4, kurtosis).alias("kurtosis"),
    ]
    prices = with_missing_as_null(listings, price="double")
    profile = with_scalar_columns(
        prices.agg(*agg_exprs),
        compute_quantiles(prices, [], "price", PRICE_PERCENTILES),
    )
    return profile.where(lit(has_columns(listings, "price"))).select(
        "mean_price",
        col("p50").alias("median_price"),
        "std_price",
        "min_price",
        "max_price",
        *PRICE_PERCENTILES,
        "skewness",
        "kurtosis",
    )


def compute_seasonality(listings: DataFrame) -> DataFrame:
    """Compute mean summer and winter occupancy, and the lift of summer over winter.

    If a season's column is missing, both that season and ``seasonal_variation`` are omitted.
    """
    season_cols = existing_columns(listings, "summer_occupancy", "winter_occupancy")
    agg_exprs = [avg(name).alias(name) for name in season_cols]
    if len(season_cols) == 2:
        agg_exprs.append(_seasonal_premium(listings).alias("seasonal_variation"))
    return listings.agg(*agg_exprs) if agg_exprs else listings.select().limit(0)


def compute_correlation_matrix(
    listings: DataFrame, exclude: Sequence[str] = NON_MEASURE_COLUMNS
) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of numeric columns, as ``(col_a, col_b, r)``."""
    measures = [name for name in numeric_columns(listings) if name not in exclude]
    return pairwise_correlations(listings, measures, measures).withColumn(
        "r", flush_to_zero(col("r"))
    )


def price_factors(
    listings: DataFrame,
    min_abs_corr: float = 0.1,
    exclude: Sequence[str] = NON_MEASURE_COLUMNS,
) -> DataFrame:
    """Return numeric columns whose absolute correlation with price exceeds ``min_abs_corr``, strongest first."""
    measures = [
        name for name in numeric_columns(listings) if name not in (*exclude, "price")
    ]
    return (
        pairwise_correlations(listings, existing_columns(listings, "price"), measures)
        .where(F.abs("r") > min_abs_corr)
        .select(col("col_b").alias("factor"), "r")
        .orderBy(F.abs("r").desc(), "factor")
    )


def _rank_top_n(avg_prices: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` neighbourhoods with their average ``rank``, accounting for ties beyond the limit."""
    avg_prices = checkpoint(avg_prices)
    tie_counts = (
        avg_prices.groupBy("avg_price").count().orderBy(desc("avg_price")).limit(top_n)
    )
    max_rank = F.sum("count").over(Window.orderBy(desc("avg_price")))
    ranks = tie_counts.select(
        "avg_price", (max_rank - (col("count") - 1) / 2).alias("rank")
    )
    return (
        _sort_by_price(avg_prices)
        .limit(top_n)
        .join(broadcast(ranks), "avg_price", "left")
        .drop("avg_price")
    )


def _sort_by_price(neighbourhoods: DataFrame) -> DataFrame:
    return neighbourhoods.orderBy(desc("avg_price"), "neighbourhood")


def _market_occupancy(listings: DataFrame) -> Column:
    if has_columns(listings, "occupancy_rate"):
        return avg("occupancy_rate")
    if has_columns(listings, "availability_365"):
        return 1 - avg("availability_365") / DAYS_PER_YEAR
    return lit(0.0)


def _seasonal_premium(listings: DataFrame) -> Column:
    if has_columns(listings, "summer_occupancy", "winter_occupancy"):
        return seasonal_lift(avg("summer_occupancy"), avg("winter_occupancy"))
    return lit(0.0)
