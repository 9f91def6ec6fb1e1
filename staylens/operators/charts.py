"""Compute chart data for the market report from cleaned listings."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    exp,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    stddev_samp,
    when,
)

from staylens.distributed.joins import skew_join, with_scalar_columns
from staylens.distributed.ordering import log_bucket, value_counts, with_row_number
from staylens.distributed.quantiles import compute_quantiles
from staylens.functions.labels import PRICE_TIERS
from staylens.functions.measures import flush_to_zero
from staylens.operators.columns import has_columns, existing_columns
from staylens.operators.enrichment import with_price_tier
from staylens.operators.market import top_neighbourhoods_by_price
from staylens.operators.statistics import compute_price_statistics

# Chart axis limits and resolution.
MAX_CHART_PRICE = 500
MAX_CHART_REVIEWS = 200
HISTOGRAM_BINS = 50
CURVE_POINTS = 200

# Beyond this many bandwidths a Gaussian kernel is below 1e-48.
_KERNEL_CUTOFF = 15


def price_map_points(
    listings: DataFrame, max_price: float = MAX_CHART_PRICE
) -> DataFrame:
    """Return the coordinates and price of every listing on the price map."""
    return _filter_by_max_price(listings, max_price).select(
        *existing_columns(listings, "id"), "longitude", "latitude", "price"
    )


def reviews_price_points(
    listings: DataFrame,
    max_price: float = MAX_CHART_PRICE,
    max_reviews: int = MAX_CHART_REVIEWS,
) -> DataFrame:
    """Return the review count, price and room type (if present) of listings within the axis limits."""
    filtered = _filter_by_max_price(listings, max_price).where(
        col("number_of_reviews") <= max_reviews
    )
    return filtered.select(
        *existing_columns(listings, "id", "number_of_reviews", "price", "room_type")
    )


def price_histogram(
    listings: DataFrame, max_price: float = MAX_CHART_PRICE, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return the histogram of prices up to ``max_price``, with the mean and median of those prices."""
    filtered = _filter_by_max_price(listings, max_price)
    price_stats = compute_price_statistics(filtered, []).selectExpr(
        "avg_price AS mean_price", "median_price"
    )
    return with_scalar_columns(compute_histogram(filtered, "price", bins), price_stats)


def availability_histogram(
    listings: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return the histogram of advertised available days per year."""
    return compute_histogram(listings, "availability_365", bins)


def compute_histogram(
    listings: DataFrame, column: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count listings in equal-width bins between the minimum and maximum value, including empty bins.

    The last bin includes its upper edge. A single distinct value gets a range of width 1.
    """
    values = listings.select(col(column).cast("double").alias("value")).dropna()
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bounds = values.agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    low = col("low")
    value_range = col("high") - col("low")
    bin_index = least(floor((col("value") - low) * bins / value_range), lit(bins - 1))
    counts = (
        with_scalar_columns(values, bounds)
        .groupBy(bin_index.cast("int").alias("bin"))
        .count()
    )
    all_bins = bounds.dropna().withColumn(
        "bin", explode(sequence(lit(0), lit(bins - 1)))
    )
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (low + col("bin") * value_range / bins).alias("bin_start"),
        (low + (col("bin") + 1) * value_range / bins).alias("bin_end"),
        coalesce("count", lit(0)).alias("listing_count"),
    )


def density_curve(listings: DataFrame, max_price: float = MAX_CHART_PRICE) -> DataFrame:
    """Return density curves to overlay on the price and availability histograms, skipping missing columns."""
    curves = []
    for measure in existing_columns(listings, "price", "availability_365"):
        filtered = (
            _filter_by_max_price(listings, max_price)
            if measure == "price"
            else listings
        )
        curves.append(
            estimate_kernel_density(filtered, measure).select(
                lit(measure).alias("measure"), "*"
            )
        )
    return reduce(DataFrame.unionByName, curves)


def estimate_kernel_density(
    listings: DataFrame,
    column: str,
    num_points: int = CURVE_POINTS,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth, scaled to histogram counts.

    Each distinct value contributes to the grid points within its kernel cutoff. The result is
    empty if there are fewer than two distinct values.
    """
    values = listings.select(col(column).cast("double").alias("value")).dropna()
    kde_params = values.agg(
        F.min("value").alias("low"),
        (F.max("value") - F.min("value")).alias("length"),
        (stddev_samp("value") * count("*") ** -0.2).alias("bandwidth"),
    ).where(col("length") > 0)
    low = col("low")
    value_range = col("length")
    bandwidth = col("bandwidth")
    grid_index = explode(sequence(lit(0), lit(num_points - 1)))
    x = low + col("point") * value_range / (num_points - 1)
    kernel_sums = (
        with_scalar_columns(value_counts(values, [], "value"), kde_params)
        .withColumn("point", grid_index)
        .withColumn("distance", (x - col("value")) / bandwidth)
        .where(F.abs("distance") < _KERNEL_CUTOFF)
        .groupBy("point")
        .agg(
            F.sum(col("weight") * exp(-col("distance") * col("distance") / 2)).alias(
                "kernels"
            )
        )
    )
    density = (
        coalesce("kernels", lit(0.0))
        / (bandwidth * math.sqrt(2 * math.pi))
        * value_range
        / bins
    )
    return (
        kde_params.withColumn("point", grid_index)
        .join(kernel_sums, "point", "left")
        .select(
            "point", x.alias("x"), flush_to_zero(density, 1e-12).alias("scaled_density")
        )
    )


def room_type_share(listings: DataFrame) -> DataFrame:
    """Return each room type's listing count and percentage, ranked by descending count."""
    counts = listings.dropna(subset=["room_type"]).groupBy("room_type").count()
    count_desc = -col("count")
    ranked = with_row_number(
        counts, [], log_bucket(count_desc), [count_desc, "room_type"], "place"
    )
    return with_scalar_columns(
        ranked, counts.agg(F.sum("count").alias("market_size"))
    ).select(
        "room_type",
        col("count").alias("listing_count"),
        (col("count") * 100 / col("market_size")).alias("share_pct"),
        col("place").cast("int").alias("sort_order"),
    )


def price_box_stats(
    listings: DataFrame, max_price: float = MAX_CHART_PRICE
) -> DataFrame:
    """Return box plot statistics per room type. Whiskers extend to the furthest price within 1.5 IQR of the box."""
    filtered = _filter_by_max_price(listings, max_price).dropna(subset=["room_type"])
    quartiles = compute_quantiles(
        filtered, ["room_type"], "price", {"q1": 0.25, "median_price": 0.5, "q3": 0.75}
    )
    q1, q3 = col("q1"), col("q3")
    within_bounds = col("price").between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    return (
        skew_join(
            value_counts(filtered, ["room_type"], "price"), quartiles, ["room_type"]
        )
        .groupBy("room_type")
        .agg(
            F.sum("weight").alias("listing_count"),
            *[first(name).alias(name) for name in ("q1", "median_price", "q3")],
            F.min(least(q1, when(within_bounds, col("price")))).alias("whisker_low"),
            F.max(greatest(q3, when(within_bounds, col("price")))).alias(
                "whisker_high"
            ),
            F.sum(when(within_bounds, 0).otherwise(col("weight"))).alias(
                "outlier_count"
            ),
        )
    )


def price_tier_counts(listings: DataFrame) -> DataFrame:
    """Count listings per price tier, omitting empty tiers; ``tier_order`` runs from 1 to 4."""
    tiered = (
        listings
        if has_columns(listings, "price_category")
        else with_price_tier(listings)
    )
    tier_order = array_position(lit(list(PRICE_TIERS)), col("price_category")).cast(
        "int"
    )
    return (
        tiered.groupBy("price_category")
        .agg(
            tier_order.alias("tier_order"),
            count("price_category").alias("listing_count"),
        )
        .where(col("listing_count") > 0)
    )


def neighbourhood_price_bars(listings: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the ``top_n`` most expensive neighbourhoods, numbered in plot order (ascending price)."""
    sort_order = row_number().over(Window.orderBy("avg_price", "neighbourhood"))
    return top_neighbourhoods_by_price(listings, top_n).withColumn(
        "sort_order", sort_order
    )


def _filter_by_max_price(listings: DataFrame, max_price: float) -> DataFrame:
    return listings.where(col("price") <= max_price)
