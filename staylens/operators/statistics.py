"""Grouped listing price statistics, shared by most summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from staylens.distributed.ordering import build_cumulative_histogram_from_counts
from staylens.distributed.quantiles import quantile
from staylens.functions.measures import exact_mean, sample_std


def compute_price_statistics(
    listings: DataFrame, keys: Sequence[str], measures: Sequence[str] = ()
) -> DataFrame:
    """Compute price statistics per group, excluding null keys. Return exactly one row if ``keys`` is empty.

    The columns are ``listing_count``, ``price_count`` (non-null prices), ``avg_price``,
    ``median_price``, ``min_price``, ``max_price`` and ``price_std``, plus ``sum_<name>`` and
    ``mean_<name>`` for each of the ``measures``. All are derived from subtotals per distinct
    price, so the exact median needs no second scan or join.
    """
    return compute_statistics_from_counts(
        count_by_price(listings, keys, measures), keys, measures
    )


def count_by_price(
    listings: DataFrame, keys: Sequence[str], measures: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate by key and price for :func:`compute_price_statistics`. Subtotals roll up to coarser keys."""
    agg_exprs = ["count(price) AS weight", "count(*) AS listing_count"]
    for name in measures:
        agg_exprs += [f"sum({name}) AS sum_{name}", f"count({name}) AS count_{name}"]
    valid_listings = listings.dropna(subset=list(keys)) if keys else listings
    return valid_listings.groupBy(*keys, "price").agg(*map(expr, agg_exprs))


def compute_statistics_from_counts(
    counts: DataFrame, keys: Sequence[str], measures: Sequence[str] = ()
) -> DataFrame:
    """Derive the :func:`compute_price_statistics` result from :func:`count_by_price` subtotals."""
    agg_exprs = [
        "coalesce(sum(listing_count), 0) AS listing_count",
        "coalesce(sum(weight), 0) AS price_count",
    ]
    for name in measures:
        agg_exprs += [
            f"sum(sum_{name}) AS sum_{name}",
            f"sum(sum_{name}) / sum(count_{name}) AS mean_{name}",
        ]
    return (
        build_cumulative_histogram_from_counts(counts, keys, "price")
        .groupBy(*keys)
        .agg(
            *map(expr, agg_exprs),
            exact_mean("price", "weight").alias("avg_price"),
            quantile("price", 0.5).alias("median_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            sample_std("price", "weight").alias("price_std"),
        )
    )
