"""Clean scraped listings and remove price outliers."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from staylens.distributed.joins import (
    skew_join,
    salted_join,
    find_hot_keys,
    with_scalar_columns,
)
from staylens.distributed.ordering import value_counts
from staylens.functions.labels import UNKNOWN
from staylens.functions.measures import beyond, exact_mean, sample_std, zscore
from staylens.functions.parsing import nan_to_null
from staylens.operators.columns import has_columns, numeric_columns
from staylens.scratch import stored_copy

# Maps source room types to their display names in reports.
ROOM_TYPE_NAMES = {
    "Entire home/apt": "Entire Home",
    "Private room": "Private Room",
    "Shared room": "Shared Room",
    "Hotel room": "Hotel Room",
}

# Placeholders for null names.
MISSING_LABELS = {"neighbourhood": UNKNOWN, "host_name": "Unknown Host"}


def clean_listings(listings: DataFrame) -> DataFrame:
    """Drop unpriced listings, standardize room types, and fill missing names and numeric values.

    A step is skipped if its column is missing. Duplicates and outliers are not removed.
    """
    return fill_numeric(fill_labels(standardize_room_type(drop_unpriced(listings))))


def drop_unpriced(listings: DataFrame) -> DataFrame:
    """Drop listings whose price is null, NaN or not positive."""
    if not has_columns(listings, "price"):
        return listings
    return listings.where(nan_to_null(col("price")) > 0)


def standardize_room_type(listings: DataFrame) -> DataFrame:
    """Map source room types to display names; other values, including case or spacing variants, are unchanged."""
    if not has_columns(listings, "room_type"):
        return listings
    return listings.replace(ROOM_TYPE_NAMES, subset=["room_type"])


def fill_labels(listings: DataFrame) -> DataFrame:
    """Fill null neighbourhoods and host names with placeholders."""
    labels = {
        name: label
        for name, label in MISSING_LABELS.items()
        if name in listings.columns
    }
    return listings.fillna(labels) if labels else listings


def fill_numeric(listings: DataFrame) -> DataFrame:
    """Fill null and NaN with 0 in every numeric column except ``id``, where 0 could join to a listing."""
    return listings.fillna(
        0, [name for name in numeric_columns(listings) if name != "id"]
    )


def trim_outliers(
    df: DataFrame, column: str = "price", n_std: float = 3.0
) -> DataFrame:
    """Keep the rows within ``n_std`` standard deviations of the mean, inclusive.

    Rows with a null value are dropped. The result is empty if there are fewer than two values.
    """
    if not has_columns(df, column):
        return df
    stats = df.agg(
        exact_mean(column).alias("_mean"), (sample_std(column) * n_std).alias("_reach")
    )
    mean = col("_mean")
    max_deviation = col("_reach")
    bounds = stats.select(
        (mean - max_deviation).alias("_low"), (mean + max_deviation).alias("_high")
    )
    within_bounds = col(column).between(col("_low"), col("_high"))
    return with_scalar_columns(df, bounds).where(within_bounds).drop("_low", "_high")


def trim_outliers_until_stable(listings: DataFrame, n_std: float = 3.0) -> DataFrame:
    """Iteratively trim price outliers per neighbourhood, since large outliers mask smaller ones.

    Every listing is returned, with ``removed_in_round`` (null if retained) and the mean price of
    its neighbourhood's retained listings. Each iteration works on counts of distinct prices and
    reprocesses only the neighbourhoods changed by the previous one, so the input shrinks quickly.
    """
    remaining = price_counts = value_counts(listings, ["neighbourhood"], "price")
    outliers_by_round = []
    for round_number in count(1):
        flagged, row_count = stored_copy(_flag_neighbourhood_outliers(remaining, n_std))
        outliers = flagged.where("is_outlier")
        outliers_by_round.append(
            outliers.select(
                "neighbourhood", "price", lit(round_number).alias("removed_in_round")
            )
        )
        if not row_count:
            break
        remaining = flagged.where(~col("is_outlier")).drop("is_outlier")
    all_outliers = reduce(DataFrame.unionByName, outliers_by_round)
    inliers = price_counts.join(all_outliers, ["neighbourhood", "price"], "left_anti")
    trimmed_means = inliers.groupBy("neighbourhood").agg(
        exact_mean("price", "weight").alias("trimmed_avg_price")
    )
    with_means = salted_join(listings, trimmed_means, "neighbourhood", spread_by="id")
    join_key = struct("neighbourhood", "price").alias("priced_at")
    removal_rounds = all_outliers.select(join_key, "removed_in_round")
    hot_keys = find_hot_keys(
        price_counts.select(join_key, "weight"), "priced_at", "weight"
    )
    return salted_join(
        with_means.select("*", join_key),
        removal_rounds,
        "priced_at",
        spread_by="id",
        hot=hot_keys,
    ).select("id", "neighbourhood", "price", "removed_in_round", "trimmed_avg_price")


def _flag_neighbourhood_outliers(price_counts: DataFrame, n_std: float) -> DataFrame:
    def is_outlier(price_col: str) -> Column:
        return beyond(zscore(col(price_col), col("mean"), col("std")), n_std)

    stats = price_counts.groupBy("neighbourhood").agg(
        exact_mean("price", "weight").alias("mean"),
        sample_std("price", "weight").alias("std"),
        F.min("price").alias("lowest"),
        F.max("price").alias("highest"),
    )
    neighbourhoods_with_outliers = stats.where(
        is_outlier("lowest") | is_outlier("highest")
    )
    joined = skew_join(
        price_counts, neighbourhoods_with_outliers, ["neighbourhood"], "inner"
    )
    return joined.select(*price_counts.columns, is_outlier("price").alias("is_outlier"))
