"""Compute the price premium associated with each amenity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, explode, try_divide

from staylens.distributed.joins import salted_join, with_scalar_columns
from staylens.functions.text import amenity_list


def compute_amenity_price_premium(listings: DataFrame) -> DataFrame:
    """Return the mean relative price of listings with and without each amenity.

    Prices are relative to the neighbourhood mean, so they average 1 and sum to the number of
    listings. The mean without an amenity is derived by subtraction, which avoids joining listings
    to the amenities they lack.
    """
    neighbourhood_means = listings.groupBy("neighbourhood").agg(
        avg("price").alias("local_mean")
    )
    amenity_stats = (
        salted_join(listings, neighbourhood_means, "neighbourhood", spread_by="id")
        .withColumn("amenity", explode(amenity_list(col("amenities"))))
        .groupBy("amenity")
        .agg(
            count("*").alias("listing_count"),
            avg("price").alias("avg_price"),
            avg(col("price") / col("local_mean")).alias("relative_price_with"),
        )
    )
    total_count = col("market_size")
    count_with_amenity = col("listing_count")
    mean_without = try_divide(
        total_count - count_with_amenity * col("relative_price_with"),
        total_count - count_with_amenity,
    )
    return (
        with_scalar_columns(
            amenity_stats, listings.agg(count("*").alias("market_size"))
        )
        .withColumn("relative_price_without", mean_without)
        .drop("market_size")
    )
