"""Host portfolio and market concentration metrics. Listings with a null ``host_id`` are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    struct,
)

from staylens.distributed.ordering import log_bucket, rank_by_count, with_running_totals


def summarize_host_portfolios(listings: DataFrame) -> DataFrame:
    """Aggregate portfolio size, neighbourhood count, price, occupancy and revenue potential per host.

    Hosts are ranked by portfolio size. ``listings`` must have the columns added by ``with_occupancy``.
    """
    portfolios = (
        listings.where(col("host_id").isNotNull())
        .groupBy("host_id")
        .agg(
            count("*").alias("listing_count"),
            count_distinct("neighbourhood").alias("neighbourhood_count"),
            avg("price").alias("avg_price"),
            avg("occupancy_rate").alias("avg_occupancy"),
            F.sum("monthly_revenue_potential").alias("monthly_revenue_potential"),
            min_by("id", struct(-col("price"), "id")).alias("top_listing_id"),
        )
    )
    return rank_by_count(portfolios, "listing_count", "size_rank")


def compute_host_concentration(listings: DataFrame) -> DataFrame:
    """Compute the count and share of listings owned by the top 1% to 100% of hosts by portfolio size.

    To avoid a global sort of hosts, they are counted per portfolio size, and each percentage is
    computed from the running totals of the size bucket that contains its cutoff.
    """
    portfolio_size = col("size")
    size_histogram = (
        listings.where(col("host_id").isNotNull())
        .groupBy("host_id")
        .agg(count("*").alias("size"))
        .groupBy("size")
        .agg(count("*").alias("hosts"), F.sum(portfolio_size).alias("listings"))
    )
    running_totals = with_running_totals(
        size_histogram,
        [],
        log_bucket(-portfolio_size),
        [-portfolio_size],
        ["hosts", "listings"],
    )
    hosts_from_bucket = col("host_count") - col("hosts_before")
    cumulative_listings = col("listings_before") + hosts_from_bucket * portfolio_size
    return (
        running_totals.withColumn("top_percent", explode(sequence(lit(1), lit(100))))
        .withColumn("host_count", expr("(hosts_total * top_percent + 99) div 100"))
        .where(hosts_from_bucket.between(1, col("hosts")))
        .select(
            "top_percent",
            "host_count",
            cumulative_listings.alias("listing_count"),
            (cumulative_listings * 100 / col("listings_total")).alias(
                "listing_share_pct"
            ),
        )
    )
