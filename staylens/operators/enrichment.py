"""Enrich listings with the price, occupancy, review and neighbourhood columns used by analyses and charts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, log1p, percentile_approx, when

from staylens.distributed.joins import (
    skew_join,
    salted_join,
    find_hot_keys,
    with_scalar_columns,
)
from staylens.distributed.ordering import with_average_rank
from staylens.distributed.quantiles import compute_quantiles
from staylens.functions.labels import tier_label
from staylens.functions.measures import (
    DAYS_PER_MONTH,
    exact_mean,
    percent_above,
    sample_std,
    zscore,
)
from staylens.operators.cleaning import clean_listings
from staylens.operators.columns import has_columns, existing_columns
from staylens.operators.occupancy import compute_listing_occupancy
from staylens.operators.reviews import compute_review_activity
from staylens.operators.statistics import count_by_price, compute_statistics_from_counts
from staylens.scratch import checkpoint
from staylens.sources.tables import quoted

ASSUMED_GUESTS = 2
QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

DERIVED_COLUMNS = (
    "price_per_person",
    "price_category",
    "price_zscore",
    "log_price",
    "occupancy_rate",
    "avg_calendar_price",
    "calendar_days",
    "summer_occupancy",
    "winter_occupancy",
    "monthly_revenue_potential",
    "review_count",
    "review_frequency",
    "neighborhood_avg_price",
    "neighborhood_median_price",
    "neighborhood_price_std",
    "neighborhood_price_count",
    "neighborhood_listing_count",
    "neighborhood_rank",
    "price_vs_neighborhood",
)


def enrich_listings(
    listings: DataFrame,
    calendar: DataFrame | None = None,
    reviews: DataFrame | None = None,
) -> DataFrame:
    """Clean the listings and append the derived columns.

    If ``calendar`` or ``reviews`` is omitted, only the columns derived from it are skipped. Statistics
    are computed after cleaning, and a listing without calendar rows or reviews gets nulls, not zeros.
    The listings are scanned twice: once to build the counts per neighbourhood and price that all
    statistics are derived from, and once to add the columns.
    """
    cleaned = clean_listings(listings.drop(*DERIVED_COLUMNS))
    if has_columns(cleaned, "price", "neighbourhood"):
        local_zscore = _neighbourhood_zscore(
            col("neighborhood_avg_price"), col("neighborhood_price_std")
        )
        price_counts = _checkpoint_price_counts(cleaned)
        benchmarked = _join_benchmarks(cleaned, price_counts).withColumn(
            "price_zscore", local_zscore
        )
        enriched = with_price_tier(
            with_price_transforms(benchmarked), market=price_counts, weight="weight"
        )
    else:
        enriched = with_price_features(cleaned)
    if calendar is not None:
        enriched = with_occupancy(enriched, calendar)
    if reviews is not None:
        enriched = with_reviews(enriched, reviews)
    return enriched.select(
        *map(quoted, cleaned.columns), *existing_columns(enriched, *DERIVED_COLUMNS)
    )


def enrich_wide_listings(
    listings: DataFrame,
    calendar: DataFrame | None = None,
    reviews: DataFrame | None = None,
) -> DataFrame:
    """Return the same result as :func:`enrich_listings`, optimised for listings with large text columns.

    The derived columns are computed on a three-column projection and joined back, so the text is
    shuffled once without skew, instead of by neighbourhood and again by id.
    """
    join_keys = ["id", "neighbourhood", "price"]
    if not has_columns(listings, *join_keys):
        return enrich_listings(listings, calendar, reviews)
    derived = enrich_listings(
        listings.select(*join_keys), calendar, reviews
    ).dropDuplicates(join_keys)
    return skew_join(
        clean_listings(listings.drop(*DERIVED_COLUMNS)),
        derived,
        join_keys,
        nulls_match=True,
    )


def with_price_features(listings: DataFrame) -> DataFrame:
    """Add price per person, tier, z-score and log price.

    The z-score is computed per neighbourhood, or globally if that column is missing.
    """
    if not has_columns(listings, "price"):
        return listings
    add_zscore = (
        price_zscore if has_columns(listings, "neighbourhood") else global_price_zscore
    )
    return with_price_tier(with_price_transforms(add_zscore(listings)), market=listings)


def with_price_transforms(
    listings: DataFrame, guests: int = ASSUMED_GUESTS
) -> DataFrame:
    """Add ``price_per_person`` for a fixed number of guests, and ``log_price`` for modelling."""
    return listings.withColumns(
        {"price_per_person": col("price") / guests, "log_price": log1p("price")}
    )


def with_price_tier(
    listings: DataFrame, market: DataFrame | None = None, weight: str | None = None
) -> DataFrame:
    """Add ``price_category`` from the exact quartiles of ``market`` (default: ``listings``).

    ``weight`` names an optional frequency weight column in ``market``.
    """
    bounds = {f"_{name}": fraction for name, fraction in QUARTILES.items()}
    quartiles = compute_quantiles(
        listings if market is None else market, [], "price", bounds, weight
    )
    tier = tier_label(col("price"), *map(col, bounds))
    return (
        with_scalar_columns(listings, quartiles)
        .withColumn("price_category", tier)
        .drop(*bounds)
    )


def with_approx_price_tier(
    listings: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Add approximate quartiles ``q1`` to ``q3`` and the ``price_category`` derived from them.

    The quartiles take a single pass and no shuffle of prices. They are collected eagerly so that
    every row and every retry uses the same bounds.
    """
    approx_quartiles = percentile_approx(
        "price", list(QUARTILES.values()), round(1 / rank_error)
    )
    values = listings.agg(approx_quartiles).first()[0] or [None] * len(QUARTILES)
    bounds = {
        name: lit(value).cast("double")
        for name, value in zip(QUARTILES, values, strict=True)
    }
    return listings.withColumns(
        {**bounds, "price_category": tier_label(col("price"), *bounds.values())}
    )


def price_zscore(listings: DataFrame) -> DataFrame:
    """Add ``price_zscore`` within each neighbourhood; 0 where its prices do not vary."""
    price_stats = listings.groupBy("neighbourhood").agg(
        exact_mean("price").alias("_mean"), sample_std("price").alias("_std")
    )
    return (
        _join_by_neighbourhood(listings, price_stats)
        .withColumn("price_zscore", _neighbourhood_zscore(col("_mean"), col("_std")))
        .drop("_mean", "_std")
    )


def global_price_zscore(listings: DataFrame) -> DataFrame:
    """Add ``price_zscore`` across all listings; null if prices do not vary."""
    price_stats = listings.agg(
        exact_mean("price").alias("_mean"), sample_std("price").alias("_std")
    )
    return (
        with_scalar_columns(listings, price_stats)
        .withColumn("price_zscore", zscore(col("price"), col("_mean"), col("_std")))
        .drop("_mean", "_std")
    )


def with_occupancy(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add each listing's calendar metrics and the monthly revenue potential at its price and occupancy."""
    joined = _join_by_listing(listings, compute_listing_occupancy(calendar))
    if not has_columns(listings, "price"):
        return joined
    revenue_potential = col("price") * col("occupancy_rate") * DAYS_PER_MONTH
    return joined.withColumn("monthly_revenue_potential", revenue_potential)


def with_reviews(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``review_count`` and ``review_frequency``; both are null for a listing without reviews."""
    activity = compute_review_activity(reviews).select(
        "listing_id", "review_count", "review_frequency"
    )
    return _join_by_listing(listings, activity)


def with_neighbourhood_benchmarks(listings: DataFrame) -> DataFrame:
    """Add neighbourhood price statistics and rank, and each price's percentage difference from the mean."""
    if not has_columns(listings, "neighbourhood", "price"):
        return listings
    return _join_benchmarks(listings, _checkpoint_price_counts(listings))


def _checkpoint_price_counts(listings: DataFrame) -> DataFrame:
    return checkpoint(count_by_price(listings, ["neighbourhood"]))


def _join_benchmarks(listings: DataFrame, price_counts: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(price_counts, "neighbourhood", "listing_count")
    return _join_by_neighbourhood(
        listings, _compute_benchmarks(price_counts), hot_keys
    ).withColumn(
        "price_vs_neighborhood",
        percent_above(col("price"), col("neighborhood_avg_price")),
    )


def _compute_benchmarks(price_counts: DataFrame) -> DataFrame:
    """Return one row per neighbourhood with its price statistics and its rank by mean price."""
    avg_prices = price_counts.groupBy("neighbourhood").agg(
        exact_mean("price", "weight").alias("avg_price")
    )
    return with_average_rank(
        compute_statistics_from_counts(price_counts, ["neighbourhood"]),
        "avg_price",
        "rank",
        among=avg_prices,
    ).selectExpr(
        "neighbourhood",
        "avg_price AS neighborhood_avg_price",
        "median_price AS neighborhood_median_price",
        "price_std AS neighborhood_price_std",
        "price_count AS neighborhood_price_count",
        "listing_count AS neighborhood_listing_count",
        "rank AS neighborhood_rank",
    )


def _neighbourhood_zscore(mean: Column, std: Column) -> Column:
    return when(std > 0, zscore(col("price"), mean, std)).when(
        col("neighbourhood").isNotNull(), 0.0
    )


def _join_by_neighbourhood(
    listings: DataFrame, stats: DataFrame, hot_keys: DataFrame | None = None
) -> DataFrame:
    return salted_join(
        listings, stats, "neighbourhood", spread_by=_listing_key(listings), hot=hot_keys
    )


def _join_by_listing(listings: DataFrame, listing_metrics: DataFrame) -> DataFrame:
    join_key = _listing_key(listings)
    return skew_join(
        listings, listing_metrics.withColumnRenamed("listing_id", join_key), [join_key]
    )


def _listing_key(listings: DataFrame) -> str:
    """Return the key column name: ``id`` if present, otherwise the first column."""
    return "id" if has_columns(listings, "id") else listings.columns[0]
