"""Cluster listings into market segments by price, size, availability and reviews."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, greatest, lit, log1p, struct

from staylens.functions.measures import exact_mean, sample_std
from staylens.scratch import checkpoint

log = logging.getLogger(__name__)

SEGMENT_FEATURES = ("price", "accommodates", "availability_365", "number_of_reviews")

_LISTINGS_PER_PARTITION = 1_000_000
_MIN_PARTITIONS = 4
# Fitting stops once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.03


def assign_market_segments(
    listings: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Assign each listing a ``segment`` using k-means on the standardised features.

    Logs each segment's size and feature means.
    """
    feature_exprs = _feature_expressions()
    features_df = listings.select("id", *SEGMENT_FEATURES).withColumns(feature_exprs)
    row_count, *feature_stats = features_df.agg(
        count("*"),
        *[struct(exact_mean(name), sample_std(name)) for name in feature_exprs],
    ).first()
    if not any(std for _, std in feature_stats):
        return features_df.drop(*feature_exprs).withColumn("segment", lit(0))
    standardised = [
        (col(name) - mean) / std if std else lit(0.0)
        for name, (mean, std) in zip(feature_exprs, feature_stats, strict=True)
    ]
    # K-means initialisation samples by row position, so partition and sort by id to be independent of file layout.
    vectors_df = checkpoint(
        features_df.select(
            "id",
            *SEGMENT_FEATURES,
            array_to_vector(array(*standardised)).alias("features"),
        )
        .repartition(max(_MIN_PARTITIONS, row_count // _LISTINGS_PER_PARTITION), "id")
        .sortWithinPartitions("id")
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=_CONVERGENCE_TOLERANCE,
        predictionCol="segment",
    )
    segmented = kmeans.fit(vectors_df).transform(vectors_df).drop("features")
    for summary in summarize_segments(segmented).collect():
        log.info("Market segment: %s", summary.asDict())
    return segmented


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Return the listing count and feature means for each segment."""
    means = [avg(name).alias(f"avg_{name}") for name in SEGMENT_FEATURES]
    return segmented.groupBy("segment").agg(count("*").alias("listing_count"), *means)


def _feature_expressions() -> dict[str, Column]:
    def non_negative(name: str) -> Column:
        return greatest(col(name), lit(0)).cast("double")

    return {
        "_price": log1p("price"),
        "_size": non_negative("accommodates"),
        "_availability": non_negative("availability_365"),
        "_reviews": log1p(non_negative("number_of_reviews")),
    }
