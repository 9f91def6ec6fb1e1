"""Test that approximate results stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import exp, rand, randn

from staylens.functions.labels import PRICE_TIERS
from staylens.operators.enrichment import with_approx_price_tier
from staylens.operators.reviews import estimate_distinct_guests
from staylens.queries import availability, inputs
from tests.support import assert_rows_equal, collect_tuples


def assert_rank_within(
    prices: pd.Series, value: float, probability: float, relative_error: float
) -> None:
    assert (prices < value).sum() <= (probability + relative_error) * len(prices) + 1
    assert (prices <= value).sum() >= (probability - relative_error) * len(prices) - 1


def test_approx_price_tiers(spark):
    listings = spark.range(0, 100_000, numPartitions=16).withColumn(
        "price", exp(randn(1))
    )
    tiers_pdf = with_approx_price_tier(listings).toPandas()
    (quartiles,) = tiers_pdf[["q1", "q2", "q3"]].drop_duplicates().to_numpy()
    for quartile, probability in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
        assert_rank_within(tiers_pdf.price, quartile, probability, 0.001)
    assert (
        tiers_pdf.price_category
        == np.array(PRICE_TIERS)[np.searchsorted(quartiles, tiers_pdf.price)]
    ).all()


def test_nightly_price_percentiles(spark, sample):
    listings = inputs.listings(spark, sample, "neighbourhood").selectExpr(
        "id AS listing_id", "neighbourhood"
    )
    calendar_pdf = (
        inputs.calendar(spark, sample)
        .join(listings, "listing_id")
        .where("price > 0")
        .toPandas()
    )
    prices_by_neighbourhood = calendar_pdf.price.groupby(
        calendar_pdf.neighbourhood.fillna("Unknown")
    )
    groups = {
        ("neighbourhood", name): prices for name, prices in prices_by_neighbourhood
    }
    groups["market", "All"] = calendar_pdf.price
    actual = collect_tuples(availability.approx_calendar_price_quantiles(spark, sample))
    assert len(actual) == 5 * len(groups)
    for scope, name, percentile, count, price in actual:
        assert count == len(groups[scope, name])
        assert_rank_within(groups[scope, name], price, percentile / 100, 0)


def test_distinct_guests(spark, table):
    listings = table("id bigint, neighbourhood string", [(0, "Busy"), (1, "Quiet")])
    reviews = spark.range(60_000).selectExpr(
        "if(id < 6, 1, if(id < 10, 99, 0)) AS listing_id",
        "nullif(id % 40000, 3) AS reviewer_id",
        "if(id = 2, NULL, make_date(2014 + id div 30000, 6, 1)) AS date",
    )
    expected = {
        ("Quiet", "2014", 4): 4,
        ("Quiet", "all", 4): 4,
        ("Busy", "2014", 29_990): 29_990,
        ("Busy", "2015", 29_999): 29_999,
        ("Busy", "all", 59_989): 39_999,
    }
    estimates_df = estimate_distinct_guests(listings, reviews)
    assert {row[:3]: row[3] for row in collect_tuples(estimates_df)} == pytest.approx(
        expected, rel=0.03
    )
    reshuffled_estimates_df = estimate_distinct_guests(
        listings, reviews.union(reviews).repartition(1).sortWithinPartitions(rand(1))
    )
    assert_rows_equal(
        reshuffled_estimates_df.drop("review_rows"), estimates_df.drop("review_rows")
    )
