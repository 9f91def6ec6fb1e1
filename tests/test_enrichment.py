from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import lit

from staylens.operators import cleaning, enrichment
from staylens.operators.enrichment import DERIVED_COLUMNS
from staylens.operators.reviews import compute_review_activity
from staylens.queries import preparation
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    recorded_plans,
    settings,
    collect_tuples,
)

PRICES_SCHEMA = "id bigint, neighbourhood string, price double"

EXPECTED_BY_ID = {
    "price_per_person": (75, 37.5, 100, 150, 42.5),
    "price_category": ("Mid-Range", "Budget", "Premium", "Luxury", "Budget"),
    "price_zscore": (0.707107, 0, 0, 0, -0.707107),
    "log_price": (5.017280, 4.330733, 5.303305, 5.707110, 4.454347),
    "occupancy_rate": (0.4, 0.2, None, None, None),
    "avg_calendar_price": (150, 75, None, None, None),
    "calendar_days": (5, 5, None, None, None),
    "summer_occupancy": (None, None, None, None, None),
    "winter_occupancy": (0.4, 0.2, None, None, None),
    "monthly_revenue_potential": (1800, 450, None, None, None),
    "review_count": (2, 2, 1, None, None),
    "review_frequency": (2, 2, 1, None, None),
    "neighborhood_avg_price": (117.5, 75, 200, 300, 117.5),
    "neighborhood_median_price": (117.5, 75, 200, 300, 117.5),
    "neighborhood_price_std": (45.961941, None, None, None, 45.961941),
    "neighborhood_price_count": (2, 1, 1, 1, 2),
    "neighborhood_listing_count": (2, 1, 1, 1, 2),
    "neighborhood_rank": (3, 4, 2, 1, 3),
    "price_vs_neighborhood": (27.659574, 0, 0, 0, -27.659574),
}


def test_all_derived_columns(listings, calendar, reviews):
    enriched_df = enrichment.enrich_listings(listings, calendar, reviews)
    assert enriched_df.columns == [*listings.columns, *EXPECTED_BY_ID]
    expected = zip(range(1, 6), *EXPECTED_BY_ID.values(), strict=True)
    assert_rows_equal(
        enriched_df.select("id", *DERIVED_COLUMNS), expected, tolerance=1e-6
    )


def test_wide_enrichment_preserves_duplicate_and_null_ids(listings, calendar, reviews):
    edge_case_listings = listings.union(listings.where("id < 3")).union(
        listings.withColumn("id", lit(None).cast("bigint"))
    )
    calendar_with_zero_id = calendar.union(calendar.withColumn("listing_id", lit(0)))
    actual = enrichment.enrich_wide_listings(
        edge_case_listings, calendar_with_zero_id, reviews
    ).toArrow()
    assert_rows_equal(
        actual,
        enrichment.enrich_listings(edge_case_listings, calendar_with_zero_id, reviews),
    )
    assert [
        row["calendar_days"] for row in actual.to_pylist() if row["id"] is None
    ] == [None] * 5


@pytest.mark.parametrize(
    ("absent", "added"),
    [
        ("host_id", DERIVED_COLUMNS[:4] + DERIVED_COLUMNS[12:]),
        ("neighbourhood", DERIVED_COLUMNS[:4]),
        ("price", ()),
    ],
)
def test_skips_only_derived_columns_with_missing_inputs(listings, absent, added):
    enriched_df = enrichment.enrich_listings(listings.drop(absent))
    assert enriched_df.columns == [*listings.drop(absent).columns, *added]
    assert len(collect_tuples(enriched_df)) == 5


def test_calendar_and_reviews_are_scanned_once_with_column_pruning(spark, sample):
    plan = get_physical_plan(preparation.enrich_listings(spark, sample))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum("available" in scan for scan in scans) == 1
    assert sum("listing_id" in scan for scan in scans) == 2
    assert not any("comments" in scan for scan in scans)


def test_cleaning(table):
    raw_df = table(
        "neighbourhood string, host_name string, room_type string, price double, beds bigint",
        [
            (None, None, "Entire home/apt", price, None)
            for price in (float("nan"), None, 0, -5, 10)
        ],
    )
    assert_rows_equal(
        cleaning.clean_listings(raw_df),
        [("Unknown", "Unknown Host", "Entire Home", 10, 0)],
    )


@pytest.mark.parametrize("price", [100.1, 100 / 3])
def test_constant_prices_have_zero_variance(table, price):
    constant_df = table(
        PRICES_SCHEMA, [(listing_id, "Docks", price) for listing_id in range(7)]
    )
    assert_rows_equal(
        enrichment.with_price_features(constant_df).select(
            "price_category", "price_zscore"
        ),
        [("Budget", 0)] * 7,
    )
    assert_rows_equal(
        enrichment.global_price_zscore(constant_df).select("price_zscore"),
        [(None,)] * 7,
    )
    assert cleaning.trim_outliers(constant_df).count() == 7
    assert cleaning.trim_outliers(constant_df.where("id = 0")).isEmpty()


@pytest.mark.parametrize(("n_std", "kept"), [(2, [1, 2, 3, 4, 5]), (1.5, [2, 3, 4, 5])])
def test_outlier_inflates_trimming_bounds(listings, n_std, kept):
    listings_with_outlier = listings.replace(150, 10_000, "price")
    assert (
        sorted(
            row.id
            for row in cleaning.trim_outliers(
                listings_with_outlier, n_std=n_std
            ).collect()
        )
        == kept
    )


def test_outlier_trimming_iterates_until_convergence(table):
    rng = np.random.default_rng(4)
    prices_by_neighbourhood = {
        "nested": [*rng.normal(100, 5, 40), *[200 * 8.0**power for power in range(24)]],
        "long tail": list(rng.lognormal(4, 1, 150)),
        "left flat": [80.1] * 20 + [1.0],
        "exactly three deviations": [50.0] * 17 + [47.0, 53.0],
        "alone": [70.0],
    }
    rows, expected = [], []
    for neighbourhood, prices in prices_by_neighbourhood.items():
        prices, removal_iterations, iteration = (
            np.array(prices),
            np.zeros(len(prices), int),
            0,
        )
        while np.ptp(inliers := prices[removal_iterations == 0]) > 0:
            outlier_mask = (removal_iterations == 0) & (
                np.abs((prices - inliers.mean()) / inliers.std(ddof=1)).round(9) > 3
            )
            if not outlier_mask.any():
                break
            removal_iterations[outlier_mask] = iteration = iteration + 1
        for price, removal_iteration in zip(prices, removal_iterations, strict=True):
            rows.append((len(rows), neighbourhood, price))
            expected.append((*rows[-1], removal_iteration or None, inliers.mean()))
    assert max(row[3] or 0 for row in expected) >= 24
    assert_rows_equal(
        cleaning.trim_outliers_until_stable(table(PRICES_SCHEMA, rows)), expected
    )


def test_review_frequency_is_null_without_dates(table):
    days = [date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 31)]
    reviews = table(
        "listing_id bigint, id bigint, date date",
        [*[(1, 1, day) for day in days], (2, 2, None)],
    )
    assert_rows_equal(
        compute_review_activity(reviews),
        [(1, 3, days[0], days[2], 3, 1), (2, 1, None, None, None, None)],
    )


def test_enrichment_scans_listings_twice(spark, sample, as_on_a_cluster):
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), recorded_plans() as plans:
        preparation.enrich_listings(spark, sample).toArrow()
    assert "".join(plans).count("listings.parquet") == 2
