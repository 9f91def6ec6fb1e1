import pytest
from pyspark.sql.functions import col

from staylens.operators import market, pricing
from staylens.operators.cleaning import clean_listings
from staylens.operators.enrichment import with_occupancy
from tests.support import assert_rows_equal

PROBES_SCHEMA = "price double, neighbourhood string, room_type string"


def test_overview_of_raw_listings(listings):
    expected = (
        5,
        5,
        162,
        150,
        75,
        300,
        "West Seattle",
        "Entire home/apt",
        "Entire home/apt",
        0.397260,
        0,
    )
    assert_rows_equal(market.market_overview(listings), [expected], tolerance=1e-6)


def test_overview_prefers_calendar_occupancy(listings, calendar):
    occupancy_df = with_occupancy(clean_listings(listings), calendar)
    overview_df = market.market_overview(occupancy_df).select(
        "dominant_room_type", "avg_occupancy", "seasonal_premium"
    )
    assert_rows_equal(overview_df, [("Entire Home", 0.3, None)])
    assert_rows_equal(market.compute_seasonality(occupancy_df), [(None, 0.3, None)])


def test_overview_handles_missing_columns_and_empty_input(listings):
    assert_rows_equal(
        market.market_overview(listings.select("id")),
        [(5, 0, 0, 0, 0, 0, "N/A", "N/A", "N/A", 0, 0)],
    )
    empty_overview = (0, 0, None, None, None, None, "N/A", "N/A", "N/A", None, 0)
    assert_rows_equal(
        market.market_overview(listings.where("price < 0")), [empty_overview]
    )


@pytest.mark.parametrize("winter", [0.0, None])
def test_seasonal_variation_is_zero_without_winter_bookings(table, winter):
    occupancy_df = table(
        "summer_occupancy double, winter_occupancy double", [(0.5, winter)]
    )
    assert_rows_equal(market.compute_seasonality(occupancy_df), [(0.5, winter, 0)])
    assert market.compute_seasonality(
        occupancy_df.drop("winter_occupancy")
    ).columns == ["summer_occupancy"]


def test_price_profile(listings):
    expected = (
        162,
        150,
        92.371532,
        75,
        300,
        85,
        150,
        200,
        260,
        280,
        0.827973,
        -0.149721,
    )
    assert_rows_equal(market.price_profile(listings), [expected], tolerance=1e-6)


@pytest.mark.parametrize(
    ("prices", "shape"),
    [([1, 2], (None, None)), ([1, 2, 3], (0, None)), ([0.1] * 5, (0, 0))],
)
def test_skewness_and_kurtosis_require_minimum_sample_size(table, prices, shape):
    profile_df = market.price_profile(table("price double", zip(prices)))
    assert_rows_equal(profile_df.select("skewness", "kurtosis"), [shape])


def test_top_neighbourhoods(listings):
    expected = [
        ("West Seattle", 300, 300, 1, None, 15, 1),
        ("Ballard", 200, 200, 1, None, 30, 2),
        ("Capitol Hill", 117.5, 117.5, 2, 45.961941, 245, 3),
    ]
    assert_rows_equal(
        market.top_neighbourhoods(listings, top_n=3),
        expected,
        ordered=True,
        tolerance=1e-6,
    )


@pytest.mark.parametrize("top_n", [1, 4])
def test_average_rank_includes_ties_outside_top_n(table, top_n):
    tied_df = table(
        "neighbourhood string, price double",
        [("b", 200), ("a", 200), ("c", 100), ("d", None), (None, 900)],
    )
    expected = [("a", 1.5), ("b", 1.5), ("c", 3), ("d", None)][:top_n]
    assert_rows_equal(
        market.top_neighbourhoods(tied_df, top_n).select("neighbourhood", "rank"),
        expected,
        ordered=True,
    )


def test_neighbourhood_and_room_type_summaries(listings):
    neighbourhoods = market.neighbourhood_summary(listings).collect()
    assert [row.avg_price for row in neighbourhoods] == [300, 200, 117.5, 75]
    assert_rows_equal(
        neighbourhoods[2:3],
        [("Capitol Hill", 2, 117.5, 117.5, 85, 150, 45.961941, 245, 275)],
        tolerance=1e-6,
    )
    expected_room_types = [
        ("Entire home/apt", 3, 216.666667, 200, 30, 60),
        ("Private room", 2, 80, 80, 160, 40),
    ]
    assert_rows_equal(
        market.room_type_summary(listings), expected_room_types, tolerance=1e-6
    )


def test_missing_metric_columns_produce_nulls(listings):
    summary_df = market.neighbourhood_summary(
        listings.drop("number_of_reviews", "availability_365")
    )
    assert_rows_equal(
        summary_df.select("total_reviews", "avg_availability"), [(None, None)] * 4
    )


@pytest.mark.parametrize(
    ("analysis", "absent"),
    [
        (market.neighbourhood_summary, "neighbourhood"),
        (market.top_neighbourhoods, "neighbourhood"),
        (market.room_type_summary, "room_type"),
        (market.price_by_room_type, "price"),
        (market.price_profile, "price"),
        (market.price_factors, "price"),
    ],
)
def test_analysis_is_empty_when_required_column_is_missing(listings, analysis, absent):
    assert analysis(listings.drop(absent)).collect() == []


def test_price_factors(listings):
    expected = [
        ("availability_365", -0.938418),
        ("number_of_reviews", -0.810749),
        ("minimum_nights", 0.653438),
    ]
    assert_rows_equal(
        market.price_factors(listings), expected, ordered=True, tolerance=1e-6
    )


def test_integer_prices_are_accepted(listings):
    int_price_df = listings.withColumn("price", col("price").cast("int"))
    assert_rows_equal(
        market.top_neighbourhoods(int_price_df), market.top_neighbourhoods(listings)
    )


def test_competitive_position_and_price_recommendation(table, listings):
    competitive_message = "Price is competitive within market range"
    expected_by_request = {
        (160, "Capitol Hill", "Entire Home"): (
            4,
            183.75,
            175,
            50,
            -12.925170,
            None,
            "Below Average",
            competitive_message,
        ),
        (150, "Capitol Hill", "Entire Home"): (
            4,
            183.75,
            175,
            50,
            -18.367347,
            None,
            "Below Average",
            competitive_message,
        ),
        (100, "NonExistent", "Unknown"): (
            0,
            None,
            None,
            None,
            None,
            "No comparable listings found",
            None,
            None,
        ),
    }
    recommendations_df = pricing.price_advice(
        pricing.compute_competitive_position(
            table(PROBES_SCHEMA, expected_by_request), listings
        )
    )
    assert_rows_equal(
        recommendations_df,
        [request + expected for request, expected in expected_by_request.items()],
        tolerance=1e-6,
    )


def test_regex_patterns_run_in_linear_time_or_match_nothing(table, listings):
    expected_counts = {
        "(((.*)*)*)*z": 0,
        "(((.*)*)*)*ROOM": 2,
        r"^\w+ home": 3,
        "": 5,
        "home(?=/)": 0,
        r"(o)\1": 0,
    }
    requests_df = table(
        PROBES_SCHEMA, [(100, None, pattern) for pattern in expected_counts]
    )
    assert_rows_equal(
        pricing.compute_competitive_position(requests_df, listings).select(
            "room_type", "comparable_count"
        ),
        expected_counts.items(),
    )


def test_price_recommendation_rounds_half_to_even(table):
    rows = [(100, 150.5, 25), (302, 150.5, 76)]
    positions_df = table(
        "price double, market_median double, price_percentile double", rows
    )
    expected = [
        (
            "Budget (Bottom 25%)",
            "Consider increasing price. You're 20%+ below median ($150)",
        ),
        (
            "Premium (Top 25%)",
            "Price is premium. Ensure quality justifies $152 above median",
        ),
    ]
    assert_rows_equal(
        pricing.price_advice(positions_df).select("position", "recommendation"),
        expected,
    )


def test_revenue_projection(table):
    assert_rows_equal(
        pricing.project_revenue(table("price double", [(150,)])),
        [(150, 70, 105, 735, 3150, 38325)],
    )
