from datetime import date, timedelta

from staylens.operators import charts, dashboard, occupancy
from staylens.queries import sheets
from tests.support import assert_rows_equal, get_physical_plan, settings

CALENDAR_SCHEMA = "listing_id bigint, date date, available boolean, price double"


def test_histogram_keeps_empty_bins_and_last_bin_is_inclusive(listings):
    bins = charts.price_histogram(listings).collect()
    assert sorted(row.bin for row in bins) == list(range(50))
    assert sorted(row.bin for row in bins if row.listing_count) == [0, 2, 16, 27, 49]
    assert {
        (row.bin_end - row.bin_start, row.mean_price, row.median_price) for row in bins
    } == {(4.5, 162, 150)}


def test_constant_price_yields_histogram_but_no_density_curve(table):
    prices_df = table("price double", [(80,), (80,), (501,)])
    assert_rows_equal(
        charts.price_histogram(prices_df).where("listing_count > 0"),
        [(25, 80, 80.02, 2, 80, 80)],
    )
    assert charts.density_curve(prices_df).collect() == []
    assert charts.price_histogram(prices_df, max_price=50).collect() == []


def test_whiskers_end_at_observed_prices_and_never_inside_iqr(table):
    prices = [("spread", price) for price in (1, 2, 3, 4, 100)] + [
        ("lopsided", price) for price in (1, 1, 1, 401)
    ]
    box_stats_df = charts.price_box_stats(
        table("room_type string, price double", prices)
    )
    assert_rows_equal(
        box_stats_df,
        [("spread", 5, 2, 3, 4, 1, 4, 1), ("lopsided", 4, 1, 1, 101, 1, 101, 1)],
    )


def test_sheets_weight_listings_by_calendar_row_count(table):
    listings = table(
        "id bigint, zipcode string, bedrooms bigint, price double",
        [
            (1, "98101", 1, 100),
            (2, "98101", 1, 200),
            (3, "98101", 1, 900),
            (4, "98102", 2, 50),
            (5, "98103", 3, None),
        ],
    )
    calendar = table(
        CALENDAR_SCHEMA,
        [(listing_id, None, None, None) for listing_id in (1, 1, 1, 2, 4, 5)],
    )
    weighted_df = dashboard.weight_listings_by_days(listings, calendar)
    assert_rows_equal(
        dashboard.price_by_zipcode(weighted_df),
        [("98101", 125), ("98102", 50), ("98103", None)],
        ordered=True,
    )
    assert_rows_equal(
        dashboard.price_by_bedrooms(weighted_df),
        [(2, 50), (1, 125), (3, None)],
        ordered=True,
    )


def test_date_bounds_apply_to_week_start(table, listings):
    calendar_rows = [
        (1, date(2016, 1, 13), True, 1),
        (1, date(2016, 1, 17), True, 2),
        (1, date(2017, 1, 1), False, 4),
    ]
    calendar = table(CALENDAR_SCHEMA, calendar_rows)
    assert_rows_equal(
        dashboard.weekly_calendar_revenue(listings, calendar), [(date(2016, 12, 26), 4)]
    )
    assert_rows_equal(
        dashboard.weekly_calendar_revenue(listings, calendar, first_day="Sunday"),
        [(date(2016, 1, 17), 2)],
    )


def test_date_bounds_are_pushed_down_to_scan(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(date,2016-01-13)" in get_physical_plan(
            sheets.weekly_calendar_revenue(spark, sample)
        )


def test_booked_runs_span_date_buckets_and_pre_epoch_dates(table):
    def from_epoch_day(offset: int) -> date:
        return date(1970, 1, 1) + timedelta(offset)

    booked_days = [*range(-70, 130), 191, 256, 258]
    calendar = table(
        CALENDAR_SCHEMA,
        [(1, from_epoch_day(day), False, None) for day in booked_days]
        + [(1, from_epoch_day(0), True, 5)],
    )
    runs = [
        (-70, 129, 200, None),
        (191, 191, 1, 61),
        (256, 256, 1, 64),
        (258, 258, 1, 1),
    ]
    expected = [
        (1, from_epoch_day(start), from_epoch_day(end), nights, gap)
        for start, end, nights, gap in runs
    ]
    assert_rows_equal(occupancy.find_booked_runs(calendar), expected)
