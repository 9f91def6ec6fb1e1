"""Test that editions in one run reuse the aggregates of calendar rows with no updates. The scrapes are synthetic."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.types import StructType

from staylens.operators.occupancy import (
    compute_listing_occupancy,
    preaggregate_occupancy,
)
from staylens.plans import editions, updates
from staylens.sources.schemas import CALENDAR, CALENDAR_UPDATES, LISTING_UPDATES
from staylens.sources.store import TableStore
from staylens.sources.tables import normalize_types
from tests.support import assert_rows_equal, recorded_plans, settings, collect_tuples

QUARTER_ENDS = [date(2016, 3, 31), date(2016, 6, 30), date(2016, 9, 30)]
DAYS = [date(2016, 1, 1) + timedelta(weeks=week) for week in range(52)]
EDGE_CASE_NIGHTS = [
    (1, None, "f", "$5"),
    (None, DAYS[0], "t", "$6"),
    (3, DAYS[0], "?", None),
    *[(1, DAYS[0], "f", "$7")] * 2,
]
NIGHTS = EDGE_CASE_NIGHTS + [
    (listing_id, day, "ttf?"[week % 4], f"${listing_id}{week}" if week % 5 else None)
    for listing_id in (1, 2)
    for week, day in enumerate(DAYS)
]


def make_timestamp(month: int) -> datetime:
    return datetime(2016, month, 1, tzinfo=timezone.utc)


OBSERVATIONS = [
    (1, 1, DAYS[1], "f", "$900", make_timestamp(2), make_timestamp(2)),
    (2, 1, None, "t", "$800", make_timestamp(2), make_timestamp(2)),
    (3, None, DAYS[0], "f", "$700", make_timestamp(2), make_timestamp(2)),
    # A stale late-arriving update, a duplicate, an update that nulls availability and price, and a listing with no calendar.
    (4, 1, DAYS[1], "t", "$600", make_timestamp(1), make_timestamp(5)),
    *[(5, 2, DAYS[28], "f", "$500", make_timestamp(5), make_timestamp(5))] * 2,
    (6, 2, DAYS[2], None, None, make_timestamp(8), make_timestamp(8)),
    (7, 4, DAYS[3], "f", "$400", make_timestamp(8), make_timestamp(8)),
    (8, 1, None, "f", "$300", make_timestamp(8), make_timestamp(8)),
]


@pytest.fixture
def scrapes(table):
    """Return a factory for scrape tables with a listing update in each of three quarters."""

    def build(
        calendar_rows: list[tuple], calendar_update_rows: list[tuple]
    ) -> editions.ScrapeTables:
        listing_update_rows = [
            (
                month,
                1,
                False,
                *[None] * 6,
                "$50",
                make_timestamp(month),
                make_timestamp(month),
            )
            for month in (2, 5, 8)
        ]
        listing_updates = normalize_types(table(LISTING_UPDATES, listing_update_rows))
        listings = listing_updates.where("update_id = 2").withColumnRenamed(
            "listing_id", "id"
        )
        calendar = normalize_types(table(CALENDAR, calendar_rows))
        calendar_updates = normalize_types(
            table(CALENDAR_UPDATES, calendar_update_rows)
        )
        return editions.ScrapeTables(
            listings, listing_updates, calendar, calendar_updates
        )

    return build


@pytest.fixture
def reported(monkeypatch):
    """Stub out ``write_report`` and capture the listing occupancy of each edition's input."""
    captured = []

    def capture_occupancy(listings, nights, reviews, store, top_n):
        captured.append(collect_tuples(compute_listing_occupancy(nights)))
        store.truncate("enrich_listings", StructType.fromDDL(editions._LISTINGS_SCHEMA))

    monkeypatch.setattr(editions, "write_report", capture_occupancy)
    return captured


def test_preaggregation_preserves_occupancy(table):
    calendar = normalize_types(table(CALENDAR, NIGHTS))
    preaggregated_df = preaggregate_occupancy(calendar)
    assert preaggregated_df.count() < len(NIGHTS) / 2
    assert (
        compute_listing_occupancy(preaggregated_df).dtypes
        == compute_listing_occupancy(calendar).dtypes
    )
    assert_rows_equal(
        compute_listing_occupancy(preaggregated_df),
        compute_listing_occupancy(calendar),
        tolerance=0,
    )


@pytest.mark.parametrize(
    ("nights", "sightings"),
    [
        (NIGHTS, OBSERVATIONS),
        (NIGHTS, []),
        (EDGE_CASE_NIGHTS, OBSERVATIONS),
        ([], OBSERVATIONS),
    ],
    ids=["few changes", "no changes", "mostly changes", "only changes"],
)
def test_edition_occupancy_matches_merged_calendar(
    spark, scrapes, reported, store, nights, sightings
):
    scrape_tables = scrapes(nights, sightings)
    reference_store = TableStore.in_scratch(spark)
    editions.refresh_market_report(scrape_tables, TableStore.in_scratch(spark), store)
    for actual, quarter_end in zip(reported, QUARTER_ENDS, strict=True):
        merged_df = updates.merge_calendar_updates(
            scrape_tables.calendar,
            scrape_tables.calendar_updates,
            reference_store,
            through=quarter_end,
        )
        assert_rows_equal(actual, compute_listing_occupancy(merged_df), tolerance=0)


def test_later_editions_do_not_rescan_stored_calendar(spark, scrapes, reported, store):
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), recorded_plans() as plans:
        editions.refresh_market_report(
            scrapes(NIGHTS, OBSERVATIONS), TableStore.in_scratch(spark), store
        )
    assert len(reported) == 3
    assert sum(f"/{updates.CALENDAR_TABLE}/" in plan for plan in plans) == 2
    assert sum("fingerprint" in plan for plan in plans) == 2
