"""Batch and streaming queries that track market changes across later scrapes."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import sightings
from staylens.plans import editions, updates
from staylens.queries import inputs
from staylens.sources.tables import read_raw, read_typed, table_path, with_numeric_price
from staylens.streaming import calendar_jobs, market_jobs
from staylens.streaming.runner import read_stream


def upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all listing updates, and return the current listings."""
    return updates.upsert_listings(
        *_read_listings_and_updates(spark, data_dir), inputs.create_scratch_store(spark)
    )


def merge_calendar_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all calendar updates, and return the stored calendar with one row per listing and date."""
    calendar_updates = read_typed(spark, data_dir, "calendar_updates")
    return updates.merge_calendar_updates(
        inputs.calendar(spark, data_dir),
        calendar_updates,
        inputs.create_scratch_store(spark),
    )


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price history with the validity interval of each price."""
    return sightings.build_listing_price_history(
        read_typed(spark, data_dir, "listing_updates")
    )


def supply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, delisted and relisted listings per month."""
    return sightings.compute_supply_changes(
        *_read_listings_and_updates(spark, data_dir)
    )


def booking_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking lead times in weeks for each month of stay."""
    return sightings.compute_booking_lead_times(
        read_typed(spark, data_dir, "calendar_updates")
    )


def refresh_neighbourhood_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the neighbourhood ranking for each month with deliveries."""
    return updates.refresh_neighbourhood_ranking(
        *_read_listings_and_updates(spark, data_dir), inputs.create_scratch_store(spark)
    )


def refresh_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an edition of the market report for each quarter with deliveries, and return all their listings."""
    scrapes = editions.ScrapeTables(
        *_read_listings_and_updates(spark, data_dir),
        inputs.calendar(spark, data_dir),
        read_typed(spark, data_dir, "calendar_updates"),
    )
    return editions.refresh_market_report(
        scrapes, inputs.create_scratch_store(spark), inputs.create_scratch_store(spark)
    )


def stream_calendar_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the calendar updates into target and quarantine tables, and return each update's outcome."""
    store = inputs.create_scratch_store(spark)
    calendar_jobs.start_calendar_ingest(
        _read_table_stream(spark, data_dir, "calendar_updates"), store
    ).awaitTermination()
    return calendar_jobs.ingest_outcomes(store)


def stream_current_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the calendar updates, and return each listing's occupancy from its latest observations."""
    store = inputs.create_scratch_store(spark)
    calendar_jobs.start_current_occupancy(
        _read_table_stream(spark, data_dir, "calendar_updates"), store
    ).awaitTermination()
    return calendar_jobs.current_occupancy(store)


def stream_booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the calendar updates, and return bookings and cancellations per listing and week."""
    store = inputs.create_scratch_store(spark)
    calendar_jobs.start_booking_pace(
        _read_table_stream(spark, data_dir, "calendar_updates"), store
    ).awaitTermination()
    return calendar_jobs.booking_pace(store)


def stream_review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reviews, and return each listing's distinct review count and review frequency."""
    store = inputs.create_scratch_store(spark)
    market_jobs.start_review_activity(
        _read_table_stream(spark, data_dir, "reviews"), store
    ).awaitTermination()
    return market_jobs.current_review_activity(store)


def stream_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the calendar, and return the weekly sum of asking prices per zip code."""
    store = inputs.create_scratch_store(spark)
    listings = inputs.listings(spark, data_dir, "zipcode")
    market_jobs.start_weekly_revenue(
        _read_table_stream(spark, data_dir, "calendar"), listings, store
    ).awaitTermination()
    return market_jobs.current_weekly_revenue(store)


def stream_price_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the price probes, and return the recommendation for each."""
    store = inputs.create_scratch_store(spark)
    listings = inputs.listings(spark, data_dir, "neighbourhood", "room_type")
    market_jobs.start_price_advice(
        _read_table_stream(spark, data_dir, "price_probes"), listings, store
    ).awaitTermination()
    return market_jobs.given_price_advice(store)


def _read_listings_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    listings = read_raw(
        spark, data_dir, "listings", "id", *sightings.LISTING_STATE_COLUMNS
    )
    return with_numeric_price(listings), with_numeric_price(
        read_raw(spark, data_dir, "listing_updates")
    )


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), table)
