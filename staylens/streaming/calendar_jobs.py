"""Streaming jobs for calendar updates. Each job takes the raw scraped stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from staylens.operators.occupancy import compute_listing_occupancy
from staylens.operators.sightings import (
    NIGHT_KEYS,
    RECENCY_COLUMNS,
    detect_availability_changes,
    to_night_observations,
)
from staylens.scratch import checkpoint
from staylens.sources.keyed_table import KeyedTable
from staylens.sources.store import TableStore
from staylens.sources.tables import normalize_types
from staylens.streaming.results import ResultTable
from staylens.streaming.runner import format_batch_label, deduplicate_stream, start_job

ACCEPTED_TABLE = "accepted_calendar_updates"
QUARANTINE_TABLE = "quarantined_calendar_updates"

OCCUPANCY = ResultTable(
    "current_occupancy",
    keys=("listing_id",),
    schema="""listing_id bigint, calendar_days bigint, occupancy_rate double,
        summer_occupancy double, winter_occupancy double, avg_calendar_price double""",
)
BOOKING_PACE = ResultTable(
    "booking_pace",
    keys=("listing_id", "week_start"),
    schema="listing_id bigint, week_start date, bookings bigint, cancellations bigint, lead_days bigint",
)

_NIGHTS_TABLE = "current_occupancy_nights"
_OBSERVATIONS_TABLE = "booking_pace_sightings"
_NIGHT_SCHEMA = "listing_id bigint, date date, available boolean, price double"
_OBSERVATIONS_SCHEMA = f"{_NIGHT_SCHEMA}, scraped_at timestamp, update_id bigint"
_OUTCOME_SCHEMA = f"update_id bigint, {_NIGHT_SCHEMA}, outcome string"


def start_calendar_ingest(
    updates: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a job that deduplicates updates, stores valid ones and quarantines the rest with their raw values."""
    price = col("price")
    outcome = (
        when(col("available").isNull(), "bad_flag")
        .when(
            col("raw_price").isNotNull() & (price.isNull() | (price < 0)), "bad_price"
        )
        .otherwise("stored")
    )
    raw_columns = {"raw_available": col("available"), "raw_price": price}
    validated_df = normalize_types(
        deduplicate_stream(updates, "update_id").withColumns(raw_columns)
    ).withColumn("outcome", outcome)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        is_valid = col("outcome") == "stored"
        store.append(
            ACCEPTED_TABLE,
            batch_df.where(is_valid).drop(*raw_columns),
            format_batch_label(batch_id),
        )
        store.append(
            QUARANTINE_TABLE, batch_df.where(~is_valid), format_batch_label(batch_id)
        )

    return start_job("calendar_ingest", validated_df, store, process_batch, every)


def ingest_outcomes(store: TableStore) -> DataFrame:
    """Return all ingested updates, accepted or quarantined, with their ``outcome``."""
    columns = ["update_id", "listing_id", "date", "available", "price", "outcome"]
    accepted_df = store.read_table(ACCEPTED_TABLE, _OUTCOME_SCHEMA).select(*columns)
    return accepted_df.unionByName(
        store.read_table(QUARANTINE_TABLE, _OUTCOME_SCHEMA).select(*columns)
    )


def start_current_occupancy(
    updates: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a job that upserts each night's latest observation and recomputes occupancy for affected listings."""
    nights_table = KeyedTable(store, _NIGHTS_TABLE, NIGHT_KEYS, RECENCY_COLUMNS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nights_table.merge(batch_df, format_batch_label(batch_id))
        latest_df = nights_table.lookup(batch_df.select("listing_id"))
        OCCUPANCY.replace_rows(store, compute_listing_occupancy(latest_df), batch_id)

    return start_job(
        OCCUPANCY.name,
        to_night_observations(normalize_types(updates)),
        store,
        process_batch,
        every,
    )


def current_occupancy(store: TableStore) -> DataFrame:
    """Return each listing's occupancy, based on the latest observation of each night."""
    return OCCUPANCY.read(store)


def start_booking_pace(
    updates: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a job that counts bookings and cancellations per listing and week, correcting for late data.

    For each night in a batch, the previous counts are retracted and recomputed with the new
    observations included. Updates are deduplicated against the stored history, so the job needs no
    streaming state. The history is written last, so a replayed batch either computes the same
    deltas or finds them already applied.
    """
    valid_df = normalize_types(updates).where(col("available").isNotNull())
    history_table = KeyedTable(
        store, _OBSERVATIONS_TABLE, [*NIGHT_KEYS, "update_id"], ["scraped_at"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df.distinct())
        existing_df = checkpoint(
            history_table.lookup(batch_df.select(*NIGHT_KEYS), _OBSERVATIONS_SCHEMA)
        )
        new_df = batch_df.join(existing_df, "update_id", "left_anti")
        deltas_df = _compute_weekly_deltas(
            existing_df.unionByName(new_df), +1
        ).unionByName(_compute_weekly_deltas(existing_df, -1))
        BOOKING_PACE.add_amounts(store, deltas_df, batch_id)
        history_table.merge(new_df, format_batch_label(batch_id))

    return start_job(
        BOOKING_PACE.name, to_night_observations(valid_df), store, process_batch, every
    )


def booking_pace(store: TableStore) -> DataFrame:
    """Return bookings, cancellations and mean lead time for each listing and week with an availability change."""
    return (
        BOOKING_PACE.read(store)
        .where(col("bookings") + col("cancellations") > 0)
        .withColumn("avg_lead_days", try_divide("lead_days", "bookings"))
        .drop("lead_days")
    )


def _compute_weekly_deltas(observations: DataFrame, sign: int) -> DataFrame:
    booking_flag = col("is_booking").cast("bigint")
    return detect_availability_changes(observations).select(
        *BOOKING_PACE.keys,
        (sign * booking_flag).alias("bookings"),
        (sign * (1 - booking_flag)).alias("cancellations"),
        (sign * booking_flag * col("lead_days")).alias("lead_days"),
    )
