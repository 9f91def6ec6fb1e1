"""Track changes across repeated scrapes, handling late-arriving and duplicate observations.

The current observation is the one with the latest ``scraped_at``, with ties broken by the highest
``update_id``. Both are null in the initial scrape, so any later observation supersedes its rows.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    equal_null,
    explode,
    floor,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from staylens.distributed.ordering import (
    with_average_rank,
    with_lag,
    with_running_totals,
)
from staylens.functions.dates import epoch_hour, month_start, utc_date, week_start
from staylens.functions.measures import DAYS_PER_WEEK, exact_mean
from staylens.operators.cleaning import drop_unpriced, fill_labels
from staylens.operators.nights import deduplicate_nights
from staylens.scratch import checkpoint
from staylens.sources.keyed_table import latest_per_key

RECENCY_COLUMNS = ("scraped_at", "update_id")
NIGHT_KEYS = ("listing_id", "date")
LISTING_STATE_COLUMNS = (
    "name",
    "host_id",
    "neighbourhood",
    "latitude",
    "longitude",
    "room_type",
    "price",
)


def initial_listing_observations(listings: DataFrame) -> DataFrame:
    """Convert the initial scrape's listings to the :func:`to_listing_observations` schema."""
    return listings.select(
        "id",
        *LISTING_STATE_COLUMNS,
        lit(False).alias("delisted"),
        *_null_recency_columns(),
    )


def to_listing_observations(updates: DataFrame, *extra: Column | str) -> DataFrame:
    """Select ``id``, the state columns, ``delisted``, the recency columns and ``extra`` from listing updates."""
    return updates.select(
        col("listing_id").alias("id"),
        *LISTING_STATE_COLUMNS,
        "delisted",
        *RECENCY_COLUMNS,
        *extra,
    )


def initial_night_observations(
    calendar: DataFrame, *, by_listing: bool = False
) -> DataFrame:
    """Deduplicate the initial calendar to one row per night, in the :func:`to_night_observations` schema."""
    return deduplicate_nights(calendar, by_listing=by_listing).select(
        "*", *_null_recency_columns()
    )


def to_night_observations(updates: DataFrame) -> DataFrame:
    """Select the night keys, availability flag, price and recency columns from calendar updates."""
    return updates.select(*NIGHT_KEYS, "available", "price", *RECENCY_COLUMNS)


def received_month() -> Column:
    """Return the first day of the UTC month in which an update was received."""
    return month_start(utc_date(col("received_at")))


def build_listing_price_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listing's price and delisted status."""
    state = struct("delisted", when(~col("delisted"), col("price")).alias("price"))
    observations = latest_per_key(
        updates.select("listing_id", *RECENCY_COLUMNS, state.alias("state")),
        ["listing_id", "scraped_at"],
        ["update_id"],
    )
    hour = epoch_hour(col("scraped_at"))
    changes = with_lag(
        observations, ["listing_id"], hour, ["scraped_at"], "state"
    ).select(
        "listing_id",
        "scraped_at",
        "state.*",
        (~equal_null("state", "previous_state")).cast("int").alias("starts"),
    )
    # An observation that starts a version is duplicated into the previous version to set its valid_to.
    ends_version = col("steps_back") == 1
    return (
        with_running_totals(
            checkpoint(changes), ["listing_id"], hour, ["scraped_at"], ["starts"]
        )
        .withColumn("steps_back", explode(sequence(lit(0), "starts")))
        .withColumn(
            "version",
            (col("starts_before") + col("starts") - col("steps_back")).cast("int"),
        )
        .where(col("version") > 0)
        .groupBy("listing_id", "version")
        .agg(
            F.max(when(~ends_version, col("delisted"))).alias("delisted"),
            F.max(when(~ends_version, col("price"))).alias("price"),
            F.min("scraped_at").alias("valid_from"),
            F.max(when(ends_version, col("scraped_at"))).alias("valid_to"),
            count_if(~ends_version).alias("sightings"),
        )
    )


def rank_neighbourhoods_by_month(
    listings: DataFrame, updates: DataFrame, months: Sequence[datetime.date]
) -> DataFrame:
    """Rank neighbourhoods by mean price, using the updates received by the end of each month.

    ``months`` holds month start dates, which are all computed in one pass. Each listing's window
    partition contains at most one row per month.
    """
    observations = (
        initial_listing_observations(listings)
        .withColumn("since", lit("0001-01-01").cast("date"))
        .unionByName(to_listing_observations(updates, received_month().alias("since")))
    )
    price = when(~col("delisted"), col("price")).alias("price")
    listing_window = Window.partitionBy("id").orderBy("since")
    state_intervals = (
        observations.groupBy("id", "since")
        .agg(F.max(struct(*RECENCY_COLUMNS, "neighbourhood", price)).alias("state"))
        .withColumn("state", F.max("state").over(listing_window))
        .select("state.*", "since", lead("since").over(listing_window).alias("until"))
    )
    months_in_interval = F.filter(
        lit(list(months)).cast("array<date>"),
        lambda month: (month >= col("since"))
        & coalesce(month < col("until"), lit(True)),
    )
    monthly_prices = (
        fill_labels(drop_unpriced(state_intervals))
        .withColumn("month_start", explode(months_in_interval))
        .groupBy("month_start", "neighbourhood")
        .agg(count("*").alias("listing_count"), exact_mean("price").alias("avg_price"))
    )
    return with_average_rank(
        checkpoint(monthly_prices), "avg_price", "rank", ["month_start"]
    )


def with_previous_observation(observations: DataFrame) -> DataFrame:
    """Add a ``previous`` struct with the availability, price and scrape time of the night's prior observation."""
    with_state = observations.withColumn(
        "seen", struct("available", "price", "scraped_at")
    )
    lagged = with_lag(
        with_state, NIGHT_KEYS, epoch_hour(col("scraped_at")), RECENCY_COLUMNS, "seen"
    )
    return lagged.drop("seen").withColumnRenamed("previous_seen", "previous")


def detect_availability_changes(observations: DataFrame) -> DataFrame:
    """Return one row per booking or cancellation. Expects deduplicated observations with non-null ``available``."""
    scrape_date = utc_date(col("scraped_at"))
    return (
        with_previous_observation(observations)
        .where(col("available") != col("previous.available"))
        .select(
            *NIGHT_KEYS,
            week_start(scrape_date).alias("week_start"),
            (~col("available")).alias("is_booking"),
            datediff("date", scrape_date).alias("lead_days"),
        )
    )


def compute_booking_lead_times(updates: DataFrame) -> DataFrame:
    """Count bookings by stay month and lead time in weeks, with the cumulative percentage booked.

    A booking first observed after the stay date has a lead time of 0 weeks.
    """
    valid_observations = to_night_observations(
        updates.where(col("available").isNotNull())
    ).distinct()
    weeks_ahead = floor(greatest("lead_days", lit(0)) / DAYS_PER_WEEK).cast("int")
    month_window = Window.partitionBy("month_start")
    cumulative_bookings = F.sum("bookings").over(
        month_window.orderBy(desc("weeks_ahead"))
    )
    return (
        detect_availability_changes(valid_observations)
        .where("is_booking")
        .groupBy(
            month_start(col("date")).alias("month_start"),
            weeks_ahead.alias("weeks_ahead"),
        )
        .agg(count("*").alias("bookings"))
        .withColumn(
            "booked_by_then_pct",
            cumulative_bookings * 100 / F.sum("bookings").over(month_window),
        )
    )


def compute_supply_changes(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Count new, delisted and relisted listings per UTC scrape month, with the net change.

    An active listing counts as relisted if its previous observation was delisted.
    """
    columns = ["id", "delisted", *RECENCY_COLUMNS]
    observations = (
        initial_listing_observations(listings)
        .unionByName(to_listing_observations(updates))
        .select(*columns)
        .distinct()
    )
    is_delisted = col("delisted")
    was_delisted = col("previous_delisted")
    return (
        with_lag(
            observations,
            ["id"],
            epoch_hour(col("scraped_at")),
            RECENCY_COLUMNS,
            "delisted",
        )
        .where(col("scraped_at").isNotNull())
        .groupBy(month_start(utc_date(col("scraped_at"))).alias("month_start"))
        .agg(
            count_if(~is_delisted & was_delisted.isNull()).alias("new_listings"),
            count_if(is_delisted & ~was_delisted).alias("delistings"),
            count_if(~is_delisted & was_delisted).alias("returns"),
        )
        .withColumn(
            "net_change", col("new_listings") - col("delistings") + col("returns")
        )
    )


def _null_recency_columns() -> list[Column]:
    return [
        lit(None).cast("timestamp").alias("scraped_at"),
        lit(None).cast("bigint").alias("update_id"),
    ]
