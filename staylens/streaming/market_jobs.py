"""Streaming jobs for review activity, weekly revenue and price recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.dates import week_start
from staylens.operators.cleaning import clean_listings
from staylens.operators.comparables import Market
from staylens.operators.pricing import compute_competitive_position, price_advice
from staylens.operators.reviews import compute_review_activity
from staylens.scratch import checkpoint
from staylens.sources.store import TableStore
from staylens.sources.tables import normalize_types
from staylens.streaming.results import ResultTable
from staylens.streaming.runner import format_batch_label, deduplicate_stream, start_job

ADVICE_TABLE = "price_advice"

REVIEW_ACTIVITY = ResultTable(
    "review_activity",
    keys=("listing_id",),
    schema="""listing_id bigint, review_count bigint, first_review date, last_review date,
        months_active double, review_frequency double""",
)
WEEKLY_REVENUE = ResultTable(
    "weekly_revenue",
    keys=("zipcode", "week_start"),
    schema="zipcode string, week_start date, listing_days bigint, revenue double",
)

_ADVICE_COLUMNS = (
    "probe_id",
    "comparable_count",
    "market_median",
    "price_percentile",
    "position",
    "recommendation",
)
_ADVICE_SCHEMA = """probe_id bigint, comparable_count bigint, market_median double,
    price_percentile double, position string, recommendation string"""


def start_review_activity(
    reviews: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a job that deduplicates reviews and updates each listing's review count and frequency."""
    activity_df = compute_review_activity(
        deduplicate_stream(reviews.select("id", "listing_id", "date"), "id")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        REVIEW_ACTIVITY.replace_rows(store, checkpoint(batch_df), batch_id)

    return start_job(REVIEW_ACTIVITY.name, activity_df, store, process_batch, every)


def current_review_activity(store: TableStore) -> DataFrame:
    """Return the current review activity for each listing."""
    return REVIEW_ACTIVITY.read(store)


def start_weekly_revenue(
    calendar: DataFrame,
    listings: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Start a job that incrementally sums listed calendar prices per zip code and week.

    Each batch is pre-aggregated by listing and week before the join to avoid skew from hot listings.
    """
    zipcodes = listings.select(col("id").alias("listing_id"), "zipcode").dropna()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        weekly_df = batch_df.groupBy(
            "listing_id", week_start(col("date")).alias("week_start")
        ).agg(count("*").alias("listing_days"), F.sum("price").alias("revenue"))
        WEEKLY_REVENUE.add_amounts(
            store, weekly_df.join(zipcodes, "listing_id").drop("listing_id"), batch_id
        )

    return start_job(
        WEEKLY_REVENUE.name,
        normalize_types(calendar).dropna(subset=["date"]),
        store,
        process_batch,
        every,
    )


def current_weekly_revenue(store: TableStore) -> DataFrame:
    """Return the current calendar row count and price total per zip code and week."""
    return WEEKLY_REVENUE.read(store)


def start_price_advice(
    probes: DataFrame, listings: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a job that writes one price recommendation per probe, based on the listings at job start."""
    market = Market(clean_listings(listings))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        advice_df = price_advice(compute_competitive_position(batch_df, market)).select(
            *_ADVICE_COLUMNS
        )
        store.append(ADVICE_TABLE, advice_df, format_batch_label(batch_id))

    return start_job(ADVICE_TABLE, probes, store, process_batch, every)


def given_price_advice(store: TableStore) -> DataFrame:
    """Return all price recommendations written so far."""
    return store.read_table(ADVICE_TABLE, _ADVICE_SCHEMA)
