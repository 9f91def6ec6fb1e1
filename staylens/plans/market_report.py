"""Main job that publishes the enriched listings, market overview and neighbourhood ranking."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from staylens.distributed.joins import with_scalar_columns
from staylens.operators.columns import with_missing_as_null
from staylens.operators.enrichment import enrich_wide_listings
from staylens.operators.market import market_overview, top_neighbourhoods
from staylens.plans.chart_tables import publish_chart_tables
from staylens.plans.ingest import record_issues
from staylens.plans.publishing import (
    compute_control_totals,
    run_concurrently,
    write_tables,
)
from staylens.sources.delivery import DATASETS, Delivery, LoadResult
from staylens.sources.store import TableStore
from staylens.sources.tables import create_empty_df

log = logging.getLogger(__name__)

# Maps each published table to the column summed for its control total.
CONTROL_COLUMNS = {
    "enrich_listings": "monthly_revenue_potential",
    "market_overview": "avg_occupancy",
    "top_neighbourhoods": "avg_price",
}

# Calendar and review columns used by the analysis. Missing columns are treated as null.
ANALYSED_COLUMNS = {
    "calendar": {
        "listing_id": "bigint",
        "date": "date",
        "available": "boolean",
        "price": "double",
    },
    "reviews": {"listing_id": "bigint", "id": "bigint", "date": "date"},
}
NO_LISTINGS_MESSAGE = "There are no listings to analyse; nothing was written."

_RUN_SCHEMA = """
    neighbourhood string, rank double, avg_price double, listing_count bigint, avg_occupancy double,
    listings_loaded bigint, calendar_loaded bigint, reviews_loaded bigint, total_listings bigint,
    market_avg_price double, market_median_price double, most_common_room_type string
"""


def publish_market_tables(
    listings: DataFrame,
    calendar: DataFrame | None,
    reviews: DataFrame | None,
    store: TableStore,
    top_n: int = 10,
) -> DataFrame:
    """Analyse the typed inputs, overwrite the three report tables and return their control totals.

    Without a calendar, the overview derives occupancy from the listings' reported availability.
    """
    if listings.isEmpty():
        log.warning(NO_LISTINGS_MESSAGE)
        return compute_control_totals(store, {})
    write_report(listings, calendar, reviews, store, top_n)
    return compute_control_totals(store, CONTROL_COLUMNS)


def run_market_analysis(
    delivery: Delivery, store: TableStore, top_n: int = 10, export_charts: bool = False
) -> DataFrame:
    """Build the report tables from CSV files and return the ranking with market-level metrics.

    Files are read even if they have missing columns. They are parsed once and staged as Parquet in
    the shared scratch directory, because the analysis scans the listings several times. Rejected
    records and unparseable prices are written to the ``ingest_issues`` table.
    """
    spark = store.spark
    staging = TableStore.in_scratch(spark)

    def stage_dataset(name: str) -> LoadResult:
        dataset = delivery.dataset(name)
        return dataset.load(
            staging, list(ANALYSED_COLUMNS.get(name) or dataset.all_columns())
        )

    loads = run_concurrently(
        spark, {name: partial(stage_dataset, name) for name in DATASETS}
    )
    row_counts = {name: load.row_count for name, load in loads.items()}
    log.info("Loaded rows: %s", row_counts)
    if not row_counts["listings"]:
        log.warning(NO_LISTINGS_MESSAGE)
        return create_empty_df(spark, _RUN_SCHEMA)

    report_step = partial(
        write_report, *map(staging.read_if_stored, DATASETS), store, top_n
    )
    run_concurrently(
        spark, {"report": report_step, "issues": partial(record_issues, loads, store)}
    )
    if export_charts:
        publish_chart_tables(store.read_table("enrich_listings"), store)

    market_metrics = store.read_table("market_overview").select(
        *[
            lit(count).cast("bigint").alias(f"{name}_loaded")
            for name, count in row_counts.items()
        ],
        "total_listings",
        col("avg_price").alias("market_avg_price"),
        col("median_price").alias("market_median_price"),
        "most_common_room_type",
    )
    ranking = with_missing_as_null(
        store.read_table("top_neighbourhoods"), avg_occupancy="double"
    )
    ranking_summary = ranking.select(
        "neighbourhood", "rank", "avg_price", "listing_count", "avg_occupancy"
    )
    return with_scalar_columns(ranking_summary, market_metrics).orderBy(
        "rank", "neighbourhood"
    )


def write_report(
    listings: DataFrame,
    calendar: DataFrame | None,
    reviews: DataFrame | None,
    store: TableStore,
    top_n: int,
) -> None:
    """Overwrite the three report tables. Summaries read the enriched table, so the calendar is aggregated once."""
    if calendar is not None:
        calendar = with_missing_as_null(calendar, **ANALYSED_COLUMNS["calendar"])
    if reviews is not None:
        reviews = with_missing_as_null(reviews, **ANALYSED_COLUMNS["reviews"])
    row_count = store.write_table(
        "enrich_listings",
        enrich_wide_listings(listings, calendar, reviews),
        allow_empty=True,
    )
    log.info("Cleaned and enriched %d listings.", row_count)
    enriched = store.read_table("enrich_listings")
    write_tables(
        store,
        {
            "market_overview": market_overview(enriched),
            "top_neighbourhoods": top_neighbourhoods(enriched, top_n),
        },
    )
