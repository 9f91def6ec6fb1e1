"""Rebuild the dashboard's extract and its five sheets."""

import datetime
import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from staylens.distributed.lots import NARROW_ROW_SETTINGS
from staylens.operators import dashboard
from staylens.operators.columns import with_missing_as_null
from staylens.plans.market_report import ANALYSED_COLUMNS
from staylens.plans.publishing import write_tables
from staylens.scratch import checkpoint
from staylens.session import default_settings
from staylens.sources.store import TableStore
from staylens.sources.tables import create_empty_df

log = logging.getLogger(__name__)

EXTRACT_TABLE = "listing_days"

_LISTING_TYPES = {
    "neighbourhood": "string",
    "zipcode": "string",
    "room_type": "string",
    "bedrooms": "bigint",
    "price": "double",
}


def refresh_dashboard_tables(
    listings: DataFrame,
    calendar: DataFrame,
    store: TableStore,
    zipcodes: Sequence[str] = dashboard.MAP_ZIPCODES,
    first_week: datetime.date = dashboard.FIRST_WEEK,
    last_week: datetime.date = dashboard.LAST_WEEK,
) -> DataFrame:
    """Overwrite the extract and sheet tables, and return every sheet row as ``(sheet, label, measure)``.

    All sheets are built from the stored extract to keep them consistent. Missing input columns
    are treated as null. An empty extract indicates a missing input, so the existing tables are
    left unchanged and an empty DataFrame is returned.
    """
    listings = with_missing_as_null(listings, **_LISTING_TYPES)
    calendar = with_missing_as_null(calendar, **ANALYSED_COLUMNS["calendar"])
    with default_settings(store.spark, NARROW_ROW_SETTINGS):
        rows_written = store.write_table(
            EXTRACT_TABLE, dashboard.listing_days(listings, calendar, in_lots=True)
        )
    if not rows_written:
        log.warning(
            "No calendar row belongs to a listing; the dashboard's tables stay as they are."
        )
        return create_empty_df(
            store.spark, "sheet string, label string, measure double"
        )
    extract = store.read_table(EXTRACT_TABLE)
    day_counts = checkpoint(
        extract.groupBy("id", "zipcode", "bedrooms", "price").agg(
            count("*").alias("days")
        )
    )
    calendar_prices = extract.select("date", col("calendar_price").alias("price"))
    sheets = {
        "price_by_zipcode": dashboard.price_by_zipcode(day_counts),
        "price_by_selected_zipcodes": dashboard.price_by_selected_zipcodes(
            day_counts, zipcodes
        ),
        "weekly_calendar_revenue": dashboard.weekly_revenue(
            calendar_prices, [], first_week, last_week
        ),
        "price_by_bedrooms": dashboard.price_by_bedrooms(day_counts),
        "listings_by_bedrooms": dashboard.listings_by_bedrooms(day_counts),
    }
    write_tables(store, sheets)
    return reduce(
        DataFrame.unionByName,
        [_as_sheet_rows(name, store.read_table(name)) for name in sheets],
    )


def _as_sheet_rows(name: str, sheet: DataFrame) -> DataFrame:
    key_column, measure_column = sheet.columns
    return sheet.select(
        lit(name).alias("sheet"),
        col(key_column).cast("string").alias("label"),
        col(measure_column).cast("double").alias("measure"),
    )
