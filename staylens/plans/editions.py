"""Refresh the market report from incremental scrapes, keeping one edition per quarter."""

import datetime
import logging
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from staylens.functions.dates import utc_date
from staylens.operators.occupancy import SUBTOTAL_COUNT_COLUMN, preaggregate_occupancy
from staylens.plans import updates
from staylens.plans.market_report import NO_LISTINGS_MESSAGE, write_report
from staylens.plans.publishing import run_concurrently
from staylens.scratch import stored_copy
from staylens.sources.store import TableStore
from staylens.sources.tables import create_empty_df, create_small_df

log = logging.getLogger(__name__)

EDITIONS_TABLE = "editions"

_EDITIONS_SCHEMA = "quarter_start date, updates_received bigint"
_LISTINGS_SCHEMA = """id bigint, neighbourhood string, price double, price_category string, price_zscore double,
    occupancy_rate double, avg_calendar_price double, calendar_days bigint, monthly_revenue_potential double,
    neighborhood_avg_price double, neighborhood_rank double"""


class ScrapeTables(NamedTuple):
    """Typed listings and calendar tables from the initial scrape, with their subsequent updates."""

    listings: DataFrame
    listing_updates: DataFrame
    calendar: DataFrame
    calendar_updates: DataFrame


def refresh_market_report(
    scrapes: ScrapeTables, storage: TableStore, output: TableStore, top_n: int = 10
) -> DataFrame:
    """Publish an edition for each UTC quarter with updates and return the main listing columns of all editions.

    For each quarter in order, updates through quarter end are merged into ``storage``, then the
    enriched listings, overview and ranking are written; see :func:`editions`. The latest edition
    is replaced if its quarter has new updates. Earlier editions are immutable: updates backfilled
    into their quarters take effect from the latest edition onwards. If the initial listings are
    empty, nothing is merged or written.
    """
    update_counts = updates.cumulative_update_counts(
        "quarter", scrapes.listing_updates, scrapes.calendar_updates
    )
    if scrapes.listings.isEmpty():
        log.warning(NO_LISTINGS_MESSAGE)
        update_counts = {}
    opened_quarters = [
        quarter
        for quarter in update_counts
        if output.has_label(EDITIONS_TABLE, f"{quarter}-opened")
    ]
    latest_quarter = max(
        [*opened_quarters, *editions(output)], default=datetime.date.min
    )
    pending_editions = {
        quarter: count
        for quarter, count in update_counts.items()
        if quarter >= latest_quarter
        and not output.has_label(EDITIONS_TABLE, _edition_name(quarter, count))
    }
    snapshots = _iter_quarterly_snapshots(list(pending_editions), scrapes, storage)
    for quarter, count in pending_editions.items():
        if quarter not in opened_quarters:
            output.add_label(EDITIONS_TABLE, f"{quarter}-opened")
        listings, nights = next(snapshots)
        write_report(
            listings, nights, None, _edition_store(output, quarter, count), top_n
        )
        entry = create_small_df(output.spark, [(quarter, count)], _EDITIONS_SCHEMA)
        output.append(EDITIONS_TABLE, entry, _edition_name(quarter, count))

    columns = StructType.fromDDL(_LISTINGS_SCHEMA).names
    tables = [
        store.read_table("enrich_listings").select(lit(start), *columns)
        for start, store in editions(output).items()
    ]
    return reduce(
        DataFrame.union,
        tables,
        create_empty_df(output.spark, f"quarter_start date, {_LISTINGS_SCHEMA}"),
    )


def editions(output: TableStore) -> dict[datetime.date, TableStore]:
    """Return the table store of each quarter's latest complete edition, keyed by quarter start date."""
    published = (
        output.read_table(EDITIONS_TABLE, _EDITIONS_SCHEMA)
        .groupBy("quarter_start")
        .max("updates_received")
    )
    return {
        quarter: _edition_store(output, quarter, count)
        for quarter, count in sorted(published.collect())
    }


def _iter_quarterly_snapshots(
    quarters: Sequence[datetime.date], scrapes: ScrapeTables, storage: TableStore
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield quarter-end snapshots of the listings and nights, merging each quarter's updates lazily.

    Nights without updates are identical in every quarter. When several quarters share them, they
    are pre-aggregated once, so each quarter reads only those subtotals and the changing nights.
    """
    periods = {
        "listings": updates.summarize_delivery_periods(
            scrapes.listing_updates, "quarter"
        ),
        "nights": updates.summarize_delivery_periods(
            scrapes.calendar_updates, "quarter"
        ),
    }
    calendar_split = None
    for quarter in quarters:
        listings, nights = _build_quarter_end_snapshot(
            quarter, scrapes, periods, storage
        )
        if calendar_split is None and quarter != quarters[-1]:
            calendar_split = _split_changing_and_static_nights(
                quarter, scrapes.calendar_updates, periods["nights"], storage
            )
        if calendar_split is not None:
            changing, static_subtotals = calendar_split
            current = (
                updates.get_calendar_table(storage)
                .with_changes(changing)
                .withColumn(SUBTOTAL_COUNT_COLUMN, lit(1))
            )
            nights = static_subtotals.union(current.select(*static_subtotals.columns))
        yield listings, nights


def _build_quarter_end_snapshot(
    quarter: datetime.date,
    scrapes: ScrapeTables,
    periods: Mapping[str, Sequence[Row]],
    storage: TableStore,
) -> tuple[DataFrame, DataFrame]:
    merges = {
        "listings": partial(
            updates.upsert_listings, scrapes.listings, scrapes.listing_updates
        ),
        "nights": partial(
            updates.merge_calendar_updates, scrapes.calendar, scrapes.calendar_updates
        ),
    }
    end_date = _quarter_end(quarter)
    periods_to_date = {
        name: [period for period in periods[name] if period.start <= quarter]
        for name in merges
    }
    steps = {
        name: partial(merge, storage, "quarter", end_date, periods_to_date[name])
        for name, merge in merges.items()
    }
    snapshot = run_concurrently(storage.spark, steps)
    return (
        stored_copy(snapshot["listings"].drop("last_update_id"))[0],
        snapshot["nights"],
    )


def _split_changing_and_static_nights(
    quarter: datetime.date,
    calendar_updates: DataFrame,
    periods: Sequence[Row],
    storage: TableStore,
) -> tuple[DataFrame, DataFrame] | None:
    """Materialize the nights that may be updated and subtotals of the rest. Return None if too many change."""
    future_updates = calendar_updates.where(
        utc_date(col("received_at")) > _quarter_end(quarter)
    )
    update_count = sum(period.row_count for period in periods if period.start > quarter)
    calendar_split = updates.get_calendar_table(storage).split_ahead(
        future_updates, update_count
    )
    if calendar_split is None:
        return None
    changing, static = calendar_split
    return stored_copy(changing)[0], stored_copy(preaggregate_occupancy(static))[0]


def _quarter_end(quarter: datetime.date) -> datetime.date:
    return (quarter + datetime.timedelta(days=92)).replace(day=1) - datetime.timedelta(
        days=1
    )


def _edition_store(
    output: TableStore, quarter: datetime.date, updates_received: int
) -> TableStore:
    return TableStore(
        output.spark,
        f"{output.root}/edition-{_edition_name(quarter, updates_received)}",
    )


def _edition_name(quarter: datetime.date, updates_received: int) -> str:
    return f"{quarter}-after-{updates_received}-updates"
