"""Incrementally update the stored listings, calendar and neighbourhood ranking from later scrapes.

With ``through``, a job uses only the updates received on or before that UTC date. To avoid an extra
scan, pass the :func:`summarize_delivery_periods` result for those updates to a merge as ``periods``.
"""

import datetime
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
    xxhash64,
)

from staylens.functions.dates import utc_date
from staylens.operators import sightings
from staylens.operators.sightings import (
    LISTING_STATE_COLUMNS,
    NIGHT_KEYS,
    RECENCY_COLUMNS,
)
from staylens.sources.keyed_table import KeyedTable
from staylens.sources.store import TableStore
from staylens.sources.tables import create_small_df

LISTINGS_TABLE = "current_listings"
CALENDAR_TABLE = "current_calendar"
RANKING_TABLE = "neighbourhood_ranking"

_RANKING_SCHEMA = """month_start date, neighbourhood string, listing_count bigint, avg_price double,
    rank double, updates_received bigint"""


def upsert_listings(
    listings: DataFrame,
    updates: DataFrame,
    store: TableStore,
    period: str = "quarter",
    through: datetime.date | None = None,
    periods: Sequence[Row] | None = None,
) -> DataFrame:
    """Upsert listing updates into the stored table, one delivery per ``period``, and return the active listings.

    ``listings`` initialises the table on the first run. A delisted listing is kept as a tombstone,
    so that an older, late-arriving observation cannot reinsert it.
    """
    table = KeyedTable(store, LISTINGS_TABLE, ["id"], RECENCY_COLUMNS)
    table.start(sightings.initial_listing_observations(listings))
    for label, delivery in iter_deliveries(
        _filter_received_through(updates, through), period, periods
    ):
        table.merge(sightings.to_listing_observations(delivery), label)
    active_listings = table.read().where(~col("delisted"))
    return active_listings.select(
        "id", *LISTING_STATE_COLUMNS, col("update_id").alias("last_update_id")
    )


def merge_calendar_updates(
    calendar: DataFrame,
    updates: DataFrame,
    store: TableStore,
    period: str = "quarter",
    through: datetime.date | None = None,
    periods: Sequence[Row] | None = None,
) -> DataFrame:
    """Upsert calendar updates into the stored calendar, one delivery per ``period``, and return it.

    ``calendar`` initialises the table on the first run, deduplicated by listing and date.
    """
    table = get_calendar_table(store)
    table.start(sightings.initial_night_observations(calendar))
    for label, delivery in iter_deliveries(
        _filter_received_through(updates, through), period, periods
    ):
        table.merge(sightings.to_night_observations(delivery), label)
    return table.read().select(
        *NIGHT_KEYS, "available", "price", col("update_id").alias("last_update_id")
    )


def get_calendar_table(store: TableStore) -> KeyedTable:
    """Return the calendar table maintained by :func:`merge_calendar_updates`."""
    return KeyedTable(store, CALENDAR_TABLE, NIGHT_KEYS, RECENCY_COLUMNS)


def refresh_neighbourhood_ranking(
    listings: DataFrame,
    updates: DataFrame,
    store: TableStore,
    through: datetime.date | None = None,
) -> DataFrame:
    """Store the ranking of each month that has new deliveries, and return the rankings for all months.

    New months are appended. Each is stored with its cumulative update count, and is recomputed
    only if that count has grown: after a mid-month run, or after a backfill.
    """
    updates = _filter_received_through(updates, through)
    received_counts = cumulative_update_counts("month", updates)
    stored_ranking = store.read_table(RANKING_TABLE, _RANKING_SCHEMA)
    stored_counts = dict(
        stored_ranking.groupBy("month_start").max("updates_received").collect()
    )
    pending_counts = {
        month: count
        for month, count in received_counts.items()
        if count > stored_counts.get(month, 0)
    }
    if pending_counts:
        pending_counts_df = create_small_df(
            store.spark,
            pending_counts.items(),
            "month_start date, updates_received bigint",
        )
        ranking = sightings.rank_neighbourhoods_by_month(
            listings, updates, list(pending_counts)
        )
        ranking = ranking.join(broadcast(pending_counts_df), "month_start")
        if pending_counts.keys() & stored_counts.keys():
            unchanged_ranking = stored_ranking.where(
                ~col("month_start").isin(*pending_counts)
            )
            store.write_table(
                RANKING_TABLE, ranking.unionByName(unchanged_ranking), allow_empty=True
            )
        else:
            store.append(
                RANKING_TABLE,
                ranking,
                f"{max(pending_counts)}-after-{max(pending_counts.values())}-updates",
            )
    return store.read_table(RANKING_TABLE, _RANKING_SCHEMA).drop("updates_received")


def cumulative_update_counts(
    period: str, *tables: DataFrame
) -> dict[datetime.date, int]:
    """Map the start date of each UTC period with a delivery to its cumulative update count, in date order."""
    period_starts = [
        table.select(trunc(utc_date(col("received_at")), period).alias("start"))
        for table in tables
    ]
    counts = dict(
        sorted(
            reduce(DataFrame.union, period_starts).groupBy("start").count().collect()
        )
    )
    return dict(zip(counts, accumulate(counts.values()), strict=True))


def iter_deliveries(
    updates: DataFrame, period: str, periods: Sequence[Row] | None = None
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(label, updates)`` for each UTC week, month, quarter or year of ``received_at``, oldest first.

    A delivery's label includes a fingerprint of its rows, so merges skip an already merged
    delivery but reprocess a period that has gained rows since.
    """
    periods = (
        summarize_delivery_periods(updates, period) if periods is None else periods
    )
    for start, earliest, latest, fingerprint, _ in periods:
        if start is None:
            raise ValueError(f"Cannot split updates by {period!r} of received_at.")
        in_period = col("received_at").between(
            timestamp_micros(lit(earliest)), timestamp_micros(lit(latest))
        )
        yield f"{start}-{fingerprint}", updates.where(in_period)


def summarize_delivery_periods(updates: DataFrame, period: str) -> list[Row]:
    """Return each delivery period's ``start``, min and max ``received_at``, fingerprint and ``row_count``."""
    periods = updates.groupBy(
        trunc(utc_date(col("received_at")), period).alias("start")
    ).agg(
        F.min(unix_micros("received_at")).alias("earliest"),
        F.max(unix_micros("received_at")).alias("latest"),
        F.hex(
            xxhash64(F.count("*"), bit_xor(xxhash64("update_id")), F.max("update_id"))
        ).alias("fingerprint"),
        F.count("*").alias("row_count"),
    )
    return sorted(periods.collect())


def _filter_received_through(
    updates: DataFrame, cutoff_date: datetime.date | None
) -> DataFrame:
    return (
        updates
        if cutoff_date is None
        else updates.where(utc_date(col("received_at")) <= cutoff_date)
    )
