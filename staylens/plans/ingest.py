"""Ingest a delivery of CSV files into the listings, calendar and reviews tables."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_format,
    lit,
    trunc,
)

from staylens.functions.measures import sum_or_zero
from staylens.operators.dictionary import COLUMN_PROFILE_SCHEMA, describe_columns
from staylens.plans.publishing import run_concurrently
from staylens.sources.delivery import DATASETS, Delivery, LoadResult, write_issues
from staylens.sources.schemas import CALENDAR, REQUIRED_LISTING_COLUMNS
from staylens.sources.store import TableStore
from staylens.sources.tables import create_empty_df, normalize_types

log = logging.getLogger(__name__)

ISSUES_TABLE = "ingest_issues"

_ISSUES_SCHEMA = "dataset string, file string, issue string, detail string"


def ingest_tables(
    delivery: Delivery, store: TableStore, datasets: Sequence[str] = DATASETS
) -> DataFrame:
    """Overwrite the tables for ``datasets`` and return ``(table_name, row_count)`` as read back from the store.

    Listings files missing a required column are skipped. A dataset with no valid records keeps its
    existing table and is omitted from the result. Skipped files, rejected records and unparseable prices
    replace those datasets' previous entries in ``ingest_issues``, and their counts are logged.
    """
    spark = store.spark
    loads = run_concurrently(
        spark,
        {name: partial(_load_dataset, delivery, name, store) for name in datasets},
    )
    record_issues(loads, store)
    row_counts = [
        store.read_table(name).agg(lit(name), count("*"))
        for name in loads
        if loads[name].row_count
    ]
    return reduce(
        DataFrame.union,
        row_counts,
        create_empty_df(spark, "table_name string, row_count bigint"),
    )


def record_issues(loads: Mapping[str, LoadResult], store: TableStore) -> None:
    """Replace the stored issues for the loaded datasets, preserving those of other datasets."""
    retained = store.read_table(ISSUES_TABLE, _ISSUES_SCHEMA).where(
        ~col("dataset").isin(*loads)
    )
    write_issues(
        reduce(
            DataFrame.unionByName, [load.issues for load in loads.values()], retained
        ),
        store,
        ISSUES_TABLE,
    )


def build_data_dictionary(store: TableStore) -> DataFrame:
    """Profile every column of the stored datasets, reading through the catalog if the store has a database."""
    names = [name for name in DATASETS if store.parts(name)]
    tables = [
        (
            store.spark.table(store.sql_name(name))
            if store.database
            else store.read_table(name)
        )
        for name in names
    ]
    profiles = [
        describe_columns(table).select(lit(name), "*")
        for name, table in zip(names, tables, strict=True)
    ]
    return reduce(
        DataFrame.union,
        profiles,
        create_empty_df(store.spark, f"table_name string, {COLUMN_PROFILE_SCHEMA}"),
    )


def replace_calendar(calendar: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the calendar table unless the typed input is empty, and return its monthly control totals."""
    log.info("Stored %d calendar rows.", store.write_table("calendar", calendar))
    return compute_monthly_control_totals(
        normalize_types(store.read_table("calendar", CALENDAR))
    )


def compute_monthly_control_totals(calendar: DataFrame) -> DataFrame:
    """Compute total, available and booked row counts and the price sum per month, for reconciliation."""
    month = coalesce(date_format("month_start", "yyyy-MM"), lit("undated"))
    return (
        calendar.groupBy(trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            count_if("available").alias("open_rows"),
            count_if(~col("available")).alias("booked_rows"),
            sum_or_zero("price").alias("price_total"),
        )
        .select(
            month.alias("month"), "row_count", "open_rows", "booked_rows", "price_total"
        )
    )


def _load_dataset(delivery: Delivery, name: str, store: TableStore) -> LoadResult:
    dataset = delivery.dataset(
        name, REQUIRED_LISTING_COLUMNS if name == "listings" else ()
    )
    result = dataset.load(store, dataset.named_columns())
    if not result.row_count:
        log.warning(
            "The delivery has no usable %s; the stored table stays as it is.", name
        )
    return result
