"""Shared helpers for the publishing jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from staylens.functions.measures import sum_or_zero
from staylens.operators.columns import with_missing_as_null
from staylens.sources.store import TableStore
from staylens.sources.tables import create_empty_df

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent steps as concurrent Spark jobs, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}


def write_tables(store: TableStore, tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Overwrite each table, even if its DataFrame is empty, and return the row counts."""
    write_steps = {
        name: partial(store.write_table, name, df, allow_empty=True)
        for name, df in tables.items()
    }
    return run_concurrently(store.spark, write_steps)


def compute_control_totals(
    store: TableStore, control_columns: Mapping[str, str]
) -> DataFrame:
    """Read each table back and return its row count and the sum of its control column."""
    totals = [
        with_missing_as_null(store.read_table(name), **{column: "double"}).agg(
            lit(name), count("*"), sum_or_zero(column).cast("double")
        )
        for name, column in control_columns.items()
    ]
    empty_df = create_empty_df(
        store.spark, "table_name string, row_count bigint, control_total double"
    )
    return reduce(DataFrame.union, totals, empty_df)
