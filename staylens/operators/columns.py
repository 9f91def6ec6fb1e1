"""Inspect, add and join columns. Schemas vary between scrapes, so operators use the columns available."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from staylens.distributed.joins import skew_join


def has_columns(rows: DataFrame, *names: str) -> bool:
    """Return whether the DataFrame has all of the given columns."""
    return set(names) <= set(rows.columns)


def existing_columns(rows: DataFrame, *names: str) -> list[str]:
    """Return the given column names that exist in the DataFrame."""
    return [name for name in names if name in rows.columns]


def with_missing_as_null(rows: DataFrame, **types: str) -> DataFrame:
    """Add each named column that is missing from the DataFrame, as nulls of the given type."""
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in types.items()
        if name not in rows.columns
    }
    return rows.withColumns(missing) if missing else rows


def numeric_columns(rows: DataFrame) -> list[str]:
    """Return the names of the numeric columns, which exclude booleans and dates."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def join_neighbourhood(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``neighbourhood`` by joining on ``listing_id``, dropping rows with no matching listing."""
    return skew_join(
        rows,
        listings.select(col("id").alias("listing_id"), "neighbourhood"),
        ["listing_id"],
        "inner",
    )
