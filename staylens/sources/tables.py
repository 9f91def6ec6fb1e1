"""Read scraped tables from a directory containing one ``<table>.parquet`` per table."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylens.functions.parsing import nan_to_null, parse_availability, parse_price
from staylens.sources import schemas


def table_path(data_dir: str, table: str) -> str:
    """Return the table's path, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read the given columns (all by default) of a raw table using its declared schema.

    When reading all listing columns, the schema is inferred from the files because it varies between scrapes.
    """
    path = table_path(data_dir, table)
    types = schemas.column_types(table)
    if table == "listings" and not columns:
        return spark.read.parquet(path)
    return spark.read.schema(
        ", ".join(f"{name} {types[name]}" for name in columns or types)
    ).parquet(path)


def read_typed(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read a table with :func:`read_raw` and convert its columns to the types the operators expect."""
    return normalize_types(read_raw(spark, data_dir, table, *columns))


def normalize_types(df: DataFrame) -> DataFrame:
    """Convert ``price`` to double, the ``available`` and ``booked`` flags to boolean, and NaN to null.

    Columns that already have the target type are not parsed again, so this is idempotent.
    """
    conversions = {
        name: nan_to_null(col(quoted(name)))
        for name, dtype in df.dtypes
        if dtype in ("double", "float")
    }
    flag_columns = [
        name for name in ("available", "booked") if (name, "string") in df.dtypes
    ]
    conversions |= {name: parse_availability(col(name)) for name in flag_columns}
    return with_numeric_price(df.withColumns(conversions) if conversions else df)


def with_numeric_price(df: DataFrame) -> DataFrame:
    """Convert ``price`` to double if present, leaving all other columns unchanged."""
    dtype = dict(df.dtypes).get("price", "double")
    price = col("price")
    if dtype == "double":
        return df
    return df.withColumn(
        "price", parse_price(price) if dtype == "string" else price.cast("double")
    )


def quoted(name: str) -> str:
    """Quote an identifier so that it is safe to select even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    return (
        spark.range(1)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as coefficients, using Arrow to avoid a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
