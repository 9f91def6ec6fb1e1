"""Profile the columns of any DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from staylens.operators.columns import numeric_columns
from staylens.sources.tables import quoted, create_small_df

COLUMN_PROFILE_SCHEMA = """column_name string, data_type string, row_count bigint, null_count bigint,
    distinct_count bigint, min_value double, max_value double"""


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column: data type, row, null and exact distinct counts, and numeric min and max.

    All columns are grouped by value in a single scan, so no one task receives all of a column's values.
    """
    numeric_names = numeric_columns(df)

    def build_value_sql(name: str, dtype: str) -> str:
        # Long ids lose precision as doubles, while 0.0 and -0.0 compare equal only as numbers.
        text = "NULL" if dtype in ("double", "float") else quoted(name)
        return f"struct(string({text}) AS text, double({quoted(name) if name in numeric_names else 'NULL'}) AS number)"

    values_sql = ", ".join(build_value_sql(*field) for field in df.dtypes)
    unpivoted = df.selectExpr(f"posexplode(array({values_sql})) AS (place, cell)")
    is_null = col("text").isNull() & col("number").isNull()
    column_stats = (
        unpivoted.groupBy("place", "cell.text", "cell.number")
        .count()
        .groupBy("place")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )
    fields = [(index, *field) for index, field in enumerate(df.dtypes)]
    column_metadata = create_small_df(
        df.sparkSession, fields, "place int, column_name string, data_type string"
    )
    return (
        column_metadata.join(column_stats, "place", "left")
        .drop("place")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
    )
