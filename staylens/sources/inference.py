"""Infer the narrowest numeric type that fits all values of a string column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import trim, when

from staylens.functions.parsing import parse_number, parse_whole_number
from staylens.sources.tables import quoted

_TYPE_INFERENCE_ORDER = ("bigint", "double", "string")


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each of the string ``columns`` to ``bigint`` or ``double`` if all its trimmed values parse as that type.

    Inference scans every value in one pass, so a single non-numeric value keeps the column a string.
    An all-null column becomes ``double``.
    """
    cell = trim("cell")
    type_rank = (
        when(parse_whole_number(cell).isNotNull(), 0)
        .when(parse_number(cell).isNotNull(), 1)
        .otherwise(2)
    )
    cells = df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (place, cell)"
    ).dropna()
    max_rank_by_index = dict(cells.groupBy("place").agg(F.max(type_rank)).collect())
    types = {
        name: _TYPE_INFERENCE_ORDER[max_rank_by_index.get(index, 1)]
        for index, name in enumerate(columns)
    }

    def build_cast_expr(name: str) -> str:
        column = quoted(name)
        target_type = types.get(name, "string")
        return (
            column
            if target_type == "string"
            else f"CAST(trim({column}) AS {target_type}) AS {column}"
        )

    return df.selectExpr(*map(build_cast_expr, df.columns))
