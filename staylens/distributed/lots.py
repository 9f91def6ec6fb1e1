"""Pack narrow rows into arrays so that shared column values are shuffled only once per packed row."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, inline

# With any lower byte limit, Spark recomputes the Arrow batch size after every row, which dominates
# task time for narrow rows. The per-batch row limit still applies.
NARROW_ROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}


def pack_rows(df: DataFrame, packed_columns: Sequence[str]) -> DataFrame:
    """Collect ``packed_columns`` into arrays, grouping by all other columns.

    Rows are grouped only within an Arrow batch, so array size and task memory stay bounded regardless
    of data volume or key skew. ``collect_list`` would make each task buffer and sort all of its rows.
    Run the plan with ``NARROW_ROW_SETTINGS``.
    """
    group_columns = [name for name in df.columns if name not in packed_columns]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed_table = (
                pa.table(batch)
                .group_by(group_columns, use_threads=False)
                .aggregate([(name, "list") for name in packed_columns])
            )
            yield from packed_table.rename_columns(
                [*group_columns, *packed_columns]
            ).to_batches()

    return df.mapInArrow(
        pack_batches,
        df.select(
            *group_columns, *[array(name).alias(name) for name in packed_columns]
        ).schema,
    )


def unpack_rows(packed_df: DataFrame, packed_columns: Sequence[str]) -> DataFrame:
    """Explode the output of :func:`pack_rows`, preserving duplicates and nulls, with ``packed_columns`` last."""
    return packed_df.select(
        *packed_df.drop(*packed_columns).columns, inline(arrays_zip(*packed_columns))
    )
