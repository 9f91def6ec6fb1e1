"""Helpers for running NumPy linear algebra inside Spark tasks."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch of ``df`` and sum the resulting arrays of the given ``shape``."""
    return sum_over_partitions(
        df, lambda batches: sum(map(batch_fn, batches), np.zeros(shape)), shape
    )


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's Arrow batches and sum the resulting arrays of the given ``shape``.

    The element-wise sum runs in Spark, so the driver collects only one array's worth of data
    regardless of the number of partitions.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = partition_fn(batches).ravel()
        nonzero_indices = np.flatnonzero(values)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": values[nonzero_indices]}
        )

    partial_sums_df = df.mapInArrow(compute_partial_sums, "cell bigint, amount double")
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    )
    result = np.zeros(shape)
    result.flat[totals["cell"].to_numpy()] = totals["amount"].to_numpy()
    return result
