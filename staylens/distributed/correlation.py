"""Single-pass Pearson correlations between many columns, with pairwise deletion of nulls.

MLlib's correlation cannot skip nulls, and one SQL aggregate per pair does not compile for a
thousand pairs. Each task instead reduces its rows to co-moment matrices, and Spark merges them
per column pair.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, signum, sqrt, try_divide, when

from staylens.distributed.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


class _Moments(NamedTuple):
    """Count, means, min/max and centred sums per column pair, over rows where both are non-null."""

    n: np.ndarray
    mean_a: np.ndarray
    mean_b: np.ndarray
    sum_aa: np.ndarray
    sum_bb: np.ndarray
    sum_ab: np.ndarray
    min_a: np.ndarray
    max_a: np.ndarray
    min_b: np.ndarray
    max_b: np.ndarray


def pairwise_correlations(
    df: DataFrame, left: Sequence[str], right: Sequence[str]
) -> DataFrame:
    """Return one ``(col_a, col_b, r)`` row for each pair of a ``left`` and a ``right`` column.

    ``r`` is null if either column is constant over the rows where both are non-null.
    """
    columns = list(dict.fromkeys([*left, *right]))
    schema = "col_a string, col_b string, " + ", ".join(
        f"{name} double" for name in _Moments._fields
    )
    partition_moments = df.select(*columns).mapInArrow(
        partial(_compute_partition_moments, list(left), list(right)), schema
    )

    n = col("n")
    pair_window = Window.partitionBy("col_a", "col_b")
    centred_moments = partition_moments.withColumns(
        {
            f"shift_{side}": col(f"mean_{side}")
            - F.sum(n * col(f"mean_{side}")).over(pair_window)
            / F.sum(n).over(pair_window)
            for side in "ab"
        }
    )

    def pool_comoment(first: str, second: str):
        return F.sum(
            col(f"sum_{first}{second}")
            + n * col(f"shift_{first}") * col(f"shift_{second}")
        )

    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    r = try_divide(
        pool_comoment("a", "b"), sqrt(pool_comoment("a", "a") * pool_comoment("b", "b"))
    )
    correlations = centred_moments.groupBy("col_a", "col_b").agg(
        when(both_vary, r).alias("r")
    )
    all_pairs = (
        df.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(left)).cast("array<string>")).alias("col_a"))
        .withColumn("col_b", explode(lit(list(right)).cast("array<string>")))
    )
    clamped_r = when(F.abs("r") > 1, signum("r")).otherwise(col("r"))
    return all_pairs.join(correlations, ["col_a", "col_b"], "left").withColumn(
        "r", clamped_r
    )


def _compute_partition_moments(
    left: list[str], right: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not left or not right:
        return
    empty_moments = _compute_moments(
        np.empty((0, len(left))), np.empty((0, len(right)))
    )
    moments = reduce(
        _merge,
        (_compute_moments(_to_matrix(b, left), _to_matrix(b, right)) for b in batches),
        empty_moments,
    )
    a, b = np.nonzero(moments.n)
    pair_names = {"col_a": pa.array(left).take(a), "col_b": pa.array(right).take(b)}
    yield pa.record_batch(
        {
            **pair_names,
            **{name: matrix[a, b] for name, matrix in moments._asdict().items()},
        }
    )


def _to_matrix(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """Convert the columns to a matrix of doubles, with nulls as NaN."""
    return np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False).astype(float) for name in columns]
    )


def _compute_moments(left: np.ndarray, right: np.ndarray) -> _Moments:
    """Compute pairwise moments, grouping columns by null mask so each block of pairs needs one matrix product."""
    shape = (left.shape[1], right.shape[1])
    initial_values = (0, 0, 0, 0, 0, 0, np.inf, -np.inf, np.inf, -np.inf)
    moments = _Moments(
        *[
            np.full(shape, initial_value, dtype=float)
            for initial_value in initial_values
        ]
    )
    right_groups = _group_columns_by_null_mask(right)
    for valid_a, columns_a in _group_columns_by_null_mask(left):
        for valid_b, columns_b in right_groups:
            both_valid = valid_a & valid_b
            if both_valid.any():
                block = _compute_complete_case_moments(
                    left[:, columns_a][both_valid], right[:, columns_b][both_valid]
                )
                for matrix, values in zip(moments, block, strict=True):
                    matrix[np.ix_(columns_a, columns_b)] = values
    return moments


def _group_columns_by_null_mask(
    values: np.ndarray,
) -> list[tuple[np.ndarray, list[int]]]:
    groups: dict[bytes, tuple[np.ndarray, list[int]]] = {}
    for index, valid_mask in enumerate(np.isfinite(values).T):
        groups.setdefault(valid_mask.tobytes(), (valid_mask, []))[1].append(index)
    return list(groups.values())


def _compute_complete_case_moments(a: np.ndarray, b: np.ndarray) -> _Moments:
    mean_a, mean_b = a.mean(axis=0), b.mean(axis=0)
    centred_a, centred_b = a - mean_a, b - mean_b
    return _Moments(
        n=np.array(len(a)),
        mean_a=mean_a[:, None],
        mean_b=mean_b,
        sum_aa=(centred_a**2).sum(axis=0)[:, None],
        sum_bb=(centred_b**2).sum(axis=0),
        sum_ab=centred_a.T @ centred_b,
        min_a=a.min(axis=0)[:, None],
        max_a=a.max(axis=0)[:, None],
        min_b=b.min(axis=0),
        max_b=b.max(axis=0),
    )


def _merge(first: _Moments, second: _Moments) -> _Moments:
    """Merge moments with the Chan-Golub-LeVeque update, which is numerically stable for large, low-variance values."""
    n = first.n + second.n
    second_weight = second.n / np.maximum(n, 1)
    delta_a = second.mean_a - first.mean_a
    delta_b = second.mean_b - first.mean_b
    return _Moments(
        n=n,
        mean_a=first.mean_a + delta_a * second_weight,
        mean_b=first.mean_b + delta_b * second_weight,
        sum_aa=first.sum_aa
        + second.sum_aa
        + delta_a * delta_a * first.n * second_weight,
        sum_bb=first.sum_bb
        + second.sum_bb
        + delta_b * delta_b * first.n * second_weight,
        sum_ab=first.sum_ab
        + second.sum_ab
        + delta_a * delta_b * first.n * second_weight,
        min_a=np.minimum(first.min_a, second.min_a),
        max_a=np.maximum(first.max_a, second.max_a),
        min_b=np.minimum(first.min_b, second.min_b),
        max_b=np.maximum(first.max_b, second.max_b),
    )
