"""Shared model fitting utilities."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from staylens.distributed.joins import skew_join, salted_join

HOLDOUT_MODULUS = 5


def split_label(target: Column, missing_target_label: str) -> Column:
    """Label every fifth id ``test`` and the rest ``train``. Null targets get ``missing_target_label``."""
    return (
        when(target.isNull(), missing_target_label)
        .when(col("id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )


def demean_by_group(
    df: DataFrame, key: str, columns: Sequence[str], spread_by: str | None = None
) -> DataFrame:
    """Subtract each group's means, which removes group fixed effects from a linear fit.

    If ``key`` may be skewed, set ``spread_by`` to a column that varies within each group to salt the join.
    """
    means = df.groupBy(key).agg(*[avg(name).alias(f"mean_{name}") for name in columns])
    joined = (
        salted_join(df, means, key, spread_by)
        if spread_by
        else skew_join(df, means, [key])
    )
    return joined.selectExpr(*[f"{name} - mean_{name} AS {name}" for name in columns])


def fit_ridge(
    df: DataFrame, terms: Sequence[str], target: str, penalty: float
) -> dict[str, float]:
    """Fit a ridge regression with the given L2 ``penalty`` and no intercept, and return its coefficients.

    Spark computes the Gram matrix in one pass; only that small system is solved on the driver.
    Returns an empty dict for empty input.
    """
    columns = [*terms, target]
    upper_indices = np.triu_indices(len(columns))
    sums = df.selectExpr(
        *[
            f"sum({columns[i]} * {columns[j]})"
            for i, j in zip(*upper_indices, strict=True)
        ]
    ).first()
    if sums[0] is None:
        return {}
    gram = np.zeros((len(columns), len(columns)))
    gram[upper_indices] = gram.T[upper_indices] = sums
    coefficients = np.linalg.solve(
        gram[:-1, :-1] + penalty * np.eye(len(terms)), gram[:-1, -1]
    )
    return dict(zip(terms, coefficients.tolist(), strict=True))


def linear_predictor(coefficients: Mapping[str, float]) -> Column:
    """Return the sum of the named columns weighted by their coefficients."""
    return sum((col(name) * value for name, value in coefficients.items()), lit(0.0))


def shrunken_mean(column: str, prior_count: float) -> Column:
    """Return the mean shrunk toward 0 by ``prior_count`` pseudo-observations, to regularise small groups."""
    return F.sum(column) / (count(column) + prior_count)
