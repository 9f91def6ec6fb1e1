"""Gradient-boosted decision trees for binary classification, trained and scored using only the DataFrame API.

Features are discretized into quantile bins, and examples with identical bins are pre-aggregated. Each tree
level then needs one aggregation, which sums gradients by node, feature and bin; only these histograms are
collected to the driver. A fitted model compiles to a single SQL expression of nested ``CASE`` clauses.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from staylens.scratch import checkpoint, checkpoint_with_metrics

_L2_PENALTY = 1.0
_MIN_GAIN = 0.5
_ROWS_PER_TASK = 50_000


@dataclass
class Tree:
    """A binary tree with root 1, where node ``n`` has children ``2n`` and ``2n + 1``. Splits are ``(feature, bin)``."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(
        self,
        split_sql: Callable[[int, int], str],
        leaf_sql: Callable[[int], str],
        node: int = 1,
    ) -> str:
        """Render the tree as SQL, using ``split_sql`` for left-branch conditions and ``leaf_sql`` for leaf values."""
        if node not in self.splits:
            return leaf_sql(node)
        left, right = (
            self.sql(split_sql, leaf_sql, child) for child in (2 * node, 2 * node + 1)
        )
        return f"CASE WHEN {split_sql(*self.splits[node])} THEN {left} ELSE {right} END"


@dataclass
class BoostedTrees:
    """A fitted model. ``edges[f][b]`` is the upper edge of bin ``b`` of feature ``f``; null and NaN exceed all edges."""

    features: Sequence[str]
    edges: list[list[float]]
    intercept: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the positive-class probability predicted from a row's feature columns."""
        return expr(
            self.sql(
                lambda feature, bin_id: f"`{self.features[feature]}` <= {self.edges[feature][bin_id]!r}D"
            )
        )

    def sql(self, split_sql: Callable[[int, int], str]) -> str:
        """Render the positive-class probability as SQL, using ``split_sql`` for left-branch conditions."""
        terms = [
            tree.sql(split_sql, lambda node, tree=tree: f"{tree.values[node]!r}D")
            for tree in self.trees
        ]
        return f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))"


def fit_boosted_trees(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    trees: int = 12,
    depth: int = 3,
    learning_rate: float = 0.5,
    num_bins: int = 16,
) -> BoostedTrees:
    """Fit boosted trees by minimizing logistic loss with Newton steps, stopping early if no split has enough gain.

    ``train_df`` is scanned twice. For empty or single-class input, the model predicts the smoothed positive rate.
    """
    percentiles = [i / num_bins for i in range(num_bins)]
    quantiles_df = train_df.select(
        [
            percentile_approx(col(name).cast("double"), percentiles)
            for name in feature_cols
        ]
    )
    edges = [
        sorted({value for value in quantiles or [] if math.isfinite(value)})
        for quantiles in quantiles_df.first()
    ]

    def bucketize(name: str, bin_edges: list[float]) -> Column:
        return sum(
            (when(col(name) <= edge, 0).otherwise(1) for edge in bin_edges), lit(0)
        )

    binned_df = train_df.groupBy(
        array(*map(bucketize, feature_cols, edges)).alias("bins")
    ).agg(count(label_col).alias("examples"), count_if(label_col).alias("positives"))
    binned_df, metrics = checkpoint_with_metrics(
        binned_df,
        size=count("*"),
        examples=F.sum("examples"),
        positives=F.sum("positives"),
    )
    binned_df = checkpoint(binned_df.coalesce(metrics["size"] // _ROWS_PER_TASK + 1))
    num_examples = metrics["examples"] or 0
    num_positives = metrics["positives"] or 0
    model = BoostedTrees(
        feature_cols,
        edges,
        math.log((num_positives + 0.5) / (num_examples - num_positives + 0.5)),
    )
    while (
        len(model.trees) < trees
        and (tree := _grow_tree(model, binned_df, depth, learning_rate)).splits
    ):
        model.trees.append(tree)
    return model


def _grow_tree(
    model: BoostedTrees, binned_df: DataFrame, depth: int, learning_rate: float
) -> Tree:
    tree = Tree()
    for level in range(depth):
        best_gains = {}
        for (node, feature), histogram in _compute_histograms(
            model, tree, binned_df, level
        ).items():
            for gain, bin_id, newton_steps in _candidate_splits(histogram):
                if gain > best_gains.get(node, _MIN_GAIN) * (1 + 1e-9):
                    best_gains[node], tree.splits[node] = gain, (feature, bin_id)
                    tree.values[2 * node], tree.values[2 * node + 1] = (
                        learning_rate * step for step in newton_steps
                    )
        if not best_gains:
            break
    return tree


def _compute_histograms(
    model: BoostedTrees, tree: Tree, binned_df: DataFrame, level: int
) -> dict[tuple[int, int], list[tuple]]:
    """Compute ``(bin, gradient, hessian)`` entries, sorted by bin, for each node and feature at a tree level."""

    def split_sql(feature: int, bin_id: int) -> str:
        return f"bins[{feature}] <= {bin_id}"

    histograms_df = (
        binned_df.selectExpr(
            "*", f"{model.sql(split_sql)} AS p", f"{tree.sql(split_sql, str)} AS node"
        )
        .where(col("node") >= 2**level)
        .select("*", posexplode("bins").alias("feature", "bin"))
        .groupBy("node", "feature", "bin")
        .agg(
            expr("sum(examples * p - positives) AS gradient"),
            expr("sum(examples * p * (1 - p)) AS hessian"),
        )
    )
    histograms = defaultdict(list)
    for node, feature, *bin_stats in sorted(histograms_df.collect()):
        histograms[node, feature].append(bin_stats)
    return histograms


def _candidate_splits(histogram: list[tuple]) -> list[tuple[float, int, list[float]]]:
    """Return the gain, bin and both children's Newton steps for a split after each bin except the last."""
    bins, gradients, hessians = zip(*histogram, strict=True)
    total_gradient = sum(gradients)
    total_hessian = sum(hessians)
    splits = []
    for bin_id, *left_sums in zip(
        bins[:-1], accumulate(gradients), accumulate(hessians), strict=False
    ):
        child_sums = [
            left_sums,
            (total_gradient - left_sums[0], total_hessian - left_sums[1]),
        ]
        gain = sum(
            g * g / (h + _L2_PENALTY) for g, h in child_sums
        ) - total_gradient**2 / (total_hessian + _L2_PENALTY)
        splits.append(
            (gain / 2, bin_id, [-g / (h + _L2_PENALTY) for g, h in child_sums])
        )
    return splits
