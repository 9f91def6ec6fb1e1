"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Each query visits
leaves in best-bin-first order. The number of visits is calibrated: a sample of queries is answered by
brute force, and the number is increased until it reaches the target recall on that ground truth. Well
clustered vectors need few visits; unstructured vectors automatically get many more.

Queries are shuffled to their leaves, so neither side is broadcast. A leaf with many vectors or queries
is split into tiles of bounded size, and each tile is one matrix product.
"""

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from staylens.distributed.joins import skew_join, materialize_lookup_table
from staylens.distributed.tasks import register_pickle_by_value
from staylens.llm.arrays import iter_blocks, concat_ranges
from staylens.llm.documents import deterministic_uniform
from staylens.llm.kmeans_tree import KMeansTree
from staylens.scratch import stored_copy
from staylens.sources.tables import create_empty_df

register_pickle_by_value(__name__)

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double, leaf bigint"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double, leaf_visits int, calibrated_recall double"
_CELLS_IN_MEMORY = 2**21
# Leaves hold sqrt(this * vector count) vectors each, as routing a query to a leaf costs more than one comparison.
_VISIT_COST = 4
_SAMPLES_PER_LEAF = 8
# A matrix product has rounding error, so candidates this close to the top-k threshold are also rescored.
_ROUNDING_TOLERANCE = 1e-12


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    target_recall: float = 0.95,
    *,
    max_sample: int = 50_000,
    calibration_queries: int = 256,
    branching: int = 32,
    tile_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score``.

    Both inputs have ``vec_id`` and ``embedding``. A query never matches its own id and gets all other
    vectors if there are fewer than ``k``. Ties go to the smaller id. Every row also includes the
    calibrated ``leaf_visits`` and the resulting ``calibrated_recall``, measured against brute force.

    The tree is fitted on at most ``max_sample`` vectors. Rows are dropped if their id is null, or if
    their vector is null, zero, has a null or non-finite component, or does not have the most common
    dimension. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    Other columns are ignored regardless of their names. If either input is empty, so is the result.
    """
    if k < 1 or not 0 < target_recall <= 1:
        raise ValueError("k must be positive, and the recall above 0 and at most 1.")
    vectors, _ = stored_copy(_select_valid_vectors(vectors))
    most_common = (
        vectors.groupBy(size("embedding").alias("width"))
        .count()
        .orderBy(desc("count"), "width")
        .first()
    )
    dim, count = most_common or (0, 0)
    queries, query_count = stored_copy(
        _select_valid_vectors(queries).where(size("embedding") == dim)
    )
    if not query_count:
        return create_empty_df(vectors.sparkSession, _RESULT_SCHEMA)

    vectors = vectors.where(size("embedding") == dim)
    sample = (
        _Vectors.of(_sample_vectors(vectors, count, max_sample, seed))
        .unit()
        .astype(np.float32)
    )
    tree = KMeansTree(
        sample,
        max(_SAMPLES_PER_LEAF, len(sample) / math.sqrt(count / _VISIT_COST)),
        branching,
        seed,
    )
    index, leaf_sizes = _assign_leaves(vectors, tree)
    query_sample = _Vectors.of(
        _sample_vectors(queries, query_count, calibration_queries, seed)
    )
    visits, calibrated_recall = _calibrate(tree, index, query_sample, k, target_recall)

    def search_tile(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
        return _exact_knn(_Vectors.of(query_rows), index_rows, k)

    tiled_queries, tiled_index = _assign_tiles(
        _route_queries(queries, tree, leaf_sizes, visits, k), index, tile_rows
    )
    tile_key = ("leaf", "row", "column")
    candidates = (
        tiled_queries.groupBy(*tile_key)
        .cogroup(tiled_index.groupBy(*tile_key))
        .applyInArrow(search_tile, _CANDIDATE_SCHEMA)
    )
    calibration_cols = [
        lit(visits).alias("leaf_visits"),
        lit(calibrated_recall).alias("calibrated_recall"),
    ]
    return _select_top_k(candidates, k).select(
        "query_id", "rank", "vec_id", "score", *calibration_cols
    )


class _Vectors(NamedTuple):
    """Double-precision vectors, each scaled by a power of two to avoid overflow without changing cosines."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "_Vectors":
        rows = pa.table(rows)
        flat_values = (
            rows["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
        )
        values = flat_values.reshape(len(rows), len(flat_values) // max(1, len(rows)))
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, initial=0, keepdims=True))[1]
        )
        return cls(
            rows["vec_id"].to_numpy(), values, np.sqrt((values * values).sum(axis=1))
        )

    def unit(self) -> np.ndarray:
        return self.values / self.lengths[:, None]


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: (F.abs(x) < math.inf).eqNullSafe(True))
    valid_df = df.where(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _sample_vectors(df: DataFrame, count: int, limit: int, seed: int) -> pa.Table:
    sample_key = deterministic_uniform(lit(seed), "vec_id")
    return (
        df.where(sample_key <= (1.1 * limit + 100) / count)
        .orderBy(sample_key)
        .limit(limit)
        .toArrow()
    )


def _assign_leaves(
    vectors: DataFrame, tree: KMeansTree
) -> tuple[DataFrame, np.ndarray]:
    """Return the vectors with a ``leaf`` column, and the number of vectors assigned to each node."""

    def with_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "embedding"):
            yield block.append_column(
                "leaf", pa.array(tree.leaves_of(_Vectors.of(block).unit()))
            )

    index, _ = stored_copy(
        vectors.mapInArrow(with_leaves, f"{vectors.schema.toDDL()}, leaf bigint")
    )
    counts = index.groupBy("leaf").count().toArrow()
    return index, np.bincount(counts["leaf"], counts["count"], len(tree.children))


def _calibrate(
    tree: KMeansTree, index: DataFrame, queries: _Vectors, k: int, target_recall: float
) -> tuple[int, float]:
    """Return the fewest leaf visits whose recall, minus two standard errors, meets the target, and that recall."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "embedding"):
            yield from _exact_knn(queries, pa.table(block), k).to_batches()

    ground_truth = _select_top_k(
        index.mapInArrow(brute_force_search, _CANDIDATE_SCHEMA), k
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    leaves = ground_truth["leaf"].to_numpy()
    required_visits = np.zeros(len(ground_truth), int)
    for query_id, vector in zip(queries.ids, queries.unit(), strict=True):
        leaf_ranks = np.zeros(len(tree.children), int)
        leaf_ranks[list(tree.best_bins_first(vector))] = np.arange(
            1, tree.leaf_count + 1
        )
        required_visits[query_ids == query_id] = leaf_ranks[
            leaves[query_ids == query_id]
        ]

    for visits in np.unique(required_visits).tolist():
        recall = float(np.mean(required_visits <= visits))
        if (
            recall - 2 * math.sqrt(recall * (1 - recall) / len(required_visits))
            >= target_recall
        ):
            return visits, recall
    return 1, 1.0


def _route_queries(
    queries: DataFrame, tree: KMeansTree, leaf_sizes: np.ndarray, visits: int, k: int
) -> DataFrame:
    """Return one row per query and ``leaf`` to visit, exceeding ``visits`` if needed to cover ``k`` other vectors."""

    def select_leaves(query: np.ndarray) -> list[int]:
        leaf_order = tree.best_bins_first(query)
        leaves = list(islice(leaf_order, visits))
        while leaf_sizes[leaves].sum() <= k and len(leaves) < tree.leaf_count:
            leaves.append(next(leaf_order))
        return leaves

    def with_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "embedding", 2**14):
            yield block.append_column(
                "leaves",
                pa.array(
                    map(select_leaves, _Vectors.of(block).unit()), pa.list_(pa.int64())
                ),
            )

    routes, _ = stored_copy(
        queries.mapInArrow(
            with_routes, f"{queries.schema.toDDL()}, leaves array<bigint>"
        )
    )
    return routes.select("vec_id", "embedding", explode("leaves").alias("leaf"))


def _assign_tiles(
    queries: DataFrame, index: DataFrame, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Hash each leaf's queries to tile rows and its vectors to tile columns, so each pair is compared exactly once."""

    def count_buckets(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("leaf").agg(ceil(F.count("*") / tile_rows).alias(count_col))

    def hash_bucket(count_col: str) -> Column:
        return pmod(xxhash64("vec_id"), count_col)

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def with_tiles(df: DataFrame, row: Column, column: Column) -> DataFrame:
        return skew_join(df, grid, ["leaf"], "inner").select(
            *df.columns, row.alias("row"), column.alias("column")
        )

    grid = materialize_lookup_table(
        count_buckets(queries, "rows").join(count_buckets(index, "columns"), "leaf")
    )
    return with_tiles(
        queries, hash_bucket("rows"), explode_buckets("columns")
    ), with_tiles(index, explode_buckets("rows"), hash_bucket("columns"))


def _exact_knn(queries: _Vectors, index_rows: pa.Table, k: int) -> pa.Table:
    """Return each query's exact ``k`` nearest neighbours among ``index_rows``."""
    index_rows = _limit_duplicate_vectors(index_rows, k + 1)
    vectors = _Vectors.of(index_rows)
    query_idx, vector_idx = _select_candidates(queries, vectors, k)
    scores = np.empty(len(query_idx))
    chunk_size = max(1, _CELLS_IN_MEMORY // max(1, queries.values.shape[1]))
    for start in range(0, len(scores), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = (
            queries.values[query_idx[chunk]] * vectors.values[vector_idx[chunk]]
        ).sum(axis=1)
    scores /= queries.lengths[query_idx] * vectors.lengths[vector_idx]

    top_k = np.lexsort((vectors.ids[vector_idx], -scores, query_idx))[
        concat_ranges(0, np.bincount(query_idx)) < k
    ]
    columns = [
        queries.ids[query_idx[top_k]],
        vectors.ids[vector_idx[top_k]],
        scores[top_k],
        index_rows["leaf"].take(vector_idx[top_k]),
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "leaf"])


def _select_candidates(queries: _Vectors, vectors: _Vectors, k: int) -> np.ndarray:
    """Find top-``k`` candidates by matrix product and return them as two rows: query indices and vector indices."""
    pairs = [np.zeros((0, 2), int)]
    k = min(k, len(vectors.ids))
    if k:
        query_matrix = queries.unit()
        vector_matrix = vectors.unit().T
        chunk_size = max(1, _CELLS_IN_MEMORY // len(vectors.ids))
        for start in range(0, len(query_matrix), chunk_size):
            is_not_self = queries.ids[start : start + chunk_size, None] != vectors.ids
            approx_scores = np.where(
                is_not_self,
                query_matrix[start : start + chunk_size] @ vector_matrix,
                -np.inf,
            )
            threshold = (
                np.partition(approx_scores, -k, axis=1)[:, -k, None]
                - _ROUNDING_TOLERANCE
            )
            pairs.append(
                np.argwhere(is_not_self & (approx_scores >= threshold)) + [start, 0]
            )
    return np.vstack(pairs).T


def _limit_duplicate_vectors(rows: pa.Table, limit: int) -> pa.Table:
    """Keep the ``limit`` smallest ids in each group of identical vectors; the rest would lose every tie-break."""
    if len(rows) <= limit:
        return rows
    vectors = _Vectors.of(rows)
    _, group_ids = np.unique(
        vectors.values.view(f"V{vectors.values[0].nbytes}").ravel(), return_inverse=True
    )
    return rows.take(
        np.lexsort((vectors.ids, group_ids))[
            concat_ranges(0, np.bincount(group_ids)) < limit
        ]
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
