"""Tests that k-means tree search meets its recall target against brute force and returns exact scores."""

import math

import numpy as np
import pytest

from staylens.llm import queries
from staylens.llm.kmeans_tree import KMeansTree
from staylens.llm.neighbours import find_nearest_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, get_sample_dir, collect_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
RESULT_COLUMNS = ["query_id", "rank", "vec_id", "score"]


def compute_recall(
    neighbours: list[tuple], vectors: np.ndarray, query_ids: range
) -> float:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert sorted(row[:2] for row in neighbours) == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert [row[3] for row in neighbours] == pytest.approx(
        [unit_vectors[row[0]] @ unit_vectors[row[2]] for row in neighbours], abs=1e-12
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }
    return len(ground_truth & {(row[0], row[2]) for row in neighbours}) / len(
        ground_truth
    )


def test_traversal_starts_at_assigned_leaf_and_visits_every_leaf():
    sample = np.random.default_rng(1).normal(size=(500, 6))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    tree = KMeansTree(sample, leaf_size=10, branching=3)
    for vector, leaf in zip(sample[:20], tree.leaves_of(sample[:20]), strict=True):
        order = list(tree.best_bins_first(vector))
        assert (
            order[0] == leaf and len(set(order)) == len(order) == tree.leaf_count >= 50
        )


def test_recall_on_sample_embeddings(spark):
    sample_dir = get_sample_dir("sf0.1")
    vectors = np.array(
        [
            row[1]
            for row in sorted(
                collect_tuples(spark.read.parquet(f"{sample_dir}/embeddings.parquet"))
            )
        ]
    )
    neighbours = collect_tuples(
        queries.embedding_neighbours(spark, sample_dir).select(*RESULT_COLUMNS)
    )
    assert compute_recall(neighbours, vectors, range(0, len(vectors), 50)) >= 0.9


def test_clustered_vectors_need_few_leaf_visits_and_recall_holds_beyond_calibration_set(
    table,
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=4000)] + rng.normal(
        0, 0.2, (4000, 16)
    )
    df = table(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    neighbours = find_nearest_neighbours(
        df,
        df.where("vec_id % 8 = 0"),
        max_sample=1500,
        calibration_queries=60,
        tile_rows=40,
    )
    neighbours = neighbours.toArrow()
    assert (
        compute_recall(
            collect_tuples(neighbours.select(RESULT_COLUMNS)),
            vectors,
            range(0, 4000, 8),
        )
        >= 0.9
    )
    assert neighbours["leaf_visits"][0].as_py() <= 6


def test_breaks_ties_between_duplicates_by_smallest_id(table):
    df = table(VECTORS_SCHEMA, [(id_, [0.1, 0.7, 0.3]) for id_ in range(600)])
    neighbours = find_nearest_neighbours(
        df, df.where("vec_id IN (1, 500)"), k=2, tile_rows=100
    )
    assert_rows_equal(
        neighbours.select(*RESULT_COLUMNS),
        [(1, 1, 0, 1.0), (1, 2, 2, 1.0), (500, 1, 0, 1.0), (500, 2, 1, 1.0)],
    )


def test_edge_case_rows(table):
    valid_rows = [
        (1, [1e300, 0.0]),
        (2, [3e-300, 4e-300]),
        (2, [3e-300, 4e-300]),
        (3, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    df = with_conflicting_columns(
        table(
            VECTORS_SCHEMA,
            [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0, 0.0])],
        )
    )
    assert_rows_equal(
        find_nearest_neighbours(df, df).select(*RESULT_COLUMNS),
        [
            (1, 1, 2, 0.6),
            (1, 2, 3, -1.0),
            (2, 1, 1, 0.6),
            (2, 2, 3, -0.6),
            (3, 1, 2, -0.6),
            (3, 2, 1, -1.0),
        ],
    )


def test_empty_or_single_vector_input_has_no_neighbours(table):
    for df in (table(VECTORS_SCHEMA, []), table(VECTORS_SCHEMA, [(0, [1.0])])):
        assert_rows_equal(find_nearest_neighbours(df, df), [])
