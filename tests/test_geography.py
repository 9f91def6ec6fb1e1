"""Test spatial searches against a brute-force distance matrix."""

import math

import numpy as np
import pandas as pd
import pytest
from staylens.distributed.components import connected_components
from staylens.queries import inputs
from tests.support import assert_rows_equal

POINT_SCHEMA = "id bigint, latitude double, longitude double"


def label_connected_components(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    labels = ids
    while (
        (
            min_neighbour_labels := np.where(adjacency, labels, labels[:, None]).min(
                axis=1
            )
        )
        < labels
    ).any():
        labels = np.minimum(labels, min_neighbour_labels)
    return labels


@pytest.fixture(scope="module")
def awkward_map() -> pd.DataFrame:
    """Generate points that cover spatial edge cases.

    Includes a sparse cluster containing a dense hotspot and duplicate coordinates, two clusters
    separated by just over the search radius, and points around the antimeridian and the North Pole.
    """
    rng = np.random.default_rng(8)
    clusters = [
        rng.normal([48, 11], 0.006, (200, 2)),
        rng.normal([48, 11], 0.00005, (200, 2)),
        np.tile([48.002, 11.001], (150, 1)),
        rng.uniform([10, 20], [10.0004, 20.0004], (60, 2)),
        rng.uniform([10.00221, 20], [10.0026, 20.0004], (60, 2)),
        np.column_stack(
            [rng.normal(-17, 0.002, 40), (rng.normal(0, 0.002, 40) % 360) - 180]
        ),
        np.column_stack(
            [np.minimum(rng.normal(90, 0.001, 30), 90), rng.uniform(-180, 180, 30)]
        ),
    ]
    points_pdf = pd.DataFrame(
        np.concatenate(clusters), columns=["latitude", "longitude"]
    )
    points_pdf.insert(0, "id", rng.permutation(len(points_pdf)) + 2**53)
    return points_pdf


def test_connected_components_merges_long_chains_across_partitions(
    table, as_on_a_cluster
):
    nodes = np.random.default_rng(1).permutation(3000).tolist()
    edges = [
        (nodes[i], nodes[i + 1], 0, [i // 10 - 100]) for i in range(2999) if i != 999
    ]
    components_df = connected_components(
        table("a bigint, b bigint, family bigint, tile array<bigint>", edges)
    )
    assert_rows_equal(
        components_df,
        [
            (node, min(chain))
            for chain in (nodes[:1000], nodes[1000:])
            for node in chain
        ],
    )
