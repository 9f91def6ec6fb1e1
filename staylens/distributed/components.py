"""Distributed connected components for graphs of any size.

Each task contracts its local edges, in bounded chunks, into stars rooted at their minimum node.
Stars that share a node are merged in the next iteration. Every iteration also repoints each node
to its root's minimum neighbour (pointer jumping), which halves path lengths. If the edges are
partitioned by locality, most are resolved in the first iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from staylens.distributed.joins import skew_join
from staylens.distributed.tasks import register_pickle_by_value
from staylens.scratch import checkpoint, materialize_with_metrics

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame, edges_in_memory: int = 500_000) -> DataFrame:
    """Return ``(node, component)`` for every node with an edge, labelling each component by its minimum node.

    ``edges`` has bigint node ids in columns ``a`` and ``b``. Each task buffers about ``edges_in_memory`` edges.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for endpoints in _iter_star_edges(batches, edges_in_memory):
            yield pa.record_batch({"a": endpoints[0], "b": endpoints[1]})

    while True:
        star_edges = checkpoint(
            edges.select("a", "b").mapInArrow(contract_partition, "a bigint, b bigint")
        )
        labels = star_edges.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("component"), F.max("b").alias("rival")
        )
        labels, metrics = materialize_with_metrics(
            labels, disputes=count_if(col("component") != col("rival"))
        )
        if not metrics["disputes"]:
            return labels.drop("rival")
        relabelled_edges = skew_join(
            star_edges.withColumnRenamed("b", "node"), labels, ["node"]
        ).selectExpr("a", "component AS b")
        edges = relabelled_edges.repartition("a").sortWithinPartitions("a")


def _iter_star_edges(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield star edges that preserve the input's connectivity, as arrays of nodes and their roots.

    The maximum node's edge is carried over to the next chunk, so with sorted input a node's edges
    are merged even across chunk boundaries.
    """
    buffer = []
    for batch in batches:
        buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        if sum(endpoints.shape[1] for endpoints in buffer) >= chunk_size:
            star_edges = _contract_edges(np.hstack(buffer))
            yield star_edges[:, :-1]
            buffer = [star_edges[:, -1:]]
    if buffer:
        yield _contract_edges(np.hstack(buffer))


def _contract_edges(endpoints: np.ndarray) -> np.ndarray:
    """Run vectorised union-find: link each root to its minimum neighbour, then apply path compression."""
    nodes, node_indices = np.unique(endpoints.ravel(), return_inverse=True)
    left, right = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left][roots_differ]
        right = root[right][roots_differ]
    return np.stack([nodes, nodes[root]])
