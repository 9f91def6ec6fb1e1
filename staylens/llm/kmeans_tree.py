"""A hierarchical k-means tree over unit vectors, with best-bin-first traversal."""

import heapq
import math
from collections.abc import Iterator

import numpy as np

from staylens.distributed.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_LLOYD_STEPS = 12


class KMeansTree:
    """A tree built by recursively partitioning a sample with spherical k-means.

    Each node splits into at most ``branching`` children, down to ``leaf_size`` vectors. The root is
    node 0. ``children[n]`` is the range of node ``n``'s child ids, and is empty for a leaf.
    """

    def __init__(
        self, sample: np.ndarray, leaf_size: float, branching: int, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        node_members = [np.arange(len(sample))]
        centroids = [np.zeros(sample.shape[1])]
        self.children: list[range] = []
        for indices in node_members:
            num_clusters = min(branching, math.ceil(len(indices) / leaf_size))
            child_centroids, labels = (
                _fit_kmeans(sample[indices], num_clusters, rng)
                if num_clusters > 1
                else ([], None)
            )
            child_centroids = child_centroids if len(child_centroids) > 1 else []
            self.children.append(
                range(len(centroids), len(centroids) + len(child_centroids))
            )
            centroids += list(child_centroids)
            node_members += [
                indices[labels == child] for child in range(len(child_centroids))
            ]
        self.centres = np.array(centroids)
        self.leaf_count = sum(not children for children in self.children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if children := self.children[node]:
                labels = (
                    vectors[indices] @ self.centres[children.start : children.stop].T
                ).argmax(axis=1)
                stack += [
                    (children[child], indices[labels == child])
                    for child in np.unique(labels)
                ]
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, starting with the query's own leaf.

        Each descent pushes the unvisited children onto a priority queue, and the next descent
        starts from the queued node nearest to the query.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                similarities = self.centres[children.start : children.stop] @ query
                (_, node), *siblings = sorted(
                    zip((-similarities).tolist(), children, strict=True)
                )
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield node


def _fit_kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit centroids of up to ``num_clusters`` non-empty clusters, and each vector's cluster label."""
    centroids = [vectors[rng.integers(len(vectors))]]
    distances = np.full(len(vectors), np.inf)
    while len(centroids) < num_clusters:
        distances = np.minimum(distances, ((vectors - centroids[-1]) ** 2).sum(axis=1))
        if not distances.any():
            break
        centroids.append(
            vectors[rng.choice(len(vectors), p=distances / distances.sum())]
        )
    centroids = np.array(centroids)
    for _ in range(_LLOYD_STEPS):
        sums = (
            np.eye(len(centroids), dtype=vectors.dtype)[
                (vectors @ centroids.T).argmax(axis=1)
            ].T
            @ vectors
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    nonempty_clusters, labels = np.unique(
        (vectors @ centroids.T).argmax(axis=1), return_inverse=True
    )
    return centroids[nonempty_clusters], labels
