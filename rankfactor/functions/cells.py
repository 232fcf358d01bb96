"""Split one cell (a cluster of similar vectors) into smaller cells, inside a task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from rankfactor.functions.arrays import register_module_by_value, to_matrix, to_vectors

CENTROIDS_SCHEMA = "cell BIGINT, id BIGINT, factors ARRAY<DOUBLE>"

_MAX_KMEANS_ITERATIONS = 30


def make_split_task(k: int, fan_out: int) -> Callable[[pa.Table], pa.Table]:
    """Build a task that runs k-means on one cell's ``cell, draw, factors`` rows.

    The task returns the id and centroid of each child cell.
    """

    def split(sample: pa.Table) -> pa.Table:
        vectors = to_matrix(sample.sort_by("draw")["factors"], k)
        centroids = vectors[:fan_out]
        for _ in range(_MAX_KMEANS_ITERATIONS):
            nearest = (
                vectors @ centroids.T - np.square(centroids).sum(axis=1) / 2
            ).argmax(axis=1)
            members = np.unique(nearest)[:, None] == nearest
            centroids, previous = (
                members @ vectors / members.sum(axis=1, keepdims=True),
                centroids,
            )
            if np.array_equal(centroids, previous):
                break
        parent = np.full(len(centroids), sample["cell"][0].as_py())
        ids = parent * fan_out + np.arange(len(centroids))
        return pa.table({"cell": parent, "id": ids, "factors": to_vectors(centroids)})

    return split


register_module_by_value(__name__)
