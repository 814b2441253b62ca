"""K-means clustering in exact integer arithmetic, using an incrementally updated matrix of dot products.

The squared distance from x to c is dot(x, x) - 2 dot(x, c) + dot(c, c). Each vector is stored with its dot product with
every centroid. When a centroid moves, the dot product changes by dot(x, new - old), which depends only on the changed
components. Integer centroid updates quickly become sparse, so later iterations are cheap, with no rounding error.

Vectors are never shuffled. Each iteration writes the updated rows to shared storage and shuffles only per-cluster sums.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    lit,
    sha2,
)

from shopgrade.llm.runtime import store
from shopgrade.llm.vectors import matrix_to_lists, lists_to_matrix, component_sums
from shopgrade.storage.scratch import scratch_folder, temporary_results
from shopgrade.storage.tasks import ship_library

_MAX_INT64 = 2**63 - 1


@dataclass(frozen=True)
class ClusteringResult:
    """The centroids and cluster assignments from a k-means run.

    Attributes:
        centroids: One row per cluster.
        members: Each vector's `vec_id`, `vector`, `cluster`, squared `distance` and dot products with all centroids
            (`dots`). On int64 overflow, distances are null and dot products wrap around.
    """

    centroids: np.ndarray
    members: DataFrame

    def inertias(self) -> tuple[list[int | None], int | None]:
        """Return the sum of squared distances per cluster and overall. A sum that overflows int64 is None."""
        distance = coalesce(
            col("distance").cast("decimal(20, 0)"),
            lit(str(2**63)).cast("decimal(20, 0)"),
        )
        sums_by_cluster = dict(
            self.members.groupBy("cluster").agg(F.sum(distance)).collect()
        )
        sums = [
            int(sums_by_cluster.get(cluster_id, 0))
            for cluster_id in range(len(self.centroids))
        ]
        *per_cluster, overall = (
            total if total <= _MAX_INT64 else None for total in (*sums, sum(sums))
        )
        return per_cluster, overall

    def centroid_digests(self) -> list[str]:
        """Return the SHA-256 of each centroid's comma-separated decimal components, for comparing runs."""
        return [
            sha256(",".join(map(str, centroid)).encode()).hexdigest()
            for centroid in self.centroids.tolist()
        ]


def _init_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    sort_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sampled = (
        vectors.select(sort_key.alias("draw"), "vector")
        .orderBy(asc_nulls_last("draw"), "vector")
        .limit(clusters)
    )
    rows = [row["vector"] for row in sampled.collect()]
    return np.array(rows, np.int64) if rows else np.empty((0, 0), np.int64)


def _find_nearest_centroids(
    vectors: np.ndarray, dots: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return each vector's nearest centroid and squared distance. Rows that may overflow int64 use Python integers."""
    distances = (
        np.square(vectors).sum(axis=1, keepdims=True)
        - 2 * dots
        + np.square(centroids).sum(axis=1)
    )
    nearest = distances.argmin(axis=1)
    min_distances = distances.min(axis=1)
    overflow_mask = np.zeros(len(vectors), bool)
    upper_bounds = (
        np.linalg.norm(vectors.astype(float), axis=1)
        + np.linalg.norm(centroids.astype(float), axis=1).max()
    )
    for row in np.flatnonzero(upper_bounds**2 > _MAX_INT64 / 2):
        exact_distances = np.square(
            centroids.astype(object) - vectors[row].astype(object)
        ).sum(axis=1)
        nearest[row], overflow_mask[row] = (
            exact_distances.argmin(),
            exact_distances.min() > _MAX_INT64,
        )
        min_distances[row] = min(exact_distances.min(), _MAX_INT64)
    return nearest.astype(np.int32), pa.array(min_distances, mask=overflow_mask)


def _reassign_clusters(
    members: DataFrame, old_centroids: np.ndarray, new_centroids: np.ndarray
) -> DataFrame:
    """Update `dots` from `old_centroids` to `new_centroids` and reassign each vector to its nearest centroid."""
    deltas = new_centroids - old_centroids
    sparse_deltas = [
        (cluster_id, dims, deltas[cluster_id, dims])
        for cluster_id, dims in enumerate(map(np.flatnonzero, deltas))
    ]

    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = lists_to_matrix(batch["vector"], new_centroids.shape[1])
            dots = lists_to_matrix(batch["dots"], len(new_centroids)).copy()
            for cluster_id, dims, delta in sparse_deltas:
                dots[:, cluster_id] += vectors[:, dims] @ delta
            cluster, distance = _find_nearest_centroids(vectors, dots, new_centroids)
            updated_columns = {
                "dots": matrix_to_lists(dots),
                "cluster": cluster,
                "distance": distance,
            }
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "vector": batch["vector"],
                    **updated_columns,
                }
            )

    schema = "vec_id bigint, vector array<bigint>, dots array<bigint>, cluster int, distance bigint"
    return members.select("vec_id", "vector", "dots").mapInArrow(update_batches, schema)


def _update_centroids(members: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return each cluster's mean, rounded down. An empty cluster keeps its previous centroid."""
    means = centroids.copy()
    for cluster, count, sums in component_sums(members, ["cluster"]).collect():
        means[cluster] = [int(total) // count for total in sums]
    return means


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1
) -> ClusteringResult:
    """Run k-means with squared Euclidean distance on rows of `vec_id` and `vector`, as returned by `quantize`.

    The initial centroids are the vectors with the smallest SHA-256 of `<seed>:<vec_id>`; null ids sort last, and ties
    are broken by vector. Each iteration assigns every vector to its nearest centroid (the lowest index on a tie) and
    recomputes the centroids as cluster means. Iteration stops early on convergence, and a final assignment follows.

    Duplicate rows are all counted. The number of clusters is capped at the number of vectors, so empty input produces
    no clusters. Other columns are ignored.
    """
    folder = scratch_folder(vectors.sparkSession)
    ship_library(vectors.sparkSession)
    vectors = vectors.select(col("vec_id").cast("bigint"), "vector")
    centroids = _init_centroids(vectors, clusters, seed)
    # Start from all-zero centroids so that the initial dot products use the same incremental update.
    old_centroids = np.zeros_like(centroids)
    members = vectors.withColumn(
        "dots", array_repeat(lit(0).cast("bigint"), len(centroids))
    )
    with temporary_results():
        for _ in range(rounds):
            members = store(_reassign_clusters(members, old_centroids, centroids))
            old_centroids, centroids = centroids, _update_centroids(members, centroids)
            if np.array_equal(old_centroids, centroids):
                break
        return ClusteringResult(
            centroids,
            store(_reassign_clusters(members, old_centroids, centroids), folder),
        )
