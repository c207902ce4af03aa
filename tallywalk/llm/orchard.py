"""K-means on integer vectors using Orchard's algorithm ("A fast nearest-neighbor search algorithm", 1991).

Each centroid has a list of the others, sorted by distance. The search scans the list of a vector's current
best centroid, skips centroids it has already evaluated, and switches lists when it finds a better one. By the
triangle inequality, a centroid more than twice as far from the best as the vector is cannot be closer. The
scan stops only strictly beyond that bound, so ties are still evaluated.

All arithmetic uses integers, so results are independent of partitioning and task retries.
An iteration shuffles only each task's partial sums per centroid, never the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, sha2, size

from tallywalk.llm.arrays import to_binary_array, to_list_array, get_bytes_and_offsets
from tallywalk.llm.corpus import deduplicate_by_key
from tallywalk.workspace import materialize, ship_library_to_workers

COMPONENT_DTYPE = np.dtype("<i4")
# Limits the broadcast model (centroids and neighbour lists) to about 100 MB.
MAX_MODEL_CELLS = 2**23
CELLS_PER_SEARCH = 2**21
EXACT_SUM_TYPE = "decimal(38, 0)"


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)


def _decode_matrix(points: pa.Array, dimension: int) -> np.ndarray:
    return (
        get_bytes_and_offsets(points)[0]
        .view(COMPONENT_DTYPE)
        .reshape(-1, dimension)
        .astype(np.int64)
    )


class OrchardIndex:
    """Nearest-centroid index. Each centroid lists all centroids in ``neighbours``, sorted by squared distance (``gaps``)."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        distances = np.array(
            [_squared_norms(centroids - centroid) for centroid in centroids]
        ).reshape([len(centroids)] * 2)
        self.neighbours = np.argsort(distances, axis=1, kind="stable").astype(np.int32)
        self.gaps = np.take_along_axis(distances, self.neighbours, axis=1)

    def search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's nearest centroid (lowest index on ties), squared distance and count of centroids evaluated."""
        step = max(1, CELLS_PER_SEARCH // max(self.centroids.shape))
        results = [
            self._walk(points[start : start + step])
            for start in range(0, max(len(points), 1), step)
        ]
        return tuple(np.concatenate(column) for column in zip(*results))

    def _walk(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search for all points at once, starting at centroid 0 and advancing one list entry per iteration."""
        n_centroids = len(self.centroids)
        active = np.arange(len(points))
        best = np.zeros(len(points), np.int32)
        cursor = np.zeros(len(points), np.int32)
        best_distance = _squared_norms(points - self.centroids[best])
        visited = np.zeros((len(points), n_centroids), bool)
        visited[active, best] = True
        while len(active := active[cursor[active] < n_centroids]):
            active = active[
                self.gaps[best[active], cursor[active]] <= 4 * best_distance[active]
            ]
            candidates = self.neighbours[best[active], cursor[active]]
            cursor[active] += 1
            is_new = ~visited[active, candidates]
            rows = active[is_new]
            candidates = candidates[is_new]
            visited[rows, candidates] = True
            distances = _squared_norms(points[rows] - self.centroids[candidates])
            is_better = (distances < best_distance[rows]) | (
                (distances == best_distance[rows]) & (candidates < best[rows])
            )
            improved = rows[is_better]
            best[improved], best_distance[improved], cursor[improved] = (
                candidates[is_better],
                distances[is_better],
                0,
            )
        return best, best_distance, visited.sum(axis=1, dtype=np.int32)


@dataclass(frozen=True)
class IntegerKMeans:
    """K-means clustering on vectors quantized to integers.

    A component ``x`` is quantized to ``floor(scale * x)``. The initial centroids are the vectors with the smallest
    SHA-256 of ``<seed>:<vec_id>``, in that order; with fewer vectors than ``clusters`` there are fewer centroids.
    Each of the ``rounds`` sets a centroid to the floor of its cluster's mean. Empty clusters keep their centroid.
    """

    clusters: int = 16
    rounds: int = 3
    dimension: int = 64
    scale: int = 64
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.clusters, self.dimension) < 1
            or self.clusters * (self.clusters + self.dimension) > MAX_MODEL_CELLS
        ):
            raise ValueError(
                f"clusters * (clusters + dimension) must be from 2 to {MAX_MODEL_CELLS}."
            )

    def quantize(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Four times the squared distance between any two points must fit in 63 bits.
        limit = math.isqrt((2**63 - 1) // (16 * self.dimension))
        for batch in batches:
            values = (
                batch["vector"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, self.dimension)
            )
            is_finite = np.isfinite(values).all(axis=1)
            points = np.floor(values[is_finite] * self.scale)
            if np.abs(points).max(initial=0) > limit:
                raise ValueError(
                    f"A component beyond {limit / self.scale:g} overflows distances. Lower the scale."
                )
            packed = to_binary_array(
                points.astype(COMPONENT_DTYPE).ravel(),
                np.arange(len(points) + 1) * self.dimension,
            )
            yield pa.record_batch(
                {"vec_id": batch["vec_id"].filter(is_finite), "point": packed}
            )

    def points(self, vectors: DataFrame) -> DataFrame:
        """Return ``vec_id`` and the quantized, binary-packed ``point`` for each valid vector."""
        df = vectors.select(
            col("vec_id").cast("long"),
            col("embedding").cast("array<double>").alias("vector"),
        )
        df = deduplicate_by_key(df, "vec_id", "vector").filter(
            size("vector") == self.dimension
        )
        return ship_library_to_workers(df).mapInArrow(
            self.quantize, "vec_id long, point binary"
        )

    def fit(self, points: DataFrame) -> OrchardIndex:
        """Fit centroids on materialized `points`. Stopping early on convergence does not change the result."""
        sort_key = sha2(format_string("%d:%d", lit(self.seed), "vec_id"), 256)
        initial_points = (
            points.orderBy(sort_key).limit(self.clusters).toArrow()["point"]
        )
        index = OrchardIndex(_decode_matrix(initial_points, self.dimension))
        for _ in range(self.rounds):
            new_centroids = self._moved(points, index)
            if np.array_equal(new_centroids, index.centroids):
                break
            index = OrchardIndex(new_centroids)
        return index

    def assign(self, points: DataFrame, index: OrchardIndex) -> DataFrame:
        """Return ``vec_id, cluster, distance, n_measured`` for any `points`, including those not seen during the fit."""
        broadcast_index = points.sparkSession.sparkContext.broadcast(index)

        def assign_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                assignments = broadcast_index.value.search(
                    _decode_matrix(batch["point"], self.dimension)
                )
                yield pa.record_batch(
                    [batch["vec_id"], *assignments],
                    ["vec_id", "cluster", "distance", "n_measured"],
                )

        return points.mapInArrow(
            assign_partition, "vec_id long, cluster int, distance long, n_measured int"
        )

    def _moved(self, points: DataFrame, index: OrchardIndex) -> np.ndarray:
        """Return the centroids after one iteration. An appended column of ones sums to each cluster's size."""
        broadcast_index = points.sparkSession.sparkContext.broadcast(index)
        width = self.dimension + 1

        def compute_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(broadcast_index.value.centroids), width), np.int64)
            for batch in batches:
                matrix = _decode_matrix(batch["point"], self.dimension)
                np.add.at(
                    sums,
                    broadcast_index.value.search(matrix)[0],
                    np.insert(matrix, self.dimension, 1, axis=1),
                )
            nonzero_indices = np.flatnonzero(sums)
            yield pa.record_batch(
                {"cell": nonzero_indices, "sum": sums.ravel()[nonzero_indices]}
            )

        grouped_sums = points.mapInArrow(
            compute_partial_sums, "cell long, sum long"
        ).groupBy("cell")
        flat_indices, totals = (
            grouped_sums.agg(F.sum(col("sum").cast(EXACT_SUM_TYPE))).toArrow().columns
        )
        sums = np.zeros((len(index.centroids), width), object)
        sums.flat[flat_indices.to_numpy()] = list(map(int, totals.to_pylist()))
        new_centroids = index.centroids.copy()
        is_nonempty = sums[:, -1] > 0
        new_centroids[is_nonempty] = sums[is_nonempty, :-1] // sums[is_nonempty, -1:]
        return new_centroids


@dataclass(frozen=True)
class ClusteringResult:
    """The final centroids, and ``members`` with each vector's ``cluster`` and squared ``distance``."""

    orchard: OrchardIndex
    members: DataFrame

    def clusters(self) -> DataFrame:
        """Return ``centroid``, ``n_vectors`` and ``cluster_inertia`` (sum of squared distances) per ``cluster``."""
        centroids = _centroids_to_df(self.members.sparkSession, self.orchard.centroids)
        cluster_stats = self.members.groupBy("cluster").agg(
            count("*").alias("n_vectors"), F.sum("distance").alias("cluster_inertia")
        )
        return centroids.join(cluster_stats, "cluster", "left").fillna(0)


def _centroids_to_df(spark: SparkSession, centroids: np.ndarray) -> DataFrame:
    indices = np.arange(len(centroids) + 1, dtype=np.int32)
    components = to_list_array(centroids.ravel(), indices * centroids.shape[1])
    return spark.createDataFrame(
        pa.table({"cluster": indices[:-1], "centroid": components})
    )


def cluster_vectors(
    vectors: DataFrame, kmeans: IntegerKMeans = IntegerKMeans()
) -> ClusteringResult:
    """Fit centroids on all rows of ``vec_id, embedding``, then assign each vector to its nearest final centroid.

    Vectors that are null, have the wrong dimension, or contain a null or non-finite component are dropped.
    Duplicate vectors count separately, and ties go to the lowest cluster id. Null and duplicate ids are
    handled by `deduplicate_by_key`, other columns are ignored, and empty input produces no clusters.
    """
    points = materialize(kmeans.points(vectors))
    index = kmeans.fit(points)
    return ClusteringResult(index, materialize(kmeans.assign(points, index)))
