from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tallywalk.llm.orchard import IntegerKMeans, OrchardIndex, cluster_vectors
from tallywalk.llm.queries import embedding_clusters
from tests.helpers import assert_same_rows, frame, collect_rows, sample_dir

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def find_nearest_centroids(points, centroids):
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def brute_force_kmeans(vectors, num_clusters):
    """Run three k-means iterations, comparing every vector with every centroid."""
    points = np.array(
        [[math.floor(64 * x) for x in vector] for vector in vectors.values()]
    )
    centroids = points[
        np.argsort([sha256(f"1:{vec_id}") for vec_id in vectors])[:num_clusters]
    ]
    for _ in range(3):
        assignments = find_nearest_centroids(points, centroids)[0]
        for cluster in set(assignments):
            centroids[cluster] = (
                points[assignments == cluster].sum(axis=0)
                // (assignments == cluster).sum()
            )
    return centroids, *find_nearest_centroids(points, centroids)


@pytest.mark.parametrize(
    ("dimension", "spread", "clusters"),
    [(1, 9, 7), (2, 3, 30), (64, 40, 16), (3, 5, 1)],
)
def test_search_matches_brute_force_including_ties(dimension, spread, clusters):
    rng = np.random.default_rng(dimension)
    for _ in range(20):
        points, centroids = (
            rng.integers(-spread, spread, (size, dimension)) for size in (500, clusters)
        )
        assert np.array_equal(
            OrchardIndex(centroids).search(points)[:2],
            find_nearest_centroids(points, centroids),
        )


def test_tie_at_exactly_twice_the_distance_is_not_pruned():
    nearest, distance, n_measured = OrchardIndex(
        np.array([[9], [-1], [1], [-50]])
    ).search(np.array([[0]]))
    assert (nearest[0], distance[0], n_measured[0]) == (1, 1, 3)


def test_search_prunes_most_centroids():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (400, 3))
    assert (
        OrchardIndex(centroids)
        .search(centroids + rng.integers(-20, 20, (400, 3)))[2]
        .mean()
        < 40
    )


def test_embedding_clusters_query_matches_brute_force_kmeans(spark):
    table = pq.read_table(
        f"{sample_dir('sf0.01')}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    vectors = dict(collect_rows(table))
    centroids, assignments, distances = brute_force_kmeans(vectors, 16)
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (
            vec_id,
            cluster,
            distance,
            int(distances[assignments == cluster].sum()),
            int(distances.sum()),
            digests[cluster],
        )
        for vec_id, cluster, distance in zip(
            vectors, assignments.tolist(), distances.tolist()
        )
    ]
    result = embedding_clusters(spark, sample_dir("sf0.01"))
    assert_same_rows(result, expected)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]


@pytest.mark.parametrize("clusters", [4, 50])
def test_handles_invalid_and_duplicate_vectors(spark, clusters):
    valid_vectors = {vec_id: [0.5, -0.25] for vec_id in range(30)} | {
        -5: [0.0, -0.0],
        40: [-0.001, 3.0],
        41: [9e4, 1.0],
    }
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *valid_vectors.items(),
        (3, valid_vectors[3]),
        (40, [-9.0, 0.0]),
        (None, [7.0, 7.0]),
        *enumerate(invalid_vectors, 50),
    ]
    vectors_df = frame(spark, rows, VECTOR_SCHEMA).withColumns(
        dict.fromkeys(["cluster", "point", "vector"], lit("other"))
    )
    clustering = cluster_vectors(
        vectors_df.repartition(5), IntegerKMeans(clusters, dimension=2)
    )
    centroids, assignments, distances = brute_force_kmeans(valid_vectors, clusters)
    assert_same_rows(
        clustering.members.drop("n_measured"),
        zip(valid_vectors, assignments.tolist(), distances.tolist()),
    )
    sizes = np.bincount(assignments, minlength=len(centroids)).tolist()
    assert_same_rows(
        clustering.clusters().drop("cluster_inertia"),
        zip(range(50), centroids.tolist(), sizes),
    )
    assert sizes.count(0) == len(sizes) - 4


def test_rejects_inputs_that_would_overflow(spark):
    with pytest.raises(PythonException, match="Lower the scale"):
        cluster_vectors(
            frame(spark, [(1, [1e30])], VECTOR_SCHEMA), IntegerKMeans(dimension=1)
        )
    with pytest.raises(ValueError):
        IntegerKMeans(clusters=100_000)
