from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tallywalk.llm.multi_index import (
    MultiIndex,
    explode_block_probes,
    measure_recall,
    cluster_near_duplicate_vectors,
)
from tests.helpers import assert_same_rows, frame, collect_rows
from tests.llm.corpora import find_connected_components

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_near_duplicate_vectors(num_pairs):
    """Return pairs on either side of the threshold, a dense cluster and exact duplicates, split across two labels."""
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.normal(size=(num_pairs, 32)))
    perturbed = base + normalize_rows(rng.normal(size=base.shape)) * rng.uniform(
        0.15, 0.23, (num_pairs, 1)
    )
    dense_cluster = base[0] + 0.025 * rng.normal(size=(300, 32))
    matrix = np.vstack([base, 3 * perturbed, dense_cluster, base[[1] * 50]])
    return matrix, (rng.random(len(matrix)) < 0.2).astype(int)


def brute_force_near_duplicates(matrix, labels):
    adjacency = (
        (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    components = find_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), min_id, i == min_id)
        for i, min_id in components.items()
    ]


def create_vectors_df(spark, matrix, labels):
    return frame(
        spark,
        list(zip(range(len(labels)), matrix.tolist(), labels.tolist())),
        VECTOR_SCHEMA,
    )


def test_high_recall_and_no_false_positives_against_brute_force(spark):
    matrix, labels = make_near_duplicate_vectors(1500)
    vectors_df = create_vectors_df(spark, matrix, labels)
    clusters_df = cluster_near_duplicate_vectors(
        vectors_df, by="label", cell_rows=16, sample_rows=1000, tile_rows=64
    )
    actual = np.array(sorted(collect_rows(clusters_df)))
    expected = np.array(brute_force_near_duplicates(matrix, labels))
    assert (actual[:, 1] <= expected[:, 1]).all() and (
        expected[actual[:, 2], 2] == expected[:, 2]
    ).all()
    assert actual[expected[:, 1] == 1, 1].mean() > 0.99
    assert measure_recall(vectors_df, clusters_df, by="label") == pytest.approx(
        actual[::20, 1].sum() / expected[::20, 1].sum()
    )


def test_single_cell_split_into_tiles_matches_brute_force(spark):
    matrix, labels = make_near_duplicate_vectors(100)
    clusters_df = cluster_near_duplicate_vectors(
        create_vectors_df(spark, matrix, labels),
        by="label",
        cell_rows=10**6,
        tile_rows=70,
    )
    assert_same_rows(clusters_df, brute_force_near_duplicates(matrix, labels))


@pytest.mark.parametrize("tile_rows", [64, 192, 4096])
def test_result_is_independent_of_block_size(spark, tile_rows):
    vectors_df = create_vectors_df(spark, *make_near_duplicate_vectors(300))
    by_cell = cluster_near_duplicate_vectors(
        vectors_df, by="label", cell_rows=16, cells_per_block=1
    )
    by_block = cluster_near_duplicate_vectors(
        vectors_df, by="label", cell_rows=16, tile_rows=tile_rows, cells_per_block=20
    )
    assert_same_rows(by_block, collect_rows(by_cell))


def test_emits_one_probe_per_block_starting_at_home_cell(spark):
    assignments_df = frame(
        spark, [(1, [12, 3, 25, 17, 11, 29, 40])], "id long, cells array<long>"
    )
    probes = (
        explode_block_probes(assignments_df, 10)
        .select("block", "home", "cells")
        .collect()
    )
    assert sorted(map(tuple, probes)) == [
        (1, 12, [12, 17]),
        (2, 12, [25, 29]),
        (4, 12, [40]),
    ]


def test_edge_case_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)] + [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
    ]
    rows += [(32, [1.0, 1.0, 0.0], 1), (33, [1.0, 1.0], 2), (34, [2.0], 1)]
    matching_rows = [
        (1, [1.0, 1.0], 1),
        (2, [1e300, 1e300], 1),
        (3, [1.0, 1.0], 1),
        (3, [1.0, 1.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    vectors_df = frame(spark, rows + matching_rows, VECTOR_SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS size", "0 AS kept"
    )
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
    ]
    assert_same_rows(cluster_near_duplicate_vectors(vectors_df, by="label"), expected)


def test_cells_are_probed_nearest_first_within_margin():
    rng = np.random.default_rng(1)
    points = normalize_rows(rng.normal(size=(40, 8)))
    codebooks = tuple(rng.normal(size=(2, 6, 4)))
    centroids = np.array(
        [
            np.concatenate([first, second])
            for first in codebooks[0]
            for second in codebooks[1]
        ]
    )
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    expected = [
        [cell for cell in np.argsort(row) if row[cell] <= row.min() + 4]
        for row in distances
    ]
    assert (
        MultiIndex(codebooks, 4.0).cells(pa.array(points.tolist())).to_pylist()
        == expected
    )
