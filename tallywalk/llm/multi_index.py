"""Near-duplicate embedding detection with an inverted multi-index (Babenko and Lempitsky, 2012).

Two k-means codebooks, one for each half of the normalized vectors, define a grid of cells. Each vector
is assigned to its nearest cell (its home cell) and probes other cells in ascending order of distance using
the multi-sequence algorithm. Probing stops at a margin beyond the nearest cell, calibrated to reach the target
recall for neighbours exactly at the threshold. Candidate pairs in a cell are verified in double precision.

Exact duplicates are collapsed first, by hash. A vector's cells span only a few first-half centroids, so the
grid is partitioned into blocks in row-major order, and the vector is shuffled once per block that it probes.
Skewed cells are compared separately, in tiles of bounded size. Verification returns only a count and one edge
per vector, so a large cluster of near-duplicates is never materialized as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    forall,
    lit,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from tallywalk.llm.arrays import to_list_array, sizes_to_offsets
from tallywalk.llm.corpus import deduplicate_by_key
from tallywalk.llm.tiles import deal_tiles, merge_labels
from tallywalk.operators.graphs import connected_components
from tallywalk.operators.joins import salted_lookup
from tallywalk.workspace import materialize, ship_library_to_workers, stored

KMEANS_PASSES = 10
MIN_POINTS_PER_CENTROID = 8
CALIBRATION_PAIRS = 20_000
MATRIX_CELLS = 2**20
# With this many probes sampled per tile, skew detection misses a cell of two tiles with probability below 1e-9.
SAMPLES_PER_TILE = 64
TILE_RESULT_SCHEMA = "id long, n_links long, dst long"
BLOCK_KEYS = ("label", "size", "block")


def normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """L2-normalize non-zero, finite vectors in double precision, zero-padding them to a common width."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), width or sizes.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    step = max(1, MATRIX_CELLS // n_columns)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _excess_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance to each centroid minus the squared distance to the nearest one."""
    distances = np.square(centroids).sum(axis=1) - 2 * points @ centroids.T
    return distances - distances.min(axis=1, keepdims=True)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    slices = _row_slices(len(points), len(centroids))
    return np.concatenate(
        [_excess_distances(points[rows], centroids).argmin(axis=1) for rows in slices]
    )


def _train_codebook(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means with k-means++ seeding, which puts few centroids in a dense cluster. Any codebook is valid."""
    seeds = [points[rng.integers(len(points))]]
    distances = np.full(len(points), np.inf)
    while (
        len(seeds) < n_centroids
        and (
            distances := np.minimum(
                distances, np.square(points - seeds[-1]).sum(axis=1)
            )
        ).any()
    ):
        seeds.append(points[rng.choice(len(points), p=distances / distances.sum())])
    centroids = np.array(seeds)
    for _ in range(KMEANS_PASSES):
        nearest = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def _sample_neighbours_at_cosine(
    points: np.ndarray, sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate a unit vector with similarity ``cosine`` to each point, along a direction in which the sample varies."""
    left, right = rng.integers(len(sample), size=(2, len(points)))
    directions = sample[left] - sample[right] + 1e-6 * rng.standard_normal(points.shape)
    directions -= (directions * points).sum(axis=1, keepdims=True) * points
    directions /= np.maximum(
        np.linalg.norm(directions, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return cosine * points + math.sqrt(1 - cosine**2) * directions


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: two codebooks and the squared-distance ``margin`` within which cells are probed."""

    codebooks: tuple[np.ndarray, np.ndarray]
    margin: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_centroids: int,
        threshold: float,
        target_recall: float,
        seed: int = 0,
    ) -> MultiIndex:
        rng = np.random.default_rng(seed)
        codebooks = tuple(
            _train_codebook(half, n_centroids, rng)
            for half in np.array_split(sample, 2, axis=1)
        )
        required_margins = []
        for rows in _row_slices(CALIBRATION_PAIRS, max(n_centroids, sample.shape[1])):
            points = sample[
                rng.integers(len(sample), size=len(range(CALIBRATION_PAIRS)[rows]))
            ]
            neighbours = _sample_neighbours_at_cosine(points, sample, threshold, rng)
            halves = zip(
                np.array_split(points, 2, axis=1),
                np.array_split(neighbours, 2, axis=1),
                codebooks,
            )
            indices = np.arange(len(points))
            required_margins.append(
                sum(
                    _excess_distances(a, codebook)[
                        indices, _nearest_centroids(b, codebook)
                    ]
                    for a, b, codebook in halves
                )
            )
        return cls(
            codebooks,
            float(
                np.quantile(
                    np.concatenate(required_margins), target_recall, method="higher"
                )
            ),
        )

    @property
    def width(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def traverse(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run a vectorized multi-sequence search, yielding the active point indices and their next cells at each step."""
        excess = [
            _excess_distances(*pair)
            for pair in zip(np.array_split(points, 2, axis=1), self.codebooks)
        ]
        first_order, second_order = (
            np.argsort(distances, axis=1, kind="stable") for distances in excess
        )
        first_distances = np.sort(excess[0], axis=1)
        second_distances = np.column_stack(
            [np.sort(excess[1], axis=1), np.full(len(points), np.inf)]
        )
        # For each rank in the first half, track how many second-half cells have been probed.
        n_probed = np.zeros(first_distances.shape, np.int64)
        active = np.arange(len(points))
        for depth in count(1):
            frontier = (
                first_distances[active, :depth]
                + second_distances[active[:, None], n_probed[active, :depth]]
            )
            within_margin = frontier.min(axis=1) <= self.margin
            active = active[within_margin]
            rank = frontier.argmin(axis=1)[within_margin]
            if not len(active):
                return
            yield active, first_order[active, rank] * second_order.shape[
                1
            ] + second_order[active, n_probed[active, rank]]
            n_probed[active, rank] += 1

    def cells(self, vectors: pa.Array) -> pa.Array:
        """Return the cells that each vector probes, nearest first."""
        cell_lists = [pa.array([], pa.list_(pa.int64()))]
        for rows in _row_slices(
            len(vectors), max(self.width, *map(len, self.codebooks))
        ):
            row_indices, cells = map(
                np.concatenate,
                zip(*self.traverse(normalize_vectors(vectors[rows], self.width))),
            )
            cell_lists.append(
                to_list_array(
                    cells[np.argsort(row_indices, kind="stable")],
                    sizes_to_offsets(np.bincount(row_indices)),
                )
            )
        return pa.concat_arrays(cell_lists)


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched row's link count, weighted by its matches' ``copies``, and its component's representative.

    A probe with ``at_home`` set is also a target in this cell, so it only matches targets with higher ids.
    """
    tile = tile.sort_by("id")
    ids, copies, at_home, is_probe = (
        tile[name].to_numpy() for name in ("id", "copies", "at_home", "is_probe")
    )
    unit_vectors = normalize_vectors(tile["vector"])
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(~is_probe)
    n_links = np.zeros(len(ids), np.int64)
    labels = np.arange(len(ids))
    target_matrix = unit_vectors[targets].T
    for rows in _row_slices(len(probes), max(len(targets), 1)):
        batch = probes[rows]
        is_match = (unit_vectors[batch] @ target_matrix >= threshold) & (
            ~at_home[batch, None] | (ids[batch, None] < ids[targets])
        )
        n_links[batch] += is_match @ copies[targets]
        n_links[targets] += copies[batch] @ is_match
        left, right = np.nonzero(is_match & (labels[batch, None] != labels[targets]))
        labels = merge_labels(labels, batch[left], targets[right])
    return pa.table(
        {
            "id": ids[n_links > 0],
            "n_links": n_links[n_links > 0],
            "dst": ids[labels[n_links > 0]],
        }
    )


def _compare_in_tiles(
    probes: DataFrame,
    targets: DataFrame,
    keys: list[str],
    threshold: float,
    tile_rows: int,
) -> DataFrame:
    tiles = ship_library_to_workers(
        deal_tiles(probes, targets, keys, lit(1), tile_rows)
    )
    return tiles.groupBy(*keys, "tile").applyInArrow(
        lambda tile: _verify_tile(tile, threshold), TILE_RESULT_SCHEMA
    )


def _verify_block(block: pa.Table, threshold: float) -> pa.Table:
    """Run `_verify_tile` for each cell in a block, on the rows that probe that cell."""
    rows = block.drop_columns("cells").combine_chunks()
    cell_lists = block["cells"].combine_chunks()
    row_indices = pc.list_parent_indices(cell_lists).to_numpy()
    cells = cell_lists.flatten().to_numpy()
    home_cells = rows["home"].to_numpy()
    order = np.argsort(cells)
    results = []
    for group in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
        probes, cell = row_indices[group], cells[group[0]]
        tile_indices = np.concatenate([probes, probes[home_cells[probes] == cell]])
        tile = rows.take(tile_indices).append_column(
            "at_home", pa.array(home_cells[tile_indices] == cell)
        )
        results.append(
            _verify_tile(
                tile.append_column(
                    "is_probe", pa.array(np.arange(len(tile_indices)) < len(probes))
                ),
                threshold,
            )
        )
    return pa.concat_tables(results)


def explode_block_probes(df: DataFrame, cells_per_block: int) -> DataFrame:
    """Explode rows with ``cells`` (nearest first) to one per ``block``, with their ``home`` and that block's ``cells``.

    Two vectors with different home cells are compared only once, in the higher-numbered cell.
    """

    def get_block_id(cell: Column) -> Column:
        return call_function("div", cell, lit(cells_per_block))

    return (
        df.withColumn("home", col("cells")[0])
        .withColumn("cells", F.filter("cells", lambda cell: cell >= col("home")))
        .withColumn("block", explode(array_distinct(transform("cells", get_block_id))))
        .withColumn(
            "cells", F.filter("cells", lambda cell: get_block_id(cell) == col("block"))
        )
    )


def _find_skewed_cells(
    sampled_probes: DataFrame, stride: int, tile_rows: int
) -> DataFrame:
    """List each block's cells with over ``tile_rows`` probes as ``crowded``, estimated from a 1-in-``stride`` sample."""
    estimated_probes = col("count") * stride
    cell_counts = (
        sampled_probes.select(*BLOCK_KEYS, explode("cells").alias("cell"))
        .groupBy(*BLOCK_KEYS, "cell")
        .count()
    )
    skewed_by_block = cell_counts.filter(estimated_probes > tile_rows).groupBy(
        *BLOCK_KEYS
    )
    return materialize(
        skewed_by_block.agg(
            collect_list("cell").alias("crowded"),
            F.sum(estimated_probes).alias("n_visits"),
        )
    )


def _search_cells(
    df: DataFrame,
    build_probes: Callable[[DataFrame], DataFrame],
    threshold: float,
    tile_rows: int,
) -> DataFrame:
    """Verify all probes of ``df`` (see `explode_block_probes`): skewed cells in tiles, and the rest by block.

    Skew is detected from a sample, so vectors are shuffled directly from the scan to their blocks.
    The sample only affects where a cell is compared, never the result.
    """
    stride = max(1, tile_rows // SAMPLES_PER_TILE)
    sample = df.filter(pmod(xxhash64(lit("crowd"), "id"), lit(stride)) == 0)
    probes = build_probes(df)
    skewed_cells = _find_skewed_cells(build_probes(sample), stride, tile_rows)

    def verify_by_block(probes_df: DataFrame) -> DataFrame:
        return (
            ship_library_to_workers(probes_df)
            .groupBy(*BLOCK_KEYS)
            .applyInArrow(
                lambda block: _verify_block(block, threshold), TILE_RESULT_SCHEMA
            )
        )

    if skewed_cells.isEmpty():
        return verify_by_block(probes)
    flagged_df = salted_lookup(
        probes, skewed_cells, BLOCK_KEYS, col("n_visits"), ["id"], "left"
    )
    regular_df = flagged_df.withColumn(
        "cells", coalesce(array_except("cells", "crowded"), "cells")
    )
    skewed_df = flagged_df.withColumn(
        "cells", array_intersect("cells", "crowded")
    ).filter(size("cells") > 0)
    skewed_df = stored(skewed_df.select(*probes.columns), "crowds").withColumn(
        "cell", explode("cells")
    )
    at_home = (col("cell") == col("home")).alias("at_home")
    skewed_df = skewed_df.select(
        "label", "size", "cell", "id", "copies", "vector", at_home
    )
    skewed_matches = _compare_in_tiles(
        skewed_df,
        skewed_df.filter("at_home"),
        ["label", "size", "cell"],
        threshold,
        tile_rows,
    )
    return verify_by_block(
        regular_df.filter(size("cells") > 0).select(*probes.columns)
    ).union(skewed_matches)


def _select_valid_vectors(df: DataFrame, by: str | None) -> DataFrame:
    """Return ``id, label, size, vector`` for rows with a finite, non-zero vector and a non-null label."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return (
        df.filter(is_finite & exists(vector, lambda x: x != 0))
        .select(
            col("vec_id").cast("long").alias("id"),
            (col(by) if by else lit(0)).alias("label"),
            size(vector).alias("size"),
            vector.alias("vector"),
        )
        .filter(col("label").isNotNull())
    )


def _fit_index(
    distinct_df: DataFrame,
    threshold: float,
    target_recall: float,
    cell_rows: int,
    sample_rows: int,
) -> MultiIndex:
    """Fit the index, sizing the grid for the largest (label, size) group, since comparisons never cross groups."""
    group_counts = distinct_df.groupBy("label", "size").count()
    n_rows, max_group_size, width = group_counts.agg(
        F.sum("count"), F.max("count"), F.max("size")
    ).first()
    if not n_rows:
        return MultiIndex((np.zeros((1, 1)), np.zeros((1, 1))), 0.0)
    id_hash = xxhash64("id")
    oversampled_df = distinct_df.filter(
        pmod(id_hash, lit(max(1, n_rows // (2 * sample_rows)))) == 0
    )
    sample = normalize_vectors(
        oversampled_df.orderBy(id_hash)
        .limit(sample_rows)
        .select("vector")
        .toArrow()["vector"],
        max(width, 2),
    )
    n_centroids = max(
        1,
        min(
            math.ceil(math.sqrt(max_group_size / cell_rows)),
            len(sample) // MIN_POINTS_PER_CENTROID,
        ),
    )
    return MultiIndex.fit(sample, n_centroids, threshold, target_recall)


def cluster_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    by: str | None = None,
    target_recall: float = 0.999,
    cell_rows: int = 256,
    sample_rows: int = 2**15,
    tile_rows: int = 4096,
    cells_per_block: int = 64,
) -> DataFrame:
    """Cluster rows of ``vec_id, embedding`` and return ``vec_id, n_links, component_id, kept`` for each.

    Candidate pairs are linked only if their cosine similarity is at least ``threshold``. They must have the
    same dimension and, if ``by`` is given, the same non-null value in that column. Vectors that are null, empty
    or zero, or contain a null or non-finite value, are never linked. ``component_id`` is the smallest id in the
    connected component, and that row is marked ``kept``. Null and duplicate ids are handled by
    `deduplicate_by_key`; other columns are ignored.

    The codebooks are fitted on at most ``sample_rows`` vectors, with about one cell per ``cell_rows``
    comparable vectors. Every row is indexed. A block holds up to about ``cells_per_block * tile_rows``
    vectors; larger blocks use more memory and replicate each vector less, without changing the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine.")
    df = deduplicate_by_key(vectors, "vec_id", "embedding")
    digest = struct(
        xxhash64("vector", "label").alias("one"),
        xxhash64("size", "label", "vector").alias("other"),
    )
    valid_df = _select_valid_vectors(df, by).withColumn("digest", digest)
    duplicate_groups = valid_df.groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")
    )
    duplicate_groups = materialize(duplicate_groups.filter("copies > 1"))
    distinct_df = salted_lookup(
        valid_df, duplicate_groups, ["digest"], col("copies"), ["id"], "left"
    )
    distinct_df = (
        distinct_df.filter(coalesce("first", "id") == col("id"))
        .fillna(1, "copies")
        .drop("digest", "first")
    )
    index = _fit_index(distinct_df, threshold, target_recall, cell_rows, sample_rows)

    def build_probes(vectors_df: DataFrame) -> DataFrame:
        vectors_df = ship_library_to_workers(vectors_df)
        cells = arrow_udf(lambda batch: index.cells(batch), "array<long>")("vector")
        return explode_block_probes(
            vectors_df.withColumn("cells", cells), cells_per_block
        )

    matches = materialize(
        _search_cells(distinct_df, build_probes, threshold, tile_rows)
    )

    components = connected_components(
        matches.select(col("id").alias("src"), "dst")
    ).withColumnRenamed("node", "id")
    link_counts = (
        matches.groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components.hint("merge"), "id", "left")
    )
    clusters = materialize(
        link_counts.join(
            duplicate_groups.withColumnRenamed("first", "id"), "id", "full"
        ).select(
            "id",
            "digest",
            "copies",
            (coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
                "n_links"
            ),
            coalesce("component", "id").alias("component"),
        )
    )
    duplicate_clusters = clusters.filter("copies IS NOT NULL").drop("id")
    output_cols = ("id", "n_links", "component")
    duplicate_members = salted_lookup(
        valid_df.select("id", "digest"),
        duplicate_clusters,
        ["digest"],
        col("copies"),
        ["id"],
    )
    members = (
        clusters.filter("copies IS NULL")
        .select(*output_cols)
        .union(duplicate_members.select(*output_cols))
    )
    members = members.withColumnRenamed("id", "vec_id")
    component = coalesce("component", "vec_id")
    return (
        df.select(col("vec_id").cast("long"))
        .join(members, "vec_id", "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component.alias("component_id"),
            (col("vec_id") == component).alias("kept"),
        )
    )


def measure_recall(
    vectors: DataFrame,
    clusters: DataFrame,
    threshold: float = 0.98,
    by: str | None = None,
    query_stride: int = 20,
) -> float:
    """Return the link recall of ``clusters`` for ids divisible by ``query_stride``, or 1 if they have no true links.

    The ground truth comes from a tiled brute-force comparison of these queries with all rows.
    """
    valid_df = _select_valid_vectors(
        deduplicate_by_key(vectors, "vec_id", "embedding"), by
    ).withColumn("at_home", lit(False))
    queries = valid_df.filter(col("id") % query_stride == 0)
    # Give probes zero weight so that only queries accumulate link counts. Each query also matches itself.
    probes = queries.withColumn("copies", lit(0).cast("long"))
    targets = valid_df.withColumn("copies", lit(1).cast("long"))
    true_links = (
        _compare_in_tiles(probes, targets, ["label", "size"], threshold, 4096)
        .agg(F.sum("n_links"))
        .first()[0]
        or 0
    )
    true_links -= queries.count()
    found_links = (
        clusters.filter(col("vec_id") % query_stride == 0)
        .agg(F.sum("n_links"))
        .first()[0]
        or 0
    )
    return found_links / true_links if true_links > 0 else 1.0
