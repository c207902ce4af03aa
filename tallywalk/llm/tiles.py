"""Helpers for comparing a group's rows in bounded-size tiles and tracking connected components without listing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallywalk.operators.joins import null_safe_join


def deal_tiles(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    weight: Column,
    limit: int,
) -> DataFrame:
    """Replicate rows across tiles so that each probe-target pair with equal keys shares exactly one tile.

    Returns the union of both inputs with ``is_probe`` and ``tile`` added. The inputs must have the
    same columns, including an ``id`` that is unique per key. Each side's total ``weight`` in a tile
    is limited to about ``limit``, regardless of group size. Both inputs are read twice.
    """
    is_probe = col("is_probe")
    rows = probes.withColumn("is_probe", lit(True)).unionByName(
        targets.withColumn("is_probe", lit(False))
    )

    def count_blocks(side_filter: Column) -> Column:
        return least(
            ceil(F.sum(when(side_filter, weight).otherwise(0)) / limit),
            count_if(side_filter),
        )

    grid_sizes = rows.groupBy(*keys).agg(
        count_blocks(is_probe).alias("_down"), count_blocks(~is_probe).alias("_across")
    )
    grid_rows = col("_down")
    grid_cols = col("_across")
    block_id = pmod(xxhash64("id"), when(is_probe, grid_rows).otherwise(grid_cols))
    tile_ids = when(
        is_probe, sequence(block_id * grid_cols, block_id * grid_cols + grid_cols - 1)
    ).otherwise(sequence(block_id, grid_rows * grid_cols - 1, grid_cols))
    joined = null_safe_join(
        rows, grid_sizes.filter((grid_rows > 0) & (grid_cols > 0)), keys
    )
    return joined.withColumn("tile", explode(tile_ids)).drop("_down", "_across")


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components connected by each edge (union-find). A label is the smallest index in its component."""
    labels = labels.copy()
    while (is_unmerged := labels[left] != labels[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(
            labels,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
