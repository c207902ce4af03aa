"""A uniform random shuffle into shards of exact sizes, using only built-in DataFrame functions.

Based on Gustedt, "Efficient sampling of random permutations" (2008). The number of rows each source
block sends to each shard is sampled from the multivariate hypergeometric distribution, which these
counts follow under a uniform permutation. Each block is permuted and split across shards according to
that matrix, and each shard is then permuted again. Block assignments and sort keys are hashes of the
id, so task retries are deterministic.

The assignment is computed from the ids alone and stored as shard boundaries: for each block, the hash
at which each shard's range starts. Full rows thus look up their shard during the scan and are shuffled
only once.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallywalk.llm.corpus import deduplicate_by_key
from tallywalk.operators.joins import broadcast_if_small
from tallywalk.session import shuffle_partitions
from tallywalk.workspace import materialize

MIN_BLOCKS = 1024
ROWS_PER_BLOCK = 2**20
ROWS_PER_PART = 2**17
MATRIX_CELLS = 2**20
NUMPY_POPULATION_LIMIT = 10**9
# Number of standard deviations beyond which probabilities are too small to sample in double precision.
TAIL_WIDTH = 12


def draw_hypergeometric(
    rng: np.random.Generator, n_good: int, n_bad: int, sample_size: int
) -> int:
    """Draw a hypergeometric variate by inverse transform sampling, for a population of any size."""
    mean = sample_size * n_good / max(n_good + n_bad, 1)
    half_width = TAIL_WIDTH * (math.sqrt(mean) + TAIL_WIDTH)
    low = max(0, sample_size - n_bad, int(mean - half_width))
    high = min(n_good, sample_size, int(mean + half_width))
    k = np.arange(low, high, dtype=float)
    log_weights = np.cumsum(
        np.concatenate(
            [
                [0],
                np.log(
                    (n_good - k)
                    * (sample_size - k)
                    / ((k + 1) * (n_bad - sample_size + k + 1))
                ),
            ]
        )
    )
    weights = np.exp(log_weights - log_weights.max())
    return low + int(rng.choice(len(weights), p=weights / weights.sum()))


def _sample_matrix_row(
    rng: np.random.Generator, capacities: np.ndarray, n_rows: int
) -> np.ndarray:
    remaining = int(capacities.sum())
    if remaining < NUMPY_POPULATION_LIMIT:
        return rng.multivariate_hypergeometric(capacities, n_rows)
    counts = []
    for capacity in capacities.tolist():
        remaining -= capacity
        counts.append(draw_hypergeometric(rng, capacity, remaining, n_rows))
        n_rows -= counts[-1]
    return np.array(counts)


def sample_communication_matrix(
    block_sizes: list[int], n_shards: int, seed: int
) -> np.ndarray:
    """Sample a ``[block, shard]`` matrix of row counts.

    Rows sum to the block sizes. Column sums differ by at most one, with the larger shards first.
    """
    rng = np.random.default_rng(seed)
    total = sum(block_sizes)
    capacities = total // n_shards + (np.arange(n_shards) < total % n_shards)
    matrix = np.zeros((len(block_sizes), n_shards), np.int64)
    for block, n_rows in enumerate(block_sizes):
        matrix[block] = _sample_matrix_row(rng, capacities, n_rows)
        capacities -= matrix[block]
    return matrix


def _random_key(salt: str, seed: int) -> Column:
    """Return a pseudorandom hash of ``id`` for the given salt and seed. Distinct 64-bit ids never collide."""
    return xxhash64(lit(salt), lit(seed), "id")


def _lookup_shard(
    rows: DataFrame, boundaries: DataFrame, value_col: str, n_shards: int
) -> DataFrame:
    """Add ``shard``: the last entry in ``boundaries`` for the row's block whose ``start`` is at most ``value_col``.

    ``boundaries`` is safe to broadcast, as it has no more entries than the matrix has cells. The binary
    search result passes through ``explode`` to prevent predicate pushdown into the search steps.
    """
    joined = rows.join(broadcast(boundaries), "block").withColumn("place", lit(0))
    for bit in reversed(range((n_shards - 1).bit_length())):
        probe_index = col("place") + 2**bit
        should_advance = get("cells", probe_index)["start"] <= col(value_col)
        joined = joined.withColumn(
            "place", when(should_advance, probe_index).otherwise(col("place"))
        )
    return joined.select(
        *rows.columns, explode(array(get("cells", "place")["shard"])).alias("shard")
    )


def _compute_shard_boundaries(
    row_keys: DataFrame, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """For each block, list the shards that receive rows from it and the minimum ``draw`` sent to each."""
    block_sizes = dict(row_keys.groupBy("block").count().collect())
    matrix = sample_communication_matrix(
        [block_sizes.get(block, 0) for block in range(n_blocks)], n_shards, seed
    )
    starts = from_json(
        lit(json.dumps((matrix.cumsum(axis=1) - matrix).tolist())), "array<array<long>>"
    )
    cells = transform(
        "starts",
        lambda start, shard: struct(start.alias("start"), shard.alias("shard")),
    )
    rank_boundaries = row_keys.sparkSession.range(1, numPartitions=1).select(
        posexplode(starts).alias("block", "starts")
    )
    ranked = row_keys.withColumn(
        "rank", row_number().over(Window.partitionBy("block").orderBy("draw")) - 1
    )
    assigned = _lookup_shard(
        ranked, rank_boundaries.select("block", cells.alias("cells")), "rank", n_shards
    )
    shard_starts = assigned.groupBy("block", "shard").agg(F.min("draw").alias("start"))
    return shard_starts.groupBy("block").agg(
        sort_array(collect_list(struct("start", "shard"))).alias("cells")
    )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    matrix_cells: int = MATRIX_CELLS,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it, and order the rows by both.

    Shard sizes differ by at most one row, and every such arrangement is equally likely. The result
    depends only on the ids and the seed, not on partitioning or text, so null, long and duplicate texts
    need no special handling. Null and duplicate ids and column name conflicts follow the package-wide
    convention.

    The matrix is sampled on the driver and has at most ``matrix_cells`` cells, or a single row; beyond
    that limit, blocks grow. Each shard is permuted in partitions of about ``rows_per_part`` rows, one per task.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    docs = deduplicate_by_key(
        docs, content="text" if "text" in docs.columns else "doc_id"
    ).drop("shard", "slot")
    n_rows = docs.count()
    n_blocks = max(
        1, min(max(MIN_BLOCKS, n_rows // ROWS_PER_BLOCK), matrix_cells // n_shards)
    )
    parts_per_shard = math.ceil(
        max(shuffle_partitions(docs.sparkSession), n_rows / rows_per_part) / n_shards
    )
    rows = docs.select(
        col("doc_id").cast("long").alias("id"), struct("*").alias("document")
    )
    rows = rows.withColumns(
        {
            "block": pmod(_random_key("block", seed), lit(n_blocks)),
            "draw": _random_key("rank", seed),
        }
    )
    boundaries = materialize(
        _compute_shard_boundaries(
            rows.select("block", "draw"), n_blocks, n_shards, seed
        )
    )

    # Range-partition each shard on the second permutation's hash, so row order does not depend on the partition count.
    part = shiftright((shiftright("order", 32) + 2**31) * parts_per_shard, 32)
    assigned = _lookup_shard(rows, boundaries, "draw", n_shards).withColumn(
        "order", _random_key("order", seed)
    )
    assigned = assigned.select(
        "document",
        "shard",
        "order",
        (col("shard") * parts_per_shard + part).cast("int").alias("task"),
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("task")
    ) - col("count")
    offsets = materialize(
        assigned.groupBy("shard", "task")
        .count()
        .select("task", preceding_rows.alias("offset"))
    )
    slot = (
        col("offset")
        + row_number().over(Window.partitionBy("shard", "task").orderBy("order"))
        - 1
    )
    repartitioned = assigned.join(broadcast_if_small(offsets), "task").repartitionById(
        n_shards * parts_per_shard, "task"
    )
    return repartitioned.withColumn("slot", slot).select("document.*", "shard", "slot")


def write_shards(docs: DataFrame, folder: str, n_shards: int, seed: int = 0) -> None:
    """Write Parquet partitioned by ``shard``. Reading a shard's files by file number yields rows in ``slot`` order."""
    assign_shards(docs, n_shards, seed).write.partitionBy("shard").parquet(folder)
