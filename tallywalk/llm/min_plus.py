"""Hierarchical prefix scan of min-plus matrix products over chains of any length.

Each link in a chain has a square matrix of state transition costs in row-major order; infinity
marks an impossible transition. The min-plus product is associative, so blocks of links are first
reduced to a shorter chain. No task needs more than one block of links at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    element_at,
    floor,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from tallywalk.operators.joins import null_safe_join
from tallywalk.workspace import materialize

LINKS_PER_BLOCK = 256


def _min_plus_product(
    left: Column, right: Column, n_rows: int, n_states: int
) -> Column:
    def compute_cell(row: int, column: int) -> Column:
        return least(
            *(
                left[row * n_states + k] + right[k * n_states + column]
                for k in range(n_states)
            )
        )

    return array(
        *(
            compute_cell(row, column)
            for row in range(n_rows)
            for column in range(n_states)
        )
    )


def min_plus_prefix_scan(
    links: DataFrame,
    key: str,
    initial_costs: Sequence[float],
    reverse: bool = False,
    block_size: int = LINKS_PER_BLOCK,
) -> DataFrame:
    """Compute an exclusive prefix scan of materialized ``key, part, matrix`` rows, returning ``key, part, carried``.

    ``carried`` is the min-plus product of ``initial_costs`` and the matrices of all preceding parts.
    Parts are numbered from 0 within each chain. With ``reverse``, the scan starts from the highest part.
    """
    n_states = len(initial_costs)
    block_links = col("links")
    blocks = links.groupBy(key, floor(col("part") / block_size).alias("block")).agg(
        sort_array(collect_list(struct("part", "matrix")), asc=not reverse).alias(
            "links"
        )
    )
    if links.filter(col("part") >= block_size).isEmpty():
        blocks = blocks.withColumn("carried", lit(list(map(float, initial_costs))))
    else:
        tail_matrices = F.slice(block_links["matrix"], 2, block_size)
        product = aggregate(
            tail_matrices,
            block_links[0]["matrix"],
            lambda acc, matrix: _min_plus_product(acc, matrix, n_states, n_states),
        )
        block_products = materialize(
            blocks.select(key, col("block").alias("part"), product.alias("matrix"))
        )
        block_prefixes = min_plus_prefix_scan(
            block_products, key, initial_costs, reverse, block_size
        ).withColumnRenamed("part", "block")
        blocks = null_safe_join(blocks, block_prefixes, [key, "block"])
    prefix_vectors = aggregate(
        block_links["matrix"],
        array("carried").cast("array<array<double>>"),
        lambda acc, matrix: array_append(
            acc, _min_plus_product(element_at(acc, -1), matrix, 1, n_states)
        ),
    )
    part_prefixes = arrays_zip(
        block_links["part"].alias("part"),
        F.slice(prefix_vectors, 1, size(block_links)).alias("carried"),
    )
    return blocks.select(key, inline(part_prefixes))
