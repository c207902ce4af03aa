"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
)

from tallywalk.operators.joins import broadcast_if_small
from tallywalk.operators.slicing import plan_slices
from tallywalk.operators.windows import add_running_sums
from tallywalk.session import shuffle_partitions
from tallywalk.workspace import materialize, materialize_counted, unique_name

MIN_PARTS = 64
COPIES_PER_RUN = 2**16


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content`` for each key.

    The duplicate check reads only the key column. If keys are unique, full rows are never shuffled.
    """
    rows = df.filter(col(key).isNotNull())
    if (
        rows.groupBy(key)
        .agg(count("*").alias("rows"))
        .filter(col("rows") > 1)
        .isEmpty()
    ):
        return rows
    rank_column = unique_name("rank")
    dedup_window = Window.partitionBy(key).orderBy(
        col(content).desc(), to_json(struct("*"))
    )
    return (
        rows.withColumn(rank_column, row_number().over(dedup_window))
        .filter(col(rank_column) == 1)
        .drop(rank_column)
    )


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select non-null ``doc_id`` and ``text`` columns, with one row per document."""
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    return deduplicate_by_key(texts)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it in each lambda call."""
    return transform(array(value), func)[0]


def replicate_rows(df: DataFrame, copies: Column, name: str) -> DataFrame:
    """Repeat each row ``copies`` times, with a 0-based index in ``name``. Large counts are spread across tasks."""
    first_index = col("_first")
    last_index = col("_copies") - 1
    runs = df.withColumn("_copies", copies.cast("long")).filter(last_index >= 0)
    runs = runs.withColumn(
        "_first", explode(sequence(lit(0), last_index, lit(COPIES_PER_RUN)))
    )
    repartitioned = runs.repartition(shuffle_partitions(df.sparkSession), *runs.columns)
    copy_indices = sequence(
        first_index, least(first_index + COPIES_PER_RUN - 1, last_index)
    )
    return repartitioned.select(*df.columns, explode(copy_indices).alias(name))


def add_rank(
    df: DataFrame, order: Sequence[str], name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``name``, the 0-based rank by the unique ``order`` within ``keys``. Large groups are ranked in parallel."""
    rows, n_rows = materialize_counted(df.withColumn("one", lit(1)))
    counted = add_running_sums(
        rows, plan_slices(rows, keys, order, n_rows=n_rows), ["one"]
    )
    return counted.select(*df.columns, (col("running_one") - 1).alias(name))


def add_shuffled_position(
    df: DataFrame,
    group: str,
    keys: Sequence[str],
    seed: int,
    rows_per_part: int,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Add a 0-based ``position`` within each ``group``, in a random order determined by ``seed`` and the unique ``keys``.

    Groups of any size are numbered in parallel: rows are hashed into parts, each part is permuted
    independently, and offsets come from the cumulative part sizes. This takes two extra counting
    passes. If ``df`` is expensive to compute, pass ``keys_df``, the group and key columns of the
    same rows, to count that instead.
    """
    keys_df = df if keys_df is None else keys_df
    n_parts = max(MIN_PARTS, -(-keys_df.count() // rows_per_part))
    part = pmod(xxhash64(lit("part"), lit(seed), *keys), lit(n_parts)).alias("_part")
    offset = F.sum("count").over(Window.partitionBy(group).orderBy("_part")) - col(
        "count"
    )
    offsets = materialize(
        keys_df.groupBy(group, part)
        .count()
        .select(group, "_part", offset.alias("_offset"))
    )
    random_order_window = Window.partitionBy(group, "_part").orderBy(
        xxhash64(lit("order"), lit(seed), *keys), *keys
    )
    return (
        df.withColumn("_part", part)
        .join(broadcast_if_small(offsets), [group, "_part"])
        .withColumn(
            "position", col("_offset") + row_number().over(random_order_window) - 1
        )
        .drop("_part", "_offset")
    )
