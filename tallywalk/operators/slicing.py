"""Split large ordered groups into slices, so that a window never sends a whole group to one task.

A small sample identifies the large groups and their split points (cuts). Each row is assigned a slice
by binary search over the split points, and windows are partitioned by the group keys *and* the slice.
Small groups are never split. Results do not depend on where the split points fall.

Split points are chosen in two phases. First, the sample is range-partitioned, so a large group spans
many ranges, and each range picks its own split points. Then the per-range counts are used to number
them globally. Row and task sizes do not grow with the group: the split points stay in a table and are
searched in pages of bounded size.

A trailing frame can cross a slice boundary. The sample is a subset of the data, so at least k rows lie
between the k-th sampled row before a split point and the split point itself. Copying those rows into
the next slice completes all of its frames, using only the shuffle that the window already needs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lag,
    lit,
    pmod,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallywalk.operators.cut_index import (
    CUTS_PER_PAGE,
    NEXT_CUT_COL,
    CUTS_PASSED_COL,
    CutIndex,
)
from tallywalk.operators.joins import null_safe_join, salted_lookup
from tallywalk.session import shuffle_partitions
from tallywalk.workspace import materialize

SLICE_COL = "slice_no"
IS_OVERLAP_COL = "is_overlap"

ROWS_PER_TASK = 400_000
# Use several slices per task so that hash partitioning balances the load.
ROWS_PER_SLICE = ROWS_PER_TASK // 4
SLICES_PER_PARTITION = 8
MIN_SAMPLES_PER_SLICE = 64
SAMPLES_PER_OVERLAP_ROW = 16
SLICES_PER_RANGE = 4_096


@dataclass(frozen=True)
class SlicePlan:
    """The split points for the groups of one DataFrame. Slice numbers increase with (keys, order)."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    overlap: int
    index: CutIndex
    n_rows: int

    @property
    def n_cuts(self) -> int:
        return self.index.n_cuts

    def window(self) -> WindowSpec:
        """Return an ordered window partitioned by the group keys and the slice."""
        return Window.partitionBy(*self.keys, SLICE_COL).orderBy(*self.order)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `SLICE_COL`, the number of split points at or before the row, for windows that stay within a slice."""
        return self._searched(df).select(
            *df.columns, explode(array(CUTS_PASSED_COL)).alias(SLICE_COL)
        )

    def assign_with_overlap(self, df: DataFrame) -> DataFrame:
        """Like `assign`, but also copy the rows that the next slice needs, flagged with `IS_OVERLAP_COL`."""
        slice_no = col(CUTS_PASSED_COL)
        overlaps_next_slice = col(NEXT_CUT_COL)["overlap_start"] <= struct(
            *self.keys, *self.order
        )
        slices = when(overlaps_next_slice, array(slice_no, slice_no + 1)).otherwise(
            array(slice_no)
        )
        exploded = self._searched(df).select(
            *df.columns, posexplode(slices).alias("_copy", SLICE_COL)
        )
        return exploded.withColumn(IS_OVERLAP_COL, col("_copy") > 0).drop("_copy")

    def cut_groups(self, df: DataFrame) -> DataFrame:
        """Return the rows of groups that are split into multiple slices."""
        return self._join_cut_groups(df, "left_semi") if self.keys else df

    def whole_groups(self, df: DataFrame) -> DataFrame:
        """Return the complement of `cut_groups`: the rows of groups that fit in a single slice."""
        return self._join_cut_groups(df, "left_anti") if self.keys else df.limit(0)

    def without_cuts(self, order: Sequence[str]) -> SlicePlan:
        """Return a plan with one slice per group and a different ``order``, for groups known to be small."""
        empty_index = CutIndex(0, self.index.page_size, self.index.root.limit(0), 0)
        return replace(self, order=tuple(order), index=empty_index)

    def _join_cut_groups(self, df: DataFrame, how: str) -> DataFrame:
        split_keys = self.index.cuts().select("start.*").select(*self.keys)
        if not self.index.levels:
            return null_safe_join(df, broadcast(split_keys), self.keys, how)
        split_counts = materialize(
            split_keys.groupBy(*self.keys).agg(count("*").alias("_cuts"))
        )
        return salted_lookup(
            df, split_counts, self.keys, col("_cuts") * ROWS_PER_SLICE, self.order, how
        )

    def _searched(self, df: DataFrame) -> DataFrame:
        return self.index.search(df, struct(*self.keys, *self.order))


def choose_slice_count(spark: SparkSession, n_rows: int) -> int:
    """Return a slice count high enough to keep every task busy and every slice small."""
    return max(
        SLICES_PER_PARTITION * shuffle_partitions(spark), n_rows // ROWS_PER_SLICE
    )


def needs_explicit_repartition(spark: SparkSession, n_rows: int) -> bool:
    """Return whether `spread` sets an explicit partition count for ``n_rows`` rather than leaving it to Spark."""
    return n_rows > ROWS_PER_TASK * min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )


def spread(
    df: DataFrame, keys: Sequence[str], n_rows: int, by_range: bool = False
) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``keys``, targeting `ROWS_PER_TASK`, for windows or aggregates on those keys.

    Spark sizes tasks by a fixed setting or by compressed bytes, but every sort in a stage holds all of
    a task's rows uncompressed. If there are too few rows to fill the cores, Spark picks the partition count.
    """
    spark = df.sparkSession
    n_tasks = math.ceil(n_rows / ROWS_PER_TASK)
    repartition = df.repartitionByRange if by_range else df.repartition
    default_partitions = shuffle_partitions(spark)
    if n_tasks <= min(default_partitions, spark.sparkContext.defaultParallelism):
        return repartition(*keys) if by_range else df
    return repartition(max(n_tasks, default_partitions), *keys)


def repartition_before_expansion(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Apply `spread` to rows that later expand to ``n_rows``. Even small inputs are shuffled before they expand."""
    return spread(df.repartition(*keys), keys, n_rows)


def repartition_for_aggregation(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Apply `spread` with half-size tasks, for aggregations that hold most rows twice (partial and final results).

    Above the bypass merge threshold, Spark buffers shuffle output, so tasks grow to full size before their
    count exceeds it.
    """
    bypass_threshold = int(
        df.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return spread(
        df, keys, max(n_rows, min(2 * n_rows, bypass_threshold * ROWS_PER_TASK))
    )


def choose_split_points(
    sample: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n_ranges: int,
    per_slice: int,
    overlap: int,
) -> DataFrame:
    """Phase 1: emit a ``cut`` after every ``per_slice`` sampled rows of a group within each ``range_no``."""
    sort_key = struct(*keys, *order)
    range_window = Window.partitionBy("_range", *keys).orderBy(*order)
    split_point = struct(
        sort_key.alias("start"),
        lag(sort_key, overlap).over(range_window).alias("overlap_start"),
    )
    n_before = row_number().over(range_window) - 1
    return (
        sample.select(*keys, *order)
        .distinct()
        .repartitionByRange(n_ranges, *keys, *order)
        .withColumn("_range", spark_partition_id())
        .select(
            col("_range").alias("range_no"),
            split_point.alias("cut"),
            n_before.alias("n_before"),
        )
        .filter((col("n_before") > 0) & (col("n_before") % per_slice == 0))
        .drop("n_before")
    )


def number_split_points(split_points: DataFrame) -> DataFrame:
    """Phase 2: assign a global 1-based ``cut_no``, the rank within a range plus the count in all earlier ranges."""
    range_offset = F.sum("count").over(Window.orderBy("range_no")) - col("count")
    offsets = (
        split_points.groupBy("range_no")
        .count()
        .select("range_no", range_offset.alias("earlier"))
    )
    rank_in_range = row_number().over(Window.partitionBy("range_no").orderBy("cut"))
    return split_points.join(offsets, "range_no").select(
        (col("earlier") + rank_in_range).alias("cut_no"), "cut"
    )


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    overlap: int = 0,
    sample_by: Sequence[str] | None = None,
    n_rows: int | None = None,
    slices_per_range: int = SLICES_PER_RANGE,
    cuts_per_page: int = CUTS_PER_PAGE,
) -> SlicePlan:
    """Sample ``df`` and choose the split points. ``df`` must return the same rows each time it is read.

    Args:
        keys: the grouping columns; leave empty to slice the whole DataFrame.
        order: the columns to sort by within a group, ascending with nulls first.
        overlap: the number of preceding rows in a frame.
        sample_by: columns that identify a row, by default keys and order. Using source columns
            lets Spark push the sampling filter below any join or aggregation.
        n_rows: an approximate row count, if one is cheaper to get than ``df.count()``.
        slices_per_range: the maximum number of slices whose sampled rows one task sorts.
        cuts_per_page: the maximum number of split points held in one row or kept by the application.

    The sample only determines the split points; every row of ``df`` is processed. Sampling is uniform,
    so underestimating ``n_rows`` gives more, smaller slices and never leaves a large group unsplit.
    """
    n_rows = df.count() if n_rows is None else n_rows
    n_slices = choose_slice_count(df.sparkSession, n_rows)
    per_slice = max(MIN_SAMPLES_PER_SLICE, SAMPLES_PER_OVERLAP_ROW * overlap)
    stride = max(1, math.ceil(n_rows / (n_slices * per_slice)))
    sample = df.filter(
        pmod(xxhash64(*(sample_by or [*keys, *order])), lit(stride)) == 0
    )
    slices_per_range = min(
        slices_per_range, max(SLICES_PER_PARTITION, ROWS_PER_TASK // per_slice)
    )
    split_points = choose_split_points(
        sample, keys, order, math.ceil(n_slices / slices_per_range), per_slice, overlap
    )
    index = (
        CutIndex.on_one_page(split_points, cuts_per_page)
        if n_slices <= cuts_per_page
        else None
    )
    index = index or CutIndex.build(
        materialize(number_split_points(materialize(split_points))),
        n_rows,
        cuts_per_page,
    )
    return SlicePlan(tuple(keys), tuple(order), overlap, index, n_rows)
