"""Sliding window aggregates whose cost per row is independent of the frame size.

Spark recomputes a sliding frame's aggregate for every row. This module splits each slice into blocks
the size of the frame (van Herk, 1992; Gil and Werman, 1993). A frame is then a suffix of one block plus
a prefix of the next, both of which are running aggregates. Nothing is subtracted, so min and max work
the same way as sum, and a huge or non-finite value has no effect once it leaves the frame.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    lag,
    least,
    row_number,
    when,
)

from tallywalk.operators.slicing import SLICE_COL, SlicePlan
from tallywalk.workspace import unique_name


def _add_ignoring_nulls(one: Column, other: Column) -> Column:
    return coalesce(one + other, one, other)


@dataclass(frozen=True)
class MergeableAggregate:
    """An ``aggregate`` expression and a ``merge`` function that combines two of its partial results.

    A null partial result represents no rows. Neither ``aggregate`` nor ``merge`` may depend on row order.
    """

    aggregate: Column
    merge: Callable[[Column, Column], Column]

    @classmethod
    def count(cls, value: Column | str) -> MergeableAggregate:
        return cls(F.count(value), _add_ignoring_nulls)

    @classmethod
    def sum(cls, value: Column | str) -> MergeableAggregate:
        return cls(F.sum(value), _add_ignoring_nulls)

    @classmethod
    def min(cls, value: Column | str) -> MergeableAggregate:
        return cls(F.min(value), least)

    @classmethod
    def max(cls, value: Column | str) -> MergeableAggregate:
        return cls(F.max(value), greatest)

    def keeps_digits(self, df: DataFrame) -> bool:
        """Return whether merging preserves decimal scale for ``df``. Spark loses a digit adding max-precision decimals."""
        partial_field, merged_field = df.agg(
            self.aggregate, self.merge(self.aggregate, self.aggregate)
        ).schema
        return getattr(partial_field.dataType, "scale", None) == getattr(
            merged_field.dataType, "scale", None
        )


def aggregate_by_blocks(
    sliced_df: DataFrame,
    slice_plan: SlicePlan,
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Add ``aggregates`` computed over each row and the ``slice_plan.overlap`` preceding rows in its slice.

    Blocks never cross slice boundaries, so all of the windows share a single shuffle.
    """
    frame_size = slice_plan.overlap + 1
    slice_keys = [*slice_plan.keys, SLICE_COL]
    position_col = unique_name("place")
    block_col = unique_name("block")
    prefix_cols, suffix_cols = (
        {name: unique_name(label) for name in aggregates} for label in ("head", "tail")
    )

    def build_running_aggregates(
        output_cols: Mapping[str, str], order: Column
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*slice_keys, block_col)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {
            output_cols[name]: agg.aggregate.over(window)
            for name, agg in aggregates.items()
        }

    partials = (
        sliced_df.withColumn(position_col, row_number().over(slice_plan.window()) - 1)
        .withColumn(block_col, floor(col(position_col) / frame_size))
        .withColumns(build_running_aggregates(suffix_cols, desc(position_col)))
        .withColumns(build_running_aggregates(prefix_cols, asc(position_col)))
    )

    def merge_partials(name: str) -> Column:
        suffix = lag(suffix_cols[name], slice_plan.overlap).over(
            Window.partitionBy(*slice_keys).orderBy(position_col)
        )
        starts_in_previous_block = col(position_col) % frame_size < slice_plan.overlap
        merged = aggregates[name].merge(
            when(starts_in_previous_block, suffix), col(prefix_cols[name])
        )
        return merged.cast(partials.schema[prefix_cols[name]].dataType)

    return partials.withColumns(
        {name: merge_partials(name) for name in aggregates}
    ).drop(position_col, block_col, *prefix_cols.values(), *suffix_cols.values())
