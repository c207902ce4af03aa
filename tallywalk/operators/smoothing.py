"""Exponential smoothing of ordered groups of any size, using built-in window functions."""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    struct,
)

from tallywalk.operators.slicing import MIN_SAMPLES_PER_SLICE, SLICE_COL, SlicePlan

_SMALLEST_DOUBLE = sys.float_info.min * sys.float_info.epsilon
_RADIX = 4


def exponential_smoothing(
    df: DataFrame, slice_plan: SlicePlan, value_col: str, alpha: float, output_col: str
) -> DataFrame:
    """Add the exponentially smoothed level, with smoothing factor ``alpha``, starting at each group's first value.

    The recurrence is unrolled: a row's value minus its level is the sum of all differences between
    consecutive values so far, each decayed by its age. Every window pass multiplies the number of
    lags covered, until the decay factor underflows a double. Each slice after a group's first is
    seeded with the exact final level of the previous slice.
    """
    if not 0 < alpha < 1:
        raise ValueError("The weight must lie strictly between 0 and 1.")
    decay = 1 - alpha
    max_lookback = math.ceil(math.log(_SMALLEST_DOUBLE) / math.log(decay))
    sliced_df = slice_plan.assign(df).withColumn("_is_seed", lit(False))
    if slice_plan.n_cuts:
        sliced_df = sliced_df.unionByName(
            _build_seed_rows(df, slice_plan, value_col, decay, max_lookback),
            allowMissingColumns=True,
        )

    slice_window = Window.partitionBy(*slice_plan.keys, SLICE_COL).orderBy(
        desc("_is_seed"), *slice_plan.order
    )
    delta = col(value_col) - F.lag(value_col).over(slice_window)
    sliced_df = sliced_df.withColumn("_distance", decay * coalesce(delta, lit(0.0)))
    lags_covered = 1
    while lags_covered < max_lookback:
        lags = [
            lags_covered * i
            for i in range(1, _RADIX)
            if lags_covered * i < max_lookback
        ]
        decayed_terms = [
            decay**lag * F.lag("_distance", lag, 0.0).over(slice_window) for lag in lags
        ]
        sliced_df = sliced_df.withColumn(
            "_distance", sum(decayed_terms, col("_distance"))
        )
        lags_covered *= _RADIX
    return (
        sliced_df.filter(~col("_is_seed"))
        .withColumn(output_col, col(value_col) - col("_distance"))
        .select(*df.columns, output_col)
    )


def _build_seed_rows(
    df: DataFrame,
    slice_plan: SlicePlan,
    value_col: str,
    decay: float,
    max_lookback: int,
) -> DataFrame:
    """Return a seed row for each slice after a group's first, holding the previous slice's final level."""
    descending_window = Window.partitionBy(*slice_plan.keys, SLICE_COL).orderBy(
        *map(desc, slice_plan.order)
    )
    delta = col(value_col) - lead(value_col).over(descending_window)
    summary = struct(
        max_by(value_col, "_age").alias("first"),
        min_by(value_col, "_age").alias("last"),
        F.pow(decay, count("*")).alias("fade"),
        F.sum(F.pow(decay, "_age") * col("_step")).alias("own_distance"),
    )
    slice_summaries = (
        slice_plan.assign(slice_plan.cut_groups(df))
        .withColumns(
            {
                "_age": row_number().over(descending_window),
                "_step": coalesce(delta, lit(0.0)),
            }
        )
        .groupBy(*slice_plan.keys, SLICE_COL)
        .agg(summary.alias("_summary"))
    )

    def update_level(level: Column, slice_summary: Column) -> Column:
        return (
            slice_summary["last"]
            - slice_summary["own_distance"]
            - slice_summary["fade"] * (slice_summary["first"] - level)
        )

    lookback_window = (
        Window.partitionBy(*slice_plan.keys)
        .orderBy(SLICE_COL)
        .rowsBetween(-max_lookback // MIN_SAMPLES_PER_SLICE, -1)
    )
    prior_summaries = col("_earlier")
    return (
        slice_summaries.withColumn(
            "_earlier", collect_list("_summary").over(lookback_window)
        )
        .filter(size(prior_summaries) > 0)
        .withColumn(
            value_col,
            aggregate(prior_summaries, prior_summaries[0]["first"], update_level),
        )
        .select(*slice_plan.keys, SLICE_COL, value_col, lit(True).alias("_is_seed"))
    )
