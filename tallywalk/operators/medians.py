"""Exact moving medians over calendar days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    flatten,
    shiftright,
    size,
    sort_array,
    when,
)

from tallywalk.operators.joins import broadcast_if_small, null_safe_join
from tallywalk.operators.slicing import plan_slices
from tallywalk.operators.windows import trailing_days_window, add_running_sums
from tallywalk.workspace import materialize

MAX_VALUES_PER_DAY = 1_000


def explode_frame_end_dates(date_col: str, days: int) -> Column:
    """Explode a date into the end dates of the ``days`` trailing frames that contain it."""
    return explode(array(*(date_add(date_col, offset) for offset in range(days))))


def trailing_median(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    days: int,
    max_per_day: int = MAX_VALUES_PER_DAY,
) -> DataFrame:
    """Return ``n_values`` and ``median`` per key and date, over the ``days`` days ending on that date.

    Dates and values must not be null. Frames of low-volume days are collected into small arrays. A
    frame containing a day with more than ``max_per_day`` values is ranked across many tasks instead.
    """
    day_keys = [*keys, date_col]
    skewed_days = materialize(
        df.groupBy(*day_keys)
        .count()
        .filter(col("count") > max_per_day)
        .select(*day_keys)
    )
    if skewed_days.isEmpty():
        return _medians_by_collect(df, keys, date_col, value_col, days)
    skewed_frames = broadcast_if_small(
        materialize(
            skewed_days.withColumn(
                date_col, explode_frame_end_dates(date_col, days)
            ).distinct()
        )
    )
    unskewed_rows = null_safe_join(
        df, broadcast_if_small(skewed_days), day_keys, "left_anti"
    )
    unskewed_medians = null_safe_join(
        _medians_by_collect(unskewed_rows, keys, date_col, value_col, days),
        skewed_frames,
        day_keys,
        "left_anti",
    )

    exploded = df.withColumn("_end", explode_frame_end_dates(date_col, days)).select(
        *keys,
        col("_end").alias(date_col),
        value_col,
        (col("_end") == col(date_col)).alias("_is_own"),
    )
    return unskewed_medians.unionByName(
        _medians_by_rank(
            null_safe_join(exploded, skewed_frames, day_keys, "left_semi"),
            day_keys,
            value_col,
        )
    )


def _midpoint(low: Column, high: Column) -> Column:
    return when(low == high, low).otherwise(low / 2 + high / 2)


def _medians_by_collect(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, days: int
) -> DataFrame:
    values, n = col("_values"), size("_values")
    return (
        df.groupBy(*keys, date_col)
        .agg(collect_list(value_col).alias("_values"))
        .withColumn(
            "_values",
            sort_array(
                flatten(
                    collect_list(values).over(
                        trailing_days_window(keys, date_col, days)
                    )
                )
            ),
        )
        .select(
            *keys,
            date_col,
            n.cast("long").alias("n_values"),
            _midpoint(values[shiftright(n - 1, 1)], values[shiftright(n, 1)]).alias(
                "median"
            ),
        )
    )


def _medians_by_rank(
    exploded: DataFrame, frame_keys: Sequence[str], value_col: str
) -> DataFrame:
    counts = materialize(
        exploded.groupBy(*frame_keys, value_col).agg(
            count("*").alias("n"), count_if("_is_own").alias("own")
        )
    )
    ranked = add_running_sums(
        counts, plan_slices(counts, frame_keys, [value_col]), ["n", "own"]
    )
    first_rank = col("running_n") - col("n") + 1
    last_rank = col("running_n")
    total = col("total_n")
    covers_median_rank = (2 * first_rank <= total + 2) & (2 * last_rank >= total)
    return (
        ranked.filter(covers_median_rank & (col("total_own") > 0))
        .groupBy(*frame_keys)
        .agg(
            F.max(total).alias("n_values"),
            _midpoint(F.min(value_col), F.max(value_col)).alias("median"),
        )
    )
