"""Rolling and cumulative window aggregations that scale to large or skewed groups."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    pmod,
    unix_date,
    when,
    xxhash64,
)

from tallywalk.functions.text import identifier
from tallywalk.operators.joins import broadcast_if_small, null_safe_join, salted_lookup
from tallywalk.operators.long_frames import MergeableAggregate, aggregate_by_blocks
from tallywalk.operators.slicing import (
    IS_OVERLAP_COL,
    SLICE_COL,
    SlicePlan,
    plan_slices,
    choose_slice_count,
    spread,
)
from tallywalk.workspace import materialize, materialize_counted

# At this frame size and above, three extra sorts are cheaper than re-aggregating the frame for every row.
LONG_FRAME_ROWS = 64

_UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b")


def _apply_per_slice(
    df: DataFrame,
    slice_plan: SlicePlan,
    add_window_columns: Callable[[DataFrame], DataFrame],
    ordered: bool,
) -> DataFrame:
    """Apply ``add_window_columns`` to the overlapping slices, then drop the duplicated overlap rows."""
    sliced_df = spread(
        slice_plan.assign_with_overlap(df),
        [*slice_plan.keys, SLICE_COL],
        slice_plan.n_rows,
        by_range=ordered,
    )
    result = add_window_columns(sliced_df).filter(~col(IS_OVERLAP_COL))
    if ordered:
        result = result.orderBy(*slice_plan.keys, SLICE_COL, *slice_plan.order)
    return result.drop(SLICE_COL, IS_OVERLAP_COL)


def add_trailing_aggregates(
    df: DataFrame,
    slice_plan: SlicePlan,
    aggregates: Mapping[str, Column],
    *,
    include_current: bool = True,
    ordered: bool = False,
) -> DataFrame:
    """Add ``aggregates`` over each row and the preceding ``slice_plan.overlap`` rows in its group.

    If ``ordered`` is set, the result is sorted by the key and order columns. This needs no extra
    shuffle, because the window then runs on a range partitioning that the sort can reuse.
    """
    window_spec = slice_plan.window().rowsBetween(
        -slice_plan.overlap, 0 if include_current else -1
    )
    window_columns = {name: agg.over(window_spec) for name, agg in aggregates.items()}
    return _apply_per_slice(
        df, slice_plan, lambda sliced_df: sliced_df.withColumns(window_columns), ordered
    )


def add_trailing_mergeable_aggregates(
    df: DataFrame,
    slice_plan: SlicePlan,
    aggregates: Mapping[str, MergeableAggregate],
    *,
    ordered: bool = False,
) -> DataFrame:
    """Like `add_trailing_aggregates`, but for mergeable aggregates, with runtime independent of frame size."""
    if slice_plan.overlap + 1 >= LONG_FRAME_ROWS and all(
        agg.keeps_digits(df) for agg in aggregates.values()
    ):
        return _apply_per_slice(
            df,
            slice_plan,
            lambda sliced_df: aggregate_by_blocks(sliced_df, slice_plan, aggregates),
            ordered,
        )
    return add_trailing_aggregates(
        df,
        slice_plan,
        {name: agg.aggregate for name, agg in aggregates.items()},
        ordered=ordered,
    )


def rolling_sum_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    preceding: int = 4,
    name: str = "trailing_amt",
    ordered: bool = False,
    n_rows: int | None = None,
) -> DataFrame:
    """Sum ``value_col`` over each row and up to ``preceding`` rows before it.

    End ``order`` with tie-breaker columns, otherwise the sums of tied rows are nondeterministic.
    Pass an approximate ``n_rows`` to skip the row count pass.
    """
    slice_plan = plan_slices(df, keys, order, overlap=preceding, n_rows=n_rows)
    return add_trailing_mergeable_aggregates(
        df, slice_plan, {name: MergeableAggregate.sum(value_col)}, ordered=ordered
    )


def cumulative_window(
    keys: Sequence[Column | str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window from the group's first row to the current row. Use only for small groups."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def trailing_days_window(keys: Sequence[str], date_col: str, days: int) -> WindowSpec:
    """Return a window over the ``days`` calendar days ending on the current row's date.

    Intended for small groups, such as those already aggregated to one row per date.
    """
    return (
        Window.partitionBy(*keys).orderBy(unix_date(date_col)).rangeBetween(1 - days, 0)
    )


def rolling_sum_range(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    days: int = 4,
    name: str = "trailing_amt",
) -> DataFrame:
    """Sum ``value_col`` over each row's date and the preceding ``days`` days, adding the frame size as ``n_rows``.

    A group's rows with a null date form their own frame. ``df`` is scanned twice. The first pass computes
    daily totals, which identify the large groups and give their sums. In the second pass, rows of large
    groups look up those sums and are salted across all tasks, while the remaining rows use a window.
    """
    aggregates = {"n_rows": count("*"), name: F.sum(value_col)}
    daily_df = df.groupBy(*keys, date_col).agg(
        *(agg.alias(f"_day_{column}") for column, agg in aggregates.items())
    )
    daily_df, total_rows = materialize_counted(daily_df, col("_day_n_rows"))
    n_slices = choose_slice_count(df.sparkSession, total_rows)
    if keys:
        group_sizes_df = daily_df.groupBy(*keys).agg(
            F.sum("_day_n_rows").alias("_size")
        )
        large_groups_df = materialize(
            group_sizes_df.filter(col("_size") > total_rows // n_slices)
        )
        daily_df = null_safe_join(
            daily_df, broadcast_if_small(large_groups_df), keys, "left_semi"
        )
    window_spec = trailing_days_window(keys, date_col, days + 1)
    sums_df = materialize(
        daily_df.withColumns(
            {
                f"_{column}": F.sum(f"_day_{column}").over(window_spec)
                for column in aggregates
            }
        )
    )

    row_hash = xxhash64(
        *(
            identifier(column)
            for column, dtype in df.dtypes
            if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
        )
    )
    joined_df = salted_lookup(
        df, sums_df, [*keys, date_col], col("_day_n_rows"), [row_hash], "left"
    )
    joined_df = joined_df.withColumn(
        "_share", when(col("_n_rows").isNotNull(), pmod(row_hash, lit(n_slices)))
    )
    window_spec = trailing_days_window([*keys, "_share"], date_col, days + 1)
    result = joined_df.withColumns(
        {
            column: coalesce(f"_{column}", agg.over(window_spec))
            for column, agg in aggregates.items()
        }
    )
    return result.drop("_share", *sums_df.columns[len(keys) + 1 :])


def compute_slice_carries(
    df: DataFrame, slice_plan: SlicePlan, value_cols: Sequence[str]
) -> DataFrame:
    """For each slice of a split group, sum the earlier and later slices as ``before_<value>`` and ``after_<value>``.

    The result has at most two rows per slice boundary. It is always broadcast if the boundaries fit in
    one index page; otherwise its size is checked first.
    """
    group_window = Window.partitionBy(*slice_plan.keys).orderBy(SLICE_COL)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = (
        Window.partitionBy(*slice_plan.keys)
        .orderBy(desc(SLICE_COL))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    grouped_by_slice = slice_plan.assign(slice_plan.cut_groups(df)).groupBy(
        *slice_plan.keys, SLICE_COL
    )
    carries_df = grouped_by_slice.agg(*(F.sum(v).alias(v) for v in value_cols)).select(
        *slice_plan.keys,
        SLICE_COL,
        *(F.sum(v).over(preceding_window).alias(f"before_{v}") for v in value_cols),
        *(F.sum(v).over(following_window).alias(f"after_{v}") for v in value_cols),
    )
    return (
        broadcast_if_small(materialize(carries_df))
        if slice_plan.index.levels
        else broadcast(carries_df)
    )


def add_running_sums(
    df: DataFrame, slice_plan: SlicePlan, value_cols: Sequence[str]
) -> DataFrame:
    """Add each group's inclusive cumulative sum as ``running_<value>`` and its total as ``total_<value>``."""
    running_window = slice_plan.window().rowsBetween(Window.unboundedPreceding, 0)
    total_window = slice_plan.window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {f"running_{v}": F.sum(v).over(running_window) for v in value_cols}
    sums |= {f"total_{v}": F.sum(v).over(total_window) for v in value_cols}
    result = slice_plan.assign(df).withColumns(sums)
    if slice_plan.n_cuts:
        result = null_safe_join(
            result,
            compute_slice_carries(df, slice_plan, value_cols),
            [*slice_plan.keys, SLICE_COL],
            "left",
        )
        for v in value_cols:
            sum_before, sum_after = (
                coalesce(f"{prefix}_{v}", lit(0)) for prefix in ("before", "after")
            )
            result = result.withColumns(
                {
                    f"running_{v}": sum_before + col(f"running_{v}"),
                    f"total_{v}": sum_before + col(f"total_{v}") + sum_after,
                }
            ).drop(f"before_{v}", f"after_{v}")
    return result.drop(SLICE_COL)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``place``.

    Spark also applies the limit before the shuffle, so no task receives an entire group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)
