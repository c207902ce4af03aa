"""Tests for per-range split point selection and paged index lookup on data skewed toward one series."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from tallywalk.operators.cut_index import NEXT_CUT_COL, CUTS_PASSED_COL, CutIndex
from tallywalk.operators.slicing import (
    SLICE_COL,
    choose_split_points,
    number_split_points,
    plan_slices,
)
from tallywalk.operators.windows import (
    cumulative_window,
    add_running_sums,
    add_trailing_aggregates,
)
from tallywalk.session import using_settings
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows

SMALL_SLICE_OPTIONS = {"slices_per_range": 8, "cuts_per_page": 4}


def create_skewed_series_df(spark, n_rows):
    """Create a skewed DataFrame in which 90% of the rows have a null series key."""
    key = when(col("id") % 10 == 0, col("id") % 1_000)
    return spark.range(n_rows).select(
        key.alias("k"), "id", (col("id") * 7 % 101).alias("v")
    )


@pytest.mark.parametrize(
    ("n_cuts", "n_levels"), [(0, 0), (3, 0), (4, 1), (9, 1), (11, 1), (27, 2), (40, 3)]
)
def test_index_search_matches_bisect(spark, n_cuts, n_levels):
    split_points_df = spark.range(1, n_cuts + 1).selectExpr(
        "id AS cut_no", "named_struct('start', 2 * id) AS cut"
    )
    index = CutIndex.build(split_points_df, 100, page_size=3)
    starts = list(range(2, 2 * n_cuts + 1, 2))
    result = index.search(spark.range(90), col("id")).select(
        "id", CUTS_PASSED_COL, col(NEXT_CUT_COL)["start"]
    )
    expected_positions = [bisect.bisect_right(starts, value) for value in range(90)]
    assert_same_rows(
        result,
        [(value, n, [*starts, None][n]) for value, n in enumerate(expected_positions)],
    )
    assert len(index.levels) == n_levels and sorted(collect_rows(index.cuts())) == list(
        zip(starts)
    )


def test_hot_key_split_points_are_computed_in_parallel_without_collecting(spark):
    split_points_df = choose_split_points(
        spark.range(40_000).withColumn("k", lit("hot")),
        ["k"],
        ["id"],
        10,
        per_slice=100,
        overlap=4,
    )
    assert "collect_" not in get_executed_plan(split_points_df)
    counts_by_range = dict(collect_rows(split_points_df.groupBy("range_no").count()))
    assert len(counts_by_range) == 10 and max(counts_by_range.values()) < 60
    numbered = sorted(
        collect_rows(
            number_split_points(split_points_df.cache()).select(
                "cut_no", "cut.start.id", "cut.overlap_start.id"
            )
        )
    )
    assert [number for number, _, _ in numbered] == list(range(1, len(numbered) + 1))
    assert all(start - overlap_start == 4 for _, start, overlap_start in numbered)
    assert all(
        100 <= current[1] - previous[1] <= 200
        for previous, current in zip(numbered, numbered[1:])
    )


@pytest.mark.parametrize("partitions", [8, 64])
def test_page_and_slice_sizes_stay_bounded_as_series_grows(spark, partitions):
    df = create_skewed_series_df(spark, 10_000 * partitions)
    with using_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        slicing = plan_slices(
            df, ["k"], ["id"], overlap=4, slices_per_range=32, cuts_per_page=16
        )
    index_levels = [slicing.index.root, *slicing.index.levels]
    assert slicing.n_cuts > 6 * partitions
    assert (
        max(level.agg(F.max(size("_page"))).first()[0] for level in index_levels) == 16
    )
    assert (
        slicing.assign(df)
        .groupBy("k", SLICE_COL)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 3_500
    )


def test_trailing_aggregates_with_paged_index_match_plain_window_in_one_shuffle(spark):
    df = create_skewed_series_df(spark, 20_000)
    sums_df = add_trailing_aggregates(
        df,
        plan_slices(df, ["k"], ["id"], overlap=4, **SMALL_SLICE_OPTIONS),
        {"sum": F.sum("v")},
    )
    assert_same_rows(
        sums_df,
        df.select(
            "*",
            F.sum("v").over(Window.partitionBy("k").orderBy("id").rowsBetween(-4, 0)),
        ),
    )
    assert get_executed_plan(sums_df).count("Exchange hashpartitioning") == 1


def test_running_sums_when_pages_and_offsets_are_too_large_to_broadcast(
    spark, nothing_is_small
):
    df = create_skewed_series_df(spark, 20_000)
    sums_df = add_running_sums(
        df, plan_slices(df, ["k"], ["id"], **SMALL_SLICE_OPTIONS), ["v"]
    )
    windows = cumulative_window(["k"], ["id"]), Window.partitionBy("k")
    assert_same_rows(
        sums_df, df.select("*", *(F.sum("v").over(window) for window in windows))
    )
    assert "BroadcastExchange" not in get_executed_plan(sums_df)


@pytest.mark.parametrize(
    "paging", [{}, SMALL_SLICE_OPTIONS], ids=["one page", "many pages"]
)
def test_each_row_belongs_to_either_a_split_or_an_unsplit_group(
    spark, nothing_is_small, paging
):
    df = create_skewed_series_df(spark, 20_000)
    slicing = plan_slices(df, ["k"], ["id"], **paging)
    assert_same_rows(slicing.cut_groups(df), df.filter("k IS NULL"))
    assert_same_rows(slicing.whole_groups(df), df.filter("k IS NOT NULL"))
