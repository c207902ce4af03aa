"""Compare the window operators with brute-force results on skewed data whose hot keys span many slices."""

from __future__ import annotations

import itertools
import random
import statistics
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tallywalk.operators.medians import trailing_median
from tallywalk.operators.slicing import IS_OVERLAP_COL, SLICE_COL, plan_slices
from tallywalk.operators.smoothing import exponential_smoothing
from tallywalk.operators.windows import (
    rolling_sum_range,
    rolling_sum_rows,
    add_running_sums,
    top_n_per_group,
)
from tallywalk.session import using_settings
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    frame,
    max_rows_per_task,
    collect_rows,
    write_table,
)

SCHEMA = "k string, d date, id int, v double"


@pytest.fixture(scope="module")
def rows():
    """Skewed rows with two hot keys, one of them null. Most rows share one date or have a null date."""
    rng = random.Random(3)
    days = [None, date(2024, 1, 5), date(2024, 1, 5)]
    return [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(200)}"]),
            rng.choice([*days, date(2024, 1, 1) + timedelta(days=rng.randrange(30))]),
            row_id,
            float(rng.randrange(-50, 1_000)),
        )
        for row_id in rng.sample(range(100_000), 6_000)
    ]


def group_and_sort_rows(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] or date.min, row[2])):
        groups[row[0]].append(row)
    return groups.values()


def test_rolling_sums_handle_ties_gaps_and_nulls(spark):
    january = [date(2017, 1, day) for day in (1, 2, 2, 5, 6)]
    days = [*january, date(2017, 2, 1), date(2017, 6, 1), None, january[0], january[0]]
    values = [10.0, 20.0, 30.0, None, 50.0, 60.0, -70.0, 5.0, None, 7.0]
    df = frame(
        spark, zip(["1"] * 7 + ["2", "2", None], days, range(10), values), SCHEMA
    )

    def collect_sums(result):
        return [row["trailing_amt"] for row in result.orderBy("id").collect()]

    assert collect_sums(rolling_sum_rows(df, ["k"], ["d", "id"], "v")) == [
        10,
        30,
        60,
        60,
        110,
        160,
        70,
        5,
        5,
        7,
    ]
    assert collect_sums(rolling_sum_range(df, ["k"], "d", "v")) == [
        10,
        60,
        60,
        60,
        100,
        60,
        -70,
        5,
        None,
        7,
    ]


@pytest.mark.parametrize("preceding", [0, 1, 4, 40])
def test_rolling_sum_rows_matches_brute_force(spark, rows, preceding):
    expected = [
        (
            *row,
            sum(window_row[3] for window_row in group[max(0, i - preceding) : i + 1]),
        )
        for group in group_and_sort_rows(rows)
        for i, row in enumerate(group)
    ]
    assert_same_rows(
        rolling_sum_rows(
            frame(spark, rows, SCHEMA), ["k"], ["d", "id"], "v", preceding
        ),
        expected,
    )


def compute_expected_day_sums(rows):
    expected = []
    for group in group_and_sort_rows(rows):
        for day in {row[1] for row in group}:
            values = [
                v
                for _, d, _, v in group
                if d == day or (d and day and 0 < (day - d).days <= 4)
            ]
            expected += [
                (*row, len(values), sum(values)) for row in group if row[1] == day
            ]
    return expected


def test_rolling_sum_range_matches_brute_force_in_one_shuffle(spark, rows):
    result = rolling_sum_range(frame(spark, rows, SCHEMA), ["k"], "d", "v")
    assert_same_rows(result, compute_expected_day_sums(rows))
    assert get_executed_plan(result).count("Exchange hashpartitioning") == 1
    assert max_rows_per_task(result) < len(rows) / 4


def test_rolling_sum_range_reuses_daily_aggregate_for_counts_and_sums(
    spark, rows, tmp_path, stored_plans
):
    write_table(tmp_path / "rows.parquet", rows, SCHEMA)
    result = rolling_sum_range(spark.read.parquet(str(tmp_path)), ["k"], "d", "v")
    assert [
        plan.count("FileScan") for plan in [*stored_plans, get_executed_plan(result)]
    ] == [1, 0, 0, 1]


def test_rolling_sum_range_when_daily_totals_are_too_large_to_broadcast(
    spark, rows, nothing_is_small
):
    result = rolling_sum_range(frame(spark, rows, SCHEMA), ["k"], "d", "v")
    assert_same_rows(result, compute_expected_day_sums(rows))
    assert "Broadcast" not in get_executed_plan(result)


def test_rolling_sum_range_without_partition_keys(spark, rows):
    single_key_rows = [("k", *row[1:]) for row in rows]
    assert_same_rows(
        rolling_sum_range(frame(spark, single_key_rows, SCHEMA), [], "d", "v"),
        compute_expected_day_sums(single_key_rows),
    )


@pytest.mark.parametrize("n_rows", [1, 6_000, 10**12])
def test_running_sums_do_not_depend_on_row_count_estimate(spark, rows, n_rows):
    df = frame(spark, rows, SCHEMA)
    expected = [
        (*row, running_sum, sum(group_row[3] for group_row in group))
        for group in group_and_sort_rows(rows)
        for row, running_sum in zip(
            group, itertools.accumulate(group_row[3] for group_row in group)
        )
    ]
    assert_same_rows(
        add_running_sums(df, plan_slices(df, ["k"], ["d", "id"], n_rows=n_rows), ["v"]),
        expected,
    )


@pytest.mark.parametrize("partitions", [8, 500])
def test_hot_key_with_single_date_is_split_evenly(spark, partitions):
    n_rows = 600_000
    df = spark.range(n_rows).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 50_000).alias("k"), "id"
    )
    df = df.withColumn("d", lit(date(2024, 1, 1)))
    with using_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        slicing = plan_slices(df, ["k"], ["d", "id"], overlap=4)
    slices = slicing.assign_with_overlap(df).groupBy("k", SLICE_COL)
    slice_sizes_df = slices.agg(
        count("*").alias("n"), count_if(IS_OVERLAP_COL).alias("copies")
    )
    max_slice_size, n_overlap_rows = slice_sizes_df.agg(
        F.max("n"), F.sum("copies")
    ).first()
    assert max_slice_size < n_rows / partitions / 2
    assert n_overlap_rows < n_rows / 3 * 0.15
    assert slicing.cut_groups(df).select("k").distinct().collect() == [(-1,)]


def test_ordered_rolling_sum_uses_one_shuffle(spark, rows):
    result = rolling_sum_rows(
        frame(spark, rows, SCHEMA), ["k"], ["d", "id"], "v", ordered=True
    )
    sort_keys = [
        (k is not None, k, d or date.min, row_id)
        for k, d, row_id, _, _ in collect_rows(result)
    ]
    assert sort_keys == sorted(sort_keys)
    assert get_executed_plan(result).count("Exchange") == 1


@pytest.mark.parametrize("weight", [1 / 3, 0.01])
def test_exponential_smoothing_matches_recurrence(spark, rows, weight):
    rows = [(*row[:3], 1e30 if row[2] % 1_000 == 0 else row[3]) for row in rows]
    expected = []
    for group in group_and_sort_rows(rows):
        level = group[0][3]
        for row in group:
            level = weight * row[3] + (1 - weight) * level
            expected.append((*row, level))
    df = frame(spark, rows, SCHEMA)
    assert_same_rows(
        exponential_smoothing(
            df, plan_slices(df, ["k"], ["d", "id"]), "v", weight, "level"
        ),
        expected,
    )


def test_exponential_smoothing_preserves_constant_series(spark):
    df = spark.range(3_000).select(lit("k").alias("k"), "id", lit(0.1).alias("v"))
    smoothed_df = exponential_smoothing(
        df, plan_slices(df, ["k"], ["id"]), "v", 1 / 3, "level"
    )
    assert smoothed_df.select("level").distinct().collect() == [(0.1,)]


@pytest.mark.parametrize("max_per_day", [0, 20, 10_000])
def test_trailing_median_matches_brute_force(spark, rows, max_per_day):
    rows = [(k, d, row_id, float(v // 7)) for k, d, row_id, v in rows if d]
    expected = []
    for group in group_and_sort_rows(rows):
        for day in {row[1] for row in group}:
            values = [row[3] for row in group if 0 <= (day - row[1]).days < 5]
            expected.append(
                (group[0][0], day, len(values), float(statistics.median(values)))
            )
    assert_same_rows(
        trailing_median(frame(spark, rows, SCHEMA), ["k"], "d", "v", 5, max_per_day),
        expected,
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, rows):
    top_df = top_n_per_group(frame(spark, rows, SCHEMA), ["k"], ["d", "id"], 2)
    assert_same_rows(
        top_df,
        [
            (*row, i)
            for group in group_and_sort_rows(rows)
            for i, row in enumerate(group[:2], 1)
        ],
    )
    assert "Partial" in get_executed_plan(top_df).split("Exchange")[-1]
