"""Test block-based aggregation of row window frames against a row-by-row reference implementation."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tallywalk.operators import windows
from tallywalk.operators.long_frames import MergeableAggregate
from tallywalk.operators.slicing import plan_slices
from tallywalk.operators.windows import (
    rolling_sum_rows,
    add_trailing_mergeable_aggregates,
)
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    frame,
    max_rows_per_task,
    collect_rows,
)

SERIES_SCHEMA = "k int, at int, v double"


def brute_force_window_aggregates(rows, window_size):
    values_by_key, result = defaultdict(list), []
    for key, position, value in sorted(rows, key=lambda row: row[1]):
        values_by_key[key].append(value)
        values = [v for v in values_by_key[key][-window_size:] if v is not None]
        result.append(
            (
                key,
                position,
                value,
                len(values),
                *(agg(values) if values else None for agg in (sum, min, max)),
            )
        )
    return result


@pytest.fixture
def always_by_blocks(monkeypatch):
    monkeypatch.setattr(windows, "LONG_FRAME_ROWS", 1)


@pytest.mark.parametrize("length", [1, 2, 7, 100, 9000])
def test_window_frames_span_block_and_slice_boundaries(spark, always_by_blocks, length):
    rng = random.Random(length)
    rows = [
        (rng.choice([1] * 8 + [2, None]), i, rng.choice([None, rng.uniform(-9, 9)]))
        for i in range(5000)
    ]
    rows += [(3, 0, None), (4, 0, 1.5)]
    df = frame(spark, rows, SERIES_SCHEMA)
    slicing = plan_slices(df, ["k"], ["at"], overlap=length - 1)
    assert slicing.n_cuts or length > len(rows)
    aggregates = {
        "n": MergeableAggregate.count("v"),
        "total": MergeableAggregate.sum("v"),
        "low": MergeableAggregate.min("v"),
        "high": MergeableAggregate.max("v"),
    }
    assert_same_rows(
        add_trailing_mergeable_aggregates(df, slicing, aggregates),
        brute_force_window_aggregates(rows, length),
    )


def test_extreme_values_affect_only_frames_containing_them(spark, always_by_blocks):
    values = [1e300, 1.0, 1.0, 1.0, math.inf, 1.0, 1.0, 1.0, math.nan, 1.0, 1.0, 1.0]
    df = frame(spark, [(0, i, value) for i, value in enumerate(values)], SERIES_SCHEMA)
    sums = rolling_sum_rows(df, [], ["at"], "v", preceding=2).select(
        "at", "trailing_amt"
    )
    assert_same_rows(
        sums,
        enumerate(
            [1e300] * 3 + [3.0] + [math.inf] * 3 + [3.0] + [math.nan] * 3 + [3.0]
        ),
    )


@pytest.mark.parametrize(
    ("kind", "unit", "summed"),
    [
        ("int", 2**31 - 1, "bigint"),
        ("decimal(9,2)", Decimal("0.01"), "decimal(19,2)"),
        ("decimal(38,18)", Decimal("1e-18"), "decimal(38,18)"),
    ],
)
def test_sums_preserve_result_type_and_precision(
    spark, always_by_blocks, kind, unit, summed
):
    df = frame(spark, [(i, unit) for i in range(7)], f"at int, v {kind}")
    sums = rolling_sum_rows(df, [], ["at"], "v", preceding=2)
    assert sums.dtypes == [*df.dtypes, ("trailing_amt", summed)]
    assert sorted(collect_rows(sums)) == [
        (i, unit, unit * min(i + 1, 3)) for i in range(7)
    ]


def test_empty_input_returns_empty_result(spark):
    assert rolling_sum_rows(
        frame(spark, [], SERIES_SCHEMA), ["k"], ["at"], "v", preceding=999
    ).isEmpty()


@pytest.mark.parametrize("ordered", [False, True])
def test_long_frame_avoids_sliding_window_and_splits_hot_key_in_one_shuffle(
    spark, ordered
):
    df = spark.range(0, 100_000, 1, 4).select(
        (col("id") < 0).alias("k"), "id", lit(1).alias("v")
    )
    sums = rolling_sum_rows(df, ["k"], ["id"], "v", preceding=199, ordered=ordered)
    plan = get_executed_plan(sums)
    assert "RowFrame, -199, currentrow" not in plan
    assert (
        plan.count("Exchange hashpartitioning")
        + plan.count("Exchange rangepartitioning")
        == 1
    )
    assert max_rows_per_task(sums) < 35_000
    actual = collect_rows(sums.select("id", "trailing_amt"))
    assert (actual if ordered else sorted(actual)) == [
        (i, min(i + 1, 200)) for i in range(100_000)
    ]
