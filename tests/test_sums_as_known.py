"""Tests for point-in-time sums as of load time: correctness on small and large series, and shuffle volume."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from tallywalk.plans.series.calendar_frames import compute_point_in_time_sums
from tests.helpers import (
    assert_same_rows,
    frame,
    max_rows_per_task,
    count_shuffled_rows,
)

FIRST_DAY = date(2024, 1, 1)
FIRST_LOAD = datetime(2024, 1, 1)


def brute_force_point_in_time_sums(rows, window_days):
    """Yield the expected sums. Rows with a null id are summed but not emitted; null load times sort first."""
    valid_rows = [
        row for row in rows if row[1] and row[4] is not None and math.isfinite(row[4])
    ]
    for row_id, day, function, country, _, loaded_at in valid_rows:
        if row_id is not None:
            window_rows = [
                row
                for row in valid_rows
                if row[2:4] == (function, country)
                and 0 <= (day - row[1]).days < window_days
            ]
            as_of_amounts = [
                row[4]
                for row in window_rows
                if (row[5] or datetime.min) <= (loaded_at or datetime.min)
            ]
            final_amounts = [row[4] for row in window_rows]
            yield row_id, day, function, country, sum(as_of_amounts), sum(
                final_amounts
            ), len(final_amounts) - len(as_of_amounts)


@pytest.mark.parametrize("days", [1, 5])
def test_edge_case_rows_in_small_and_large_series(spark, days):
    rows = []
    for series_key, size in [
        ((None, 1), 900),
        ((None, None), 40),
        ((1, None), 40),
        ((1, 1), 2),
    ]:
        for i in range(size):
            row_id = None if i % 13 == 5 else i // 2
            day = None if i % 17 == 3 else FIRST_DAY + timedelta(i * i % 11)
            amount = {4: None, 8: math.nan, 12: math.inf}.get(i % 19, i / 4 - 3)
            loaded_at = None if i % 7 == 2 else FIRST_LOAD + timedelta(i % 3)
            rows.append((row_id, day, *series_key, amount, loaded_at))
    rows += rows[::9]
    assert_same_rows(
        compute_point_in_time_sums(frame(spark, rows, "series_amounts"), days),
        brute_force_point_in_time_sums(rows, days),
    )


def test_empty_input_returns_empty_result(spark):
    assert compute_point_in_time_sums(frame(spark, [], "series_amounts")).isEmpty()


def test_small_series_rows_are_shuffled_once(spark):
    rows = [
        (i, FIRST_DAY + timedelta(i % 10), i // 10, None, 1.0, FIRST_LOAD)
        for i in range(2_000)
    ]
    assert count_shuffled_rows(
        compute_point_in_time_sums(frame(spark, rows, "series_amounts"))
    ) == len(rows)


def test_skewed_load_is_distributed_across_tasks(spark):
    rows = [(i, FIRST_DAY, 1, None, 1.0, FIRST_LOAD) for i in range(4_000)]
    sums_df = compute_point_in_time_sums(frame(spark, rows, "series_amounts"))
    assert_same_rows(sums_df, [(*row[:4], 4_000.0, 4_000.0, 0) for row in rows])
    assert max_rows_per_task(sums_df) < len(rows) / 3
