"""Check that task count, not task size, grows with the input, regardless of the session's shuffle partitions."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tallywalk.operators import slicing
from tallywalk.plans.series import calendar_frames, row_frames
from tallywalk.streaming.trailing_sums import SlidingSums
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    frame,
    max_rows_per_task,
    collect_rows,
)

N_ROWS, ROWS_PER_TASK = 4_000, 100


@pytest.fixture
def amounts(spark):
    """A DataFrame of 400 series with ten weekly rows each."""
    start_date = date(2024, 1, 1)
    loaded_at = datetime(2024, 1, 1)
    rows = [
        (i, start_date + timedelta(i % 10 * 7), i // 10, None, i / 4, loaded_at)
        for i in range(N_ROWS)
    ]
    return frame(spark, rows, "series_amounts")


def run_with_small_tasks(job, amounts_df, monkeypatch):
    """Run ``job`` with a reduced task size, assert that the result is unchanged, and return it."""
    expected = collect_rows(job(amounts_df))
    monkeypatch.setattr(slicing, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    result = job(amounts_df)
    assert_same_rows(result, expected)
    return result


def test_long_frames_task_size_is_bounded(amounts, monkeypatch):
    assert (
        max_rows_per_task(
            run_with_small_tasks(row_frames.long_frames, amounts, monkeypatch)
        )
        <= 3 * ROWS_PER_TASK
    )


def test_filled_calendar_sorts_only_non_empty_days(amounts, monkeypatch):
    calendar_df = run_with_small_tasks(
        calendar_frames.filled_calendar, amounts, monkeypatch
    )
    assert max_rows_per_task(calendar_df.filter("n_rows > 0")) <= 3 * ROWS_PER_TASK
    assert "Sort" not in get_executed_plan(calendar_df).split("Generate")[0]


def test_sliding_sums_rows_per_file_are_bounded(spark, amounts, monkeypatch, tmp_path):
    def run_sliding_sums(batch_df):
        job = SlidingSums(spark, str(tmp_path / str(slicing.ROWS_PER_TASK)))
        job.apply(batch_df, 0)
        job.apply(batch_df, 1)
        return job.result()

    assert (
        run_with_small_tasks(run_sliding_sums, amounts.limit(800), monkeypatch).count()
        == 4_000
    )
    for step_dir in (tmp_path / str(ROWS_PER_TASK) / "windows").iterdir():
        rows_per_file_df = (
            spark.read.parquet(str(step_dir)).groupBy("_metadata.file_path").count()
        )
        assert (
            max(n_rows for _, n_rows in collect_rows(rows_per_file_df))
            <= 2 * ROWS_PER_TASK
        )


def test_horizon_sums_task_size_is_bounded(amounts, monkeypatch):
    assert (
        max_rows_per_task(
            run_with_small_tasks(calendar_frames.horizon_sums, amounts, monkeypatch)
        )
        <= 3 * ROWS_PER_TASK
    )


@pytest.mark.parametrize(("full_tasks", "tasks"), [(50, 100), (150, 200), (300, 300)])
def test_aggregation_partitions_fill_up_before_exceeding_shuffle_bypass_threshold(
    spark, full_tasks, tasks
):
    df = slicing.repartition_for_aggregation(
        spark.range(10), ["id"], full_tasks * slicing.ROWS_PER_TASK
    )
    assert df.rdd.getNumPartitions() == tasks
