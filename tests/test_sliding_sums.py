"""Tests for the correctness and shuffle volume of sliding sums on batches too large for a single task."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from tallywalk.operators import slicing
from tallywalk.sinks.keyed_table import KeyedTable
from tallywalk.streaming.trailing_sums import SlidingSums
from tallywalk.streaming.upkeep import merge_increments
from tests.helpers import assert_same_rows, frame, count_shuffled_rows

FIRST_DAY = date(2024, 1, 1)
FIRST_LOAD = datetime(2024, 1, 1)


@pytest.fixture
def job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(slicing, "ROWS_PER_TASK", 90)
    return SlidingSums(spark, str(tmp_path))


def capture_window_writes(job, batches, monkeypatch):
    """Apply each batch and return the DataFrames upserted into the windows table."""
    commit_calls = []
    original_commit = KeyedTable.commit
    monkeypatch.setattr(
        KeyedTable,
        "commit",
        lambda *args: commit_calls.append(args) or original_commit(*args),
    )
    for batch_id, rows in enumerate(batches):
        job.apply(frame(job.spark, rows, "series_amounts"), batch_id)
    return [upserts for table, _, upserts in commit_calls if table == job.windows]


def test_edge_case_rows_in_small_and_large_series(spark, job):
    rows, amounts_by_window = [], defaultdict(list)
    for series_key, size in [
        ((None, 1), 1_500),
        ((None, None), 40),
        ((1, None), 40),
        ((1, 1), 2),
    ]:
        for i in range(size):
            day = None if i % 17 == 3 else FIRST_DAY + timedelta(i * i % 23)
            amount = {4: None, 8: math.nan, 12: math.inf}.get(i % 19, i / 4 - 3)
            loaded_at = None if i % 7 == 2 else FIRST_LOAD + timedelta(i % 20)
            rows.append(
                (None if i % 13 == 5 else i // 2, day, *series_key, amount, loaded_at)
            )
    batches = [rows[::2], [], rows[1::2] + rows[::9], rows[-5:]]
    for batch_id, batch in enumerate(batches):
        job.apply(frame(spark, batch, "series_amounts"), batch_id)
        for _, day, function, country, amount, loaded_at in batch:
            if (
                day
                and loaded_at
                and amount is not None
                and math.isfinite(amount)
                and (loaded_at.date() - day).days <= 14
            ):
                for day_offset in range(5):
                    amounts_by_window[
                        function, country, day + timedelta(day_offset)
                    ].append(amount)
    assert_same_rows(
        job.result(),
        [
            (*window, len(amounts), sum(amounts))
            for window, amounts in amounts_by_window.items()
        ],
    )


def test_totals_are_exploded_into_windows_after_last_shuffle(job, monkeypatch):
    rows = [
        (i, FIRST_DAY + timedelta(i % 10), i // 10, None, 1.0, FIRST_LOAD)
        for i in range(1_000)
    ]
    first_upserts, second_upserts = capture_window_writes(
        job, [rows, rows], monkeypatch
    )
    assert count_shuffled_rows(first_upserts) == 2 * len(rows)
    assert count_shuffled_rows(second_upserts) == 2 * len(rows) + job.result().count()


def test_skewed_day_is_pre_aggregated_before_shuffle(job, monkeypatch):
    rows = [(i, FIRST_DAY, 1, None, 1.0, FIRST_LOAD) for i in range(2_000)]
    (upserts,) = capture_window_writes(job, [rows], monkeypatch)
    assert count_shuffled_rows(upserts) < len(rows) / 10
    assert_same_rows(
        job.result(),
        [(1, None, FIRST_DAY + timedelta(days), 2_000, 2_000.0) for days in range(5)],
    )


def test_increments_partitioned_by_full_key_merge_with_stored_rows(spark, job):
    table = job.table("counts", ["k"], "k int, n bigint")
    keys = [None, *range(999)]
    for step in range(2):
        merge_increments(
            table,
            step,
            frame(spark, [(key, 1) for key in 2 * keys], table.columns),
            2 * len(keys),
        )
    assert_same_rows(table.read(), [(key, 4) for key in keys])
