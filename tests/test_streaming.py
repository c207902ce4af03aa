"""The streaming jobs give the batch result, whatever the batches and wherever they are stopped."""

from __future__ import annotations

import itertools
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tallywalk.sinks.keyed_table import KeyedTable
from tallywalk.sources.tables import stream_table
from tallywalk.streaming import deliveries, inventory, resent_rows, trailing_sums
from tests.helpers import (
    assert_meets_specification,
    assert_same_rows,
    collect_rows,
    run_sql,
    write_table,
)

JOBS = [
    (deliveries.DailyTotals, deliveries.stream_series_files, "series_lines"),
    (
        trailing_sums.LatestSums,
        trailing_sums.stream_latest_trailing_sum,
        "series_amounts",
    ),
    (trailing_sums.SlidingSums, trailing_sums.stream_five_day_sums, "series_amounts"),
    (resent_rows.ResentRows, resent_rows.stream_resent_rows, "series_amounts"),
    (
        inventory.CurrentInventory,
        inventory.stream_catalog_inventory,
        "table_descriptions",
    ),
]

QUARANTINE_QUERIES = {
    deliveries.DailyTotals: (
        "quarantine",
        r"""SELECT DISTINCT * FROM series_lines
        WHERE line_no > 1 AND trim(line, ' ') <> ''
          AND NOT regexp_matches(line, '^"?(2025010.|20241201|20240229)"?(;|$)')""",
    ),
    trailing_sums.SlidingSums: (
        "late_rows",
        "SELECT * FROM series_amounts WHERE isfinite(local_amt) AND CAST(loaded_at AS DATE) - year_month > 14",
    ),
}


def simulate_crash_after_commit(monkeypatch, count):
    commit = KeyedTable.commit
    numbers = itertools.count(1)

    def commit_and_stop(*arguments):
        commit(*arguments)
        if next(numbers) == count:
            raise InterruptedError

    monkeypatch.setattr(KeyedTable, "commit", commit_and_stop)


@pytest.mark.parametrize(
    ("kind", "query", "table"), JOBS, ids=[kind.__name__ for kind, _, _ in JOBS]
)
def test_shuffled_batches_and_stops(
    spark, odd_rows, odd_dir, tmp_path, monkeypatch, kind, query, table
):
    job = kind(spark, str(tmp_path / "job"))
    arrivals = tmp_path / "in" / f"{table}.parquet"

    def catch_up():
        return job.catch_up(
            stream_table(spark, str(arrivals.parent), table, max_bytes_per_batch=1)
        )

    write_table(arrivals / "0.parquet", odd_rows[table][0::3], table)
    catch_up()
    write_table(arrivals / "1.parquet", odd_rows[table][1::3], table)
    n_tables = sum(isinstance(getattr(job, name), KeyedTable) for name in dir(job))
    for count in range(1, n_tables + 1):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            simulate_crash_after_commit(patch, count)
            catch_up()
    write_table(arrivals / "2.parquet", odd_rows[table][2::3], table)
    write_table(arrivals / "3.parquet", [], table)
    assert_meets_specification(query, catch_up(), odd_dir)
    assert len(list((tmp_path / "job" / "progress" / "commits").glob("[0-9]*"))) == 4
    if kind in QUARANTINE_QUERIES:
        name, statement = QUARANTINE_QUERIES[kind]
        assert_same_rows(
            getattr(job, name).read(), collect_rows(run_sql(statement, odd_dir))
        )


def test_a_running_stream_updates_its_table_as_files_arrive(spark, tmp_path):
    job = trailing_sums.LatestSums(spark, str(tmp_path / "job"))
    arrivals = tmp_path / "series_amounts.parquet"
    arrivals.mkdir()
    query = job.start(
        stream_table(spark, str(tmp_path), "series_amounts"),
        interval="100 milliseconds",
    )
    try:
        sums = []
        for days in ([3, 4, 5, 6], [1], [2], [1]):
            rows = [
                (10 * len(sums) + day, date(2024, 1, day), 1, None, 10.0**day, None)
                for day in days
            ]
            write_table(tmp_path / "incoming.parquet", rows, "series_amounts")
            (tmp_path / "incoming.parquet").rename(arrivals / f"{len(sums)}.parquet")
            query.processAllAvailable()
            sums.append(job.result().first()["trailing_amt"])
    finally:
        query.stop()
    assert sums == [1_111_000, 1_111_010, 1_111_100, 1_111_100]
