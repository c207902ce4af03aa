"""Test the series report end to end, from file ingestion to export, along with its downstream jobs."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import date_format, desc, lit, pmod, regexp_extract

from tallywalk.plans.series import deliveries, report, row_frames, steps, stored_report
from tallywalk.plans.series.model import read_amounts, find_neighboring_rows
from tallywalk.session import using_settings
from tallywalk.sinks.keyed_table import KeyedTable
from tallywalk.sources.series_files import read_lines, read_series_csv
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    frame,
    collect_rows,
    sample_dir,
)

SAMPLE = "YM;FUNC_ID;COUNTRY_CD;LOCAL_AMT\n20170101;1;1000;6888\n20170102;1;1000;6513\n20170103;1;1000;7815"


def is_sorted(rows):
    keys = [[(value is not None, value) for value in row] for row in rows]
    return keys == sorted(keys)


@pytest.fixture
def delivered_files(tmp_path, odd_rows):
    """Write the edge-case lines to CSV files, leaving missing lines blank to preserve line numbers."""
    files = defaultdict(dict)
    for file_id, line_no, line in odd_rows["series_lines"]:
        files[file_id][line_no] = line
    for file_id, lines in files.items():
        text = ("\r\n" if file_id % 2 else "\n").join(
            lines.get(i, "") for i in range(1, max(lines) + 1)
        )
        (tmp_path / f"delivery {file_id:02d}.csv").write_bytes(text.encode())
    return str(tmp_path)


def test_run_report_on_small_file(spark, tmp_path, capsys):
    (tmp_path / "series.csv").write_text(SAMPLE)
    for _ in range(2):
        result = report.run_report(spark, str(tmp_path / "series.csv"))
        assert [row["trailing_amt"] for row in result.collect()] == [6888, 13401, 21216]
        assert "21216.0" in capsys.readouterr().out
    assert spark.newSession().table("global_temp.delivered_series").count() == 3
    assert collect_rows(read_series_csv(spark, str(tmp_path)))[0] == (
        date(2017, 1, 1),
        1,
        1000,
        6888.0,
    )


def test_report_from_split_text_files_matches_report_from_archive(
    spark, delivered_files, odd_dir
):
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        report_df = report.run_report(spark, delivered_files, show=0)
    file_no = regexp_extract("file_id", r"([0-9]{2})\.csv", 1).cast("long")
    assert_same_rows(
        report_df.withColumn("file_id", file_no),
        report.trailing_sum_report(spark, odd_dir),
    )


@pytest.mark.parametrize(
    "job",
    [
        report.trailing_sum_report,
        report.trailing_sum_sql,
        steps.amounts_in_report_order,
        steps.delivery_layout_sorted,
    ],
)
def test_results_are_sorted_with_single_shuffle(spark, job):
    result = job(spark, sample_dir("sf0.01"))
    rows = [
        dict(zip(map(str.lower, result.columns), row)) for row in collect_rows(result)
    ]
    assert is_sorted(
        (row["func_id"], row["country_cd"], row.get("year_month", row.get("yearmonth")))
        for row in rows
    )
    assert get_executed_plan(result).count("Exchange") == 1


def test_global_temp_view_has_no_duplicates_after_rerun(spark, odd_dir):
    for _ in range(2):
        report.trailing_sum_sql(spark, odd_dir)
    amounts = read_amounts(spark, odd_dir)
    assert_same_rows(spark.newSession().table("global_temp.loaded_series"), amounts)


def test_first_100_rows_require_no_shuffle(spark):
    assert "Exchange" not in get_executed_plan(
        report.trailing_sum_first_100(spark, sample_dir("sf0.01"))
    )


def test_export_preserves_report_order_across_part_files(spark, tmp_path):
    amounts = read_amounts(spark, sample_dir("sf0.01"))
    report.export_report(amounts.limit(5), str(tmp_path))
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        report.export_report(amounts, str(tmp_path))
    files = [path.read_text().splitlines() for path in sorted(tmp_path.glob("part-*"))]
    records = [line.split(";") for lines in files for line in lines[1:]]
    assert len(files) > 1
    assert {lines[0] for lines in files} == {
        "report_line;row_id;year_month;func_id;country_cd;local_amt;trailing_amt"
    }
    assert [int(record[0]) for record in records] == list(range(1, amounts.count() + 1))
    assert {len(record[2]) for record in records} == {0, 8}


def test_load_is_idempotent_and_rejected_lines_keep_raw_text(
    spark, delivered_files, database
):
    lines = read_lines(spark, delivered_files)
    deliveries.load_lines(lines.filter("line_no < 30"), database)
    for _ in range(2):
        accepted, rejected = (
            table.read() for table in deliveries.load_lines(lines, database)
        )
        data_lines = lines.filter("line_no > 1 AND trim(line) <> ''")
        stored_df = accepted.unionByName(rejected, allowMissingColumns=True)
        assert_same_rows(
            stored_df.select("file_id", "line_no"), data_lines.drop("line")
        )
    assert rejected.select("file_id", "line_no", "line").subtract(lines).isEmpty()
    assert rejected.filter("problem IS NULL").isEmpty()


def test_incremental_merge_matches_full_rebuild(spark, odd_dir, tmp_path, monkeypatch):
    amounts = read_amounts(spark, odd_dir)
    table = stored_report.report_table(spark, str(tmp_path))
    bucket = pmod("row_id", lit(50))
    stored_report.build_report(table, amounts.filter(bucket > 1))
    stored_report.merge_into_report(table, amounts.filter(bucket == 0))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "commit", lambda *_: 1 / 0)
        stored_report.merge_into_report(table, amounts.filter(bucket == 1))
    changes_df = stored_report.merge_into_report(table, amounts.filter(bucket <= 1))
    assert (
        changes_df.filter("action = 'insert'").count()
        == amounts.filter(bucket == 1).count()
    )
    assert stored_report.merge_into_report(table, amounts).isEmpty()
    assert table.last_step() == 2
    assert_same_rows(table.read(), steps.unsorted_row_sums(spark, odd_dir))


def test_neighboring_rows_are_limited_to_months_around_new_rows(spark):
    date_expr = "date_add(DATE '2020-01-01', int(id / 2)) AS year_month"
    stored_df = spark.range(2_000).selectExpr(
        date_expr, "int(id % 2) AS func_id", "1 AS country_cd"
    )
    new_df = frame(
        spark,
        [(date(2021, 6, 15), 0, 1), (None, 0, 1)],
        "year_month date, func_id int, country_cd int",
    )
    neighbors_df = find_neighboring_rows(stored_df, new_df, before=4, after=4)
    months = neighbors_df.select(
        "func_id", date_format("year_month", "yyyy-MM")
    ).distinct()
    assert_same_rows(
        months, [(0, "2020-01"), (0, "2021-05"), (0, "2021-06"), (0, "2021-07")]
    )


@pytest.mark.parametrize(
    ("before", "amount", "is_spike"),
    [
        ([0.1, 0.2, 0.3, 0.6], 1.5, False),
        ([0.1, 0.2, 0.3, 0.6], 1.504, False),
        ([0.1, 0.2, 0.3, 0.6], 1.505, True),
        ([0.1, 0.2, -0.3, 0.004], 9.0, False),
        ([1.0, 1.0, 1.0], 9.0, False),
        ([1.0, 1.0, 1.0, 1.0], 1e300, True),
        ([1e40, 1.0, 1.0, 1.0], 1e40, False),
    ],
)
def test_spike_detection_rounds_amounts_to_cents(spark, before, amount, is_spike):
    rows = [
        (i, date(2024, 1, 1), 1, 1, value, None)
        for i, value in enumerate([*before, amount])
    ]
    assert (
        row_frames.detect_spikes(frame(spark, rows, "series_amounts")).count()
        == is_spike
    )


@pytest.mark.parametrize(
    ("amounts", "mean"), [([0.1] * 3, 0.1), ([1.5e308] * 4 + [-1.5e308], 9e307)]
)
def test_moving_average_stays_within_min_max_and_does_not_overflow(
    spark, amounts, mean
):
    rows = [(i, None, 1, 1, amount, None) for i, amount in enumerate(amounts)]
    last_row = (
        row_frames.compute_moving_averages(frame(spark, rows, "series_amounts"))
        .orderBy(desc("row_id"))
        .first()
    )
    assert last_row["moving_min"] <= last_row["moving_avg"] <= last_row["moving_max"]
    assert last_row["moving_avg"] == pytest.approx(mean)


def test_exponential_moving_average_matches_recurrence(spark, odd_dir, odd_rows):
    valid_rows = [
        row
        for row in odd_rows["series_amounts"]
        if row[1] and row[4] is not None and abs(row[4]) < 1e300
    ]
    ema_by_key, expected = {}, []
    for row in sorted(valid_rows, key=lambda row: (row[1], row[0])):
        ema_by_key[row[2:4]] = row[4] / 3 + ema_by_key.get(row[2:4], row[4]) * 2 / 3
        expected.append((*row[:5], ema_by_key[row[2:4]]))
    assert_same_rows(row_frames.exponential_moving_average(spark, odd_dir), expected)
