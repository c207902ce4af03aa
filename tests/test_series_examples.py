"""Test the series jobs on small inputs with hand-computed results. Series keys default to null."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import inf, nan

import pytest

from tallywalk.plans.series import calendar_frames, countries, quality, row_frames
from tests.helpers import assert_same_rows, write_table


def day(day_of_month):
    return date(2024, 1, day_of_month)


def amount(event_date, value, func=None, country=None, loaded=1):
    return event_date, func, country, value, datetime(2024, 3, loaded)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that assigns row IDs from 1 in input order, runs a job, and selects the given columns."""

    def run_job(job, amounts, columns):
        rows = [(row_id, *row) for row_id, row in enumerate(amounts, 1)]
        write_table(tmp_path / "series_amounts.parquet", rows, "series_amounts")
        return job(spark, str(tmp_path)).select(*columns.split())

    return run_job


def test_empty_months_count_toward_window_length(run):
    amounts = [
        amount(date(2023, 1, 15), 1),
        amount(date(2023, 9, 30), 2),
        amount(date(2023, 11, 5), nan),
        amount(date(2023, 12, 1), 4),
        amount(date(2023, 12, 31), 4),
        amount(date(2024, 1, 1), 16),
        amount(date(2024, 2, 29), 32),
        amount(None, 99),
    ]
    columns = "month_start month_amt trailing_amt n_months prev_month_amt prev_year_amt"
    expected = [
        (date(2023, 1, 1), 1.0, 1.0, 1, None, None),
        (date(2023, 9, 1), 2.0, 2.0, 1, None, None),
        (date(2023, 12, 1), 8.0, 10.0, 2, None, None),
        (date(2024, 1, 1), 16.0, 26.0, 3, 8.0, 1.0),
        (date(2024, 2, 1), 32.0, 56.0, 3, 16.0, None),
    ]
    assert_same_rows(
        run(calendar_frames.trailing_sum_months, amounts, columns), expected
    )


def test_fills_missing_dates_up_to_last_finite_amount(run):
    amounts = [
        amount(day(1), 1),
        amount(day(1), 2),
        amount(day(7), 4),
        amount(day(9), inf),
    ]
    columns = "year_month n_rows day_amt trailing_amt days_since_data"
    expected = [
        (day(1), 2, 3.0, 3.0, 0),
        (day(6), 0, 0.0, 0.0, 5),
        (day(7), 1, 4.0, 4.0, 0),
    ]
    expected += [(day(n), 0, 0.0, 3.0, n - 1) for n in range(2, 6)]
    assert_same_rows(
        run(calendar_frames.trailing_sum_calendar, amounts, columns), expected
    )


def test_each_horizon_respects_its_window_boundary(run):
    days_back = [365, 364, 90, 89, 30, 29, 5, 4, 0]
    amounts = [
        amount(day(3) - timedelta(offset), 2**power)
        for power, offset in enumerate(days_back)
    ]
    columns = "year_month amt_5d amt_30d amt_90d amt_365d ytd_amt n_rows_365d"
    sums = run(
        calendar_frames.trailing_sum_horizons, [*amounts, amount(day(4), 512)], columns
    )
    assert_same_rows(
        sums.filter(sums.year_month == day(3)),
        [(day(3), 384.0, 480.0, 504.0, 510.0, 256.0, 8)],
    )


def test_median_uses_individual_amounts_not_daily_totals(run):
    amounts = [
        amount(day(n), value)
        for n, value in [(1, 1), (1, 1), (1, 9), (5, 3), (6, 7), (6, None)]
    ]
    medians = run(
        calendar_frames.trailing_median_days, amounts, "year_month n_amounts median_amt"
    )
    assert_same_rows(medians, [(day(1), 3, 1.0), (day(5), 4, 2.0), (day(6), 2, 5.0)])


def test_point_in_time_sum_includes_same_load_and_excludes_later_loads(run):
    rows = [(1, 1, 9), (2, 2, 3), (2, 4, 3), (6, 8, 2)]
    amounts = [amount(day(n), value, loaded=loaded) for n, value, loaded in rows]
    sums = run(
        calendar_frames.trailing_sum_as_known,
        amounts,
        "row_id known_amt final_amt n_later",
    )
    assert_same_rows(
        sums, [(1, 1.0, 1.0, 0), (2, 6.0, 7.0, 1), (3, 6.0, 7.0, 1), (4, 8.0, 14.0, 2)]
    )


def test_keeps_latest_version_even_when_amount_is_null(run):
    amounts = [
        amount(day(1), 5, loaded=2),
        amount(day(1), 7),
        amount(day(2), 1),
        amount(day(2), None),
    ]
    amounts += [amount(day(30), 2), amount(None, 9)]
    sums = run(
        row_frames.trailing_sum_latest_version,
        amounts,
        "row_id local_amt n_replaced trailing_amt",
    )
    assert_same_rows(sums, [(1, 5.0, 1, 5.0), (4, None, 1, 5.0), (5, 2.0, 0, 7.0)])


def test_null_and_non_finite_amounts_count_toward_moving_average_frame_size(run):
    amounts = [
        amount(day(1), 4),
        amount(None, None),
        amount(day(1), nan),
        amount(day(2), 8),
        amount(day(9), inf),
    ]
    amounts += [amount(day(10), 0), amount(day(11), 1)]
    expected = [
        (2, 0, None, None, None),
        (1, 1, 4.0, 4.0, 4.0),
        (3, 1, 4.0, 4.0, 4.0),
        (4, 2, 6.0, 4.0, 8.0),
        (5, 2, 6.0, 4.0, 8.0),
        (6, 3, 4.0, 0.0, 8.0),
        (7, 3, 3.0, 0.0, 8.0),
    ]
    columns = "row_id n_amounts moving_avg moving_min moving_max"
    assert_same_rows(run(row_frames.moving_average_rows, amounts, columns), expected)


def test_spike_requires_four_preceding_amounts_with_positive_mean(run):
    series = {1: [1, 1, 1, 1, 5.004, nan, 10.01], 2: [0, 0, 0, 0, 9], 3: [1, 1, 1, 99]}
    amounts = [
        amount(day(n), value, func)
        for func, values in series.items()
        for n, value in enumerate(values, 1)
    ]
    spikes = run(row_frames.series_spikes, amounts, "row_id local_amt prior_avg ratio")
    assert_same_rows(spikes, [(7, 10.01, 2.0, 5.005)])


def test_gap_must_exceed_three_times_typical_interval(run):
    amounts = [amount(day(n), None) for n in (1, 2, 3, 3, 4, 7, 11)] + [
        amount(day(31), 1, func=2)
    ]
    gaps = run(
        quality.series_gaps, amounts, "date_before date_after gap_days usual_days"
    )
    assert_same_rows(gaps, [(day(7), day(11), 4, 1)])


def test_country_total_includes_series_with_no_row_on_that_date(run):
    amounts = [
        amount(day(1), 30, 1, 7),
        amount(day(3), -10, 2, 7),
        amount(day(6), 10, 2, 7),
        amount(day(3), 5, 1),
    ]
    expected = [
        (1, 7, day(1), 30.0, 30.0, 1.0),
        (2, 7, day(3), -10.0, 20.0, -0.5),
        (2, 7, day(6), 0.0, 0.0, None),
        (1, None, day(3), 5.0, 5.0, 1.0),
    ]
    columns = "func_id country_cd year_month series_amt country_amt share"
    assert_same_rows(run(countries.country_trailing_share, amounts, columns), expected)


def test_peak_ties_break_by_earliest_date_and_lowest_func_id(run):
    rows = [
        (1, 5, None),
        (1, 2, 1),
        (5, 3, 1),
        (20, 5.004, 1),
        (1, 9, 2),
        (2, -1, 2),
        (1, 4, 3),
    ]
    amounts = [amount(day(n), value, func, 7) for n, value, func in rows]
    peaks = run(
        countries.country_peak_windows, amounts, "place func_id peak_date peak_amt"
    )
    assert_same_rows(
        peaks, [(1, 2, day(1), 9.0), (2, None, day(1), 5.0), (3, 1, day(5), 5.0)]
    )
