"""Sums and medians over calendar day and month windows, where days without rows still count toward the window length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    lead,
    lit,
    month,
    sequence,
    struct,
    unix_date,
    when,
    year,
)

from tallywalk.operators.medians import explode_frame_end_dates, trailing_median
from tallywalk.operators.slicing import plan_slices, repartition_before_expansion
from tallywalk.operators.windows import (
    trailing_days_window,
    rolling_sum_range,
    cumulative_window,
    add_running_sums,
)
from tallywalk.plans.series.model import (
    AMOUNT_COLUMN,
    DATE_COLUMN,
    SERIES_DAY_KEY,
    WINDOW_SIZE,
    PRECEDING,
    ROW_COLUMNS,
    SERIES_KEY,
    aggregate_daily_series,
    month_start,
    read_amounts,
    filter_valid_amounts,
)
from tallywalk.workspace import stored

HORIZONS = (5, 30, 90, 365)


def compute_monthly_sums(amounts: DataFrame, months: int = WINDOW_SIZE) -> DataFrame:
    """Return monthly totals with their trailing sum and the totals from one and twelve months earlier."""
    month_window = Window.partitionBy(*SERIES_KEY).orderBy(
        year("month_start") * 12 + month("month_start")
    )
    trailing_window = month_window.rangeBetween(1 - months, 0)
    return (
        filter_valid_amounts(amounts)
        .groupBy(*SERIES_KEY, month_start().alias("month_start"))
        .agg(F.sum(AMOUNT_COLUMN).alias("month_amt"))
        .select(
            "*",
            F.sum("month_amt").over(trailing_window).alias("trailing_amt"),
            count("*").over(trailing_window).cast("int").alias("n_months"),
            F.max("month_amt")
            .over(month_window.rangeBetween(-1, -1))
            .alias("prev_month_amt"),
            F.max("month_amt")
            .over(month_window.rangeBetween(-12, -12))
            .alias("prev_year_amt"),
        )
    )


def filled_calendar(amounts: DataFrame, days: int = WINDOW_SIZE) -> DataFrame:
    """Return the daily total and trailing sum for every day between each series' first and last date.

    Each date with data passes its window's totals to the gap-filled days after it, so those days never need sorting.
    """
    day = col("day")
    days_since_data = col("days_since_data")
    day_window = Window.partitionBy(*SERIES_KEY).orderBy(day)
    days_until_next = coalesce(lead(day).over(day_window) - day, lit(1))
    recent_totals = collect_list(struct(day, "day_amt")).over(
        day_window.rowsBetween(1 - days, 0)
    )
    totals_in_frame = F.filter(
        "recent", lambda x: x["day"] > day + days_since_data - days
    )
    trailing_sum = aggregate(
        totals_in_frame, lit(0.0), lambda acc, x: acc + x["day_amt"]
    )
    has_rows = days_since_data == 0
    return (
        aggregate_daily_series(amounts)
        .withColumn("day", unix_date(DATE_COLUMN))
        .withColumns({"days_covered": days_until_next, "recent": recent_totals})
        .withColumn(
            "days_since_data", explode(sequence(lit(0), col("days_covered") - 1))
        )
        .select(
            *SERIES_KEY,
            date_add(DATE_COLUMN, "days_since_data").alias(DATE_COLUMN),
            when(has_rows, col("n_rows")).otherwise(0).alias("n_rows"),
            when(has_rows, col("day_amt")).otherwise(0.0).alias("day_amt"),
            when(days_since_data < days, trailing_sum)
            .otherwise(0.0)
            .alias("trailing_amt"),
            days_since_data,
        )
    )


def horizon_sums(amounts: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Return the trailing sum for each horizon (in days) and the year-to-date sum, per series and date."""
    max_horizon = max(horizons)
    return aggregate_daily_series(amounts).select(
        *SERIES_DAY_KEY,
        *(
            F.sum("day_amt")
            .over(trailing_days_window(SERIES_KEY, DATE_COLUMN, days))
            .alias(f"amt_{days}d")
            for days in horizons
        ),
        F.sum("day_amt")
        .over(cumulative_window([*SERIES_KEY, year(DATE_COLUMN)], [DATE_COLUMN]))
        .alias("ytd_amt"),
        F.sum("n_rows")
        .over(trailing_days_window(SERIES_KEY, DATE_COLUMN, max_horizon))
        .alias(f"n_rows_{max_horizon}d"),
    )


def _explode_load_increments(
    df: DataFrame, days: int, *extra_aggs: Column
) -> DataFrame:
    """Aggregate by series, date and load time, then explode to one row per window frame containing that date."""
    return (
        df.groupBy(*SERIES_DAY_KEY, "loaded_at")
        .agg(count("*").alias("n"), F.sum(AMOUNT_COLUMN).alias("amt"), *extra_aggs)
        .withColumn("frame_end", explode_frame_end_dates(DATE_COLUMN, days))
    )


def compute_point_in_time_sums(
    amounts: DataFrame, days: int = WINDOW_SIZE
) -> DataFrame:
    """Return each row's trailing sum as of its load time, along with the final value.

    Each load's increment for a date is added to every window frame containing that date. A running
    sum in load order then reconstructs each frame's history, which each row looks up at its load time.

    Small series are shuffled once, and their increments are exploded to frames within the task.
    Only large series are exploded before the shuffle, so their frames can be distributed and sliced.
    """
    valid_df = filter_valid_amounts(amounts)
    n_rows = amounts.count()
    frame_key = (*SERIES_KEY, "frame_end")
    # Increments have a null row_id and nulls sort first, so a row's sum includes all increments with its load time.
    order_cols = ("loaded_at", "row_id", DATE_COLUMN)
    series_slice_plan = plan_slices(valid_df, SERIES_KEY, order_cols, n_rows=n_rows)

    large_series_df = stored(series_slice_plan.cut_groups(valid_df), "large_series")
    probes_df = large_series_df.drop(AMOUNT_COLUMN).withColumns(
        {"frame_end": col(DATE_COLUMN), "n": lit(0), "amt": lit(0.0)}
    )
    events_df = _explode_load_increments(large_series_df, days).unionByName(
        probes_df, allowMissingColumns=True
    )
    frame_slice_plan = plan_slices(
        events_df,
        frame_key,
        order_cols,
        sample_by=(*SERIES_KEY, *order_cols),
        n_rows=(days + 1) * n_rows,
    )
    large_sums_df = add_running_sums(events_df, frame_slice_plan, ["n", "amt"]).filter(
        col("row_id").isNotNull()
    )

    small_series_df = repartition_before_expansion(
        series_slice_plan.whole_groups(valid_df), SERIES_KEY, (days + 1) * n_rows
    )
    increments_df = _explode_load_increments(
        small_series_df, days, collect_list("row_id").alias("row_ids")
    )
    # Within a load time, the increment for the frame's end date sorts last, so its rows need no separate probe rows.
    small_sums_df = (
        add_running_sums(
            increments_df,
            frame_slice_plan.without_cuts(("loaded_at", DATE_COLUMN)),
            ["n", "amt"],
        )
        .filter(col("frame_end") == col(DATE_COLUMN))
        .withColumn("row_id", explode("row_ids"))
    )
    return (
        large_sums_df.unionByName(small_sums_df.drop("row_ids"))
        .withColumnsRenamed({"running_amt": "known_amt", "total_amt": "final_amt"})
        .withColumn("n_later", col("total_n") - col("running_n"))
        .select("row_id", DATE_COLUMN, *SERIES_KEY, "known_amt", "final_amt", "n_later")
    )


def trailing_sum_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded amount with its series' total over that date and the four preceding days."""
    return rolling_sum_range(
        read_amounts(spark, data_dir).select(*ROW_COLUMNS),
        SERIES_KEY,
        DATE_COLUMN,
        AMOUNT_COLUMN,
        PRECEDING,
    )


def trailing_sum_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals with five-month trailing sums and the prior-month and prior-year totals."""
    return compute_monthly_sums(read_amounts(spark, data_dir))


def trailing_sum_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-day trailing sums for every calendar day of each series, including days without rows."""
    return filled_calendar(read_amounts(spark, data_dir))


def trailing_sum_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5-, 30-, 90- and 365-day trailing sums and the year-to-date sum."""
    return horizon_sums(read_amounts(spark, data_dir))


def trailing_median_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact five-day trailing median of each series' individual amounts, which is robust to spikes."""
    medians_df = trailing_median(
        filter_valid_amounts(read_amounts(spark, data_dir)),
        SERIES_KEY,
        DATE_COLUMN,
        AMOUNT_COLUMN,
        WINDOW_SIZE,
    )
    return medians_df.withColumnsRenamed(
        {"n_values": "n_amounts", "median": "median_amt"}
    )


def trailing_sum_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-day trailing sums both as of load time and including all late-arriving rows."""
    return compute_point_in_time_sums(read_amounts(spark, data_dir))
