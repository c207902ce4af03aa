"""Cluster series by annual seasonality and adjust them for day-of-week effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    dayofweek,
    try_divide,
    unix_date,
    when,
)

from tallywalk.functions.fields import is_finite
from tallywalk.operators.clustering import MAX_PASSES, refine_clusters
from tallywalk.plans.series.model import (
    AMOUNT_COLUMN,
    DATE_COLUMN,
    SERIES_DAY_KEY,
    SERIES_KEY,
    aggregate_daily_series,
    read_amounts,
    filter_valid_amounts,
)
from tallywalk.workspace import materialize

MONTHS = [f"month_{month}" for month in range(1, 13)]
QUARTERS = [MONTHS[start : start + 3] for start in range(0, 12, 3)]
TREND_HALF_WINDOW_DAYS = 3
ZERO_TOLERANCE = 0.005


def compute_seasonal_profiles(amounts: DataFrame) -> DataFrame:
    """Return the mean absolute amount per month, normalized to sum to one, for series with rows in all twelve months."""
    monthly_means = [
        avg(when(F.month(DATE_COLUMN) == i, F.abs(AMOUNT_COLUMN))).alias(name)
        for i, name in enumerate(MONTHS, 1)
    ]
    return (
        filter_valid_amounts(amounts)
        .groupBy(*SERIES_KEY)
        .agg(*monthly_means)
        .withColumn("total", sum(map(col, MONTHS)))
        .filter((col("total") > 0) & is_finite(col("total")))
        .select(
            *SERIES_KEY, *((col(name) / col("total")).alias(name) for name in MONTHS)
        )
    )


def cluster_seasonal_profiles(
    amounts: DataFrame, max_iterations: int = MAX_PASSES
) -> DataFrame:
    """Group seasonal profiles into four clusters, initialized from each series' peak quarter."""
    quarter_shares = array(*(sum(map(col, months)) for months in QUARTERS))
    peak_quarter = (array_position(quarter_shares, array_max(quarter_shares)) - 1).cast(
        "int"
    )
    profiles_df = materialize(
        compute_seasonal_profiles(amounts).withColumn("cluster", peak_quarter)
    )
    return refine_clusters(profiles_df, MONTHS, len(QUARTERS), max_iterations).select(
        *SERIES_KEY, "cluster", "distance"
    )


def seasonal_series_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the loaded series by seasonality, so similar series can share window sizes and alert thresholds."""
    return cluster_seasonal_profiles(read_amounts(spark, data_dir))


def adjust_for_weekdays(amounts: DataFrame) -> DataFrame:
    """Return daily totals with their centered seven-day mean (trend), weekday factor and seasonally adjusted amount.

    The factor is the ratio of a series' totals to its trend, each summed by day of the week.
    It is null unless both sums are at least half a cent.
    """
    trend_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(unix_date(DATE_COLUMN))
        .rangeBetween(-TREND_HALF_WINDOW_DAYS, TREND_HALF_WINDOW_DAYS)
    )
    weekday_window = Window.partitionBy(*SERIES_KEY, dayofweek(DATE_COLUMN))
    actual_sum = F.sum("day_amt").over(weekday_window)
    trend_sum = F.sum("trend_amt").over(weekday_window)
    return (
        aggregate_daily_series(amounts)
        .select(
            *SERIES_DAY_KEY,
            "day_amt",
            avg("day_amt").over(trend_window).alias("trend_amt"),
        )
        .withColumn(
            "weekday_factor",
            when(
                (actual_sum >= ZERO_TOLERANCE) & (trend_sum >= ZERO_TOLERANCE),
                actual_sum / trend_sum,
            ),
        )
        .withColumn("adjusted_amt", try_divide("day_amt", "weekday_factor"))
    )


def weekday_adjusted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove day-of-week seasonality from the loaded series, so totals are comparable across weekdays."""
    return adjust_for_weekdays(read_amounts(spark, data_dir))
