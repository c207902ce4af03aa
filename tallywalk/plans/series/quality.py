"""Data quality checks to run on the loaded series before relying on their sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lag, lit, when

from tallywalk.functions.fields import finite_or_null
from tallywalk.operators.joins import broadcast_if_small, null_safe_join
from tallywalk.operators.slicing import plan_slices
from tallywalk.operators.windows import add_running_sums
from tallywalk.plans.series.model import (
    AMOUNT_COLUMN,
    DATE_COLUMN,
    SERIES_DAY_KEY,
    SERIES_KEY,
    days_late,
    read_amounts,
    filter_valid_amounts,
)
from tallywalk.workspace import materialize

GAP_FACTOR = 3


def profile(amounts: DataFrame) -> DataFrame:
    """Return row counts, date and amount ranges, and missing-value and duplicate-date counts per series."""
    finite_amt = finite_or_null(col(AMOUNT_COLUMN))
    has_date = col(DATE_COLUMN).isNotNull()
    row_count = col("n")
    daily_stats_df = amounts.groupBy(*SERIES_DAY_KEY).agg(
        count("*").alias("n"),
        count(finite_amt).alias("n_finite"),
        F.min(finite_amt).alias("low"),
        F.max(finite_amt).alias("high"),
        F.sum(finite_amt).alias("total"),
    )
    return daily_stats_df.groupBy(*SERIES_KEY).agg(
        F.sum(row_count).alias("n_rows"),
        F.sum(when(has_date, 0).otherwise(row_count)).alias("n_undated"),
        F.sum(row_count - col("n_finite")).alias("n_no_amount"),
        count(DATE_COLUMN).alias("n_dates"),
        F.sum(when(has_date & (row_count > 1), row_count).otherwise(0)).alias("n_tied"),
        F.min(DATE_COLUMN).alias("first_date"),
        F.max(DATE_COLUMN).alias("last_date"),
        F.min("low").alias("min_amt"),
        F.max("high").alias("max_amt"),
        F.sum("total").alias("total_amt"),
    )


def gaps(amounts: DataFrame, factor: int = GAP_FACTOR) -> DataFrame:
    """Return gaps between consecutive dates that exceed ``factor`` times the series' lower median gap."""
    series_window = Window.partitionBy(*SERIES_KEY)
    lower_median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap_days)")
    return (
        amounts.filter(col(DATE_COLUMN).isNotNull())
        .select(*SERIES_DAY_KEY)
        .distinct()
        .select(
            *SERIES_KEY,
            lag(DATE_COLUMN)
            .over(series_window.orderBy(DATE_COLUMN))
            .alias("date_before"),
            col(DATE_COLUMN).alias("date_after"),
        )
        .withColumn("gap_days", datediff("date_after", "date_before"))
        .withColumn("usual_days", lower_median.over(series_window).cast("int"))
        .filter(col("gap_days") > factor * col("usual_days"))
    )


def compute_load_delays(amounts: DataFrame) -> DataFrame:
    """Return the row count and cumulative share of rows loaded, per country and load delay in days."""
    n_rows = F.sum("n_rows")
    country_window = Window.partitionBy("country_cd")
    return (
        amounts.filter(col(DATE_COLUMN).isNotNull())
        .groupBy("country_cd", days_late().alias("days_late"))
        .agg(count("*").alias("n_rows"))
        .withColumn(
            "share_known",
            n_rows.over(country_window.orderBy("days_late"))
            / n_rows.over(country_window),
        )
    )


def match_reversals(amounts: DataFrame) -> DataFrame:
    """Match negative amounts to the positive amounts they reverse within the same series and date.

    Among equal amounts, the nth reversal in load order matches the nth original.
    Matching by rank avoids a Cartesian product within each group of equal amounts.
    """
    match_key = [*SERIES_DAY_KEY, "size"]
    is_reversal = col(AMOUNT_COLUMN) < 0
    valid_df = filter_valid_amounts(amounts).withColumn("size", F.abs(AMOUNT_COLUMN))
    reversal_keys_df = materialize(
        valid_df.filter(is_reversal).select(*match_key).distinct()
    )
    candidates_df = materialize(
        null_safe_join(
            valid_df, broadcast_if_small(reversal_keys_df), match_key, "left_semi"
        )
    )
    slice_plan = plan_slices(
        candidates_df, [*SERIES_DAY_KEY, AMOUNT_COLUMN], ["loaded_at", "row_id"]
    )
    return (
        add_running_sums(candidates_df.withColumn("n", lit(1)), slice_plan, ["n"])
        .groupBy(*match_key, "running_n")
        .agg(
            F.max(when(is_reversal, col("row_id"))).alias("row_id"),
            F.max(when(~is_reversal, col("row_id"))).alias("original_row_id"),
        )
        .dropna(subset=["row_id", "original_row_id"])
        .select(
            "row_id",
            DATE_COLUMN,
            *SERIES_KEY,
            (-col("size")).alias(AMOUNT_COLUMN),
            "original_row_id",
        )
    )


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each loaded series, including duplicate dates, which make row-based windows depend on tie order."""
    return profile(read_amounts(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in the loaded series, where a five-row sum silently includes much older rows."""
    return gaps(read_amounts(spark, data_dir))


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's load delay distribution, which shows how long to wait for late-arriving data."""
    return compute_load_delays(read_amounts(spark, data_dir))


def reversed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reversed bookings. Each pair nets to zero but still occupies two rows of a row-based window."""
    return match_reversals(read_amounts(spark, data_dir))
