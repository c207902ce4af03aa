"""Column names, keys and helpers shared by the series jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    trunc,
    when,
)

from tallywalk.functions.fields import is_finite
from tallywalk.operators.joins import broadcast_if_small, null_safe_join
from tallywalk.operators.slicing import spread
from tallywalk.operators.windows import cumulative_window
from tallywalk.sources.tables import read_table
from tallywalk.workspace import materialize

SERIES_KEY = ("func_id", "country_cd")
DATE_COLUMN = "year_month"
AMOUNT_COLUMN = "local_amt"
SERIES_DAY_KEY = (*SERIES_KEY, DATE_COLUMN)
ROW_COLUMNS = ("row_id", DATE_COLUMN, *SERIES_KEY, AMOUNT_COLUMN)
ROW_ORDER = (DATE_COLUMN, "row_id")

# The report's window size in rows or days, including the current one.
WINDOW_SIZE = 5
PRECEDING = WINDOW_SIZE - 1


def read_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_amounts")


def filter_valid_amounts(amounts: DataFrame) -> DataFrame:
    """Return the rows with a non-null date and a finite amount."""
    return amounts.filter(col(DATE_COLUMN).isNotNull() & is_finite(col(AMOUNT_COLUMN)))


def daily_totals(amounts: DataFrame) -> DataFrame:
    """Aggregate valid rows into ``n_rows`` and ``day_amt`` per series and date.

    Each series has at most one output row per day, so ordinary window functions work even on skewed input.
    """
    return (
        filter_valid_amounts(amounts)
        .groupBy(*SERIES_DAY_KEY)
        .agg(count("*").alias("n_rows"), F.sum(AMOUNT_COLUMN).alias("day_amt"))
    )


def aggregate_daily_series(amounts: DataFrame) -> DataFrame:
    """Return `daily_totals` partitioned for per-series windows, so task size does not grow with the number of series."""
    return spread(daily_totals(amounts), SERIES_KEY, amounts.count())


def month_start() -> Column:
    return trunc(DATE_COLUMN, "month")


def days_late() -> Column:
    """Return the calendar days from a row's date to its load date; negative if the row arrived early."""
    return datediff(col("loaded_at").cast("date"), DATE_COLUMN)


def find_neighboring_rows(
    history_df: DataFrame, new_df: DataFrame, before: int, after: int
) -> DataFrame:
    """Return a small superset of the history rows that can share a window frame with a new row.

    For each series, keeps the months with new rows plus enough neighboring months to cover
    ``before`` preceding and ``after`` following history rows. Only monthly row counts are shuffled
    to find them, so downstream cost scales with the new rows rather than the full history.
    """
    month_key = [*SERIES_KEY, "_month"]
    history_df = history_df.withColumn("_month", month_start())
    flagged_df = history_df.select(*month_key, lit(False).alias("is_new")).union(
        new_df.select(*SERIES_KEY, month_start(), lit(True))
    )
    asc_window = cumulative_window(SERIES_KEY, ["_month"])
    desc_window = cumulative_window(SERIES_KEY, [desc("_month")])
    start_offset = col("start")
    end_offset = col("end")
    has_new = col("has_new")
    months_df = (
        flagged_df.groupBy(*month_key)
        .agg(
            count_if(~col("is_new")).alias("n_stored"),
            bool_or("is_new").alias("has_new"),
        )
        .withColumn("end", F.sum("n_stored").over(asc_window))
        .withColumn("start", end_offset - col("n_stored"))
        .withColumn(
            "rows_since_new",
            start_offset - F.max(when(has_new, end_offset)).over(asc_window),
        )
        .withColumn(
            "rows_until_new",
            F.min(when(has_new, start_offset)).over(desc_window) - end_offset,
        )
        .filter(
            (col("n_stored") > 0)
            & ((col("rows_until_new") < before) | (col("rows_since_new") < after))
        )
    )
    required_months_df = broadcast_if_small(materialize(months_df.select(*month_key)))
    return null_safe_join(history_df, required_months_df, month_key, "left_semi").drop(
        "_month"
    )
