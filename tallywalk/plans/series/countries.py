"""Compare functions within each country. Currencies differ, so amounts are never summed across countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    struct,
    when,
)

from tallywalk.operators.joins import null_safe_join
from tallywalk.operators.windows import trailing_days_window, top_n_per_group
from tallywalk.plans.series.model import (
    AMOUNT_COLUMN,
    DATE_COLUMN,
    SERIES_DAY_KEY,
    WINDOW_SIZE,
    SERIES_KEY,
    aggregate_daily_series,
    month_start,
    read_amounts,
    filter_valid_amounts,
)

COUNTRY = "country_cd"
ZERO_TOLERANCE = 0.005
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2_000
HLL_PRECISION_BITS = 13


def _series_trailing_sums(amounts: DataFrame, days: int) -> DataFrame:
    return aggregate_daily_series(amounts).select(
        *SERIES_DAY_KEY,
        F.sum("day_amt")
        .over(trailing_days_window(SERIES_KEY, DATE_COLUMN, days))
        .alias("series_amt"),
    )


def find_peak_windows(
    amounts: DataFrame, top_n: int = 3, days: int = WINDOW_SIZE
) -> DataFrame:
    """Return each country's ``top_n`` functions by peak trailing sum, with the first date each peak was reached."""
    # Round twice: the first removes floating-point summation error, which could flip the rounding of a half cent.
    rounded_amt = F.round(F.round("series_amt", 7), 2)
    peak = F.min(struct((-rounded_amt).alias("negated"), DATE_COLUMN))
    peaks_df = (
        _series_trailing_sums(amounts, days)
        .groupBy(*SERIES_KEY)
        .agg(
            peak[DATE_COLUMN].alias("peak_date"),
            (0 - peak["negated"]).alias("peak_amt"),
        )
    )
    ranked_df = top_n_per_group(
        peaks_df, [COUNTRY], [desc("peak_amt"), "func_id"], top_n
    )
    return ranked_df.select(COUNTRY, "place", "func_id", "peak_date", "peak_amt")


def compute_trailing_shares(amounts: DataFrame, days: int = WINDOW_SIZE) -> DataFrame:
    """Return each series' share of its country's trailing sum, or null where the country's sum is near zero."""
    country_sums_df = (
        filter_valid_amounts(amounts)
        .groupBy(COUNTRY, DATE_COLUMN)
        .agg(F.sum(AMOUNT_COLUMN).alias("country_amt"))
        .withColumn(
            "country_amt",
            F.sum("country_amt").over(
                trailing_days_window([COUNTRY], DATE_COLUMN, days)
            ),
        )
    )
    share = when(
        F.abs("country_amt") >= ZERO_TOLERANCE, col("series_amt") / col("country_amt")
    )
    return null_safe_join(
        _series_trailing_sums(amounts, days), country_sums_df, [COUNTRY, DATE_COLUMN]
    ).withColumn("share", share)


def compute_monthly_quantiles(amounts: DataFrame) -> DataFrame:
    """Return approximate p50, p90 and p99 per country and month, with a relative rank error of at most 1/2,000."""
    quantiles = percentile_approx(
        AMOUNT_COLUMN, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_valid_amounts(amounts)
        .groupBy(COUNTRY, month_start().alias("month_start"))
        .agg(
            count("*").alias("n_amounts"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def estimate_active_functions(amounts: DataFrame, days: int = 30) -> DataFrame:
    """Return the row count and approximate distinct function count over the last ``days`` days, per country and date.

    Each day is reduced to a HyperLogLog sketch before the shuffle, and the sketches are merged
    over the window. The standard error is about one percent.
    """
    trailing_window = trailing_days_window([COUNTRY], DATE_COLUMN, days)
    return (
        amounts.filter(col(DATE_COLUMN).isNotNull())
        .groupBy(COUNTRY, DATE_COLUMN)
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("func_id", HLL_PRECISION_BITS).alias("functions"),
        )
        .select(
            COUNTRY,
            DATE_COLUMN,
            F.sum("n_rows").over(trailing_window).alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("functions").over(trailing_window)).alias(
                "n_functions"
            ),
        )
    )


def country_peak_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three functions with the highest five-day trailing sums in each country."""
    return find_peak_windows(read_amounts(spark, data_dir))


def country_trailing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each function's share of its country's five-day trailing sum, per date."""
    return compute_trailing_shares(read_amounts(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate amount quantiles per country and month, for setting alert thresholds."""
    return compute_monthly_quantiles(read_amounts(spark, data_dir))


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active functions in each country over the trailing 30 days."""
    return estimate_active_functions(read_amounts(spark, data_dir))
