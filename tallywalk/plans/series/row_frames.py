"""Additional aggregates and longer windows over each series' ordered rows, regardless of gaps between dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    struct,
    when,
)

from tallywalk.functions.fields import finite_or_null
from tallywalk.operators.long_frames import MergeableAggregate
from tallywalk.operators.slicing import plan_slices
from tallywalk.operators.smoothing import exponential_smoothing
from tallywalk.operators.windows import (
    add_trailing_mergeable_aggregates,
    add_trailing_aggregates,
)
from tallywalk.plans.series.model import (
    AMOUNT_COLUMN,
    DATE_COLUMN,
    SERIES_DAY_KEY,
    WINDOW_SIZE,
    PRECEDING,
    ROW_COLUMNS,
    ROW_ORDER,
    SERIES_KEY,
    read_amounts,
    filter_valid_amounts,
)

SPIKE_FACTOR = 5
WORKDAYS_PER_YEAR = 250


def compute_moving_averages(
    amounts: DataFrame, preceding: int = PRECEDING
) -> DataFrame:
    """Return the count, mean, min and max of the finite amounts in each row's window."""
    df = amounts.select(*ROW_COLUMNS)
    finite_amt = finite_or_null(col(AMOUNT_COLUMN))
    # Scale down by a power of two so the window sum cannot overflow, without losing precision.
    scale = 2 ** preceding.bit_length()
    aggregates = {
        "n_amounts": count(finite_amt),
        "moving_avg": avg(finite_amt / scale),
        "moving_min": F.min(finite_amt),
        "moving_max": F.max(finite_amt),
    }
    windowed_df = add_trailing_aggregates(
        df, plan_slices(df, SERIES_KEY, ROW_ORDER, overlap=preceding), aggregates
    )
    # Clamp to [min, max], since rounding error can push the mean of equal amounts just outside that range.
    clamped_mean = greatest(
        "moving_min", least(col("moving_avg") * scale, "moving_max")
    )
    return windowed_df.withColumn("moving_avg", clamped_mean)


def long_frames(amounts: DataFrame, length: int = WORKDAYS_PER_YEAR) -> DataFrame:
    """Return each valid row with the count, sum, min and max of the last ``length`` valid amounts in its series."""
    valid_df = filter_valid_amounts(amounts).select(*ROW_COLUMNS)
    aggregates = {
        "n_amounts": MergeableAggregate.count(AMOUNT_COLUMN),
        "trailing_amt": MergeableAggregate.sum(AMOUNT_COLUMN),
        "trailing_low": MergeableAggregate.min(AMOUNT_COLUMN),
        "trailing_high": MergeableAggregate.max(AMOUNT_COLUMN),
    }
    return add_trailing_mergeable_aggregates(
        valid_df,
        plan_slices(valid_df, SERIES_KEY, ROW_ORDER, overlap=length - 1),
        aggregates,
    )


def compute_ema(amounts: DataFrame, span: int = WINDOW_SIZE) -> DataFrame:
    """Return the exponential moving average with the same center of mass as a ``span``-row simple moving average."""
    valid_df = filter_valid_amounts(amounts).select(*ROW_COLUMNS)
    slice_plan = plan_slices(valid_df, SERIES_KEY, ROW_ORDER)
    return exponential_smoothing(
        valid_df, slice_plan, AMOUNT_COLUMN, 2 / (span + 1), "smoothed_amt"
    )


def detect_spikes(
    amounts: DataFrame, factor: int = SPIKE_FACTOR, preceding: int = PRECEDING
) -> DataFrame:
    """Return rows exceeding ``factor`` times the mean of the previous ``preceding`` rows, where that mean is positive.

    Amounts are rounded to cents and compared as decimals, so an amount of exactly ``factor``
    times the mean is never a spike. Amounts that overflow the decimal type are compared as doubles.
    """
    valid_df = filter_valid_amounts(amounts).select(*ROW_COLUMNS)
    slice_plan = plan_slices(valid_df, SERIES_KEY, ROW_ORDER, overlap=preceding)
    decimal_amt = col(AMOUNT_COLUMN).try_cast("decimal(18, 2)")
    cents = col("cents")
    prior_aggregates = {
        "n_before": count("*"),
        "n_exact": count(cents),
        "exact_sum": F.sum(cents),
        "rough_sum": F.sum(AMOUNT_COLUMN),
    }
    windowed_df = add_trailing_aggregates(
        valid_df.withColumn("cents", decimal_amt),
        slice_plan,
        prior_aggregates,
        include_current=False,
    )
    is_exact = col("n_exact") == preceding
    prior_avg = (
        when(is_exact, col("exact_sum").cast("double")).otherwise(col("rough_sum"))
        / preceding
    )
    amount = coalesce(cents.cast("double"), AMOUNT_COLUMN)
    exceeds_threshold = coalesce(
        when(is_exact, cents * preceding > col("exact_sum") * factor),
        amount > prior_avg * factor,
    )
    return windowed_df.filter(
        (col("n_before") == preceding) & (prior_avg > 0) & exceeds_threshold
    ).select(
        *ROW_COLUMNS, prior_avg.alias("prior_avg"), (amount / prior_avg).alias("ratio")
    )


def compute_latest_version_sums(
    amounts: DataFrame, preceding: int = PRECEDING
) -> DataFrame:
    """Deduplicate to the latest loaded row per series and date, then compute trailing sums, for feeds that restate days."""
    latest_record = F.max(struct("loaded_at", "row_id", AMOUNT_COLUMN))
    trailing_window = (
        Window.partitionBy(*SERIES_KEY).orderBy(DATE_COLUMN).rowsBetween(-preceding, 0)
    )
    return (
        amounts.filter(col(DATE_COLUMN).isNotNull())
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            latest_record["row_id"].alias("row_id"),
            latest_record[AMOUNT_COLUMN].alias(AMOUNT_COLUMN),
            (count("*") - 1).alias("n_replaced"),
        )
        .select(
            *ROW_COLUMNS,
            "n_replaced",
            F.sum(AMOUNT_COLUMN).over(trailing_window).alias("trailing_amt"),
        )
    )


def moving_average_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-row moving average, count, min and max for each loaded amount."""
    return compute_moving_averages(read_amounts(spark, data_dir))


def exponential_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exponential moving average of the loaded amounts, with a smoothing factor of 1/3."""
    return compute_ema(read_amounts(spark, data_dir))


def series_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded amounts that exceed five times the mean of the previous four."""
    return detect_spikes(read_amounts(spark, data_dir))


def trailing_sum_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-row trailing sums over the latest loaded row for each series and date."""
    return compute_latest_version_sums(read_amounts(spark, data_dir))


def trailing_sum_long_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount with the sum, min and max of its series' last 250 rows (about one year of workdays)."""
    return long_frames(read_amounts(spark, data_dir))
