"""Forecast each series' next daily total.

A single linear model covers all series, regardless of scale or currency: it predicts the log ratio
of the next total to the median of the recent totals. Its features are the lagged totals on that
same scale, and how the target day's weekday and month differ from those of the lags.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    month,
    shiftright,
    size,
    sort_array,
    to_date,
    try_divide,
    weekday,
    when,
)

from tallywalk.functions.fields import finite_or_null
from tallywalk.plans.series.model import (
    DATE_COLUMN,
    SERIES_DAY_KEY,
    WINDOW_SIZE,
    SERIES_KEY,
    daily_totals,
    read_amounts,
)
from tallywalk.workspace import materialize, new_folder

FIRST_FORECAST_DAY = "2024-10-01"
N_LAGS = 7
MAX_RATIO = 2.5
COUNT_BITS = N_LAGS.bit_length()
FEATURES = [f"feature_{i}" for i in range(N_LAGS + 7 + 12)]


def _log_ratio(amount: Column) -> Column:
    """Return the log ratio of an amount to ``level``, clipped to dampen spikes; null unless the ratio is positive."""
    ratio = try_divide(amount, col("level"))
    return when(
        ratio > 0, log(greatest(lit(1 / MAX_RATIO), least(ratio, lit(MAX_RATIO))))
    )


def _seasonal_contrasts(period_col: str, n_periods: int) -> list[Column]:
    """Return the one-hot indicator for each weekday or month, minus that period's share of the recent rows."""
    packed_indicator = col(period_col)
    packed_counts = col(f"recent_{period_col}")
    return [
        (shiftright(packed_indicator, COUNT_BITS * i) % 2**COUNT_BITS)
        - (shiftright(packed_counts, COUNT_BITS * i) % 2**COUNT_BITS) / size("recent")
        for i in range(n_periods)
    ]


def _build_features(totals: DataFrame) -> DataFrame:
    """Build ``FEATURES`` for each total with at least ``WINDOW_SIZE`` preceding rows, using only earlier totals."""
    date_window = Window.partitionBy(*SERIES_KEY).orderBy(DATE_COLUMN)
    lag_window = date_window.rowsBetween(-N_LAGS, -1)
    recent_totals = col("recent")
    # Bit-pack the one-hot encoding into a long, COUNT_BITS per period, so one window sum counts all periods.
    periods = {"weekday": weekday(DATE_COLUMN), "month": month(DATE_COLUMN) - 1}
    periods = {
        name: F.pow(2**COUNT_BITS, index).cast("long")
        for name, index in periods.items()
    }
    lags = [
        _log_ratio(get(recent_totals, size(recent_totals) - offset))
        for offset in range(1, N_LAGS + 1)
    ]
    features = [
        *(coalesce(lag, lit(0.0)) for lag in lags),
        *_seasonal_contrasts("weekday", 7),
        *_seasonal_contrasts("month", 12),
    ]
    return (
        totals.withColumns(periods)
        .select(
            *SERIES_DAY_KEY,
            *periods,
            col("day_amt").alias("actual_amt"),
            avg("day_amt")
            .over(date_window.rowsBetween(-WINDOW_SIZE, -1))
            .alias("baseline_amt"),
            collect_list("day_amt").over(lag_window).alias("recent"),
            *(F.sum(name).over(lag_window).alias(f"recent_{name}") for name in periods),
        )
        .filter(size(recent_totals) >= WINDOW_SIZE)
        .withColumn(
            "level", sort_array(recent_totals)[shiftright(size(recent_totals), 1)]
        )
        .withColumns(dict(zip(FEATURES, features)))
    )


def train_forecast(totals: DataFrame, model_path: str) -> None:
    """Fit the model on daily totals and save it to ``model_path``, which must not already exist."""
    label = _log_ratio(col("actual_amt"))
    examples_df = (
        _build_features(totals)
        .filter(label.isNotNull())
        .select(*FEATURES, label.alias("label"))
    )
    # Add one all-zero example so the model falls back to the median when there is no other training data.
    zero_example_df = totals.sparkSession.range(1).select(
        *(lit(0.0).alias(name) for name in examples_df.columns)
    )
    training_df = materialize(examples_df.union(zero_example_df)).withColumn(
        "features", array_to_vector(array(*FEATURES))
    )
    LinearRegression(solver="normal", regParam=1e-3).fit(training_df).save(model_path)


def forecast_totals(totals: DataFrame, model_path: str, first_day: str) -> DataFrame:
    """Forecast totals from ``first_day`` onward with a saved model, alongside a five-row moving average baseline."""
    model = LinearRegressionModel.load(model_path)
    terms = (
        col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)
    )
    log_ratio = sum(terms, lit(model.intercept))
    forecast = coalesce(finite_or_null(col("level") * exp(log_ratio)), lit(0.0))
    features_df = _build_features(totals).filter(
        col(DATE_COLUMN) >= to_date(lit(first_day))
    )
    return features_df.select(
        *SERIES_DAY_KEY, "actual_amt", "baseline_amt", forecast.alias("forecast_amt")
    )


def amount_forecast(
    spark: SparkSession, data_dir: str, first_day: str = FIRST_FORECAST_DAY
) -> DataFrame:
    """Train on the totals before ``first_day`` and return one-step-ahead forecasts from that date onward."""
    totals = daily_totals(read_amounts(spark, data_dir))
    model_path = new_folder(spark, "forecast_model")
    train_forecast(
        totals.filter(col(DATE_COLUMN) < to_date(lit(first_day))), model_path
    )
    return forecast_totals(totals, model_path, first_day)
