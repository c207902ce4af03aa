"""Individual report steps, exposed as standalone jobs for composing other reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallywalk.operators.sql_frames import publish
from tallywalk.operators.windows import rolling_sum_range, rolling_sum_rows
from tallywalk.plans.series.model import (
    AMOUNT_COLUMN,
    DATE_COLUMN,
    SERIES_DAY_KEY,
    PRECEDING,
    ROW_COLUMNS,
    ROW_ORDER,
    SERIES_KEY,
    read_amounts,
    filter_valid_amounts,
)
from tallywalk.plans.series.report import (
    PREVIEW_ROWS,
    order_series,
    compute_report_with_sql,
)
from tallywalk.sources.series_files import FIELD_READERS, HEADERS, SEPARATOR
from tallywalk.sources.tables import read_table
from tallywalk.workspace import materialize


def with_header_names(amounts: DataFrame) -> DataFrame:
    """Select the four source fields in file order and rename them to match the file header."""
    return amounts.select(*FIELD_READERS).toDF(*HEADERS[0].split(SEPARATOR))


def _materialize_order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        order_series(
            read_table(spark, data_dir, "orders"),
            read_table(spark, data_dir, "customer"),
        )
    )


def amounts_as_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded amounts in the source file layout."""
    return with_header_names(read_amounts(spark, data_dir))


def amounts_by_view_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the loaded amounts as a global temporary view and read them back by name."""
    return spark.table(publish(read_amounts(spark, data_dir), "series_amounts"))


def amounts_in_report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the loaded amounts by series and date. Including ``row_id`` lets a skewed date span partitions."""
    return (
        read_amounts(spark, data_dir)
        .select(*ROW_COLUMNS)
        .orderBy(*SERIES_DAY_KEY, "row_id")
    )


def delivery_layout_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the four source fields in SQL, using ordinal positions in ORDER BY."""
    source_df = with_header_names(read_amounts(spark, data_dir))
    return spark.sql("SELECT * FROM {fields} ORDER BY 2, 3, 1, 4", fields=source_df)


def largest_amounts(
    spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the ``n`` largest loaded amounts as a quick outlier check."""
    return (
        filter_valid_amounts(read_amounts(spark, data_dir))
        .select(*ROW_COLUMNS)
        .orderBy(desc(AMOUNT_COLUMN), "row_id")
        .limit(n)
    )


def unsorted_row_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-row rolling sums of the loaded amounts without a global sort, for downstream jobs."""
    return rolling_sum_rows(
        read_amounts(spark, data_dir).select(*ROW_COLUMNS),
        SERIES_KEY,
        ROW_ORDER,
        AMOUNT_COLUMN,
        PRECEDING,
    )


def order_sums_by_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-row rolling sums of order prices in SQL over a global temporary view."""
    return compute_report_with_sql(
        _materialize_order_series(spark, data_dir), "order_series"
    )


def order_sums_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, sum the prices for its priority and nation over its date and the four preceding days."""
    return rolling_sum_range(
        _materialize_order_series(spark, data_dir),
        SERIES_KEY,
        DATE_COLUMN,
        AMOUNT_COLUMN,
        PRECEDING,
    )
