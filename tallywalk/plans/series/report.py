"""The trailing-sum report: each amount summed with the four preceding amounts in its series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, substring, when

from tallywalk.operators.slicing import IS_OVERLAP_COL, SLICE_COL, plan_slices
from tallywalk.operators.sql_frames import FramedView, publish
from tallywalk.operators.windows import (
    rolling_sum_rows,
    compute_slice_carries,
    add_trailing_aggregates,
)
from tallywalk.plans.series.model import (
    AMOUNT_COLUMN,
    DATE_COLUMN,
    WINDOW_SIZE,
    PRECEDING,
    ROW_COLUMNS,
    ROW_ORDER,
    SERIES_KEY,
    read_amounts,
)
from tallywalk.sinks.csv_files import DIALECT, replace_export
from tallywalk.sources.series_files import (
    DATE_FORMAT,
    LINE_KEY,
    parse_data_lines,
    read_lines,
)
from tallywalk.sources.tables import read_table, table_path
from tallywalk.workspace import materialize_counted, new_folder

PREVIEW_ROWS = 100
DELIVERED_VIEW = "delivered_series"
LOADED_VIEW = "loaded_series"

EXPORT_SCHEMA = (
    "report_line bigint, row_id bigint, year_month date, func_id int, country_cd int, "
    "local_amt double, trailing_amt double"
)

SQL_MEASURES = {
    "trailing_amt": f"SUM({AMOUNT_COLUMN})",
    "average_amt": f"AVG({AMOUNT_COLUMN})",
}


def report_head(
    df: DataFrame, order_cols: Sequence[str], n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` rows of the sorted report.

    The window only includes preceding rows, so the limit can be applied first: each task keeps
    its first ``n`` rows, and only those are shuffled.
    """
    trailing_window = (
        Window.partitionBy(*SERIES_KEY).orderBy(*order_cols).rowsBetween(-PRECEDING, 0)
    )
    line_number = row_number().over(Window.orderBy(*SERIES_KEY, *order_cols))
    head_df = df.orderBy(*SERIES_KEY, *order_cols).limit(n)
    return head_df.select(
        line_number.alias("report_line"),
        "*",
        F.sum(AMOUNT_COLUMN).over(trailing_window).alias("trailing_amt"),
    )


def run_report(spark: SparkSession, path: str, show: int = PREVIEW_ROWS) -> DataFrame:
    """Build the report for the files at ``path``, sorted by series and date, and print the first ``show`` rows.

    Every data line produces a row, even if malformed; unparseable fields are null. Date ties are broken
    by file and line order. The parsed rows remain available as ``global_temp.delivered_series``.
    """
    parsed_df, n_rows = materialize_counted(
        parse_data_lines(read_lines(spark, path)).select(
            *LINE_KEY, DATE_COLUMN, *SERIES_KEY, AMOUNT_COLUMN
        )
    )
    series_df = spark.table(publish(parsed_df, DELIVERED_VIEW))
    order_cols = (DATE_COLUMN, *LINE_KEY)
    if show:
        report_head(series_df, order_cols, show).show(show)
    return rolling_sum_rows(
        series_df,
        SERIES_KEY,
        order_cols,
        AMOUNT_COLUMN,
        PRECEDING,
        ordered=True,
        n_rows=n_rows,
    )


def series_view(name: str = LOADED_VIEW, max_rows: int = WINDOW_SIZE) -> FramedView:
    """Define the view and table functions that expose amounts with their trailing sums and averages in SQL."""
    return FramedView(name, SERIES_KEY, ROW_ORDER, SQL_MEASURES, max_rows)


def compute_report_with_sql(
    amounts: DataFrame, view_name: str = LOADED_VIEW
) -> DataFrame:
    """Register the unmodified amounts as ``global_temp.<view_name>`` and compute the sorted report in SQL."""
    view = series_view(view_name).publish(amounts)
    return amounts.sparkSession.sql(
        f"SELECT {', '.join(ROW_COLUMNS)}, trailing_amt FROM {view.report}({WINDOW_SIZE})"
    )


def build_numbered_report(amounts: DataFrame) -> DataFrame:
    """Build the full sorted report with consecutive line numbers, shuffling the rows only once.

    The report is sliced as a single group. Each line number is the row number within its slice
    plus the total row count of the preceding slices.
    """
    df = amounts.select(*ROW_COLUMNS)
    order_cols = (*SERIES_KEY, *ROW_ORDER)
    slice_plan = plan_slices(df, (), order_cols, overlap=PRECEDING)
    slice_offsets_df = compute_slice_carries(
        df.withColumn("lines", lit(1)), slice_plan, ["lines"]
    )
    trailing_window = (
        Window.partitionBy(SLICE_COL, *SERIES_KEY)
        .orderBy(*ROW_ORDER)
        .rowsBetween(-PRECEDING, 0)
    )
    return (
        slice_plan.assign_with_overlap(df)
        .repartitionByRange(SLICE_COL)
        .withColumn("trailing_amt", F.sum(AMOUNT_COLUMN).over(trailing_window))
        .filter(~col(IS_OVERLAP_COL))
        .withColumn("place", row_number().over(slice_plan.window()))
        .join(slice_offsets_df, SLICE_COL, "left")
        .orderBy(SLICE_COL, *order_cols)
        .select(
            (coalesce("before_lines", lit(0)) + col("place")).alias("report_line"),
            *ROW_COLUMNS,
            "trailing_amt",
        )
    )


def export_report(amounts: DataFrame, export_dir: str) -> None:
    """Overwrite ``export_dir`` with the numbered report as CSV. File name order matches report order."""
    replace_export(build_numbered_report(amounts), export_dir, dateFormat=DATE_FORMAT)


def read_report_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the output of `export_report`, failing fast on malformed records."""
    return spark.read.csv(
        export_dir,
        schema=EXPORT_SCHEMA,
        dateFormat=DATE_FORMAT,
        mode="FAILFAST",
        **DIALECT,
    )


def order_series(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Map orders to the amounts schema, with the priority's leading digit as function and the customer's nation as country."""
    priority_digit = substring("o_orderpriority", 1, 1)
    return orders.join(customers, col("o_custkey") == col("c_custkey")).select(
        col("o_orderkey").alias("row_id"),
        col("o_orderdate").cast("date").alias(DATE_COLUMN),
        when(priority_digit.between("0", "9"), priority_digit.try_cast("int")).alias(
            "func_id"
        ),
        col("c_nationkey").cast("int").alias("country_cd"),
        col("o_totalprice").alias(AMOUNT_COLUMN),
    )


def trailing_sum_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report on all delivered series files."""
    return run_report(spark, table_path(data_dir, "series_lines"))


def trailing_sum_first_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 rows of the report on the loaded amounts."""
    return report_head(read_amounts(spark, data_dir).select(*ROW_COLUMNS), ROW_ORDER)


def trailing_sum_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report on the loaded amounts in SQL, using a global temporary view."""
    return compute_report_with_sql(read_amounts(spark, data_dir))


def trailing_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the numbered report on the loaded amounts and read it back."""
    export_dir = new_folder(spark, "report")
    export_report(read_amounts(spark, data_dir), export_dir)
    return read_report_export(spark, export_dir)


def orders_trailing_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing sums of order prices per order priority and customer nation."""
    orders = read_table(spark, data_dir, "orders")
    series_df = order_series(orders, read_table(spark, data_dir, "customer"))
    slice_plan = plan_slices(
        series_df,
        SERIES_KEY,
        ROW_ORDER,
        overlap=PRECEDING,
        sample_by=["row_id"],
        n_rows=orders.count(),
    )
    return add_trailing_aggregates(
        series_df, slice_plan, {"trailing_amt": F.sum(AMOUNT_COLUMN)}
    )
