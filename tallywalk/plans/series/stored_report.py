"""A persisted trailing-sum report, updated incrementally with new and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from tallywalk.operators.slicing import plan_slices
from tallywalk.operators.windows import rolling_sum_rows, add_trailing_aggregates
from tallywalk.plans.series.model import (
    AMOUNT_COLUMN,
    DATE_COLUMN,
    PRECEDING,
    ROW_COLUMNS,
    ROW_ORDER,
    SERIES_KEY,
    read_amounts,
    find_neighboring_rows,
)
from tallywalk.sinks.keyed_table import KeyedTable
from tallywalk.workspace import materialize, new_folder

REPORT_SCHEMA = "row_id bigint, year_month date, func_id int, country_cd int, local_amt double, trailing_amt double"
MERGE_CUTOFF = "2024-12-01 00:00:00"


def report_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the report table, which has one row per amount, keyed by ``row_id``."""
    return KeyedTable(spark, path, ["row_id"], REPORT_SCHEMA)


def build_report(report: KeyedTable, amounts: DataFrame) -> None:
    """Write the initial report for ``amounts``, unless one has already been committed."""
    if not report.has_step(0):
        report.commit(
            0,
            rolling_sum_rows(
                amounts.select(*ROW_COLUMNS),
                SERIES_KEY,
                ROW_ORDER,
                AMOUNT_COLUMN,
                PRECEDING,
            ),
        )


def merge_into_report(report: KeyedTable, incoming_df: DataFrame) -> DataFrame:
    """Insert new rows, recompute the affected trailing sums, and return the inserts and updates.

    Only stored rows neighboring the incoming rows are shuffled, and only affected rows are
    written, in a single commit. The merge is idempotent: previously merged rows are ignored.
    """
    incoming_df = incoming_df.select(*ROW_COLUMNS)
    neighbors_df = materialize(
        find_neighboring_rows(
            report.read(), incoming_df, before=PRECEDING, after=PRECEDING
        )
    )
    new_df = incoming_df.join(neighbors_df, "row_id", "left_anti").withColumn(
        "is_new", lit(True)
    )
    existing_df = neighbors_df.withColumnRenamed("trailing_amt", "old_amt").withColumn(
        "is_new", lit(False)
    )
    combined_df = materialize(existing_df.unionByName(new_df, allowMissingColumns=True))
    slice_plan = plan_slices(combined_df, SERIES_KEY, ROW_ORDER, overlap=PRECEDING)
    sums_df = add_trailing_aggregates(
        combined_df,
        slice_plan,
        {"new_amt": F.sum(AMOUNT_COLUMN), "is_touched": bool_or("is_new")},
    )
    affected_df = materialize(sums_df.filter("is_touched"))
    if not affected_df.isEmpty():
        report.commit(
            (report.last_step() or 0) + 1,
            affected_df.withColumnRenamed("new_amt", "trailing_amt"),
        )
    action = when(col("is_new"), "insert").otherwise("update")
    return affected_df.select(
        "row_id", DATE_COLUMN, *SERIES_KEY, action.alias("action"), "old_amt", "new_amt"
    )


def trailing_report_merge(
    spark: SparkSession, data_dir: str, cutoff: str = MERGE_CUTOFF
) -> DataFrame:
    """Build the report from rows loaded before ``cutoff``, merge in the rest, and return the changes."""
    amounts = read_amounts(spark, data_dir)
    is_before_cutoff = col("loaded_at") < lit(cutoff).cast("timestamp_ntz")
    report = report_table(spark, new_folder(spark, "stored_report"))
    build_report(report, amounts.filter(is_before_cutoff))
    return merge_into_report(report, amounts.filter(~is_before_cutoff))
