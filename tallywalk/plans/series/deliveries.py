"""Audit and load delivered files, and compute their trailing sums incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, greatest, lit, when

from tallywalk.operators.slicing import plan_slices
from tallywalk.operators.windows import add_trailing_aggregates
from tallywalk.plans.series.model import (
    AMOUNT_COLUMN,
    DATE_COLUMN,
    PRECEDING,
    ROW_COLUMNS,
    SERIES_KEY,
    read_amounts,
    find_neighboring_rows,
)
from tallywalk.sinks.managed import Table, create_scratch_database
from tallywalk.sources.series_files import (
    FILE_SCHEMA,
    LINE_KEY,
    parse_data_lines,
    is_data_line,
    is_known_header,
    read_lines,
    with_parsed_fields,
)
from tallywalk.sources.tables import table_path
from tallywalk.workspace import materialize

FIELDS = (DATE_COLUMN, *SERIES_KEY, AMOUNT_COLUMN)


def audit_files(lines: DataFrame) -> DataFrame:
    """Return each file's header validity, counts of missing, duplicate and malformed lines, and date range."""
    line_no = col("line_no")
    is_data = is_data_line()
    deduplicated_df = with_parsed_fields(
        lines.groupBy(*LINE_KEY, "line").agg(count("*").alias("copies"))
    )
    return deduplicated_df.groupBy("file_id").agg(
        count("*").alias("n_lines"),
        F.sum(col("copies") - 1).alias("n_repeated"),
        (greatest(F.max(line_no), lit(0)) - count_if(line_no >= 1)).alias("n_missing"),
        bool_or((line_no == 1) & is_known_header(col("line"))).alias("header_ok"),
        count_if(is_data).alias("n_data_lines"),
        count_if(is_data & col("problem").isNotNull()).alias("n_bad_lines"),
        F.min(when(is_data, col(DATE_COLUMN))).alias("first_date"),
        F.max(when(is_data, col(DATE_COLUMN))).alias("last_date"),
    )


def load_lines(
    lines: DataFrame, database: str, base_path: str | None = None
) -> tuple[Table, Table]:
    """Append valid lines to ``series_rows`` and invalid lines, with their raw text, to ``series_quarantine``.

    Lines already in a table are skipped, so the load is idempotent and can be resumed at any point.
    If ``base_path`` is set, the tables are external and their data outlives a session-scoped catalog.
    """
    key_schema = ", ".join(f"{name} {dict(lines.dtypes)[name]}" for name in LINE_KEY)

    def define_table(name: str, schema: str) -> Table:
        return Table(
            lines.sparkSession,
            database,
            name,
            schema,
            location=base_path and f"{base_path}/{name}",
        )

    valid_table = define_table("series_rows", f"{key_schema}, {FILE_SCHEMA}")
    quarantine_table = define_table(
        "series_quarantine", f"{key_schema}, {FILE_SCHEMA}, problem string, line string"
    )
    is_valid = col("problem").isNull()
    parsed_df = materialize(
        parse_data_lines(lines).withColumn("line", when(~is_valid, col("line")))
    )
    for table, condition in ((valid_table, is_valid), (quarantine_table, ~is_valid)):
        existing_df = table.create().read()
        table.append(
            parsed_df.filter(condition)
            .join(existing_df, list(LINE_KEY), "left_anti")
            .select(*existing_df.columns)
        )
    return valid_table, quarantine_table


def compute_sums_with_history(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Return trailing sums for delivered lines, including previously loaded rows in their windows.

    Rows are ordered by date, with history first on ties, so a backdated line falls between history rows.
    """
    new_df = materialize(parse_data_lines(lines).select(*LINE_KEY, *FIELDS))
    lookback_df = find_neighboring_rows(
        history.select(*ROW_COLUMNS), new_df, before=PRECEDING, after=0
    )
    combined_df = materialize(new_df.unionByName(lookback_df, allowMissingColumns=True))
    # History rows have a null file_id and nulls sort first, so they precede new rows with the same date.
    slice_plan = plan_slices(
        combined_df, SERIES_KEY, (DATE_COLUMN, *LINE_KEY, "row_id"), overlap=PRECEDING
    )
    sums_df = add_trailing_aggregates(
        combined_df,
        slice_plan,
        {"trailing_amt": F.sum(AMOUNT_COLUMN), "n_history": count("row_id")},
    )
    return sums_df.filter(col("row_id").isNull()).select(
        *LINE_KEY, *FIELDS, "trailing_amt", col("n_history").cast("int")
    )


def _read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, "series_lines"))


def series_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every delivered file before its fields are mapped to columns by position."""
    return audit_files(_read_delivered_lines(spark, data_dir))


def series_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files and return the union of the valid and quarantined rows."""
    valid_table, quarantine_table = load_lines(
        _read_delivered_lines(spark, data_dir), create_scratch_database(spark, "series")
    )
    return valid_table.read().unionByName(
        quarantine_table.read().drop("line"), allowMissingColumns=True
    )


def trailing_sum_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-row trailing sums for the delivered files, using the loaded amounts as history."""
    return compute_sums_with_history(
        _read_delivered_lines(spark, data_dir), read_amounts(spark, data_dir)
    )
