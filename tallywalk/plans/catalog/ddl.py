"""Generate DDL statements to recreate a catalog's tables elsewhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    size,
    transform,
    when,
)

from tallywalk.functions.text import identifier_column, quote_literal_column
from tallywalk.plans.catalog.descriptions import (
    parse_descriptions,
    detail_value,
    is_view,
    section_size,
    read_descriptions,
)
from tallywalk.sources.crawls import TABLE_KEY


def _clause(keyword: str, argument: Column) -> Column:
    """Return ``keyword`` followed by ``argument``, or null if ``argument`` is null."""
    return concat(lit(f"{keyword} "), argument)


def _parenthesized_list(items: Column) -> Column:
    return when(size(items) > 0, concat(lit("("), array_join(items, ", "), lit(")")))


def _column_definition(column: Column) -> Column:
    comment_clause = _clause(
        "COMMENT", quote_literal_column(nullif(column["comment"], lit("")))
    )
    return concat_ws(
        " ", identifier_column(column["col_name"]), column["data_type"], comment_clause
    )


def build_create_statements(descriptions_df: DataFrame) -> DataFrame:
    """Build a ``CREATE TABLE`` statement for each table with columns, quoting identifiers and string literals."""
    full_table_name = concat_ws(
        ".", identifier_column(col("owner")), identifier_column(col("table_name"))
    )
    statement = concat_ws(
        " ",
        _clause("CREATE TABLE", full_table_name),
        _parenthesized_list(transform("columns", _column_definition)),
        _clause("USING", detail_value("Provider")),
        _clause(
            "PARTITIONED BY",
            _parenthesized_list(transform("partitions.col_name", identifier_column)),
        ),
        _clause(
            "LOCATION",
            when(
                detail_value("Type") == "EXTERNAL",
                quote_literal_column(detail_value("Location")),
            ),
        ),
    )
    tables_df = parse_descriptions(descriptions_df, comments=True).filter(
        (section_size("columns") > 0) & ~is_view()
    )
    return tables_df.select(*TABLE_KEY, statement.alias("ddl"))


def table_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the DDL for each table in each crawl."""
    return build_create_statements(read_descriptions(spark, data_dir))
