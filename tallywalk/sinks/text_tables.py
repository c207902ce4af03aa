"""Typed external tables over delimited text, readable by other tools from just the DDL and data files.

Each record is one line of unquoted fields. Files have no header, and each partition is a directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    quote,
    raise_error,
    when,
)
from pyspark.sql.types import CharType, StringType, StructField, VarcharType

from tallywalk.functions.text import identifier
from tallywalk.sinks.managed import Table
from tallywalk.sinks.versions import VersionedTable

LINE_END = "\n"


def text_table(
    spark: SparkSession,
    database: str,
    name: str,
    columns: str,
    partition_by: Sequence[str],
    folder: str,
    separator: str = "\t",
    null_marker: str = r"\N",
) -> Table:
    """Define an external table over the delimited text files in ``folder``.

    A field is read as null if it is empty, missing, the null marker or invalid for its type. Extra
    fields and blank lines are skipped. All other text, including quotes and padding, is preserved.
    """
    # Spark's reader always has a quote character (NUL if none is given), so use the line terminator, which no field can contain.
    options = {
        "sep": separator,
        "nullValue": null_marker,
        "header": "false",
        "lineSep": LINE_END,
        "quote": LINE_END,
    }
    return Table(
        spark, database, name, columns, partition_by, "csv", options, str(folder)
    )


def register_external_table(table: Table) -> Table:
    """Create a `text_table` over externally written files if it does not exist, and recover its partitions."""
    table.create()
    if table.partition_by:
        table.spark.catalog.recoverPartitions(table.full_name)
    table.spark.catalog.refreshTable(table.full_name)
    return table


def _serialize_field(table: Table, field: StructField) -> Column:
    """Serialize a field to text, failing the write if a string value would not round-trip."""
    value = col(identifier(field.name))
    data_type = field.dataType
    null_marker = table.options["nullValue"]
    if not isinstance(data_type, StringType | VarcharType | CharType):
        return coalesce(value.cast(data_type).cast("string"), lit(null_marker))
    text = value.cast("string")
    is_invalid = (
        text.contains(table.options["sep"])
        | text.contains(LINE_END)
        | text.isin(null_marker, "")
    )
    if not isinstance(data_type, StringType):
        is_invalid |= length(text) > data_type.length
    error_expr = raise_error(
        concat(lit(f"{field.name} of {table.name} cannot hold the text "), quote(text))
    )
    return when(is_invalid, error_expr).otherwise(coalesce(text, lit(null_marker)))


def publish_text(table: Table, df: DataFrame) -> Table:
    """Overwrite all partitions of a `text_table` at once with ``df``, resolving columns by name.

    Files are written to a new version directory under the table's location, and the table is then
    repointed to it. On failure, the previous data remains readable. The write fails if a string is
    too long, is empty, equals the null marker, or contains the separator or line terminator.
    """
    serialized_fields = [
        _serialize_field(table, field)
        for field in table.schema
        if field.name not in table.partition_by
    ]
    partition_columns = [
        col(identifier(name)).cast(table.schema[name].dataType).alias(name)
        for name in table.partition_by
    ]
    lines_df = df.select(
        concat_ws(table.options["sep"], *serialized_fields).alias("_line"),
        *partition_columns,
    )
    versioned_table = VersionedTable(table)
    with versioned_table.staging() as staging_dir:
        writer = lines_df.hint("rebalance", *table.partition_by).write.mode("append")
        writer.partitionBy(*table.partition_by).text(staging_dir, lineSep=LINE_END)
        versioned_table.commit(staging_dir)
    return table
