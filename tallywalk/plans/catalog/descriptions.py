"""Turn the lines of ``DESCRIBE FORMATTED`` into one record per table.

A description lists the columns, and then sections that each start with a header. Lines are
classified by the section they stand in and never by their name, so a column called ``Type`` is
just a column.

A description is as long as its table is wide, however large the catalog or the database. Its
lines are therefore gathered into arrays, which drops repeated rows before the one shuffle that
the jobs need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tallywalk.sources.crawls import TABLE_KEY
from tallywalk.sources.tables import read_table

# Literal markers in DESCRIBE FORMATTED output.
HEADER_PREFIX = "# "
FILLER_NAMES = ("", "# col_name")
PARTITION_HEADER = "# Partition Information"
DETAIL_HEADER = "# Detailed Table Information"

COLUMN_SECTION = "Columns"
MISSING_PLACEHOLDER = "NA"
FIRST_POSITION = -(2**31)
LAST_POSITION = 2**31 - 1


def read_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "table_descriptions")


def is_header() -> Column:
    """Match section headers. An empty type distinguishes them from columns with the same name prefix."""
    return col("col_name").startswith(HEADER_PREFIX) & (col("data_type") == "")


def group_description_lines(
    lines_df: DataFrame, comments: bool = False, extra: Sequence[Column] = ()
) -> DataFrame:
    """Collect each description's distinct ``headers`` and non-filler content ``lines`` into unordered arrays."""
    fields = ["pos", "col_name", "data_type", *(["comment"] if comments else [])]
    is_content = ~is_header() & ~col("col_name").isin(*FILLER_NAMES)
    return lines_df.groupBy(*TABLE_KEY).agg(
        collect_set(when(is_header(), struct("pos", "col_name"))).alias("headers"),
        collect_set(when(is_content, struct(*fields))).alias("lines"),
        *extra,
    )


def _preceding_header(pos: Column) -> Column:
    return array_max(F.filter("headers", lambda header: header["pos"] < pos))


def with_sections(grouped_df: DataFrame) -> DataFrame:
    """Add ``columns``, ``partitions`` and ``details`` arrays to the grouped lines, each sorted by position."""
    first_header_pos = coalesce(
        array_min("headers.pos").cast("long"), lit(LAST_POSITION + 1)
    )

    def get_section_lines(header: str) -> Column:
        def is_in_section(line: Column) -> Column:
            return (line["pos"] > first_header_pos) & (
                _preceding_header(line["pos"])["col_name"] == header
            )

        return sort_array(F.filter("lines", is_in_section))

    sections = {
        "columns": sort_array(
            F.filter("lines", lambda line: line["pos"] < first_header_pos)
        ),
        "partitions": get_section_lines(PARTITION_HEADER),
        "details": get_section_lines(DETAIL_HEADER),
    }
    return grouped_df.withColumns(sections)


def parse_descriptions(lines_df: DataFrame, comments: bool = False) -> DataFrame:
    """Return one record per description. Comments can be long, so they are omitted unless ``comments`` is set."""
    return with_sections(group_description_lines(lines_df, comments)).drop(
        "headers", "lines"
    )


def parse_description_details(lines_df: DataFrame, *labels: str) -> DataFrame:
    """Like `parse_descriptions`, but keep only ``details`` with these labels. Other lines are filtered at the scan."""
    return parse_descriptions(
        lines_df.filter(is_header() | col("col_name").isin(*labels))
    ).drop("columns", "partitions")


def detail_value(label: str) -> Column:
    """Return the value of the first detail line that exactly matches ``label``, or null if there is none."""
    return get(F.filter("details", lambda line: line["col_name"] == label), 0)[
        "data_type"
    ]


def detail_or_missing(label: str) -> Column:
    return coalesce(detail_value(label), lit(MISSING_PLACEHOLDER))


def section_size(section: str) -> Column:
    """Return the number of lines in a section, or 0 if it is null, as when an outer join finds no description."""
    return coalesce(array_size(section), lit(0)).cast("long")


def is_view() -> Column:
    return detail_value("Type").eqNullSafe("VIEW")


def lowercase_column_names() -> Column:
    """Return the names in ``columns`` in lowercase."""
    return transform("columns.col_name", lambda name: lower(name))


def deduplicate_columns_by_name() -> Column:
    """Deduplicate the ``columns`` array by name, keeping the first occurrence."""
    columns = col("columns")
    sorted_by_name = sort_array(
        transform(columns, lambda line: struct(line["col_name"], line.alias("line")))
    )
    first_occurrences = zip_with(
        sorted_by_name,
        array_prepend(sorted_by_name, lit(None)),
        lambda current, previous: when(
            ~current["col_name"].eqNullSafe(previous["col_name"]), current["line"]
        ),
    )
    has_duplicates = size(array_distinct(columns["col_name"])) < size(columns)
    return when(has_duplicates, sort_array(array_compact(first_occurrences))).otherwise(
        columns
    )


def explode_columns(
    records_df: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Explode ``columns`` into one row each, with a 1-based ``column_order_id`` and any ``passthrough_cols``."""
    projected_df = records_df.select(*TABLE_KEY, *passthrough_cols, "columns")
    parent_cols = projected_df.columns[:-1]
    exploded_df = projected_df.select(
        *parent_cols, posexplode("columns").alias("index", "line")
    )
    return exploded_df.select(
        *parent_cols, (col("index") + 1).alias("column_order_id"), "line.*"
    )


def assign_line_sections(lines_df: DataFrame) -> DataFrame:
    """Label each line with its ``section`` and its position ``seq`` within it, dropping headers and filler."""
    headers = col("headers")
    start_pos = col("header.pos")
    end_pos = col("end")
    implicit_header = struct(
        lit(FIRST_POSITION).alias("pos"),
        lit(HEADER_PREFIX + COLUMN_SECTION).alias("col_name"),
    )
    section_lines = F.filter(
        "lines",
        lambda line: (line["pos"] >= start_pos)
        & (end_pos.isNull() | (line["pos"] < end_pos)),
    )
    section_name = substr(col("header.col_name"), lit(len(HEADER_PREFIX) + 1))
    return (
        group_description_lines(lines_df, comments=True)
        .withColumn("headers", sort_array(array_prepend(headers, implicit_header)))
        .select("*", posexplode(headers).alias("header_no", "header"))
        .withColumn("end", get(headers, col("header_no") + 1)["pos"])
        .select(
            *TABLE_KEY,
            section_name.alias("section"),
            sort_array(section_lines).alias("members"),
        )
        .select(*TABLE_KEY, "section", posexplode("members").alias("index", "line"))
        .withColumn("seq", col("index") + 1)
        .select(
            *TABLE_KEY,
            "line.pos",
            "section",
            "seq",
            "line.col_name",
            "line.data_type",
            "line.comment",
        )
    )


def description_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the saved descriptions with each line labelled by section."""
    return assign_line_sections(read_descriptions(spark, data_dir))
