"""Inventories that separate columns from table details by name, for compatibility with existing exports.

Name matching has side effects that `tallywalk.plans.catalog.inventory` avoids: a column called
``Type`` shadows the table's type and gets a second row, ``Partition Provider`` can be mistaken for
the provider, and clustering columns are flagged as partition columns.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    stack,
    struct,
    transform,
    when,
)

from tallywalk.functions.text import remove_spaces
from tallywalk.plans.catalog.descriptions import MISSING_PLACEHOLDER
from tallywalk.plans.catalog.inventory import (
    build_table_inventory,
    build_table_records,
    attributes_with_fallback,
    to_yn_flag,
)
from tallywalk.sinks.managed import Table, create_scratch_database
from tallywalk.sources.crawls import (
    RUN,
    TABLE_KEY,
    Crawls,
    join_by_table,
    iter_run_timestamps,
    materialize_by_run,
)
from tallywalk.workspace import materialize

COLUMN_NAME_KEY = (*TABLE_KEY, "col_name")

# Per attribute: the substring to find in the lowercased label, and whether to remove spaces first.
LABEL_PATTERNS = {
    "table_type": ("type", True),
    "table_provider": ("provider", False),
    "table_properties": ("tableproperties", True),
    "table_location": ("location", False),
    "table_serde_properties": ("serdelibrary", True),
    "table_storage_properties": ("storageproperties", True),
}

COLUMN_LIST_SCHEMA = "column_id bigint, run_ms bigint, owner string, table_name string, column_name string, column_order_id int"


def label_match_conditions() -> dict[str, Column]:
    """Return a predicate per attribute that tests whether a line's label contains its pattern."""
    label = lower("col_name")
    return {
        attribute: (remove_spaces(label) if ignore_spaces else label).contains(pattern)
        for attribute, (pattern, ignore_spaces) in LABEL_PATTERNS.items()
    }


def filter_matching_labels(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``col_name`` matches any attribute's label pattern."""
    return df.filter(reduce(or_, label_match_conditions().values()))


def find_unmatched_lines(
    descriptions_df: DataFrame, column_listing_df: DataFrame
) -> DataFrame:
    """Return the description lines whose name matches none of their table's listed columns."""
    return join_by_table(
        descriptions_df, column_listing_df, "left_anti", COLUMN_NAME_KEY
    )


def extract_first_label_matches(lines_df: DataFrame) -> DataFrame:
    """Return each table's attribute values from the first line with a matching label, or null if none matches."""
    first_matches = (
        min_by("data_type", when(is_match, col("pos"))).alias(name)
        for name, is_match in label_match_conditions().items()
    )
    return lines_df.groupBy(*TABLE_KEY).agg(*first_matches)


def extract_attributes_by_pattern(crawls: Crawls) -> DataFrame:
    """Build the table inventory by substring matching on labels. Only lines that match a pattern are shuffled."""
    lines_df = find_unmatched_lines(
        filter_matching_labels(crawls.table_descriptions),
        filter_matching_labels(crawls.column_listing),
    )
    has_columns_df = (
        crawls.column_listing.select(*TABLE_KEY)
        .distinct()
        .withColumn("has_columns", lit(True))
    )
    values = {name: coalesce(name, lit(MISSING_PLACEHOLDER)) for name in LABEL_PATTERNS}
    tables_df = join_by_table(crawls.listed_tables(), has_columns_df, "left")
    attributes = attributes_with_fallback(values, col("has_columns"))
    return join_by_table(
        tables_df, extract_first_label_matches(lines_df), "left"
    ).select(*TABLE_KEY, *attributes)


def find_attribute_differences(crawls: Crawls) -> DataFrame:
    """Return one row per table and attribute where name matching and section parsing give different values."""

    def nest_attributes(inventory_df: DataFrame, struct_name: str) -> DataFrame:
        return inventory_df.select(
            *TABLE_KEY, struct(*LABEL_PATTERNS).alias(struct_name)
        )

    by_section_df = build_table_inventory(
        build_table_records(crawls.listed_tables(), crawls.table_descriptions)
    )
    joined_df = join_by_table(
        nest_attributes(extract_attributes_by_pattern(crawls), "by_name"),
        nest_attributes(by_section_df, "by_section"),
    )
    values = (
        (lit(name), col("by_name")[name], col("by_section")[name])
        for name in LABEL_PATTERNS
    )
    unpivoted = stack(lit(len(LABEL_PATTERNS)), *chain.from_iterable(values)).alias(
        "attribute", "by_name", "by_section"
    )
    return joined_df.select(*TABLE_KEY, unpivoted).filter(
        col("by_name") != col("by_section")
    )


def build_column_inventory_by_name(crawls: Crawls) -> DataFrame:
    """Build the column inventory by name, treating columns with repeated description lines as partition columns.

    Each side is shuffled only once, to aggregate it per table; names are then matched within each table.
    """
    line_struct = struct("pos", "col_name", "data_type", "comment")
    table_lines_df = crawls.table_descriptions.groupBy(*TABLE_KEY).agg(
        collect_set(line_struct).alias("lines")
    )
    null_number = lit(None).cast("int").alias("number")
    null_line = lit(None).alias("line")
    entries = concat(
        transform(
            "names",
            lambda name, i: struct(
                name.alias("column_name"), (i + 1).alias("number"), null_line
            ),
        ),
        transform(
            "lines",
            lambda line: struct(
                line["col_name"].alias("column_name"), null_number, line.alias("line")
            ),
        ),
    )
    return (
        join_by_table(crawls.listed_names(), table_lines_df)
        .select(*TABLE_KEY, inline(entries))
        .withColumn(
            "numbers",
            collect_list("number").over(Window.partitionBy(*TABLE_KEY, "column_name")),
        )
        .filter(col("line").isNotNull())
        .select(
            *TABLE_KEY,
            "column_name",
            explode("numbers").alias("column_order_id"),
            "line.data_type",
            "line.comment",
        )
        .groupBy(*TABLE_KEY, "column_name", "column_order_id", "data_type", "comment")
        .agg(
            to_yn_flag(count("*") > 1).alias("partition_column_ind"),
            count("*").alias("n_lines"),
        )
    )


def with_column_ids(columns_df: DataFrame, first_id: int = 1) -> DataFrame:
    """Sort the numbered columns and prepend a ``column_id`` that is unique and increasing, but not consecutive.

    The sort is a total order, so a retried task assigns the same IDs.
    """
    sorted_df = columns_df.orderBy(*TABLE_KEY, "column_order_id")
    return sorted_df.select(
        (monotonically_increasing_id() + first_id).alias("column_id"), "*"
    )


def append_column_lists(target_table: Table, crawls: Crawls) -> None:
    """Append the numbered columns of each run not yet in the target table, assigning new IDs."""
    new_columns_df = materialize_by_run(
        crawls.listed_columns().join(
            target_table.read().select(RUN).distinct(), RUN, "left_anti"
        )
    )
    max_id = target_table.read().agg(F.max("column_id")).first()[0] or 0
    for run_ms in iter_run_timestamps(new_columns_df):
        batch_df = materialize(
            with_column_ids(new_columns_df.filter(col(RUN) == run_ms), max_id + 1)
        )
        target_table.append(batch_df)
        max_id = batch_df.agg(F.max("column_id")).first()[0]


def table_attributes_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each table attribute from the first non-column line whose label contains its pattern."""
    return extract_attributes_by_pattern(Crawls.read(spark, data_dir))


def inventory_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute values that change when migrating from name matching to the section-based inventory."""
    return find_attribute_differences(Crawls.read(spark, data_dir))


def columns_by_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match listed columns to description lines of the same name, in any section."""
    return build_column_inventory_by_name(Crawls.read(spark, data_dir))


def column_list_sorted_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the column list table, append each crawl's numbered columns in sorted order, and read it back."""
    target_table = Table(
        spark,
        create_scratch_database(spark, "inventory"),
        "column_list",
        COLUMN_LIST_SCHEMA,
    ).reset()
    append_column_lists(target_table, Crawls.read(spark, data_dir))
    return target_table.read()
