"""Individual steps of the inventory job, each exposed as a standalone job.

Use them to debug the output for a table or column, from the listing through to the export.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, lower

from tallywalk.functions.text import remove_spaces
from tallywalk.plans.catalog.descriptions import (
    explode_columns,
    parse_descriptions,
    detail_or_missing,
    section_size,
    read_descriptions,
)
from tallywalk.plans.catalog.export import INTAKE_SELECTION, export_and_read_back
from tallywalk.plans.catalog.inventory import (
    ALL_TABLES,
    ATTRIBUTE_LABELS,
    build_column_inventory,
    build_table_inventory,
    build_table_records,
    to_yn_flag,
)
from tallywalk.plans.catalog.name_matching import (
    COLUMN_NAME_KEY,
    extract_first_label_matches,
    filter_matching_labels,
    find_unmatched_lines,
    with_column_ids,
)
from tallywalk.sinks.csv_files import read_export, write_export
from tallywalk.sinks.managed import Table, create_scratch_database
from tallywalk.sinks.versions import VersionedTable
from tallywalk.sources.crawls import (
    CRAWL_TABLES,
    RUN,
    TABLE_KEY,
    Crawls,
    TableSelection,
    join_by_table,
)
from tallywalk.workspace import new_folder

TABLE_LIST_SCHEMA = "run_ms bigint, owner string, table_name string"


def visited_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the databases that each crawl visited."""
    return Crawls.read(spark, data_dir).databases()


def listing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's deduplicated table listing, including temporary views."""
    return Crawls.read(spark, data_dir).table_listing.distinct()


def persistent_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table listing, excluding temporary views."""
    return Crawls.read(spark, data_dir).listed_tables()


def tables_of_database(
    spark: SparkSession, data_dir: str, database: str = INTAKE_SELECTION.database
) -> DataFrame:
    """Return the listed tables that match the database filter."""
    return (
        Crawls.read(spark, data_dir)
        .selected(TableSelection(database=database))
        .listed_tables()
    )


def tables_by_initial(
    spark: SparkSession, data_dir: str, initials: str = INTAKE_SELECTION.initials
) -> DataFrame:
    """Return the listed tables whose first character matches the ``initials`` filter."""
    return (
        Crawls.read(spark, data_dir)
        .selected(TableSelection(initials=initials))
        .listed_tables()
    )


def column_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's deduplicated column listing, with the saved positions."""
    return Crawls.read(spark, data_dir).column_listing.distinct()


def listed_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated description lines of the listed tables."""
    crawls = Crawls.read(spark, data_dir)
    return join_by_table(
        crawls.table_descriptions.distinct(), crawls.listed_tables(), "left_semi"
    )


def saved_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each crawl saved in each of its four tables."""
    crawls = Crawls.read(spark, data_dir)
    tagged_dfs = (
        crawls.load(name).select(RUN, lit(name).alias("saved_table"))
        for name in CRAWL_TABLES
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(RUN, "saved_table")
        .agg(count("*").alias("n_rows"))
    )


def crawled_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the databases and tables, with the object type in a ``kind`` column."""
    crawls = Crawls.read(spark, data_dir)
    tables_df = crawls.listed_tables().withColumn("kind", lit("table"))
    return tables_df.unionByName(
        crawls.databases().withColumn("kind", lit("database")), allowMissingColumns=True
    )


def column_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed columns with consecutive, 1-based ordinal positions."""
    return Crawls.read(spark, data_dir).listed_columns()


def column_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed columns with generated IDs that are unique across all crawls."""
    return with_column_ids(column_positions(spark, data_dir))


def lines_with_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join description lines to listed columns by name to add each column's ordinal position."""
    lines_df = read_descriptions(spark, data_dir).distinct()
    joined_df = join_by_table(
        lines_df, column_positions(spark, data_dir), "left", COLUMN_NAME_KEY
    )
    return joined_df.select(*lines_df.columns, "column_order_id")


def lines_naming_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description lines that name matching classifies as columns."""
    return lines_with_positions(spark, data_dir).filter(
        col("column_order_id").isNotNull()
    )


def lines_naming_no_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-column description lines, which name matching searches for attributes."""
    crawls = Crawls.read(spark, data_dir)
    lines_df = crawls.table_descriptions
    return find_unmatched_lines(lines_df.distinct(), crawls.column_listing).select(
        *lines_df.columns
    )


def line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines with the same name, type and comment in each description."""
    grouped_lines = read_descriptions(spark, data_dir).groupBy(
        *COLUMN_NAME_KEY, "data_type", "comment"
    )
    return grouped_lines.agg(count_distinct("pos").alias("n_lines"))


def repeated_line_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag lines repeated within a description with ``Y``. Name matching treats these as partition columns."""
    return (
        line_counts(spark, data_dir)
        .withColumn("is_repeated", to_yn_flag(col("n_lines") > 1))
        .drop("n_lines")
    )


def lower_cased_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct description label with its lowercase form."""
    labels_df = read_descriptions(spark, data_dir).select("col_name").distinct()
    return labels_df.withColumn("lower_label", lower("col_name"))


def compact_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct label with its lowercase, space-free form, which most label patterns match against."""
    labels_df = lower_cased_labels(spark, data_dir)
    return labels_df.select(
        "col_name", remove_spaces(col("lower_label")).alias("compact_label")
    )


def lines_matching_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description lines whose name contains one of the label patterns."""
    return filter_matching_labels(read_descriptions(spark, data_dir)).distinct()


def first_matching_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's first match for each label pattern, without excluding column lines."""
    return extract_first_label_matches(
        filter_matching_labels(read_descriptions(spark, data_dir))
    )


def described_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the six attributes from every description that has details, including those of unlisted tables."""
    records_df = parse_descriptions(read_descriptions(spark, data_dir)).filter(
        section_size("details") > 0
    )
    return records_df.select(
        *TABLE_KEY,
        *(
            detail_or_missing(label).alias(name)
            for name, label in ATTRIBUTE_LABELS.items()
        ),
    )


def columnless_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory's placeholder rows for listed tables without columns."""
    crawls = Crawls.read(spark, data_dir)
    records_df = build_table_records(crawls.listed_tables(), crawls.table_descriptions)
    return build_table_inventory(records_df.filter(section_size("columns") == 0))


def partition_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every described column, flagged ``Y`` if it also appears in the partition section."""
    return build_column_inventory(
        parse_descriptions(read_descriptions(spark, data_dir), comments=True)
    ).drop("data_type", "comment")


def uncommented_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the described columns whose comment is null."""
    columns_df = explode_columns(
        parse_descriptions(read_descriptions(spark, data_dir), comments=True)
    )
    return columns_df.filter(col("comment").isNull()).select(
        *TABLE_KEY, "column_order_id", "col_name", "data_type"
    )


def _table_list(spark: SparkSession) -> Table:
    return Table(
        spark,
        create_scratch_database(spark, "inventory"),
        "table_list",
        TABLE_LIST_SCHEMA,
    )


def newest_table_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored table list with the latest crawl's listing, using a staged write and swap."""
    crawls = Crawls.read(spark, data_dir)
    latest_run_ms = crawls.table_listing.agg(F.max(RUN)).first()[0]
    return (
        VersionedTable(_table_list(spark))
        .replace(crawls.of_run(latest_run_ms).listed_tables())
        .read()
    )


def sorted_table_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the listed tables in sorted order, so that lookups by name can skip most of the files."""
    return (
        _table_list(spark)
        .create()
        .append(persistent_tables(spark, data_dir).orderBy(*TABLE_KEY))
        .read()
    )


def stored_database_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crawled databases to a catalog table and read it back by name."""
    target_table = Table(
        spark,
        create_scratch_database(spark, "inventory"),
        "database_list",
        "run_ms bigint, owner string",
    )
    return target_table.create().append(visited_databases(spark, data_dir)).read()


def exported_table_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listed tables as one sorted CSV file with a header, and read it back."""
    export_dir = new_folder(spark, "table_list")
    write_export(persistent_tables(spark, data_dir), export_dir, TABLE_KEY)
    return read_export(spark, export_dir, TABLE_LIST_SCHEMA)


def exported_table_inventories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each crawl's table inventory to a directory named by its start time, and read all exports back."""
    return export_and_read_back(
        Crawls.read(spark, data_dir), ALL_TABLES, new_folder(spark, "exports")
    )
