"""Build the ``all_tables`` (one row per table or view) and ``all_table_columns`` inventories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    nullif,
    split,
    substring,
    when,
)

from tallywalk.operators.joins import null_safe_join
from tallywalk.plans.catalog.descriptions import (
    MISSING_PLACEHOLDER,
    explode_columns,
    parse_descriptions,
    detail_or_missing,
    is_view,
    section_size,
)
from tallywalk.sinks.managed import Table, create_scratch_database
from tallywalk.sinks.versions import VersionedTable
from tallywalk.sources.crawls import (
    DATABASE_KEY,
    NO_FILTER,
    RUN,
    TABLE_KEY,
    Crawls,
    join_by_table,
)
from tallywalk.sources.tables import read_table

# Published output format: the source label of each attribute, the type assigned to tables without
# columns, and the two schemas. ``table_serde_properties`` holds the name of the SerDe class.
ATTRIBUTE_LABELS = {
    "table_type": "Type",
    "table_provider": "Provider",
    "table_properties": "Table Properties",
    "table_location": "Location",
    "table_serde_properties": "Serde Library",
    "table_storage_properties": "Storage Properties",
}
COLUMNLESS_TYPE = "XML"
ALL_TABLES = "all_tables"
ALL_TABLE_COLUMNS = "all_table_columns"
INVENTORY_SCHEMAS = {
    ALL_TABLES: "owner string, table_name string, "
    + ", ".join(f"{name} string" for name in ATTRIBUTE_LABELS),
    ALL_TABLE_COLUMNS: (
        "owner string, table_name string, column_name string, column_order_id int, "
        "data_type string, comment string, partition_column_ind varchar(1)"
    ),
}


def attributes_with_fallback(
    values: Mapping[str, Column], has_columns: Column
) -> list[Column]:
    """Alias each attribute by its name, falling back to placeholders for tables without columns."""
    return [
        when(has_columns, value)
        .otherwise(COLUMNLESS_TYPE if name == "table_type" else MISSING_PLACEHOLDER)
        .alias(name)
        for name, value in values.items()
    ]


def attribute_columns(*names: str) -> list[Column]:
    """Return column expressions for the named attributes of a record, defaulting to all six."""
    values = {
        name: detail_or_missing(ATTRIBUTE_LABELS[name])
        for name in names or ATTRIBUTE_LABELS
    }
    return attributes_with_fallback(values, section_size("columns") > 0)


def to_yn_flag(condition: Column) -> Column:
    return when(condition, "Y").otherwise("N")


def build_table_records(
    tables_df: DataFrame, descriptions_df: DataFrame, comments: bool = False
) -> DataFrame:
    """Left join ``tables_df`` to the parsed descriptions. Tables without a description get null arrays."""
    return join_by_table(
        tables_df, parse_descriptions(descriptions_df, comments), "left"
    )


def build_table_inventory(records_df: DataFrame) -> DataFrame:
    """Return one ``all_tables`` row per record, with the run timestamp as the first column."""
    return records_df.select(*TABLE_KEY, *attribute_columns())


def build_column_inventory(records_df: DataFrame) -> DataFrame:
    """Explode records parsed with comments into one row per column, flagging those in the partition section."""
    return explode_columns(
        records_df, col("partitions.col_name").alias("partition_names")
    ).select(
        *TABLE_KEY,
        col("col_name").alias("column_name"),
        "column_order_id",
        "data_type",
        "comment",
        to_yn_flag(array_contains("partition_names", col("col_name"))).alias(
            "partition_column_ind"
        ),
    )


def overwrite_inventory_table(df: DataFrame, database: str, name: str) -> Table:
    """Overwrite the inventory table ``name`` with rows from any number of runs. A failure leaves it unchanged."""
    table = Table(
        df.sparkSession, database, name, f"{RUN} bigint, {INVENTORY_SCHEMAS[name]}"
    )
    return VersionedTable(table).replace(df)


def summarize_databases(crawls: Crawls) -> DataFrame:
    """Count tables, views and columns for every crawled database, including empty ones."""
    n_columns = col("n_columns")
    is_table = col("n_columns").isNotNull()
    tables_df = build_table_records(
        crawls.listed_tables(), crawls.table_descriptions
    ).select(
        *DATABASE_KEY,
        section_size("columns").alias("n_columns"),
        is_view().alias("is_view"),
        (section_size("partitions") > 0).alias("is_partitioned"),
    )
    return (
        tables_df.unionByName(
            crawls.db_listing.withColumn("is_visited", lit(True)),
            allowMissingColumns=True,
        )
        .groupBy(*DATABASE_KEY)
        .agg(
            bool_or("is_visited").alias("is_visited"),
            count_if(is_table).alias("n_tables"),
            count_if("is_view").alias("n_views"),
            count_if("is_partitioned").alias("n_partitioned"),
            count_if(n_columns == 0).alias("n_columnless"),
            coalesce(F.sum(n_columns), lit(0)).alias("n_columns"),
            coalesce(F.max(n_columns), lit(0)).alias("max_columns"),
        )
        .filter("is_visited")
        .drop("is_visited")
    )


def count_selections(crawls: Crawls, requests_df: DataFrame) -> DataFrame:
    """Count the databases and tables that each request's filters select in each run.

    The catalog is pre-aggregated by run, database and table initial, with null as a wildcard.
    Each request then joins to a few aggregate rows, regardless of how many tables it selects.
    """
    group_keys = [*DATABASE_KEY, "initial"]
    initial = col("initial")
    table_counts_df = (
        crawls.visited_tables()
        .withColumn("initial", substring("table_name", 1, 1))
        .groupingSets([group_keys, DATABASE_KEY, [RUN, "initial"], [RUN]], *group_keys)
        .agg(count("*").alias("n_tables"))
        .filter(~initial.eqNullSafe(""))
    )
    grouped_databases = crawls.databases().groupingSets(
        [DATABASE_KEY, [RUN]], *DATABASE_KEY
    )
    database_counts_df = grouped_databases.agg(count("*").alias("n_databases"))

    requested_initials = split(coalesce("table_initials", lit(NO_FILTER)), ",")
    request_keys_df = (
        requests_df.withColumn("owner", nullif("db_name", lit(NO_FILTER)))
        .withColumn(
            "initial",
            explode_outer(
                when(
                    requested_initials[0] != NO_FILTER,
                    array_distinct(requested_initials),
                )
            ),
        )
        .withColumn(RUN, explode(crawls.db_listing.agg(collect_set(RUN)).scalar()))
    )
    request_counts_df = null_safe_join(
        request_keys_df, table_counts_df, group_keys, "left"
    )
    return (
        null_safe_join(request_counts_df, database_counts_df, DATABASE_KEY, "left")
        .groupBy("request_id", RUN)
        .agg(
            coalesce(F.max("n_databases"), lit(0)).alias("n_databases"),
            coalesce(F.sum("n_tables"), lit(0)).alias("n_tables"),
        )
    )


def catalog_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the table inventory of every crawl."""
    crawls = Crawls.read(spark, data_dir)
    inventory_df = build_table_inventory(
        build_table_records(crawls.listed_tables(), crawls.table_descriptions)
    )
    return overwrite_inventory_table(
        inventory_df, create_scratch_database(spark, "inventory"), ALL_TABLES
    ).read()


def catalog_all_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the column inventory of every crawl."""
    crawls = Crawls.read(spark, data_dir)
    inventory_df = build_column_inventory(
        build_table_records(
            crawls.listed_tables(), crawls.table_descriptions, comments=True
        )
    )
    return overwrite_inventory_table(
        inventory_df, create_scratch_database(spark, "inventory"), ALL_TABLE_COLUMNS
    ).read()


def database_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table, view and column counts for every database in every crawl."""
    return summarize_databases(Crawls.read(spark, data_dir))


def catalog_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how many databases and tables each recorded request selects, without exporting anything."""
    return count_selections(
        Crawls.read(spark, data_dir), read_table(spark, data_dir, "inventory_requests")
    )
