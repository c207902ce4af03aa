"""Column history and current inventory tables, updated incrementally one crawl at a time.

Each crawl is committed as one `KeyedTable` step, identified by its start time. Commits are
therefore atomic and idempotent: reapplying a crawl, or applying an older one, is a no-op.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, stack, struct, when

from tallywalk.plans.catalog.descriptions import (
    explode_columns,
    parse_descriptions,
    deduplicate_columns_by_name,
    section_size,
    read_descriptions,
)
from tallywalk.plans.catalog.inventory import attribute_columns, build_table_records
from tallywalk.sinks.keyed_table import KeyedTable
from tallywalk.sources.crawls import (
    RUN,
    TABLE_KEY,
    Crawls,
    join_by_table,
    iter_run_timestamps,
    materialize_by_run,
)
from tallywalk.workspace import new_folder

COLUMN_KEY = ("owner", "table_name", "column_name")
HISTORY_SCHEMA = (
    "owner string, table_name string, column_name string, version int, "
    "data_type string, comment string, valid_from_ms bigint, valid_to_ms bigint"
)
CURRENT_INVENTORY_SCHEMA = "owner string, table_name string, run_ms bigint, table_type string, table_location string, n_columns bigint"


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the SCD Type 2 column history table. Open versions have a null ``valid_to_ms``."""
    return KeyedTable(spark, path, [*COLUMN_KEY, "version"], HISTORY_SCHEMA)


def current_inventory_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the current inventory, which holds each table as of the latest run that crawled its database."""
    return KeyedTable(spark, path, ["owner", "table_name"], CURRENT_INVENTORY_SCHEMA)


def _is_new_run(table: KeyedTable) -> Column:
    last_run_ms = table.last_step()
    return lit(True) if last_run_ms is None else col(RUN) > last_run_ms


def _compute_version_changes(
    history_df: DataFrame, snapshot_df: DataFrame, run_ms: int
) -> DataFrame:
    """Return the rows to upsert for ``snapshot_df``: versions closed at ``run_ms`` and newly opened versions."""
    definition = struct("data_type", "comment")
    is_stored = col("version").isNotNull()
    is_open = is_stored & col("valid_to_ms").isNull()
    changed_df = (
        history_df.unionByName(snapshot_df, allowMissingColumns=True)
        .groupBy(*COLUMN_KEY)
        .agg(
            coalesce(F.max("version"), lit(0)).alias("last_version"),
            F.max(when(is_open, col("valid_from_ms"))).alias("open_since"),
            F.max(when(is_open, definition)).alias("was"),
            F.max(when(~is_stored, definition)).alias("now"),
        )
        .filter(~col("was").eqNullSafe(col("now")))
    )
    effective_ms = lit(run_ms).cast("long")
    null_valid_to = lit(None).cast("long")
    closed_version = (col("last_version"), col("was"), col("open_since"), effective_ms)
    new_version = (col("last_version") + 1, col("now"), effective_ms, null_valid_to)
    versions = stack(lit(2), *closed_version, *new_version).alias(
        "version", "declared", "valid_from_ms", "valid_to_ms"
    )
    return (
        changed_df.select(*COLUMN_KEY, versions)
        .filter(col("declared").isNotNull())
        .select("*", "declared.*")
    )


def merge_column_history(history: KeyedTable, descriptions_df: DataFrame) -> None:
    """Merge each new run, closing versions of changed or missing columns and opening versions for changed or new ones."""
    records_df = parse_descriptions(
        descriptions_df.filter(_is_new_run(history)), comments=True
    )
    records_df = materialize_by_run(
        records_df.select(*TABLE_KEY, deduplicate_columns_by_name().alias("columns"))
    )
    columns_df = explode_columns(records_df).withColumnRenamed(
        "col_name", "column_name"
    )
    for run_ms in iter_run_timestamps(records_df):
        snapshot_df = columns_df.filter(col(RUN) == run_ms).select(
            *COLUMN_KEY, "data_type", "comment"
        )
        history.commit(
            run_ms, _compute_version_changes(history.read(), snapshot_df, run_ms)
        )


def columns_as_of(history_df: DataFrame, time_ms: int) -> DataFrame:
    """Return the column versions from the latest crawl at or before ``time_ms``."""
    valid_to = col("valid_to_ms")
    return history_df.filter(
        (col("valid_from_ms") <= time_ms) & (valid_to.isNull() | (valid_to > time_ms))
    )


def upsert_inventory(inventory: KeyedTable, crawls: Crawls) -> None:
    """Upsert each new run's tables and delete dropped ones. Databases the run did not crawl are left unchanged."""
    is_new_run = _is_new_run(inventory)
    join_keys = list(inventory.key)
    records_df = build_table_records(
        crawls.visited_tables(), crawls.table_descriptions
    ).filter(is_new_run)
    tables_df = materialize_by_run(
        records_df.select(
            *TABLE_KEY,
            *attribute_columns("table_type", "table_location"),
            section_size("columns").alias("n_columns"),
        )
    )
    databases_df = materialize_by_run(crawls.databases().filter(is_new_run))
    for run_ms in iter_run_timestamps(databases_df):
        run_filter = col(RUN) == run_ms
        existing_df = inventory.read().join(
            databases_df.filter(run_filter), "owner", "left_semi"
        )
        dropped_df = join_by_table(
            existing_df, tables_df.filter(run_filter), "left_anti", join_keys
        )
        inventory.commit(run_ms, tables_df.filter(run_filter), deletes=dropped_df)


def column_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return every version of every column, with its validity interval."""
    history = history_table(spark, new_folder(spark, "column_history"))
    merge_column_history(history, read_descriptions(spark, data_dir))
    return history.read()


def inventory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the current inventory from crawls that each cover a subset of the databases."""
    inventory = current_inventory_table(spark, new_folder(spark, "current_inventory"))
    upsert_inventory(inventory, Crawls.read(spark, data_dir))
    return inventory.read()
