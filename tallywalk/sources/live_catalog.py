"""Crawl the session's catalog.

Executors cannot query the catalog, so metadata commands are issued concurrently from the driver.
The results are written to the shared directory in chunks of bounded size, and all downstream
processing is distributed.
"""

from __future__ import annotations

import itertools
import time
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallywalk.functions.text import identifier
from tallywalk.session import map_concurrently, using_settings
from tallywalk.sources.crawls import RUN, Crawls, TableSelection
from tallywalk.sources.tables import SCHEMAS, read_table, table_path
from tallywalk.workspace import new_folder, pages

TABLES_PER_CHUNK = 2_000

# Spark truncates wide struct types by default.
UNTRUNCATED_TYPES_CONF = {"spark.sql.debug.maxToStringFields": str(2**31 - 1)}


class UnreadableTableError(RuntimeError):
    """Raised when a table is listed in the catalog but cannot be described."""


def now_ms() -> int:
    return time.time_ns() // 1_000_000


def list_databases(
    spark: SparkSession, selection: TableSelection = TableSelection()
) -> DataFrame:
    """List the selected databases in a column named ``owner``."""
    return spark.sql("SHOW DATABASES").toDF("owner").filter(selection.keeps_database())


def list_tables(
    spark: SparkSession, database: str, selection: TableSelection = TableSelection()
) -> DataFrame:
    """List the selected tables and persistent views in a database."""
    tables_df = spark.sql(f"SHOW TABLES IN {identifier(database)}").toDF(
        "owner", "table_name", "is_temporary"
    )
    return tables_df.filter(~col("is_temporary") & selection.keeps_table())


def crawl_catalog(
    spark: SparkSession,
    selection: TableSelection = TableSelection(),
    *,
    list_columns: bool = False,
    threads: int = 8,
    run_ms: int | None = None,
) -> Crawls:
    """Run ``DESCRIBE FORMATTED`` on each selected table and return the results as a single crawl.

    ``list_columns`` runs an extra command per table to collect the column listing used by the audit
    and similarity jobs. Output is written only to a new working directory.

    Raises:
        UnreadableTableError: for the first table that cannot be described.
    """
    run_ms = now_ms() if run_ms is None else run_ms
    crawl_dir = new_folder(spark, "crawl")
    commands = {"table_descriptions": "DESCRIBE FORMATTED"}
    if list_columns:
        commands["column_listing"] = "SHOW COLUMNS IN"
    databases_df = list_databases(spark, selection)

    def append_rows(name: str, rows: Iterable[tuple]) -> None:
        _to_dataframe(spark, name, [(run_ms, *row) for row in rows]).write.parquet(
            table_path(crawl_dir, name), mode="append"
        )

    written_tables = set()
    with using_settings(spark, UNTRUNCATED_TYPES_CONF):
        for chunk in iter_table_chunks(spark, selection):
            for name, command in commands.items():
                results = map_concurrently(
                    spark, partial(_run_table_command, spark, command), chunk, threads
                )
                append_rows(name, itertools.chain.from_iterable(results))
            append_rows("table_listing", ((*table, False) for table in chunk))
            written_tables = {*commands, "table_listing"}

    def load(name: str) -> DataFrame:
        if name == "db_listing":
            return databases_df.select(lit(run_ms).cast("long").alias(RUN), "owner")
        return (
            read_table(spark, crawl_dir, name)
            if name in written_tables
            else _to_dataframe(spark, name, [])
        )

    return Crawls(load)


def iter_table_chunks(
    spark: SparkSession, selection: TableSelection = TableSelection()
) -> Iterator[list[tuple[str, str]]]:
    """Yield ``(database, table)`` pairs for the selected tables in chunks of up to `TABLES_PER_CHUNK`.

    Each listing is materialized and then paginated, so the Python driver never holds a full listing in memory.
    """

    def iter_names(listing_df: DataFrame) -> Iterator[str]:
        return itertools.chain.from_iterable(pages(listing_df, TABLES_PER_CHUNK))

    tables = (
        (database, table)
        for database in iter_names(list_databases(spark, selection))
        for table in iter_names(
            list_tables(spark, database, selection).select("table_name")
        )
    )
    while chunk := list(itertools.islice(tables, TABLES_PER_CHUNK)):
        yield chunk


def _run_table_command(
    spark: SparkSession, command: str, table: tuple[str, str]
) -> list[tuple]:
    try:
        rows = spark.sql(f"{command} {identifier(*table)}").collect()
    except PySparkException as error:
        raise UnreadableTableError(
            f"Cannot describe {identifier(*table)}: {error}"
        ) from error
    return [(*table, pos, *row) for pos, row in enumerate(rows)]


def _to_dataframe(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[name])
    columns = {field: [row[i] for row in rows] for i, field in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)
