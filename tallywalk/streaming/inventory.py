"""Current table inventory, updated incrementally from a stream of table description lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_union,
    coalesce,
    collect_set,
    concat,
    first,
    inline_outer,
    lit,
    max_by,
    transform,
)

from tallywalk.plans.catalog.descriptions import (
    group_description_lines,
    section_size,
    with_sections,
)
from tallywalk.plans.catalog.inventory import attribute_columns
from tallywalk.sinks.keyed_table import KeyedTable
from tallywalk.sources.crawls import RUN, TABLE_KEY
from tallywalk.sources.tables import stream_table
from tallywalk.streaming.upkeep import IncrementalJob
from tallywalk.workspace import new_folder

TABLE_NAME_KEY = ("owner", "table_name")


class CurrentInventory(IncrementalJob):
    """Maintains each table's metadata as of its latest crawl run.

    A description can span batches, and a late-arriving header changes how the lines after it are
    parsed. The lines of the latest description are therefore stored with the row derived from them.
    """

    @property
    def tables(self) -> KeyedTable:
        schema = (
            "owner string, table_name string, first_run_ms bigint, last_run_ms bigint, n_runs bigint, "
            "n_columns bigint, table_type string, table_provider string, table_location string, "
            "runs array<bigint>, description array<struct<pos: int, col_name: string, data_type: string>>"
        )
        return self.table("tables", TABLE_NAME_KEY, schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        existing_rows = self.tables.matching(batch).withColumnRenamed(
            "last_run_ms", RUN
        )
        existing_lines = existing_rows.select(
            *TABLE_KEY, "runs", inline_outer("description")
        )
        lines = batch.unionByName(existing_lines, allowMissingColumns=True)
        known_runs = first("runs", ignorenulls=True)
        latest_descriptions = (
            group_description_lines(lines, extra=[known_runs.alias("runs")])
            .groupBy(*TABLE_NAME_KEY)
            .agg(
                array_union(collect_set(RUN), coalesce(known_runs, array())).alias(
                    "runs"
                ),
                max_by("headers", RUN).alias("headers"),
                max_by("lines", RUN).alias("lines"),
            )
        )
        header_lines = transform(
            "headers", lambda header: header.withField("data_type", lit(""))
        )
        updates = with_sections(latest_descriptions).select(
            *TABLE_NAME_KEY,
            array_min("runs").alias("first_run_ms"),
            array_max("runs").alias("last_run_ms"),
            section_size("runs").alias("n_runs"),
            section_size("columns").alias("n_columns"),
            *attribute_columns("table_type", "table_provider", "table_location"),
            "runs",
            concat(header_lines, "lines").alias("description"),
        )
        self.tables.commit(batch_id, updates)

    def result(self) -> DataFrame:
        return self.tables.read().drop("runs", "description")


def stream_catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metadata for every table that appears in the stream of description lines."""
    job = CurrentInventory(spark, new_folder(spark, "streamed_inventory"))
    return job.catch_up(stream_table(spark, data_dir, "table_descriptions"))
