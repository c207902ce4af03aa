"""Load any delimited feed into a typed table, quarantine invalid records, and report data quality per column."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    size,
    unix_micros,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField, TimestampType

from tallywalk.functions.text import identifier
from tallywalk.sinks.managed import Table
from tallywalk.sinks.partitions import PartitionedTables
from tallywalk.sources import series_files, transaction_files
from tallywalk.sources.delimited import FeedFormat, Quoting, read_records
from tallywalk.sources.text_lines import file_id, list_files, with_line_numbers
from tallywalk.workspace import pages

LOAD_COLUMN = "load_no"
FILES_PER_LOAD = 10_000
QUARANTINE_SCHEMA = "file_id string, line_no bigint, line string, problem string, unreadable array<string>"
FILE_MANIFEST_SCHEMA = "file_id string, n_bytes bigint"

SERIES_FEED = FeedFormat(
    series_files.FILE_SCHEMA,
    series_files.SEPARATOR,
    quoting=Quoting.ENCLOSING,
    date_format=series_files.DATE_FORMAT,
)
TRANSACTION_FEED = FeedFormat(
    transaction_files.TRANSACTION_SCHEMA,
    "\t",
    header=False,
    quoting=Quoting.NONE,
    null_marker=r"\N",
    skip_blank=False,
    line_end="\n",
)


def _to_canonical_string(field: StructField) -> Column:
    """Cast a column to strings that are equal if and only if the original values are equal."""
    value = col(identifier(field.name))
    if isinstance(field.dataType, FloatType | DoubleType):
        value = value + 0.0
    return (
        unix_micros(value) if isinstance(field.dataType, TimestampType) else value
    ).cast("string")


@dataclass(frozen=True)
class FeedStore:
    """The tables of one feed: ``<name>`` for valid records, ``<name>_quarantine`` and the ``<name>_files`` manifest.

    All three are partitioned by ``load_no``, and each load is committed to them atomically. If
    ``folder`` is set, their data files outlive a session-scoped catalog.
    """

    spark: SparkSession
    database: str
    name: str
    feed: FeedFormat
    folder: str | None = None

    def __post_init__(self) -> None:
        if conflicts := {LOAD_COLUMN, "n_bytes"} & {
            name.lower() for name in self.feed.fields.names
        }:
            raise ValueError(
                f"The column name {conflicts.pop()} is taken by the store's own tables."
            )

    @cached_property
    def accepted(self) -> Table:
        columns = (
            f"{identifier(field.name)} {field.dataType.simpleString()}"
            for field in self.feed.fields
        )
        return self._table(self.name, ", ".join(columns))

    @cached_property
    def rejected(self) -> Table:
        return self._table(f"{self.name}_quarantine", QUARANTINE_SCHEMA)

    @cached_property
    def files(self) -> Table:
        return self._table(f"{self.name}_files", FILE_MANIFEST_SCHEMA)

    def load(self, path: str, files_per_load: int = FILES_PER_LOAD) -> FeedStore:
        """Incrementally load the new files at ``path``, in batches of ``files_per_load``.

        Files are identified by path, and those already loaded are not opened. A growing directory
        can therefore be loaded repeatedly, and an interrupted load can simply be rerun.
        """
        folder = self.folder or f"{self.accepted.database_folder()}/_loads/{self.name}"
        tables = PartitionedTables(
            [self.accepted, self.rejected, self.files], folder
        ).declare()
        source_files = list_files(self.spark, path)
        loaded_files = self.files.read()
        next_load_no = 1 + (loaded_files.agg(F.max(LOAD_COLUMN)).first()[0] or 0)
        new_files = source_files.select("file_id").join(
            loaded_files, "file_id", "left_anti"
        )
        target_table = when(col("problem").isNull(), self.accepted.name).otherwise(
            self.rejected.name
        )
        for load_no, file_ids in enumerate(
            pages(new_files, files_per_load), next_load_no
        ):
            lines = self.spark.read.text(path, lineSep=self.feed.line_end).filter(
                file_id().isin(file_ids)
            )
            records = read_records(with_line_numbers(lines), self.feed).withColumn(
                "_table", target_table
            )
            manifest = source_files.filter(col("file_id").isin(file_ids)).withColumn(
                "_table", lit(self.files.name)
            )
            batch_df = records.unionByName(
                manifest, allowMissingColumns=True
            ).withColumn(LOAD_COLUMN, lit(load_no))
            tables.replace_partitions(batch_df, col("_table"))
        return self

    def report(self) -> DataFrame:
        """Count rejected records and the null, non-null and distinct values of accepted records, per ``column_name``.

        ``n_misshapen`` counts records with the wrong number of fields and is the same for all
        columns. ``n_unreadable`` counts the remaining records in which this field failed to parse.
        """
        column_names = lit(self.feed.fields.names)
        value = col("value")
        kind = col("kind")
        values_by_column = map_from_arrays(
            column_names, array(*map(_to_canonical_string, self.feed.fields))
        )
        unpivoted = self.accepted.read().select(
            explode(values_by_column).alias("column_name", "value")
        )
        unpivoted = unpivoted.withColumn(
            "kind", when(value.isNull(), "nulls").otherwise("values")
        )
        has_wrong_field_count = size("unreadable") == 0
        errors = self.rejected.read().select(
            explode(
                when(has_wrong_field_count, column_names).otherwise(col("unreadable"))
            ).alias("column_name"),
            when(has_wrong_field_count, "misshapen")
            .otherwise("unreadable")
            .alias("kind"),
        )
        all_columns = self.spark.range(1, numPartitions=1).select(
            explode(column_names).alias("column_name")
        )
        counts = (
            unpivoted.unionByName(errors, allowMissingColumns=True)
            .unionByName(all_columns, allowMissingColumns=True)
            .groupBy("column_name", "kind", "value")
            .count()
        )
        totals = (
            F.sum(when(kind == metric, col("count")).otherwise(0)).alias(f"n_{metric}")
            for metric in ("misshapen", "unreadable", "nulls", "values")
        )
        return counts.groupBy("column_name").agg(
            *totals, count(value).alias("n_distinct")
        )

    def _table(self, name: str, schema: str) -> Table:
        return Table(
            self.spark,
            self.database,
            name,
            f"{schema}, {LOAD_COLUMN} int",
            [LOAD_COLUMN],
        )


def load_feed(
    spark: SparkSession,
    path: str,
    feed: FeedFormat,
    database: str,
    name: str,
    folder: str | None = None,
) -> FeedStore:
    """Load the new files at ``path`` into a `FeedStore`, using the schema and dialect defined by ``feed``."""
    return FeedStore(spark, database, name, feed, folder).load(path)
