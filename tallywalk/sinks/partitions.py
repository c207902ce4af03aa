"""Overwrite partitions consistently across multiple tables, one partition at a time.

Catalog commands modify a single table, so they cannot switch two tables atomically. Instead, the
tables store each partition under a common directory, ``<folder>/<column>=<value>/of_table=<name>``,
and that directory is swapped. If a load fails, each partition has either its old rows in all tables
or its new rows in all tables, even for plain SQL readers. A writer killed between the two renames
of a swap leaves one partition empty in all tables until `PartitionedTables.declare` restores it.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallywalk import storage
from tallywalk.functions.text import identifier, quote_literal
from tallywalk.sinks.folders import SwappedFolders
from tallywalk.sinks.managed import Table

PARTITIONS_PER_STATEMENT = 500
_TARGET_TABLE_COLUMN = "of_table"
# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTables:
    """Parquet ``tables`` that share a single partition column and store their files under ``folder``.

    Columns with the same name must have the same type in every table.
    """

    tables: Sequence[Table]
    folder: str

    def __post_init__(self) -> None:
        layouts = {(table.provider, *table.partition_by) for table in self.tables}
        if [(provider, len(columns)) for provider, *columns in layouts] != [
            ("parquet", 1)
        ]:
            raise ValueError(
                "The tables must be Parquet tables with the same single partition column."
            )

    @property
    def spark(self) -> SparkSession:
        return self.tables[0].spark

    def declare(self) -> PartitionedTables:
        """Create missing tables, roll back any interrupted swap, and register all partition directories."""
        self._folders.recover()
        for table in self.tables:
            self._register(
                table.create(), set(self._folders.complete()) - self._registered(table)
            )
        self._refresh()
        return self

    def replace_partitions(self, df: DataFrame, target_table: Column) -> None:
        """Overwrite the partitions present in ``df`` in all tables, leaving other partitions unchanged.

        ``df`` contains the columns of all tables, and ``target_table`` gives each row's table name. If a
        table receives no rows for an overwritten partition, that partition ends up empty. All rows are
        staged in a single pass before the first swap.
        """
        self.declare()
        with self._folders.staging() as staging_dir:
            self._write(df, target_table, staging_dir)
            staged_partitions = {
                name
                for name in storage.list_folder(self.spark, staging_dir)
                if "=" in name
            }
            new_partitions = staged_partitions - set(self._folders.complete())
            registered_elsewhere = [
                new_partitions & self._registered(table) for table in self.tables
            ]
            # Register new partitions while still empty, so the swap makes the data visible in all tables at once.
            for table, registered in zip(self.tables, registered_elsewhere):
                self._register(table, new_partitions - registered)
            try:
                for name in sorted(staged_partitions):
                    self._folders.swap_in(f"{staging_dir}/{name}", name)
                    for table, registered in zip(self.tables, registered_elsewhere):
                        if name in registered:
                            self.spark.sql(
                                f"ALTER TABLE {table.full_name} {self._clause(table, name, 'SET LOCATION')}"
                            )
            finally:
                self._refresh()

    @cached_property
    def _folders(self) -> SwappedFolders:
        return SwappedFolders(self.spark, storage.qualify_path(self.spark, self.folder))

    @property
    def _column(self) -> str:
        return self.tables[0].partition_by[0]

    def _write(self, df: DataFrame, target_table: Column, folder: str) -> None:
        """Write files with the merged schema of all tables. Other tables' columns are null, which is cheap in Parquet."""
        fields = {field.name: field for table in self.tables for field in table.schema}
        fields[self._column] = fields.pop(self._column)
        tables_by_column = {
            name: [table.name for table in self.tables if name in table.schema.names]
            for name in fields
        }
        column_exprs = [
            when(target_table.isin(table_names), col(identifier(name)))
            for name, table_names in tables_by_column.items()
        ]
        column_defs = [
            f"{identifier(name)} {field.dataType.simpleString()}"
            for name, field in fields.items()
        ]
        combined_table = dataclasses.replace(
            self.tables[0],
            columns=", ".join(
                [*column_defs, f"{identifier(_TARGET_TABLE_COLUMN)} string"]
            ),
            partition_by=[self._column, _TARGET_TABLE_COLUMN],
        )
        combined_table.write_files(df.select(*column_exprs, target_table), folder)

    def _registered(self, table: Table) -> set[str]:
        return {
            name
            for (name,) in self.spark.sql(
                f"SHOW PARTITIONS {table.full_name}"
            ).collect()
        }

    def _clause(self, table: Table, partition_name: str, keyword: str) -> str:
        value = unquote(partition_name.partition("=")[2])
        partition_spec = f"{identifier(self._column)} = {'NULL' if value == _NULL_PARTITION_VALUE else quote_literal(value)}"
        location = (
            f"{self._folders.root}/{partition_name}/{_TARGET_TABLE_COLUMN}={table.name}"
        )
        return f"PARTITION ({partition_spec}) {keyword} {quote_literal(location)}"

    def _register(self, table: Table, partition_names: Iterable[str]) -> None:
        clauses = [
            self._clause(table, name, "LOCATION") for name in sorted(partition_names)
        ]
        for start in range(0, len(clauses), PARTITIONS_PER_STATEMENT):
            batch = " ".join(clauses[start : start + PARTITIONS_PER_STATEMENT])
            self.spark.sql(f"ALTER TABLE {table.full_name} ADD IF NOT EXISTS {batch}")

    def _refresh(self) -> None:
        for table in self.tables:
            self.spark.catalog.refreshTable(table.full_name)
