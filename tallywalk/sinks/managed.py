"""Manage databases and tables in the session catalog. Identifiers and literals are always quoted."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywalk.functions.text import identifier, quote_literal
from tallywalk.workspace import shared_folder, unique_name


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist."""
    location_clause = f" LOCATION {quote_literal(location)}" if location else ""
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(name)}{location_clause}")


def create_scratch_database(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named database in the shared directory and return its name."""
    name = unique_name(prefix)
    create_database(spark, name, f"{shared_folder(spark)}/{name}")
    return name


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_literal(name)} = {quote_literal(value)}"
        for name, value in properties.items()
    )


@dataclass(frozen=True)
class Table:
    """A catalog table definition. The table is external if ``location`` is set."""

    spark: SparkSession
    database: str
    name: str
    columns: str
    partition_by: Sequence[str] = ()
    provider: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    location: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    @property
    def full_name(self) -> str:
        return identifier(self.database, self.name)

    @cached_property
    def schema(self) -> StructType:
        """The declared schema, preserving CHAR and VARCHAR lengths."""
        return StructType.fromDDL(self.columns)

    def database_folder(self) -> str:
        """Return the location of the table's database, creating the database if needed."""
        create_database(self.spark, self.database)
        return self.spark.catalog.getDatabase(
            identifier(self.database)
        ).locationUri.rstrip("/")

    def create(self) -> Table:
        """Create the table and its database if they do not exist."""
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.full_name} ({self.columns}) USING {self.provider}"
        ]
        if self.options:
            clauses.append(f"OPTIONS ({_format_properties(self.options)})")
        if self.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(identifier, self.partition_by))})"
            )
        if self.location:
            clauses.append(f"LOCATION {quote_literal(self.location)}")
        if self.properties:
            clauses.append(f"TBLPROPERTIES ({_format_properties(self.properties)})")
        create_database(self.spark, self.database)
        self.spark.sql(" ".join(clauses))
        return self

    def drop(self) -> None:
        """Drop the table if it exists. An external table's data files are not deleted."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name}")

    def rename_to(self, target: Table) -> None:
        self.spark.sql(f"ALTER TABLE {self.full_name} RENAME TO {target.full_name}")

    def reset(self) -> Table:
        """Drop and recreate the table with the declared schema. For a safe overwrite, use `VersionedTable` instead."""
        self.drop()
        return self.create()

    def append(self, df: DataFrame) -> Table:
        """Append rows, resolving columns by position rather than by name."""
        df.write.insertInto(self.full_name)
        return self

    def append_values(self, *values: object) -> Table:
        """Insert one row. Values are bound as SQL parameters, so quotes need no escaping."""
        params = {f"value_{index}": value for index, value in enumerate(values)}
        self.spark.sql(
            f"INSERT INTO {self.full_name} SELECT {', '.join(f':{name}' for name in params)}",
            args=params,
        )
        return self

    def write_files(
        self,
        df: DataFrame,
        folder: str,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Write the files `append` would produce to an empty ``folder``, then pass the written rows to ``validate``.

        The write goes through a temporary external staging table, so the catalog's casts and length limits apply.
        """
        staging_table = replace(
            self, name=unique_name("staged"), location=folder
        ).create()
        try:
            staging_table.append(df)
            if validate:
                validate(staging_table.read())
        finally:
            staging_table.drop()

    def read(self) -> DataFrame:
        return self.spark.table(self.full_name)
