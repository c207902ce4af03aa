"""Standalone jobs for the individual steps of creating and loading a landing database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallywalk.plans.landing.entities import entity_table, read_entity_sources
from tallywalk.plans.landing.transactions import (
    TransactionStore,
    land_as_text,
    read_transaction_lines,
    transaction_text_table,
)
from tallywalk.sinks.managed import Table, create_database, create_scratch_database
from tallywalk.sinks.text_tables import register_external_table
from tallywalk.sources.tables import SCHEMAS
from tallywalk.sources.transaction_files import PERIOD_COLUMN_NAME
from tallywalk.workspace import new_folder, unique_name


def _create_empty_entity_table(spark: SparkSession, name: str) -> Table:
    return entity_table(spark, create_scratch_database(spark, "landing"), name).create()


def keep_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a database at a dedicated location and store the raw, unparsed transaction lines in it."""
    database = unique_name("raw")
    create_database(spark, database, new_folder(spark, "raw"))
    table = Table(spark, database, "transaction_lines", SCHEMAS["transaction_lines"])
    return table.create().append(read_transaction_lines(spark, data_dir)).read()


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the managed product table, which has a length-limited code column."""
    return (
        _create_empty_entity_table(spark, "product")
        .append(read_entity_sources(spark, data_dir)["product"])
        .read()
    )


def load_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append suppliers to the organization table by column position, since the source column names differ."""
    return (
        _create_empty_entity_table(spark, "organization")
        .append(read_entity_sources(spark, data_dir)["organization"])
        .read()
    )


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the transaction table, partitioned by period, and return the accepted records."""
    store = TransactionStore(spark, create_scratch_database(spark, "landing"))
    store.load(read_transaction_lines(spark, data_dir))
    return store.accepted.read()


def count_text_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a typed, tab-delimited external table over the raw files, and count records and non-null IDs per period."""
    raw_table = land_as_text(read_transaction_lines(spark, data_dir))
    typed_df = register_external_table(
        transaction_text_table(
            spark, raw_table.database, raw_table.name, raw_table.folder
        )
    ).read()
    return typed_df.groupBy(PERIOD_COLUMN_NAME).agg(
        count("*").alias("n_lines"), count("transaction_id").alias("n_with_id")
    )
