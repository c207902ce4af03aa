"""The managed customer, product and organization tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring

from tallywalk.sinks.managed import Table, create_scratch_database
from tallywalk.sinks.versions import replace_together
from tallywalk.sources.tables import read_table
from tallywalk.sources.transaction_files import CODE_LENGTH

_CODED_SCHEMA_TEMPLATE = (
    "{0}_id bigint, {0}_name string, {0}_desc string, {0}_cd varchar({1})"
)
ENTITY_SCHEMAS = {
    "customer": "customer_id bigint, customer_name string",
    "product": _CODED_SCHEMA_TEMPLATE.format("product", CODE_LENGTH),
    "organization": _CODED_SCHEMA_TEMPLATE.format("organization", CODE_LENGTH),
}
ENTITY_COLUMNS = ("entity_id", "entity_name", "entity_desc", "entity_cd")


def entity_table(
    spark: SparkSession, database: str, name: str, provider: str = "parquet"
) -> Table:
    """Return the definition of the named entity table."""
    return Table(spark, database, name, ENTITY_SCHEMAS[name], provider=provider)


def read_entity_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the customer, part and supplier sources, each in the column order of its target table."""
    product_code = substring("p_brand", 1, CODE_LENGTH)
    null_string = lit(None).cast("string")
    return {
        "customer": read_table(spark, data_dir, "customer").select(
            "c_custkey", "c_name"
        ),
        "product": read_table(spark, data_dir, "part").select(
            "p_partkey", "p_name", "p_type", product_code
        ),
        "organization": read_table(spark, data_dir, "supplier").select(
            "s_suppkey",
            "s_name",
            null_string.alias("no_desc"),
            null_string.alias("no_code"),
        ),
    }


def load_entities(
    spark: SparkSession,
    database: str,
    dfs_by_table: Mapping[str, DataFrame],
    provider: str = "parquet",
) -> None:
    """Overwrite the tables in ``dfs_by_table`` using their declared schemas, matching columns by position.

    A failure leaves all tables unchanged.
    """
    replace_together(
        [
            (entity_table(spark, database, name, provider), df)
            for name, df in dfs_by_table.items()
        ]
    )


def read_entities(spark: SparkSession, database: str) -> DataFrame:
    """Union the three entity tables under common column names."""

    def read_normalized(name: str) -> DataFrame:
        df = entity_table(spark, database, name).read()
        return df.toDF(*ENTITY_COLUMNS[: len(df.columns)]).select(
            lit(name).alias("table_name"), "*"
        )

    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        map(read_normalized, ENTITY_SCHEMAS),
    )


def managed_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three entity tables into a landing database and read them back."""
    database = create_scratch_database(spark, "landing")
    load_entities(spark, database, read_entity_sources(spark, data_dir))
    return read_entities(spark, database)
