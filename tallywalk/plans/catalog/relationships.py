"""Discover undeclared foreign keys: columns whose values are contained in another table's unique key.

Each table is scanned once, with no pairwise table joins. All columns are unpivoted into one dataset
of distinct values, which is grouped by value (Kruse, Papenbrock and Naumann, "Scaling Out the
Discovery of Inclusion Dependencies", 2015). Values are pre-aggregated before the shuffle, so a
frequent value yields one row per column. They are then aggregated by the set of keys that contain
them before column-key pairs are generated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField

from tallywalk.functions.text import identifier
from tallywalk.operators.joins import salted_lookup
from tallywalk.session import map_concurrently
from tallywalk.sinks.managed import Table, create_scratch_database
from tallywalk.sinks.versions import VersionedTable
from tallywalk.sources.crawls import TableSelection
from tallywalk.sources.live_catalog import iter_table_chunks
from tallywalk.sources.tables import SHARED_TABLES, read_table
from tallywalk.workspace import materialize, new_folder

RELATIONSHIP_SCHEMA = (
    "table_name string, column_name string, key_table string, key_column string, "
    "n_values bigint, n_matched bigint, n_orphan_rows bigint, key_coverage double"
)
MIN_CONTAINMENT = 0.9
TABLES_PER_JOB = 32
DIGEST_BYTES = 32

_VALUE_COUNTS_SCHEMA = "column_no int, number bigint, text binary, n_rows bigint"


def _encode_value(column_no: int, field: StructField) -> Column:
    """Encode a value as ``number`` or ``text``, replacing strings of ``DIGEST_BYTES`` or more with their SHA-256 digest."""
    number = text = lit(None)
    if isinstance(field.dataType, IntegralType):
        number = col(identifier(field.name))
    else:
        raw_bytes = col(identifier(field.name)).cast("binary")
        text = when(length(raw_bytes) < DIGEST_BYTES, raw_bytes).otherwise(
            unhex(sha2(raw_bytes, 256))
        )
    return struct(
        lit(column_no).alias("column_no"),
        number.cast("long").alias("number"),
        text.cast("binary").alias("text"),
    )


def _count_values(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return a ``column_no``-to-name lookup for all integer and string columns, and the row count of each value.

    Tables are processed in batches so that query plan size does not grow with the catalog.
    """
    column_names, unpivoted_dfs, staging_dir = [], [], new_folder(spark, "values")
    for table_name, df in tables.items():
        if fields := [
            field
            for field in df.schema
            if isinstance(field.dataType, IntegralType | StringType)
        ]:
            unpivoted_dfs.append(
                df.select(
                    inline(
                        array(
                            *(
                                _encode_value(*indexed_field)
                                for indexed_field in enumerate(
                                    fields, len(column_names)
                                )
                            )
                        )
                    )
                )
            )
            column_names += [
                (column_no, table_name, field.name)
                for column_no, field in enumerate(fields, len(column_names))
            ]

    def write_batch_counts(offset: int) -> str:
        values_df = reduce(
            DataFrame.union, unpivoted_dfs[offset : offset + TABLES_PER_JOB]
        )
        values_df.groupBy(*values_df.columns).agg(
            count("*").alias("n_rows")
        ).write.parquet(f"{staging_dir}/{offset}")
        return f"{staging_dir}/{offset}"

    batch_paths = map_concurrently(
        spark, write_batch_counts, range(0, len(unpivoted_dfs), TABLES_PER_JOB)
    )
    column_names_df = spark.createDataFrame(
        column_names, "column_no int, table_name string, column_name string"
    )
    return column_names_df, spark.read.schema(_VALUE_COUNTS_SCHEMA).parquet(
        *batch_paths
    )


def _count_matching_values(value_counts_df: DataFrame, columns: DataFrame) -> DataFrame:
    """Count the distinct values and rows of each column (``column_no``) that match each key (``key_no``)."""
    key_flags_df = columns.select("column_no", "is_key", "n_values")
    flagged_df = salted_lookup(
        value_counts_df,
        key_flags_df,
        ["column_no"],
        col("n_values"),
        ["number", "text"],
    )
    return (
        flagged_df.groupBy("number", "text")
        .agg(
            collect_list(struct("column_no", "n_rows")).alias("holders"),
            sort_array(collect_list(when(col("is_key"), col("column_no")))).alias(
                "keys"
            ),
        )
        .filter((size("keys") > 0) & (size("holders") > 1))
        .select("keys", inline("holders"))
        .groupBy("column_no", "keys")
        .agg(count("*").alias("n_matched"), F.sum("n_rows").alias("n_matched_rows"))
        .withColumn("key_no", explode("keys"))
        .groupBy("column_no", "key_no")
        .agg(
            F.sum("n_matched").alias("n_matched"),
            F.sum("n_matched_rows").alias("n_matched_rows"),
        )
    )


def find_relationships(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    min_share: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Pair columns with keys in other tables that contain at least ``min_share`` of their distinct values.

    Only top-level integer and string columns are considered. A key is a unique, non-null column.
    Integers of any width are compared numerically and strings exactly; nulls and column names are
    ignored. ``n_orphan_rows`` counts the rows whose value is missing from the key, and
    ``key_coverage`` is the fraction of key values that are referenced.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1.")
    column_names_df, value_counts_df = _count_values(spark, tables)
    is_not_null = col("number").isNotNull() | col("text").isNotNull()
    n_rows = col("n_rows")
    column_stats_df = materialize(
        value_counts_df.groupBy("column_no")
        .agg(
            count_if(is_not_null).alias("n_values"),
            F.sum(when(is_not_null, n_rows)).alias("n_filled"),
            bool_and(is_not_null & (n_rows == 1)).alias("is_key"),
        )
        .join(column_names_df, "column_no")
    )
    keys_df = column_stats_df.select(
        "column_no", "table_name", "column_name", "n_values"
    )
    keys_df = keys_df.toDF("key_no", "key_table", "key_column", "n_keys")
    threshold = Fraction(str(min_share))
    n_matched = col("n_matched")
    n_distinct = col("n_values")
    return (
        _count_matching_values(value_counts_df.filter(is_not_null), column_stats_df)
        .join(column_stats_df, "column_no")
        .filter(
            n_matched.cast("decimal(19, 0)") * threshold.denominator
            >= n_distinct.cast("decimal(19, 0)") * threshold.numerator
        )
        .join(keys_df, "key_no")
        .filter(col("table_name") != col("key_table"))
        .select(
            "table_name",
            "column_name",
            "key_table",
            "key_column",
            n_distinct,
            n_matched,
            (col("n_filled") - col("n_matched_rows")).alias("n_orphan_rows"),
            (n_matched / col("n_keys")).alias("key_coverage"),
        )
    )


def store_relationships(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    database: str,
    min_share: float = MIN_CONTAINMENT,
) -> Table:
    """Overwrite the ``relationships`` table with the result of `find_relationships`. A failure leaves it unchanged."""
    target_table = VersionedTable(
        Table(spark, database, "relationships", RELATIONSHIP_SCHEMA)
    )
    return target_table.replace(find_relationships(spark, tables, min_share))


def read_catalog_tables(
    spark: SparkSession, selection: TableSelection = TableSelection()
) -> dict[str, DataFrame]:
    """Return the selected tables and views from the session catalog, keyed by ``database.name``."""
    return {
        ".".join(name): spark.table(identifier(*name))
        for name in chain(*iter_table_chunks(spark, selection))
    }


def foreign_key_candidates(
    spark: SparkSession, data_dir: str, names: Sequence[str] = SHARED_TABLES
) -> DataFrame:
    """Store and return the foreign key candidates among the shared tables."""
    tables = dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: read_table(spark, data_dir, name), names
            ),
        )
    )
    return store_relationships(
        spark, tables, create_scratch_database(spark, "inventory")
    ).read()
