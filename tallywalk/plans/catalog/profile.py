"""Profile the data in every column of a live catalog, with one scan per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    MapType,
    NumericType,
    StringType,
    StructField,
    VariantType,
)

from tallywalk.functions.fields import is_finite
from tallywalk.functions.text import identifier
from tallywalk.session import map_concurrently
from tallywalk.sinks.managed import Table
from tallywalk.sinks.versions import VersionedTable
from tallywalk.sources.crawls import TableSelection
from tallywalk.sources.live_catalog import iter_table_chunks
from tallywalk.workspace import new_folder, unique_name

PROFILE_SCHEMA = (
    "table_name string, column_name string, n_rows bigint, n_nulls bigint, n_distinct bigint, "
    "min_number double, max_number double, max_length int"
)
# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
HLL_PRECISION_BITS = 14


def _column_profile(field: StructField) -> Column:
    value = col(identifier(field.name))
    data_type = field.dataType
    null_lit = lit(None)
    numeric_value = (
        value.cast("double")
        if isinstance(data_type, NumericType)
        else null_lit.cast("double")
    )
    finite_value = when(is_finite(numeric_value), numeric_value)
    n_distinct = null_lit.cast("long")
    if not isinstance(data_type, ArrayType | MapType | VariantType):
        value_hash = xxhash64(
            to_json(value) if "map<" in data_type.simpleString() else value
        )
        n_distinct = hll_sketch_estimate(
            hll_sketch_agg(when(value.isNotNull(), value_hash), HLL_PRECISION_BITS)
        )
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("n_rows"),
        count_if(value.isNull()).alias("n_nulls"),
        n_distinct.alias("n_distinct"),
        F.min(finite_value).alias("min_number"),
        F.max(finite_value).alias("max_number"),
        F.max(
            length(value) if isinstance(data_type, StringType) else null_lit.cast("int")
        ).alias("max_length"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and approximate distinct counts, finite min/max and max string length per top-level column.

    NaN and empty strings do not count as null. The distinct count is null for arrays, maps and variants.
    """
    return df.agg(array(*map(_column_profile, df.schema)).alias("columns")).select(
        inline("columns")
    )


def profile_database(
    spark: SparkSession, database: str, target_database: str, threads: int = 4
) -> Table:
    """Profile every table in ``database`` and overwrite ``column_profile`` in ``target_database``.

    The two databases must differ. All tables are read before the stored profile is replaced.
    """
    if database.lower() == target_database.lower():
        raise ValueError("Keep the profile outside the database that it describes.")
    staging_dir = new_folder(spark, "profiles")
    profiles_df = spark.createDataFrame([], PROFILE_SCHEMA)

    def write_table_profile(qualified_name: tuple[str, str]) -> bool:
        df = spark.table(identifier(*qualified_name))
        if df.columns:
            table_profile_df = profile_columns(df).select(
                lit(qualified_name[1]).alias("table_name"), "*"
            )
            table_profile_df.write.parquet(f"{staging_dir}/{unique_name('table')}")
        return bool(df.columns)

    if sum(
        sum(map_concurrently(spark, write_table_profile, chunk, threads))
        for chunk in iter_table_chunks(spark, TableSelection(database))
    ):
        profiles_df = spark.read.schema(PROFILE_SCHEMA).parquet(f"{staging_dir}/*")
    return VersionedTable(
        Table(spark, target_database, "column_profile", PROFILE_SCHEMA)
    ).replace(profiles_df)
