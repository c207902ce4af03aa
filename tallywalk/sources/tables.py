"""Schemas and readers for the Parquet input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "series_amounts": (
        "row_id bigint, year_month date, func_id int, country_cd int, local_amt double, loaded_at timestamp_ntz"
    ),
    "series_lines": "file_id bigint, line_no int, line string",
    "transaction_lines": "line_id bigint, reporting_dt timestamp_ntz, line string",
    "db_listing": "run_ms bigint, owner string",
    "table_listing": "run_ms bigint, owner string, table_name string, is_temporary boolean",
    "column_listing": "run_ms bigint, owner string, table_name string, pos int, col_name string",
    "table_descriptions": (
        "run_ms bigint, owner string, table_name string, pos int, col_name string, data_type string, comment string"
    ),
    "inventory_requests": "request_id bigint, db_name string, table_initials string",
}
SCHEMAS["view_descriptions"] = SCHEMAS["table_descriptions"]

# Business and corpus tables, whose schemas are inferred from their Parquet files.
SHARED_TABLES = (
    *("region", "nation", "customer", "supplier", "part", "orders", "lineitem"),
    *(
        "events",
        "documents",
        "embeddings",
        "pages",
        "benchmark",
        "labels",
        "conversations",
    ),
)

MAX_BYTES_PER_BATCH = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream, oldest file first, in size-limited micro-batches."""
    # The file source requires a directory or a glob. The braces make a glob that also matches a single file.
    pattern = f"{str(data_dir).rstrip('/')}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .parquet(pattern)
    )
