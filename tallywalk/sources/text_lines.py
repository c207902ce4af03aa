"""Utilities for listing text files and numbering their lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
)

from tallywalk.operators.joins import null_safe_join


def file_id() -> Column:
    """Return the source file's full path, which is used as its ID."""
    return col("_metadata.file_path")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_id`` and ``n_bytes`` for each non-empty file matching a path or glob, without opening it."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(file_id().alias("file_id"), col("length").alias("n_bytes"))


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Return ``file_id, line_no, line`` for a text file scan, numbering each file's lines from 1.

    Lines are numbered within each input split and then offset by the line count of the preceding
    splits, so a file of any size is numbered in parallel.
    """
    block_key = ["file_id", "block_start"]
    df = df.select(
        file_id().alias("file_id"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line"),
    )
    prior_blocks = (
        Window.partitionBy("file_id")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*block_key)
        .count()
        .select(*block_key, F.sum("count").over(prior_blocks).alias("lines_before"))
    )
    numbered = df.withColumn("read_order", monotonically_increasing_id()).withColumn(
        "line_no",
        row_number().over(Window.partitionBy(*block_key).orderBy("read_order")),
    )
    line_no = coalesce("lines_before", lit(0)) + col("line_no")
    return null_safe_join(numbered, offsets, block_key).select(
        "file_id", line_no.alias("line_no"), "line"
    )
