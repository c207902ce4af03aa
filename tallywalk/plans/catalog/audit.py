"""Consistency checks and documentation coverage metrics for catalog crawls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    size,
    when,
)

from tallywalk.functions.text import fingerprint, is_filled
from tallywalk.plans.catalog.descriptions import (
    parse_descriptions,
    detail_value,
    group_description_lines,
    section_size,
    read_descriptions,
    with_sections,
)
from tallywalk.sources.crawls import DATABASE_KEY, TABLE_KEY, Crawls


def _hash_names(names: Column) -> Column:
    """Return a hash of an array of names, or null if the array is empty."""
    return when(size(names) > 0, fingerprint(names.alias("names")))


def find_inconsistencies(crawls: Crawls) -> DataFrame:
    """Return one row per table and inconsistency between its listing, column list and description.

    Each source is reduced to a few summary columns per table before the three are combined.
    """
    has_duplicates = (count("*") > size(collect_set("pos"))).alias("is_repeated")
    described_df = with_sections(
        group_description_lines(crawls.table_descriptions, extra=[has_duplicates])
    ).select(
        *TABLE_KEY,
        _hash_names(col("columns.col_name")).alias("described_names"),
        section_size("details").alias("n_details"),
        "is_repeated",
    )
    column_lists_df = crawls.listed_names().select(
        *TABLE_KEY, _hash_names(col("names")).alias("listed_names"), "is_repeated"
    )
    listed_df = crawls.table_listing.select(*TABLE_KEY, lit(True).alias("is_listed"))
    summaries_df = described_df.unionByName(
        column_lists_df, allowMissingColumns=True
    ).unionByName(listed_df, allowMissingColumns=True)

    is_listed = col("is_listed").isNotNull()
    is_described = col("n_details").isNotNull()
    checks = {
        "not_described": is_listed & ~is_described,
        "not_listed": ~is_listed,
        "no_details": col("n_details") == 0,
        "columns_differ": is_described
        & ~col("described_names").eqNullSafe(col("listed_names")),
        "saved_twice": col("is_repeated"),
    }
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        summaries_df.filter(col("owner") != "")
        .groupBy(*TABLE_KEY)
        .agg(
            *(
                F.max(column).alias(column)
                for column in summaries_df.columns
                if column not in TABLE_KEY
            )
        )
        .select(*TABLE_KEY, explode(failed_checks).alias("problem"))
    )


def compute_comment_coverage(descriptions_df: DataFrame) -> DataFrame:
    """Count the tables and columns with a non-blank comment, per database and run."""
    tables_df = parse_descriptions(descriptions_df, comments=True).select(
        *DATABASE_KEY,
        is_filled(detail_value("Comment")).alias("is_commented"),
        section_size("columns").alias("n"),
        size(F.filter("columns.comment", is_filled)).alias("n_commented"),
    )
    return (
        tables_df.filter(col("n") > 0)
        .groupBy(*DATABASE_KEY)
        .agg(
            count("*").alias("n_tables"),
            count_if("is_commented").alias("n_commented_tables"),
            count_if(col("n_commented") == col("n")).alias("n_complete_tables"),
            F.sum("n").alias("n_columns"),
            F.sum("n_commented").alias("n_commented_columns"),
            (F.sum("n_commented") / F.sum("n")).alias("coverage"),
        )
    )


def crawl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tables that need review before an inventory is published from a crawl."""
    return find_inconsistencies(Crawls.read(spark, data_dir))


def documentation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of columns with a comment, per database and crawl."""
    return compute_comment_coverage(read_descriptions(spark, data_dir))
