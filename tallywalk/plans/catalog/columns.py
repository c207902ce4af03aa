"""Column-level search and analysis across the catalog."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lower,
    posexplode,
    struct,
    when,
)

from tallywalk.functions.text import remove_spaces
from tallywalk.functions.type_text import NESTED_TYPE_PATTERN, leaf_fields_column
from tallywalk.operators.joins import null_safe_join
from tallywalk.plans.catalog.descriptions import (
    explode_columns,
    parse_descriptions,
    is_header,
    read_descriptions,
)
from tallywalk.sources.crawls import RUN, TABLE_KEY, Crawls, with_run_total
from tallywalk.workspace import materialize

SEARCH_TERMS = ("email", "phone", "unitprice", "customer_id", "größe")
MIN_COMMON_NAME_SHARE = Fraction(2, 1000)


def search_columns(descriptions_df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return one row per column and search term found in its name or comment, ignoring case and spaces."""
    normalized_terms = sorted({term.lower().replace(" ", "") for term in terms})

    def find_matching_terms(text_col: str) -> Column:
        matches = (
            when(col(text_col).contains(term), term) for term in normalized_terms
        )
        return array_compact(array(*matches).cast("array<string>"))

    return (
        explode_columns(parse_descriptions(descriptions_df, comments=True))
        .withColumn("name_text", remove_spaces(lower("col_name")))
        .withColumn("comment_text", remove_spaces(lower("comment")))
        .withColumns(
            {
                "name_terms": find_matching_terms("name_text"),
                "comment_terms": find_matching_terms("comment_text"),
            }
        )
        .withColumn("term", explode(array_union("name_terms", "comment_terms")))
        .select(
            *TABLE_KEY,
            "column_order_id",
            "term",
            col("col_name").alias("column_name"),
            "data_type",
            array_contains("name_terms", col("term")).alias("in_name"),
            array_contains("comment_terms", col("term")).alias("in_comment"),
        )
    )


def find_type_conflicts(descriptions_df: DataFrame) -> DataFrame:
    """Find column names declared with multiple types in one run, flagging the most common type as ``is_usual``."""
    keys = [RUN, "column_name"]
    type_counts_df = materialize(
        explode_columns(parse_descriptions(descriptions_df))
        .groupBy(RUN, lower("col_name").alias("column_name"), "data_type")
        .agg(
            count("*").alias("n_columns"), count_distinct("owner").alias("n_databases")
        )
    )
    most_common_type = F.min(struct(-col("n_columns"), "data_type"))["data_type"]
    conflicts_df = (
        type_counts_df.groupBy(*keys)
        .agg(when(count("*") > 1, most_common_type).alias("usual"))
        .dropna(subset="usual")
    )
    return (
        null_safe_join(type_counts_df, conflicts_df, keys)
        .withColumn("is_usual", col("data_type") == col("usual"))
        .drop("usual")
    )


def flatten_nested_types(descriptions_df: DataFrame) -> DataFrame:
    """Flatten struct, array and map columns into leaf fields with paths. Other lines are filtered at the scan."""
    data_type = col("data_type")
    nested_df = explode_columns(
        parse_descriptions(
            descriptions_df.filter(is_header() | data_type.rlike(NESTED_TYPE_PATTERN))
        )
    )
    leaves_df = nested_df.select(
        *TABLE_KEY,
        "pos",
        "col_name",
        posexplode(leaf_fields_column(data_type)).alias("index", "leaf"),
    )
    return leaves_df.select(
        *TABLE_KEY,
        "pos",
        (col("index") + 1).alias("leaf_no"),
        concat("col_name", "leaf.path").alias("path"),
        "leaf.leaf_type",
        "leaf.depth",
    )


def find_common_column_names(
    crawls: Crawls, min_share: Fraction = MIN_COMMON_NAME_SHARE
) -> DataFrame:
    """Return the lowercase names that account for at least ``min_share`` of a run's columns.

    Deduplication requires a shuffle anyway, and the counts are partially aggregated before
    the next shuffle, so exact counts cost about as much as an approximate sketch.
    """
    grouped_by_name = crawls.listed_columns().groupBy(
        RUN, lower("col_name").alias("column_name")
    )
    is_common = (
        col("n_columns") * min_share.denominator >= col("n_total") * min_share.numerator
    )
    return with_run_total(
        grouped_by_name.agg(count("*").alias("n_columns")), "n_columns"
    ).filter(is_common)


def column_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = SEARCH_TERMS
) -> DataFrame:
    """Search the catalog for columns matching ``terms``, such as contact data fields."""
    return search_columns(read_descriptions(spark, data_dir), terms)


def column_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column names whose data type differs between tables."""
    return find_type_conflicts(read_descriptions(spark, data_dir))


def nested_type_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the leaf fields of all nested columns."""
    return flatten_nested_types(read_descriptions(spark, data_dir))


def approx_common_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most common column names as candidates for naming standards and shared keys."""
    return find_common_column_names(Crawls.read(spark, data_dir))
