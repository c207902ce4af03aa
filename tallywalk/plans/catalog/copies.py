"""Detect duplicate schemas, near-duplicate schemas and numbered versions of tables."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    first,
    greatest,
    least,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    size,
    sort_array,
)

from tallywalk.functions.text import fingerprint
from tallywalk.operators.joins import null_safe_join, tiled_join
from tallywalk.operators.similarity import group_similar_sets, find_similar_pairs
from tallywalk.plans.catalog.descriptions import (
    parse_descriptions,
    section_size,
    lowercase_column_names,
    read_descriptions,
)
from tallywalk.sources.crawls import (
    DATABASE_KEY,
    RUN,
    TABLE_KEY,
    Crawls,
    join_by_table,
    table_id,
)
from tallywalk.workspace import materialize

MIN_SIMILARITY = Fraction(4, 5)
MIN_COLUMN_NAMES = 5
NUMBERED_NAME_PATTERN = r"(?s)\A(.+)_([0-9]{1,9})\z"


def _representative_columns() -> list[Column]:
    return [
        col("leader.owner").alias("leader_owner"),
        col("leader.table_name").alias("leader_table"),
    ]


def group_identical_schemas(descriptions_df: DataFrame) -> DataFrame:
    """Group tables with the same column names (case-insensitive) and types, using the first as representative."""
    schema_hash = fingerprint(
        lowercase_column_names().alias("names"), col("columns.data_type")
    )
    tables_df = parse_descriptions(descriptions_df).select(
        *TABLE_KEY,
        schema_hash.alias("layout"),
        section_size("columns").alias("n_columns"),
    )
    tables_df = materialize(tables_df).filter(col("n_columns") > 0)
    groups_df = tables_df.groupBy(RUN, "layout").agg(
        F.min(table_id()).alias("leader"), count("*").alias("group_size")
    )
    duplicates_df = null_safe_join(
        tables_df, groups_df.filter(col("group_size") > 1), [RUN, "layout"]
    )
    return duplicates_df.select(
        *TABLE_KEY, *_representative_columns(), "group_size", "n_columns"
    )


def group_numbered_tables(crawls: Crawls) -> DataFrame:
    """Group tables named ``<stem>_<number>`` by stem, counting missing numbers and distinct column lists."""
    is_numbered = col("table_name").rlike(NUMBERED_NAME_PATTERN)
    number = col("number")
    return (
        join_by_table(
            crawls.listed_tables().filter(is_numbered),
            crawls.listed_names().filter(is_numbered),
            "left",
        )
        .select(
            *DATABASE_KEY,
            regexp_extract("table_name", NUMBERED_NAME_PATTERN, 1).alias("stem"),
            regexp_extract("table_name", NUMBERED_NAME_PATTERN, 2)
            .cast("int")
            .alias("number"),
            fingerprint("names").alias("layout"),
        )
        .groupBy(*DATABASE_KEY, "stem")
        .agg(
            count("*").alias("n_tables"),
            F.min(number).alias("first_no"),
            F.max(number).alias("last_no"),
            (F.max(number) - F.min(number) + 1 - count_distinct(number)).alias(
                "n_missing"
            ),
            count_distinct("layout").alias("n_layouts"),
        )
        .filter(col("n_tables") > 1)
    )


def _build_column_name_sets(
    column_listing_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return a table-to-``set_id`` mapping and the distinct sets of lowercase column names.

    Sets are deduplicated so that each is compared once, however many tables share it.
    """
    tables_df = materialize(
        column_listing_df.groupBy(*TABLE_KEY)
        .agg(sort_array(collect_set(lower("col_name"))).alias("tokens"))
        .filter(size("tokens") >= MIN_COLUMN_NAMES)
        .withColumn("digest", fingerprint(RUN, "tokens"))
    )
    sets_df = materialize(
        tables_df.groupBy(RUN, "digest")
        .agg(
            first("tokens").alias("tokens"),
            F.min(table_id()).alias("leader"),
            count("*").alias("n_tables"),
        )
        .withColumn("set_id", monotonically_increasing_id())
    )
    members_df = null_safe_join(
        tables_df.drop("tokens"), sets_df.select("digest", "set_id"), ["digest"]
    )
    return members_df.drop("digest"), sets_df.drop("digest")


def find_similar_table_pairs(
    column_listing_df: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return all table pairs whose column name sets have a Jaccard similarity of at least ``threshold``.

    The result is exact. n copies of a table produce n(n-1)/2 pairs, so tiled joins distribute the
    output across tasks. See `cluster_similar_tables` for a summary with one row per table.
    """
    tables_df, sets_df = _build_column_name_sets(column_listing_df)
    tables_df = materialize(tables_df.select(RUN, "set_id", table_id().alias("table")))
    self_pairs_df = sets_df.filter(col("n_tables") > 1).select(
        "set_id", "set_id", size("tokens"), size("tokens")
    )
    set_pairs_df = materialize(
        find_similar_pairs(sets_df, [RUN], threshold).union(self_pairs_df)
    )
    src_joined_df = materialize(
        tiled_join(set_pairs_df, tables_df.toDF(RUN, "src", "one"), ["src"])
    )
    table_a = least("one", "other")
    table_b = greatest("one", "other")
    return (
        tiled_join(src_joined_df, tables_df.drop(RUN).toDF("dst", "other"), ["dst"])
        .filter((col("src") != col("dst")) | (col("one") < col("other")))
        .select(
            RUN,
            table_a["owner"].alias("owner_a"),
            table_a["table_name"].alias("table_a"),
            table_b["owner"].alias("owner_b"),
            table_b["table_name"].alias("table_b"),
            col("n_shared").cast("long"),
            (col("n_shared") / col("n_union")).alias("similarity"),
        )
    )


def cluster_similar_tables(
    column_listing_df: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Assign each table to a connected component of similar tables, using the first member as representative."""
    tables_df, sets_df = _build_column_name_sets(column_listing_df)
    grouped_sets_df = materialize(
        group_similar_sets(sets_df, [RUN], threshold).drop("tokens")
    )
    clusters_df = grouped_sets_df.groupBy("group_id").agg(
        F.min("leader").alias("leader"),
        F.sum("n_tables").alias("cluster_size"),
        count("*").alias("n_variants"),
    )
    memberships_df = null_safe_join(
        grouped_sets_df.select("set_id", "group_id"), clusters_df, ["group_id"]
    )
    return null_safe_join(tables_df, memberships_df, ["set_id"]).select(
        *TABLE_KEY, *_representative_columns(), "cluster_size", "n_variants"
    )


def identical_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tables with identical schemas as candidates for merging or dropping."""
    return group_identical_schemas(read_descriptions(spark, data_dir))


def numbered_table_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbered copies of a table and whether their column lists have diverged."""
    return group_numbered_tables(Crawls.read(spark, data_dir))


def similar_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of tables with nearly the same column names, such as successive versions."""
    return find_similar_table_pairs(Crawls.read(spark, data_dir).column_listing)


def schema_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tables by schema similarity so that all versions of a dataset can be reviewed together."""
    return cluster_similar_tables(Crawls.read(spark, data_dir).column_listing)
