"""Compute column-level lineage from views to their source tables.

Spark can only analyse a query against a live catalog, one view at a time. This job uses crawled
metadata instead and processes all views at once. Joins resolve the names in the view queries into a
lineage graph, and source columns are propagated through subqueries and nested views of any depth.
Columns used only in filters or join conditions do not count as sources.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    get,
    inline,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    transform,
    when,
)

from tallywalk.operators.graphs import find_reachable_leaves
from tallywalk.plans.catalog.descriptions import (
    parse_descriptions,
    detail_value,
    deduplicate_columns_by_name,
    section_size,
    read_descriptions,
)
from tallywalk.plans.catalog.view_names import (
    DESCRIBED,
    FOUND,
    VIEW_ID,
    build_lineage_graph,
)
from tallywalk.plans.catalog.views import VIEW, VIEW_TEXT_LABEL, qualified_name
from tallywalk.sources.crawls import NEXT_RUN, RUN, with_neighbouring_runs
from tallywalk.sources.tables import read_table
from tallywalk.workspace import materialize


def build_catalog_entries(*description_dfs: DataFrame) -> DataFrame:
    """Build one entry per run and lowercase ``name``, with its ``columns``, ``types`` and, for views, ``text``.

    Entries with the same name are deduplicated, keeping the first by argument order, database and table.
    Each view gets a surrogate key so that its many references and edges need not repeat its run and name.
    """
    parsed_dfs = (
        parse_descriptions(df).withColumn("rank", lit(rank))
        for rank, df in enumerate(description_dfs)
    )
    lowercase_columns = transform(
        "columns", lambda line: line.withField("col_name", lower(line["col_name"]))
    )
    entry = struct(
        lower("owner").alias("database"),
        lower(detail_value(VIEW_TEXT_LABEL)).alias("text"),
        (section_size("details") > 0).alias("has_details"),
        col("columns.col_name").alias("columns"),
        col("columns.data_type").alias("types"),
    )
    return materialize(
        reduce(DataFrame.union, parsed_dfs)
        .withColumn("columns", lowercase_columns)
        .withColumn("columns", deduplicate_columns_by_name())
        .groupBy(RUN, qualified_name().alias("name"))
        .agg(min_by(entry, struct("rank", "owner", "table_name")).alias("entry"))
        .select(RUN, "name", "entry.*")
        .withColumn(
            VIEW_ID, when(col("text").isNotNull(), monotonically_increasing_id())
        )
    )


def trace_entry_lineage(
    entries_df: DataFrame, tables_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per view column and source table column, with a ``status``.

    The status is ``found`` for a described table column, ``missing`` if the lineage path ends at a column
    absent from the crawl, and ``ambiguous`` if every path includes an unqualified name that could resolve to
    different columns. A view column with no source, such as a constant or one in a cycle, gets a single
    row with status ``none``. If ``tables_df`` (``run_ms, name``) is given, the result covers the views that
    read any of those tables, directly or through other views, and all lineage paths to them.
    """
    views_df = entries_df.filter(col("text").isNotNull()).withColumnRenamed(
        "name", "view_name"
    )
    views_df, edges_df = build_lineage_graph(views_df, entries_df, tables_df)
    edges_df = edges_df.withColumn("is_leaf", col("dst.end").isNotNull())
    leaf = col("dst.end")
    join_keys = [VIEW_ID, "index"]
    status = when(col("is_doubtful"), "ambiguous").otherwise(leaf[2])
    sources_df = find_reachable_leaves(edges_df, starts=col("src.part") == DESCRIBED)
    sources_df = sources_df.select("src.view", "src.column", leaf[0], leaf[1], status)
    sources_df = sources_df.toDF(*join_keys, "source_name", "source_column", "status")
    view_columns_df = views_df.select(
        *VIEW, VIEW_ID, posexplode("columns").alias("index", "column_name")
    )
    return (
        view_columns_df.join(sources_df, join_keys, "left")
        .drop(*join_keys)
        .fillna("none", "status")
    )


def trace_column_lineage(descriptions_df: DataFrame) -> DataFrame:
    """Run `trace_entry_lineage` on the tables and views in ``descriptions_df``."""
    # Mask types and other details that lineage does not use. Keep empty values, as they identify headers.
    is_unused = (col("col_name") != VIEW_TEXT_LABEL) & (col("data_type") != "")
    masked_df = descriptions_df.withColumn(
        "data_type", when(is_unused, "?").otherwise(col("data_type"))
    )
    return trace_entry_lineage(build_catalog_entries(masked_df))


def find_impacted_view_columns(
    descriptions_df: DataFrame, extra_views_df: DataFrame
) -> DataFrame:
    """Find view columns whose source column in the previous run has been dropped or has changed type.

    Runs are taken from ``descriptions_df``; ``extra_views_df`` describes additional views for the same runs.
    Only tables with details in both runs are compared, because a description without details is truncated.
    """
    entries_df = build_catalog_entries(descriptions_df, extra_views_df)
    tables_df = entries_df.filter(col("text").isNull() & col("has_details"))
    tables_df = tables_df.select(
        RUN, col("name").alias("source_name"), "columns", "types"
    )
    next_run_df = tables_df.toDF(NEXT_RUN, "source_name", "new_columns", "new_types")
    new_type = get(
        "new_types", array_position("new_columns", col("source_column")).cast("int") - 1
    )
    changes_df = materialize(
        with_neighbouring_runs(tables_df, descriptions_df)
        .join(next_run_df.hint("merge"), [NEXT_RUN, "source_name"])
        .filter(
            (col("columns") != col("new_columns")) | (col("types") != col("new_types"))
        )
        .select(
            "*",
            inline(arrays_zip("columns", "types")).alias("source_column", "old_type"),
        )
        .select(
            RUN,
            NEXT_RUN,
            "source_name",
            "source_column",
            "old_type",
            new_type.alias("new_type"),
        )
        .filter(~col("old_type").eqNullSafe(col("new_type")))
    )
    lineage_df = trace_entry_lineage(
        entries_df, changes_df.select(RUN, "source_name")
    ).filter(col("status") == FOUND)
    change_type = (
        when(col("new_type").isNull(), "dropped").otherwise("retyped").alias("change")
    )
    return (
        changes_df.hint("merge")
        .join(lineage_df, [RUN, "source_name", "source_column"])
        .select(
            col(NEXT_RUN).alias(RUN),
            "source_name",
            "source_column",
            change_type,
            "old_type",
            "new_type",
            *VIEW[1:],
            "column_name",
        )
    )


def view_column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source table columns of every view column, with all names in lowercase."""
    return trace_column_lineage(read_descriptions(spark, data_dir))


def column_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report view columns whose source column was dropped or changed type since the previous crawl."""
    return find_impacted_view_columns(
        read_descriptions(spark, data_dir),
        read_table(spark, data_dir, "view_descriptions"),
    )
