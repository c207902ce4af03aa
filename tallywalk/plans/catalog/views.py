"""Direct and transitive view dependencies.

A view depends on each name that follows ``from`` or ``join`` in its SQL text. Object names are
normalized to lowercase ``database.table`` because the catalog is case-insensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    collect_set,
    concat_ws,
    count,
    explode_outer,
    lit,
    lower,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from tallywalk.operators.graphs import (
    count_reachable_nodes,
    compute_dependency_levels,
    shortest_paths,
)
from tallywalk.operators.joins import null_safe_join
from tallywalk.plans.catalog.descriptions import (
    parse_description_details,
    detail_value,
    read_descriptions,
)
from tallywalk.sources.crawls import RUN, Crawls
from tallywalk.workspace import materialize

VIEW_TEXT_LABEL = "View Text"
SOURCE_NAME_PATTERN = r"(?<![a-z0-9_])(?:from|join)\s+(?=([a-z0-9_]+(?:\.[a-z0-9_]+)?))"
VIEW = (RUN, "view_name")


def qualified_name() -> Column:
    """Return the row's table name as lowercase ``database.table``."""
    return lower(concat_ws(".", "owner", "table_name"))


def qualified(name: Column) -> Column:
    """Prefix a name from a view's SQL text with the view's database, unless it is already qualified."""
    return when(name.contains("."), name).otherwise(
        concat_ws(".", lower("owner"), name)
    )


def extract_view_sources(descriptions: DataFrame) -> DataFrame:
    """Return the distinct pairs of view and ``source_name``. A view with no sources gets a null ``source_name``."""
    source_names = regexp_extract_all(
        replace(lower("text"), lit("`"), lit("")), lit(SOURCE_NAME_PATTERN), 1
    )
    return materialize(
        parse_description_details(descriptions, VIEW_TEXT_LABEL)
        .withColumn("text", detail_value(VIEW_TEXT_LABEL))
        .filter(col("text").isNotNull())
        .withColumn("source_name", explode_outer(transform(source_names, qualified)))
        .select(RUN, qualified_name().alias("view_name"), "source_name")
        .distinct()
    )


def _dependency_edges(sources: DataFrame) -> DataFrame:
    return sources.filter(col("source_name").isNotNull()).toDF(RUN, "src", "dst")


def find_broken_views(crawls: Crawls) -> DataFrame:
    """Find views that reference an object missing from their run's listing, with the latest earlier run that listed it."""
    dependencies = _dependency_edges(
        extract_view_sources(crawls.table_descriptions)
    ).toDF(*VIEW, "missing_name")
    listed_objects = crawls.table_listing.filter(col("owner") != "")
    runs_by_object = listed_objects.groupBy(qualified_name().alias("missing_name")).agg(
        collect_set(RUN).alias("runs")
    )
    last_seen = array_max(F.filter("runs", lambda run_ms: run_ms < col(RUN)))
    return (
        null_safe_join(dependencies, runs_by_object, ["missing_name"], "left")
        .filter(col("runs").isNull() | ~array_contains("runs", col(RUN)))
        .select(*VIEW, "missing_name", last_seen.alias("last_seen_ms"))
    )


def trace_view_dependencies(descriptions: DataFrame) -> DataFrame:
    """Return each view's transitive dependencies, with the shortest path length as ``depth``.

    A view in a cycle depends on itself.
    """
    sources = extract_view_sources(descriptions)
    paths = shortest_paths(_dependency_edges(sources), [RUN]).toDF(
        *VIEW, "source_name", "depth"
    )
    views = sources.select(
        RUN, col("view_name").alias("source_name"), lit(True).alias("is_view")
    ).distinct()
    return null_safe_join(paths, views, [RUN, "source_name"], "left").fillna(
        False, "is_view"
    )


def compute_view_build_order(descriptions: DataFrame) -> DataFrame:
    """Compute the topological level (``wave``) at which each view can be created, or null if a cycle blocks it."""
    sources = extract_view_sources(descriptions)
    views = materialize(
        sources.groupBy(*VIEW).agg(count("source_name").alias("n_sources"))
    )
    view_names = views.select(*VIEW)
    view_edges = null_safe_join(
        _dependency_edges(sources),
        view_names.toDF(RUN, "dst"),
        [RUN, "dst"],
        "left_semi",
    )
    levels = compute_dependency_levels(
        view_names.toDF(RUN, "node"), view_edges, [RUN]
    ).toDF(*VIEW, "wave")
    return views.join(levels, list(VIEW), "left")


def count_dependents(descriptions: DataFrame) -> DataFrame:
    """Count the direct and total dependent views of each object that a view references."""
    reversed_edges = _dependency_edges(extract_view_sources(descriptions)).toDF(
        RUN, "dst", "src"
    )
    return count_reachable_nodes(reversed_edges, [RUN]).toDF(
        RUN, "source_name", "n_direct", "n_dependent", "max_depth"
    )


def broken_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views that reference a missing table or view."""
    return find_broken_views(Crawls.read(spark, data_dir))


def view_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive dependencies of each view."""
    return trace_view_dependencies(read_descriptions(spark, data_dir))


def view_build_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order in which the views can be recreated."""
    return compute_view_build_order(read_descriptions(spark, data_dir))


def drop_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the views that depend on each table or view, for impact analysis before a change."""
    return count_dependents(read_descriptions(spark, data_dir))
