"""Resolve the identifiers in all view queries, using joins.

The result is a column lineage graph. A view column points to an output of its query. An output points
to the select item or star-expanded column at the same position in each branch. A select item points to
what it references: a subquery output or a column of a catalog entry. A node is identified by three
integers: a ``view``, a ``part`` of that view (a query, a select item or `DESCRIBED`) and a ``column`` of
that part. Only leaf nodes carry names and a status, in their ``end`` field.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    flatten,
    get,
    inline_outer,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from tallywalk.functions.view_text import (
    ITEM,
    MENTION,
    NAME_COLUMNS,
    SOURCE,
    STAR,
    WHOLE_QUERY,
    WITH,
    names_in,
)
from tallywalk.operators.graphs import find_reachable_leaves
from tallywalk.operators.joins import broadcast_if_small, null_safe_join
from tallywalk.sources.crawls import RUN
from tallywalk.workspace import materialize, ship_library_to_workers

DESCRIBED = WHOLE_ITEM = -1
FOUND, MISSING = "found", "missing"
# Numeric view ID, unique across all runs; null for tables.
VIEW_ID = "view_id"

_QUERY, _BRANCH, _INNER = ([VIEW_ID, name] for name in ("query", "branch", "inner"))


def _make_node(
    view: Column | int,
    part: Column | int,
    column: Column | int,
    end: Column | None = None,
) -> Column:
    fields = {"view": view, "part": part, "column": column, "end": end}
    node = struct(*(lit(value) for value in fields.values()))
    return node.cast("struct<view: long, part: int, column: int, end: array<string>>")


def _current_view_node(part: Column | int, column: Column | int = WHOLE_ITEM) -> Column:
    return _make_node(col(VIEW_ID), part, column)


def _end(entry: Column, column: Column, status: str) -> Column:
    return when(
        column.isNotNull(), _make_node(0, 0, 0, array(entry, column, lit(status)))
    )


def _named_node(name: Column, node: Column) -> Column:
    return struct(name.alias("name"), node.alias("node"))


def _concat_in_order(array_col: str) -> Column:
    """Concatenate a group's ``array_col`` arrays, sorted by ``order``."""
    return flatten(
        sort_array(collect_list(struct("order", array_col)))[array_col]
    ).alias(array_col)


def _index_of(names: Column, name: Column) -> Column:
    return nullif(array_position(names, name), lit(0)).cast("int") - 1


def _scan(views: DataFrame) -> DataFrame:
    return_type = ArrayType(StructType.fromDDL(NAME_COLUMNS))
    views = ship_library_to_workers(views)
    parse_udf = arrow_udf(
        lambda texts: pa.array(
            map(names_in, texts.to_pylist()), to_arrow_type(return_type)
        ),
        return_type,
    )
    return materialize(
        views.select(VIEW_ID, RUN, "database", inline_outer(parse_udf("text")))
    )


def _resolve_sources(
    sources: DataFrame, ctes: DataFrame, entries: DataFrame
) -> DataFrame:
    """Resolve each source to an ``inner`` query (a subquery or the nearest CTE in scope), or else to a catalog ``entry``."""
    parts, position = col("parts"), col("place")
    scopes = ctes.groupBy(VIEW_ID, array("alias").alias("parts")).agg(
        collect_list(struct(position, "until", "inner")).alias("scopes")
    )
    nearest_cte = array_max(
        F.filter(
            "scopes", lambda scope: position.between(scope["place"], scope["until"])
        )
    )
    entry = array_join(F.slice(array_prepend(parts, col("database")), -2, 2), ".")
    resolved = (
        sources.join(scopes, [VIEW_ID, "parts"], "left")
        .withColumn("inner", coalesce("inner", nearest_cte["inner"]))
        .select(
            *_BRANCH,
            RUN,
            position,
            "alias",
            "inner",
            when(col("inner").isNull(), entry).alias("entry"),
        )
    )
    catalog = entries.select(RUN, "name", "columns", VIEW_ID).toDF(
        RUN, "entry", "names", "entry_view"
    )
    catalog_sources = null_safe_join(
        resolved.where(col("entry") != ""),
        catalog.hint("merge"),
        [RUN, "entry"],
        "left",
    )
    return materialize(
        catalog_sources.unionByName(
            resolved.where(col("entry").isNull()), allowMissingColumns=True
        )
    )


def _join_stars_to_sources(stars: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each star to the sources it expands, and add their ``order`` within the branch."""
    stars = stars.select(
        *_BRANCH,
        "query",
        col("place").alias("star"),
        get("parts", 0).alias("qualifier"),
    )
    matched = stars.join(sources, _BRANCH).where(
        col("qualifier").isNull() | (col("qualifier") == col("alias"))
    )
    return matched.withColumn("order", array("star", "place"))


def _resolve_output_names(
    items: DataFrame, stars: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return the output column ``names`` of each query, taken from its first branch.

    A star over a subquery is replaced by that subquery's own select items and stars, so each
    iteration doubles the resolved nesting depth.
    """
    first_branches = (
        items.union(stars).groupBy(*_QUERY).agg(F.min("branch").alias("branch"))
    )
    named_items = items.withColumns({"order": array("place"), "names": array("alias")})
    projection = named_items.unionByName(
        _join_stars_to_sources(stars, sources), allowMissingColumns=True
    ).join(first_branches, first_branches.columns)
    projection = materialize(projection.select(*_QUERY, "order", "names", "inner"))
    is_unresolved = col("inner").isNotNull()
    while not projection.where(is_unresolved).isEmpty():
        expanded = projection.where(is_unresolved).join(
            projection.toDF(*_INNER, "below", "found", "further"), _INNER
        )
        expanded = expanded.select(
            *_QUERY, concat("order", "below"), "found", "further"
        )
        projection = materialize(projection.where(~is_unresolved).union(expanded))
    return materialize(
        projection.where(col("names").isNotNull())
        .groupBy(*_QUERY)
        .agg(_concat_in_order("names"))
    )


def _with_source_columns(sources: DataFrame, outputs: DataFrame) -> DataFrame:
    """Add ``cells``: the name and node of each column that a source exposes."""
    entry, view = col("entry"), col("entry_view")

    def make_catalog_column(name: Column, index: Column) -> Column:
        return _named_node(
            name,
            when(view.isNull(), _end(entry, name, FOUND)).otherwise(
                _make_node(view, DESCRIBED, index)
            ),
        )

    catalog_columns = transform("names", make_catalog_column)
    subquery_columns = transform(
        "outputs",
        lambda name, index: _named_node(name, _current_view_node(col("inner"), index)),
    )
    joined = sources.join(outputs.toDF(*_INNER, "outputs"), _INNER, "left")
    return joined.withColumn(
        "cells", coalesce(catalog_columns, subquery_columns, array())
    )


def _column_edges(views: DataFrame, outputs: DataFrame) -> DataFrame:
    """Build edges from each view column to the query output with the same name.

    Fall back to the output at the same position if that output is unnamed or the view renames all columns.
    """
    names, columns, index, column = map(col, ("names", "columns", "index", "column"))
    renames_all = size(array_intersect(names, columns)) == 0
    positional_index = when(
        (size(names) == size(columns))
        & (col("renames_all") | get(names, index).isNull()),
        index,
    )
    return (
        views.join(outputs.where(col("query") == WHOLE_QUERY), VIEW_ID)
        .select("*", renames_all.alias("renames_all"))
        .select("*", posexplode(columns).alias("index", "column"))
        .select(
            _current_view_node(DESCRIBED, index),
            _current_view_node(
                WHOLE_QUERY, coalesce(_index_of(names, column), positional_index)
            ),
        )
    )


def _output_edges(
    items: DataFrame, stars: DataFrame, sources: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Build edges from each query output to the column at the same position in each branch.

    If a branch has a different column count, the schema of a star-expanded source has changed, so
    its columns are matched by name instead of by position.
    """
    item_cells = array(_named_node(col("alias"), _current_view_node(col("place"))))
    segments = items.withColumns({"order": array("place"), "cells": item_cells})
    segments = segments.unionByName(
        _join_stars_to_sources(stars, sources), allowMissingColumns=True
    )
    branches = (
        segments.groupBy(*_QUERY, "branch")
        .agg(_concat_in_order("cells"))
        .join(outputs, _QUERY)
    )
    names_on_mismatch = when(size("cells") != size("names"), col("names")).alias(
        "uneven"
    )
    index = when(col("uneven").isNull(), col("pos")).otherwise(
        _index_of(col("uneven"), col("col.name"))
    )
    return branches.select(*_QUERY, names_on_mismatch, posexplode("cells")).select(
        _current_view_node(col("query"), index), "col.node"
    )


def _reference_edges(references: DataFrame, sources: DataFrame) -> DataFrame:
    """Resolve each column reference by name against the sources of its branch, or only the source that qualifies it.

    A reference may have a database prefix and trailing struct fields. If the only candidate source is
    a catalog entry that lacks the column, the column is marked `MISSING`.
    """
    parts, column, candidate_sources, matches = map(
        col, ("parts", "column", "addressed", "found")
    )
    sources_in_scope = sources.groupBy(*_BRANCH).agg(
        collect_list(struct("alias", "entry", "cells")).alias("sources")
    )

    def index_after_qualifier(index: int) -> Column:
        is_qualifier = (size(parts) > index + 1) & array_contains(
            "sources.alias", get(parts, index)
        )
        return when(is_qualifier, index + 1)

    name_index = col("at")
    matching_cells = F.filter(
        flatten(candidate_sources["cells"]), lambda cell: cell["name"] == column
    )
    only_entry = when(size(candidate_sources) == 1, get(candidate_sources, 0)["entry"])
    fallback = when(col("inner").isNotNull(), _current_view_node(col("inner"), 0)).when(
        only_entry.isNotNull(), _end(only_entry, column, MISSING)
    )
    return (
        references.join(sources_in_scope, _BRANCH, "left")
        .withColumn(
            "at", coalesce(index_after_qualifier(0), index_after_qualifier(1), lit(0))
        )
        .withColumn("column", get(parts, name_index))
        .withColumn(
            "addressed",
            F.filter(
                "sources",
                lambda source: (name_index == 0)
                | (source["alias"] == get(parts, name_index - 1)),
            ),
        )
        .withColumn("found", array_distinct(matching_cells["node"]))
        .withColumn(
            "found", when(size(matches) > 0, matches).otherwise(array(fallback))
        )
        .select(
            _current_view_node(col("place")), explode_outer(matches), size(matches) > 1
        )
    )


def _find_dependent_views(sources: DataFrame, tables: DataFrame) -> DataFrame:
    """Find the views that read any of ``tables``, directly or transitively. No other view can derive a column from them."""
    table_reads = sources.join(
        tables.toDF(RUN, "entry").hint("merge"), [RUN, "entry"], "left_semi"
    )
    view_edges = sources.where(col("entry_view").isNotNull()).select(
        VIEW_ID, "entry_view", lit(False)
    )
    edges = (
        view_edges.union(table_reads.select(VIEW_ID, lit(-1), lit(True)))
        .toDF("src", "dst", "is_leaf")
        .distinct()
    )
    reachable = find_reachable_leaves(edges.withColumn("is_doubtful", lit(False)))
    return broadcast_if_small(materialize(reachable.select(col("src").alias(VIEW_ID))))


def build_lineage_graph(
    views: DataFrame, entries: DataFrame, tables: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return ``views``, filtered to those that depend on ``tables`` if given, and their ``src, dst`` lineage edges.

    An edge is flagged ``is_doubtful`` if its column reference is ambiguous.
    """
    names, kind = _scan(views), col("kind")
    sources = _resolve_sources(
        names.where(kind == SOURCE), names.where(kind == WITH), entries
    )
    if tables is not None:
        dependent_views = _find_dependent_views(sources, tables)
        unfiltered_dfs = (
            views.drop("text", "types"),
            names.where(kind.isin(ITEM, STAR, MENTION)),
            sources,
        )
        views, names, sources = (
            materialize(df.join(dependent_views, VIEW_ID, "left_semi"))
            for df in unfiltered_dfs
        )
    items, stars, references = (
        names.where(kind == value) for value in (ITEM, STAR, MENTION)
    )
    outputs = _resolve_output_names(items, stars, sources)
    sources = _with_source_columns(sources, outputs)
    unambiguous_edges = _column_edges(views, outputs).union(
        _output_edges(items, stars, sources, outputs)
    )
    edges = unambiguous_edges.select("*", lit(False)).union(
        _reference_edges(references, sources)
    )
    return views, edges.toDF("src", "dst", "is_doubtful").where(
        col("dst.column").isNotNull()
    )
