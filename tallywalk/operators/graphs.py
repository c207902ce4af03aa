"""Graph traversals over edge DataFrames with ``src`` and ``dst`` columns.

There is no depth limit. Each iteration doubles the distance covered or contracts whole stars, so the
number of iterations is logarithmic in the length of the longest chain. ``scope`` lists the columns
that partition the edges into independent graphs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
    when,
)

from tallywalk.operators.joins import null_safe_join, tiled_join
from tallywalk.workspace import materialize, stored

# A path's length and hop count are packed into one integer, with the hop count in the low bits.
HOP_BITS = 32


def _extend_paths(
    prefixes: DataFrame, suffixes: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Join ``prefixes.dst`` to ``suffixes.src`` to form longer paths, keeping the other columns of both.

    Nodes with high degree on both sides are distributed across tasks. Pass materialized inputs.
    """
    left = prefixes.withColumnRenamed("dst", "_via")
    right = suffixes.withColumnRenamed("src", "_via")
    return tiled_join(left, right, [*scope, "_via"]).drop("_via")


def _merge_min_depths(
    paths: DataFrame, extended: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the minimum ``depth`` per pair across ``paths`` and ``extended``, adding ``_before`` to the latter."""
    extended = extended.withColumn("depth", col("_before") + col("depth")).drop(
        "_before"
    )
    return materialize(
        paths.unionByName(extended)
        .groupBy(*scope, "src", "dst")
        .agg(F.min("depth").alias("depth"))
    )


def shortest_paths(
    edges: DataFrame, scope: Sequence[str] = (), length: Column | None = None
) -> DataFrame:
    """Return every pair connected by one or more edges, with the minimum total ``length`` as ``depth``.

    Edge lengths must be positive integers and default to 1.
    """
    cost = shiftleft((lit(1) if length is None else length).cast("long"), HOP_BITS) + 1
    paths = materialize(
        edges.groupBy(*scope, "src", "dst").agg(F.min(cost).alias("depth"))
    )
    hops = 1
    while not (frontier := paths.filter(col("depth") % 2**HOP_BITS == hops)).isEmpty():
        paths = _merge_min_depths(
            paths,
            _extend_paths(frontier.withColumnRenamed("depth", "_before"), paths, scope),
            scope,
        )
        hops *= 2
    return paths.withColumn("depth", shiftright("depth", HOP_BITS).cast("int"))


def _follow_chains(
    paths: DataFrame, pointers: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Extend ``paths`` to every node along ``pointers``, and resolve each pointer to the end of its chain.

    Pointers must be acyclic, with at most one per node. Pointer jumping doubles their reach each iteration.
    """
    join_keys = [*scope, "_via"]
    while True:
        next_hops = pointers.withColumnRenamed("src", "_via")
        prefixes = paths.withColumnsRenamed({"dst": "_via", "depth": "_before"})
        paths = _merge_min_depths(
            paths, null_safe_join(prefixes, next_hops, join_keys).drop("_via"), scope
        )
        doubled = null_safe_join(
            pointers.withColumnsRenamed({"dst": "_via", "depth": "_before"}),
            next_hops,
            join_keys,
            "left",
        )
        doubled = materialize(doubled)
        if doubled.filter(col("dst").isNotNull()).isEmpty():
            return paths, pointers
        depth = col("_before") + coalesce("depth", lit(0))
        pointers = doubled.select(
            *scope, "src", coalesce("dst", "_via").alias("dst"), depth.alias("depth")
        )


def count_reachable_nodes(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the out-degree (``n_direct``), reachable node count (``n_reached``) and ``max_depth`` per ``src``.

    A node never counts itself. A node with a single outgoing edge reaches its target and everything
    the target reaches, so its metrics are sums along a chain. Pairs are enumerated only for nodes
    that branch or lead to a cycle, so a chain needs at most one row per node.
    """
    src_keys, depth = [*scope, "src"], col("depth")
    edges = edges.filter(col("src") != col("dst")).select(*src_keys, "dst").distinct()
    edges = materialize(edges.withColumn("depth", lit(1)))
    degrees = edges.groupBy(*src_keys).agg(
        count("*").alias("n_direct"), F.min("dst").alias("dst")
    )
    nodes = edges.select(*scope, explode(array("src", "dst")).alias("node")).distinct()
    acyclic = compute_dependency_levels(nodes, edges, scope).withColumnRenamed(
        "node", "src"
    )
    pointers = degrees.filter(col("n_direct") == 1).join(acyclic, src_keys, "left_semi")
    pointers = materialize(pointers.select(*src_keys, "dst", lit(1).alias("depth")))
    branch_paths, chains = _follow_chains(
        null_safe_join(edges, pointers.select(*src_keys), src_keys, "left_anti"),
        pointers,
        scope,
    )
    branch_stats = materialize(
        shortest_paths(branch_paths, scope, depth)
        .filter(col("src") != col("dst"))
        .groupBy(*src_keys)
        .agg(
            count_if(depth == 1).alias("n_direct"),
            count("*").alias("n_reached"),
            F.max(depth).alias("max_depth"),
        )
    )
    chain_stats = null_safe_join(
        chains, branch_stats.withColumnRenamed("src", "dst"), [*scope, "dst"], "left"
    ).select(
        *src_keys,
        lit(1).cast("long").alias("n_direct"),
        *(
            (depth + coalesce(name, lit(0))).alias(name)
            for name in ("n_reached", "max_depth")
        ),
    )
    return branch_stats.unionByName(chain_stats)


def find_reachable_leaves(
    edges: DataFrame, scope: Sequence[str] = (), starts: Column | None = None
) -> DataFrame:
    """Pair each ``src``, optionally filtered by ``starts``, with every reachable ``dst`` flagged ``is_leaf``.

    A pair is flagged ``is_doubtful`` if every path between them has an edge with that flag. Each
    iteration replaces a non-leaf target with that target's own targets, so a chain never needs more
    rows than it has nodes and leaves. Once a node has no incoming edges left, its leaves move to the
    result, so each iteration processes only unresolved rows.
    """
    src_keys = [*scope, "src"]
    is_leaf = col("is_leaf")
    is_target = col("_is_target")
    columns = [*src_keys, "dst", "is_leaf", "is_doubtful"]
    is_requested = lit(True) if starts is None else starts
    reachable = materialize(edges.select(*columns))
    leaf_pairs = reachable.filter(is_leaf & is_requested)
    has_unresolved = not reachable.filter(~is_leaf).isEmpty()
    while has_unresolved:
        targets = (
            reachable.filter(~is_leaf)
            .select(*scope, col("dst").alias("src"))
            .distinct()
            .hint("merge")
        )
        flagged = null_safe_join(
            reachable.select(*columns),
            targets.withColumn("_is_target", lit(True)),
            src_keys,
            "left",
        )
        active = materialize(flagged.filter(is_target | (is_requested & ~is_leaf)))
        prefixes = active.filter(~is_leaf).select(
            *src_keys, "dst", col("is_doubtful").alias("_doubt"), is_target
        )
        suffixes = active.filter(is_target).select(*columns)
        extended = _extend_paths(prefixes, suffixes, scope).withColumn(
            "is_doubtful", col("is_doubtful") | col("_doubt")
        )
        existing = suffixes.filter(is_leaf).withColumn("_is_target", lit(False))
        grouped = existing.union(extended.select(*existing.columns)).groupBy(*columns)
        # _is_gain is false for an existing row, true for a target's new row, and null for non-target nodes.
        reachable = stored(grouped.agg(bool_and(is_target).alias("_is_gain")), "reach")
        is_new = col("_is_gain")
        leaf_pairs = leaf_pairs.union(
            reachable.filter(is_leaf & is_requested & ~is_new.eqNullSafe(False)).select(
                *columns
            )
        )
        # If no target reached a new leaf in this iteration, only cyclic edges remain.
        has_unresolved = all(
            reachable.agg(count_if(~is_leaf), count_if(is_leaf & is_new)).first()
        )
    return leaf_pairs.groupBy(*src_keys, "dst").agg(
        bool_and("is_doubtful").alias("is_doubtful")
    )


def compute_dependency_levels(
    nodes: DataFrame, edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each ``node``'s topological ``level``: 1 without outgoing edges, else its highest target's level plus 1.

    Nodes that are on or lead to a cycle are excluded. Both endpoints of every edge must be in ``nodes``.
    """
    walks = materialize(edges.select(*scope, "src", "dst").distinct())
    src_nodes = walks.select(*scope, col("src").alias("node"))
    levels = (
        nodes.select(*scope, "node")
        .join(src_nodes, [*scope, "node"], "left_anti")
        .withColumn("level", lit(1))
    )
    levels, hops = materialize(levels), 1
    # Invariant: ``walks`` holds the walks of exactly ``hops`` edges, and ``levels`` the nodes that start no such walk.
    while True:
        resolved = materialize(
            walks.join(levels.withColumnRenamed("node", "dst"), [*scope, "dst"], "left")
            .groupBy(*scope, col("src").alias("node"))
            .agg(
                when(count("level") == count("*"), F.max("level") + hops).alias("level")
            )
            .filter(col("level").isNotNull())
        )
        if resolved.isEmpty():
            return levels
        levels = levels.unionByName(resolved)
        walks = materialize(_extend_paths(walks, walks, scope).distinct())
        hops *= 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected graph to the smallest node of its ``component``, which itself gets no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the number of edges.

    Each iteration is written out with `stored`. Edges compress well, so do not let Spark broadcast the
    result based on its file size.
    """
    ordered_endpoints = greatest("src", "dst").alias("high"), least("src", "dst").alias(
        "low"
    )
    links = stored(
        edges.filter(col("src") != col("dst")).select(*ordered_endpoints).distinct(),
        "links",
    )
    while not _is_star_forest(links):
        min_lower_neighbors = (
            links.groupBy(col("high").alias("low"))
            .agg(F.min("low").alias("least"))
            .hint("merge")
        )
        large_star = null_safe_join(links, min_lower_neighbors, ["low"], "left").select(
            "high", coalesce("least", "low").alias("low")
        )
        min_neighbors = large_star.groupBy("high").agg(F.min("low").alias("least"))
        small_star = null_safe_join(
            large_star, min_neighbors.hint("merge"), ["high"]
        ).filter(col("low") != col("least"))
        links = stored(
            min_neighbors.union(small_star.select("low", "least"))
            .toDF("high", "low")
            .distinct(),
            "links",
        )
    return links.toDF("node", "component")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node linked to a smaller node has exactly one edge."""
    endpoints = links.unpivot([], ["high", "low"], "end", "node")
    is_unresolved = bool_or(col("end") == "high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unresolved.alias("is_open"))
        .filter("is_open")
        .isEmpty()
    )
