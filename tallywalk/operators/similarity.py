"""Exact Jaccard similarity between sets, without comparing all pairs.

Uses the prefix and position filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). With each set's tokens sorted by ascending frequency, two similar sets
must share a token in their prefixes, so frequent tokens rarely generate candidates. A 64-bit
parity mask per set then prunes most false positives before any tokens are compared: each token
flips one bit, so two masks cannot differ in more bits than their sets differ in tokens.

The input needs a unique long ``set_id``, an array of distinct ``tokens``, and the ``scope``
columns within which sets are compared. Deduplicate identical sets first, and materialize the
input because it is read several times.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    least,
    row_number,
    struct,
    xxhash64,
)

from tallywalk.operators.graphs import connected_components
from tallywalk.operators.joins import null_safe_join, tiled_join
from tallywalk.operators.windows import top_n_per_group
from tallywalk.workspace import materialize

SKEWED_BUCKET_SIZE = 200
PIVOTS_PER_BUCKET = 4


def find_similar_pairs(
    sets: DataFrame, scope: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return each (``src``, ``dst``) pair at or above ``threshold`` once, with ``n_shared`` and ``n_union``."""
    entries = _build_prefix_entries(sets, scope, threshold)
    return _verify_candidates(
        _generate_candidates(entries, entries, threshold), sets, threshold
    )


def group_similar_sets(
    sets: DataFrame,
    scope: Sequence[str],
    threshold: Fraction,
    skewed_bucket_size: int = SKEWED_BUCKET_SIZE,
) -> DataFrame:
    """Add a ``group_id`` shared by all ``sets`` that are transitively connected by similar pairs.

    A large cluster of near duplicates has quadratically many similar pairs, but few are needed to
    connect it. Each skewed bucket is first compared against a few of its own members as pivots.
    Pairs within the largest resulting group are redundant and are never generated.
    """
    entries = _build_prefix_entries(sets, scope, threshold)
    skewed_buckets = materialize(
        entries.filter("is_indexed")
        .groupBy("bucket")
        .count()
        .filter(col("count") > skewed_bucket_size)
    )
    if skewed_buckets.isEmpty():
        return _assign_group_ids(
            sets,
            _verify_candidates(
                _generate_candidates(entries, entries, threshold), sets, threshold
            ),
        )

    skewed_entries = entries.join(skewed_buckets, "bucket", "left_semi")
    pivots = top_n_per_group(
        skewed_entries.filter("is_indexed"),
        ["bucket"],
        [xxhash64("set_id")],
        PIVOTS_PER_BUCKET,
    )
    pivot_pairs = null_safe_join(
        _as_pair_side(skewed_entries, "src"), _as_pair_side(pivots, "dst"), ["bucket"]
    )
    pivot_edges = materialize(_verify_candidates(pivot_pairs, sets, threshold))

    grouped = materialize(_assign_group_ids(entries, pivot_edges))
    largest_groups = (
        grouped.join(skewed_buckets, "bucket", "left_semi")
        .groupBy("bucket", "group_id")
        .count()
        .groupBy("bucket")
        .agg(F.max(struct("count", "group_id"))["group_id"].alias("group_id"))
    )
    largest_group_entries = materialize(
        null_safe_join(grouped, largest_groups, ["bucket", "group_id"], "left_semi")
    )
    other_entries = materialize(
        null_safe_join(grouped, largest_groups, ["bucket", "group_id"], "left_anti")
    )
    remaining_pairs = _generate_candidates(
        other_entries, grouped, threshold
    ).unionByName(_generate_candidates(largest_group_entries, other_entries, threshold))
    return _assign_group_ids(
        sets,
        pivot_edges.unionByName(_verify_candidates(remaining_pairs, sets, threshold)),
    )


def _ceil_fraction(size: Column, ratio: Fraction) -> Column:
    """Return the ceiling of ``size * ratio``."""
    return floor((size * ratio.numerator + ratio.denominator - 1) / ratio.denominator)


def _build_prefix_entries(
    sets: DataFrame, scope: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return the prefix (rarest tokens) of each set. ``rest`` counts a token and the more frequent ones in its set.

    The larger set of a pair probes with all of its entries. The smaller set needs only the shorter
    prefix flagged ``is_indexed``. A ``bucket`` identifies one token within one scope.
    """
    tokens = sets.select(
        "set_id",
        F.size("tokens").alias("size"),
        *scope,
        explode("tokens").alias("token"),
    )
    tokens = tokens.select("set_id", "size", struct(*scope, "token").alias("bucket"))
    token_counts = tokens.groupBy("bucket").count()
    set_window = Window.partitionBy("set_id").orderBy(desc("count"), desc("bucket"))
    full_set_window = set_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mask = bit_xor(expr("shiftleft(1L, pmod(hash(bucket), 64))")).over(full_set_window)
    size, suffix_length = col("size"), col("rest")
    is_indexed = suffix_length >= _ceil_fraction(size, 2 * threshold / (1 + threshold))
    return materialize(
        null_safe_join(tokens, token_counts, ["bucket"])
        .withColumns({"rest": row_number().over(set_window), "mask": mask})
        .filter((suffix_length >= _ceil_fraction(size, threshold)) & (col("count") > 1))
        .select(
            "bucket", "set_id", "size", "rest", "mask", is_indexed.alias("is_indexed")
        )
    )


def _as_pair_side(entries: DataFrame, end: str) -> DataFrame:
    features = (col(name).alias(f"{end}_{name}") for name in ("size", "rest", "mask"))
    return entries.select("bucket", col("set_id").alias(end), *features)


def _generate_candidates(
    probes: DataFrame, indexed: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs in the same bucket that could reach the threshold if its token is the rarest one they share."""
    total_size = col("src_size") + col("dst_size")
    src = col("src")
    dst = col("dst")
    min_overlap = _ceil_fraction(total_size, threshold / (1 + threshold))
    src_is_larger = (col("src_size") > col("dst_size")) | (
        (col("src_size") == col("dst_size")) & (src > dst)
    )
    hamming_distance = bit_count(col("src_mask").bitwiseXOR(col("dst_mask")))
    matches = tiled_join(
        _as_pair_side(probes, "src"),
        _as_pair_side(indexed.filter("is_indexed"), "dst"),
        ["bucket"],
    )
    return matches.filter(
        src_is_larger
        & (least("src_rest", "dst_rest") >= min_overlap)
        & (hamming_distance <= total_size - 2 * min_overlap)
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    pairs = candidates.select("src", "dst").distinct()
    for end in ("src", "dst"):
        pairs = null_safe_join(
            pairs, sets.select("set_id", "tokens").toDF(end, f"{end}_tokens"), [end]
        )
    return (
        pairs.withColumn(
            "n_shared", F.size(array_intersect("src_tokens", "dst_tokens"))
        )
        .withColumn(
            "n_union", F.size("src_tokens") + F.size("dst_tokens") - col("n_shared")
        )
        .filter(col("n_shared") >= _ceil_fraction(col("n_union"), threshold))
        .select("src", "dst", "n_shared", "n_union")
    )


def _assign_group_ids(df: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).withColumnRenamed("node", "set_id")
    labelled = df.join(components.hint("merge"), "set_id", "left")
    return labelled.withColumn("group_id", coalesce("component", "set_id")).drop(
        "component"
    )
