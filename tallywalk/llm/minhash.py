"""Near-duplicate detection with min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Each permutation of a document's shingles gives two signature values, its minimum and its maximum.
Each matches between two documents with probability equal to their Jaccard similarity, so half as
many permutations are needed, and the two are slightly anti-correlated, which lowers the variance.
Documents that match on a whole band are candidates, which are verified on their full shingle sets.

Candidate pairs are never enumerated. Identical sets are deduplicated first. Buckets with the same
minimum document id, their *leader*, form a group, and groups are compared in bounded tiles that
return only spanning trees:

1. Each document is compared with its lowest leader. This alone connects most of a near-duplicate cluster.
2. Where large clusters share a group, one representative of each is compared until no more merge.
3. A cluster larger than a tile is compared only with documents that share enough of its shingles to
   possibly reach the threshold with a member. This filter takes linear work and loses no edges.
4. Among the rest, documents outside a group's largest cluster are compared with all group members.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tallywalk.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    distinct,
    mix,
    sizes_to_offsets,
    concat_ranges,
    iter_text_chunks,
)
from tallywalk.llm.corpus import deduplicate_by_key, select_document_texts
from tallywalk.llm.tiles import deal_tiles, merge_labels
from tallywalk.operators.graphs import connected_components
from tallywalk.operators.joins import broadcast_if_small, null_safe_join, salted_join
from tallywalk.workspace import (
    materialize,
    materialize_counted,
    ship_library_to_workers,
    stored,
)

# Fixed weight added to each document's shingle count, so that a tile's row count is bounded too.
ROW_OVERHEAD_WEIGHT = 512
MATRIX_CELLS = 2**21
# Up to this many tiles of outsiders, replicating every member to each tile is cheaper than the pruning passes.
OUTSIDER_TILES = 8
# Rows of ids, counts and digests are small and fixed-width, so this limits a broadcast to a few MB.
MAX_BROADCAST_ROWS = 2**16
MEMBER_COLUMNS = ("leader", "id", "n_shingles")


@dataclass(frozen=True)
class MinMaxHash:
    """Similarity criteria and signature computation for near-duplicate detection.

    The number of bands is chosen so that a pair exactly at ``threshold`` is missed with probability
    at most ``miss_rate``. More similar pairs are missed far less often, and identical sets never.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_permutations: int = 3
    miss_rate: float = 1e-5
    tile_weight: int = 2**18
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1.")

    @property
    def bands(self) -> int:
        band_match_prob = self.threshold ** (2 * self.band_permutations)
        return (
            1
            if band_match_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-band_match_prob))
        )

    def reaches(self, intersection, union):
        """Check ``intersection / union >= threshold`` using integer arithmetic. Accepts arrays or columns."""
        ratio = Fraction(str(self.threshold))
        return intersection * ratio.denominator >= union * ratio.numerator

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        words = TokenizedTexts.of(texts, lower=True)
        widths = np.clip(words.counts, 1, self.shingle_words)
        shingle_counts = words.counts - widths + 1
        hashes = words.span_hashes(
            concat_ranges(words.bounds[:-1], shingle_counts),
            np.repeat(widths, shingle_counts),
        )
        return [
            distinct(text_hashes)
            for text_hashes in np.split(hashes, sizes_to_offsets(shingle_counts)[1:-1])
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a ``[set, permutation]`` matrix with the minimum in the upper 32 bits and the maximum in the lower."""
        n_permutations = self.bands * self.band_permutations
        signatures = np.zeros((len(sets), n_permutations), np.uint64)
        sizes = np.array([len(shingles) for shingles in sets])
        non_empty = np.flatnonzero(sizes)
        offsets = sizes_to_offsets(sizes)[:-1][sizes > 0]
        values = np.concatenate(sets).astype(np.uint32)
        for index, (factor, shift) in enumerate(
            np.random.default_rng(self.seed).integers(2**32, size=(n_permutations, 2))
        ):
            permuted = values * np.uint32(factor | 1) + np.uint32(shift)
            min_hashes = np.minimum.reduceat(permuted, offsets).astype(np.uint64)
            signatures[non_empty, index] = min_hashes << np.uint64(
                32
            ) | np.maximum.reduceat(permuted, offsets)
        return signatures

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = self.shingle_sets(chunk["text"])
            banded = self.signatures(sets).reshape(
                len(sets), self.bands, self.band_permutations
            )
            buckets = np.arange(self.bands, dtype=np.uint64)
            for min_max_hashes in np.moveaxis(banded, 2, 0):
                buckets = mix(mix(buckets) ^ min_max_hashes)
            yield pa.record_batch(
                {
                    "id": chunk["doc_id"],
                    "n_shingles": pa.array(
                        [len(shingles) for shingles in sets], pa.int64()
                    ),
                    "digest": pa.array(
                        [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                        pa.binary(),
                    ),
                    "buckets": to_list_array(
                        buckets.view(np.int64).ravel(),
                        np.arange(len(sets) + 1) * self.bands,
                    ),
                }
            )

    def list_shingles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = self.shingle_sets(chunk["text"])
            repeated_rows = chunk.drop_columns("text").take(
                np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
            )
            yield repeated_rows.append_column(
                "shingle", pa.array(np.concatenate(sets).view(np.int64))
            )

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Compare the full shingle sets in a tile and link each document to the minimum id in its component."""
        tile = tile.sort_by("id")
        sets = self.shingle_sets(tile["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        intersections = _intersection_sizes(sets, sizes)
        adjacency = np.triu(
            self.reaches(intersections, sizes[:, None] + sizes - intersections), 1
        )
        labels = merge_labels(np.arange(len(sets)), *np.nonzero(adjacency))
        ids = tile["id"].to_numpy()
        non_roots = np.flatnonzero(labels != np.arange(len(sets)))
        return pa.table({"src": ids[non_roots], "dst": ids[labels[non_roots]]})


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes (off-diagonal only) from an indicator matrix of the shared shingles."""
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[shingle_ids]
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    columns = np.cumsum(counts > 1)[shingle_ids[is_shared]] - 1
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    n_shared = np.count_nonzero(counts > 1)
    chunk_size = max(1, MATRIX_CELLS // len(sets))
    for start in range(0, n_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        indicator = np.zeros((len(sets), min(chunk_size, n_shared - start)), np.float32)
        indicator[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (indicator @ indicator.T).astype(np.int64)
    return intersections


def _materialize_and_check_size(narrow_df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize fixed-width rows and use the count from the same pass to report whether they can be broadcast."""
    rows, n_rows = materialize_counted(narrow_df)
    return rows, n_rows <= MAX_BROADCAST_ROWS


def _join_group_stats(rows: DataFrame, group_stats: DataFrame, key: str) -> DataFrame:
    """Join rows to their group statistics, with a broadcast if there are few groups and otherwise salting by ``size``."""
    group_stats, is_small = _materialize_and_check_size(group_stats)
    return (
        rows.join(broadcast(group_stats), key)
        if is_small
        else salted_join(rows, group_stats, [key], col("size"), ["id"])
    )


def _build_candidate_groups(
    distinct_sketches: DataFrame, alias_mask: int | None
) -> DataFrame:
    """Return ``leader, id, n_shingles``, pairing each document with the minimum id of each bucket it shares.

    Ids whose XOR is ``alias_mask`` are two versions of one document. A bucket with only those two is not shared.
    """
    bucketed = distinct_sketches.select(
        "id", "n_shingles", explode("buckets").alias("bucket")
    )
    single_doc_size = (
        lit(1)
        if alias_mask is None
        else when(bit_xor("id") == alias_mask, 2).otherwise(1)
    )
    buckets = bucketed.groupBy("bucket").agg(
        F.min("id").alias("leader"),
        F.count("*").alias("size"),
        single_doc_size.alias("own"),
    )
    leaders = buckets.filter("size > own").drop("own")
    return (
        salted_join(bucketed, materialize(leaders), ["bucket"], col("size"), ["id"])
        .select(*MEMBER_COLUMNS)
        .distinct()
    )


def _row_weight() -> Column:
    return col("n_shingles") + ROW_OVERHEAD_WEIGHT


def _join_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``text`` for each ``id``. A small ``rows`` is broadcast, so the stored texts are scanned without a shuffle."""
    rows, is_small = _materialize_and_check_size(rows)
    return ship_library_to_workers(
        texts.join(rows.hint("broadcast" if is_small else "merge"), "id").select(
            *rows.columns, "text"
        )
    )


def _verify_candidates(
    probes: DataFrame, targets: DataFrame, texts: DataFrame, method: MinMaxHash
) -> DataFrame:
    """Return spanning edges that connect every matching probe and target within a group."""
    tiles = deal_tiles(probes, targets, ["leader"], _row_weight(), method.tile_weight)
    tiles_with_text = _join_texts(
        tiles.select("leader", "tile", "id").distinct(), texts
    )
    return tiles_with_text.groupBy("leader", "tile").applyInArrow(
        lambda tile: method.spanning_links(tile), "src long, dst long"
    )


def _explode_shingles(
    docs: DataFrame, texts: DataFrame, method: MinMaxHash
) -> DataFrame:
    """Explode each row of ``docs`` to one row per ``shingle`` of its text."""
    schema = StructType([*docs.schema, StructField("shingle", LongType())]).toNullable()
    return _join_texts(docs, texts).mapInArrow(method.list_shingles, schema)


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, method: MinMaxHash
) -> tuple[DataFrame, int]:
    """Return the members of groups that span several clusters, and the number of members in contested groups.

    Each member has its ``component`` and ``is_outsider``, which is true outside the group's largest cluster
    by weight. A group ``is_contested`` if its outsiders fill more than `OUTSIDER_TILES` tiles.
    """
    labeled = members.select(*MEMBER_COLUMNS).join(
        components.withColumnRenamed("node", "id").hint("merge"), "id", "left"
    )
    labeled = labeled.withColumn("component", coalesce("component", "id"))
    weight = col("weight")
    cluster_stats = labeled.groupBy("leader", "component").agg(
        F.sum(_row_weight()).alias("weight"), F.count("*").alias("size")
    )
    group_stats = cluster_stats.groupBy("leader").agg(
        max_by("component", struct(weight, "component")).alias("heaviest"),
        (F.sum(weight) - F.max(weight)).alias("rest"),
        F.sum("size").alias("size"),
    )
    flagged = _join_group_stats(
        labeled, group_stats.filter("rest > 0"), "leader"
    ).select(
        *MEMBER_COLUMNS,
        "component",
        (col("component") != col("heaviest")).alias("is_outsider"),
        (col("rest") > OUTSIDER_TILES * method.tile_weight).alias("is_contested"),
    )
    return materialize_counted(flagged, col("is_contested").cast("int"))


def _link_representatives(
    contested: DataFrame, texts: DataFrame, method: MinMaxHash, attempt: int
) -> DataFrame:
    """Compare one random representative of each cluster with several members in a group. Each is sent to one tile."""
    random_member = min_by(
        struct("id", "n_shingles"), xxhash64(lit(attempt), "leader", "id")
    ).alias("chosen")
    clusters = contested.groupBy("leader", "component").agg(
        random_member, F.count("*").alias("size")
    )
    representatives = materialize(
        clusters.filter("size > 1").select("leader", "chosen.*")
    )
    return _verify_candidates(
        representatives.groupBy("leader")
        .agg(random_member)
        .select("leader", "chosen.*"),
        representatives,
        texts,
        method,
    )


def _filter_by_similarity_bound(
    probes: DataFrame, targets: DataFrame, texts: DataFrame, method: MinMaxHash
) -> DataFrame:
    """Keep the probes that could reach the threshold with a target that has the same ``leader``.

    The Jaccard upper bound uses the probe's overlap with the union of all targets and the smallest target size.
    """
    target_shingles = (
        _explode_shingles(targets, texts, method).groupBy("leader", "shingle").count()
    )
    probe_shingles = _explode_shingles(probes, texts, method)
    shared_shingles = salted_join(
        probe_shingles,
        materialize(target_shingles),
        ["leader", "shingle"],
        col("count"),
        ["id"],
        "left_semi",
    )
    min_target_sizes = targets.groupBy("leader").agg(
        F.min("n_shingles").alias("smallest")
    )
    intersection = col("count")
    union = col("n_shingles") + greatest("smallest", intersection) - intersection
    overlaps = null_safe_join(
        shared_shingles.groupBy(*MEMBER_COLUMNS).count(), min_target_sizes, ["leader"]
    )
    return materialize(
        overlaps.filter(method.reaches(intersection, union)).select(*MEMBER_COLUMNS)
    )


def _resolve_large_clusters(
    unresolved: DataFrame, texts: DataFrame, method: MinMaxHash
) -> tuple[DataFrame, DataFrame]:
    """Return all edges to clusters larger than one tile in a contested group, and the remaining members."""
    cluster_keys = ["leader", "component"]
    component = col("component")
    other_component = col("other")
    weights = (
        unresolved.filter("is_contested")
        .groupBy(*cluster_keys)
        .agg(F.sum(_row_weight()).alias("weight"))
    )
    large_clusters = broadcast_if_small(
        materialize(weights.filter(col("weight") > method.tile_weight))
    )
    flagged = unresolved.join(large_clusters, cluster_keys, "left")
    is_large = col("weight").isNotNull()
    # From here on, each large cluster is its own group. Two large clusters are compared in one direction only.
    probes = flagged.join(
        large_clusters.select("leader", component.alias("other")), "leader"
    ).filter(~is_large | (component > other_component))
    probes = materialize(
        probes.select(other_component.alias("leader"), "id", "n_shingles").distinct()
    )
    targets = materialize(
        flagged.filter(is_large)
        .select(component.alias("leader"), "id", "n_shingles")
        .distinct()
    )
    return _verify_candidates(
        _filter_by_similarity_bound(probes, targets, texts, method),
        targets,
        texts,
        method,
    ), flagged.filter(~is_large)


def _prune_dissimilar_outliers(
    unresolved: DataFrame, texts: DataFrame, method: MinMaxHash
) -> DataFrame:
    """Return the outsiders, except those in contested groups with too many unique shingles to reach the threshold.

    Pages that share a template but little else create large buckets. This exact bound takes linear
    work and avoids an all-pairs comparison of them.
    """
    outsiders = unresolved.filter("is_outsider")
    shingles = _explode_shingles(
        unresolved.filter("is_contested").select("id").distinct(), texts, method
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.min("id").alias("id"), F.count("*").alias("holders")
    )
    unique_shingles = doc_frequencies.filter("holders = 1")
    unique_counts = outsiders.filter("is_contested").join(
        unique_shingles.groupBy("id").count(), "id"
    )
    dissimilar = unique_counts.filter(
        ~method.reaches(col("n_shingles") - col("count"), col("n_shingles"))
    )
    return materialize(outsiders.join(dissimilar, ["leader", "id"], "left_anti"))


def _find_components(
    distinct_sketches: DataFrame,
    texts: DataFrame,
    method: MinMaxHash,
    alias_mask: int | None,
) -> DataFrame:
    members = materialize(_build_candidate_groups(distinct_sketches, alias_mask))
    min_leaders = materialize(
        members.groupBy("id", "n_shingles").agg(F.min("leader").alias("leader"))
    )
    texts = texts.withColumnRenamed("doc_id", "id").join(
        broadcast_if_small(min_leaders.select("id")), "id", "left_semi"
    )
    texts = stored(texts, "candidates")
    leaders = members.filter("id = leader")
    non_leaders = min_leaders.filter("id != leader")
    components = connected_components(
        _verify_candidates(leaders, non_leaders, texts, method)
    )
    for attempt in count():
        edges, (unresolved, n_contested) = components, _find_unresolved_members(
            members, components, method
        )
        if not n_contested:
            break
        merge_edges = materialize(
            _link_representatives(
                unresolved.filter("is_contested"), texts, method, attempt
            )
        )
        if merge_edges.isEmpty():
            large_cluster_edges, remaining = _resolve_large_clusters(
                unresolved, texts, method
            )
            edges, (unresolved, n_contested) = components.union(
                large_cluster_edges
            ), _find_unresolved_members(remaining, components, method)
            break
        members = stored(unresolved.select(*MEMBER_COLUMNS), "members")
        components = connected_components(merge_edges.union(components))
    outsiders = (
        _prune_dissimilar_outliers(unresolved, texts, method)
        if n_contested
        else unresolved.filter("is_outsider")
    )
    outsider_edges = _verify_candidates(
        outsiders.select(*MEMBER_COLUMNS),
        unresolved.select(*MEMBER_COLUMNS),
        texts,
        method,
    )
    return connected_components(outsider_edges.union(edges))


def _compute_sketches(texts: DataFrame, method: MinMaxHash) -> DataFrame:
    return ship_library_to_workers(texts).mapInArrow(
        method.sketch, "id long, n_shingles long, digest binary, buckets array<long>"
    )


def _assign_clusters(
    sketches: DataFrame,
    texts: DataFrame,
    method: MinMaxHash,
    alias_mask: int | None = None,
) -> DataFrame:
    sketches = materialize(sketches)
    non_empty = sketches.filter("n_shingles > 0")
    canonical = (
        non_empty.groupBy("digest")
        .agg(F.min("id").alias("node"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    exact_matches = materialize(
        _join_group_stats(non_empty.select("id", "digest"), canonical, "digest").drop(
            "digest"
        )
    )
    canonical = exact_matches.filter("id = node").drop("id")
    copies = exact_matches.filter("id != node").drop("size")
    components = _find_components(
        non_empty.join(broadcast_if_small(copies), "id", "left_anti"),
        texts,
        method,
        alias_mask,
    )
    copy_components = _join_group_stats(
        copies, canonical.join(components.hint("merge"), "node", "left"), "node"
    )
    duplicates = copy_components.select(
        "id", coalesce("component", "node").alias("component")
    ).union(components)
    component = coalesce("component", "id")
    return sketches.join(duplicates.hint("merge"), "id", "left").select(
        col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        (col("id") == component).alias("kept"),
    )


def cluster_near_duplicates(
    docs: DataFrame, method: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for every document.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. Documents are compared by
    their distinct shingles. A text shorter than a shingle counts as one shingle; a null or blank text
    has none and matches nothing. ``component_id`` is the minimum id in the connected component, and that
    document is ``kept``. Null and duplicate ids follow the package convention, and other columns are ignored.
    """
    texts = select_document_texts(docs)
    return _assign_clusters(_compute_sketches(texts, method), texts, method)


def _find_alias_id_mask(ids: DataFrame) -> int:
    """Find an XOR mask that maps every ``doc_id`` to an unused id. The sign bit almost always works."""
    mask, rng = -(2**63), np.random.default_rng(0)
    while not ids.join(
        ids.select(col("doc_id").bitwiseXOR(mask).alias("doc_id")),
        "doc_id",
        "left_semi",
    ).isEmpty():
        mask = int(rng.integers(-(2**63), 2**63))
    return mask


def _find_components_with_originals(
    texts: DataFrame, uncut: DataFrame, method: MinMaxHash
) -> DataFrame:
    """Cluster the documents in ``texts`` in a single search that includes each ``uncut`` text under an alias id."""
    ids = texts.select("doc_id")
    mask = _find_alias_id_mask(ids)
    alias_id = col("doc_id").bitwiseXOR(mask)
    alias_texts = uncut.select(alias_id.alias("doc_id"), "text")
    alias_sketches = _compute_sketches(alias_texts, method).join(
        ids.select(alias_id.alias("id")), "id", "left_semi"
    )
    clusters = _assign_clusters(
        _compute_sketches(texts, method).union(alias_sketches),
        texts.union(alias_texts),
        method,
        mask,
    )

    node_to_doc = ids.select(
        explode(array("doc_id", alias_id)).alias("node"), col("doc_id").alias("owner")
    )
    edges = clusters.filter("NOT kept").join(
        node_to_doc.toDF("doc_id", "src"), "doc_id"
    )
    edges = materialize(
        edges.select(col("component_id").alias("node"), col("src").alias("id"))
    )
    roots = (
        edges.groupBy("node").agg(F.count("*").alias("size")).join(node_to_doc, "node")
    )
    edges = _join_group_stats(edges, roots, "node").filter("id != owner")
    return connected_components(
        edges.select(col("id").alias("src"), col("owner").alias("dst"))
    )


def drop_near_duplicates(
    docs: DataFrame, method: MinMaxHash = MinMaxHash(), uncut: DataFrame | None = None
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, preserving all columns.

    ``uncut`` holds the original texts from before an earlier step shortened them. If it is given, two
    documents are linked when either version of one is a near duplicate of either version of the other.
    Documents that appear only in ``uncut`` are ignored.
    """
    docs = deduplicate_by_key(docs)
    if uncut is None:
        duplicates = (
            cluster_near_duplicates(docs, method)
            .filter("NOT kept")
            .select("doc_id", "component_id")
        )
    else:
        duplicates = _find_components_with_originals(
            select_document_texts(docs), select_document_texts(uncut), method
        )
    duplicates = materialize(duplicates.toDF("doc_id", "first").select("doc_id"))
    return docs.join(broadcast_if_small(duplicates), "doc_id", "left_anti").select(
        *(f"`{name}`" for name in docs.columns)
    )
