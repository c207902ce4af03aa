from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallywalk.llm import minhash
from tallywalk.llm.minhash import (
    MinMaxHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    deduplicate_by_id,
    documents,
    find_connected_components,
    lower_ascii,
    make_edge_case_documents,
    generate_words,
    split_on_whitespace,
)


def brute_force_near_duplicates(rows, threshold_pct):
    shingles = {}
    for doc_id, text in deduplicate_by_id(rows).items():
        words = split_on_whitespace(lower_ascii(text))
        shingles[doc_id] = (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    intersection_sizes = {(a, b): len(shingles[a] & shingles[b]) for a, b in pairs}
    edges = [
        (a, b)
        for (a, b), n in intersection_sizes.items()
        if 100 * n >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    return [
        (doc_id, len(shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in find_connected_components(shingles, edges).items()
    ]


def apply_random_edits(words, seed, num_edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_clusters():
    """Return near-duplicates around the threshold, a transitive chain, templated pages, equal shingle sets and exact ties."""
    base = generate_words(1, 200)
    chain = generate_words(2, 400)
    template = generate_words(3, 120)
    tie = generate_words(4, 24)
    texts = [apply_random_edits(base, seed, 1 + seed % 5) for seed in range(90)]
    texts += [" ".join(chain[start : start + 200]) for start in range(0, 200, 10)]
    texts += [
        " ".join(template + generate_words(100 + page // 2, 25) + [str(page)])
        for page in range(60)
    ]
    texts += [
        " ".join(tie),
        " ".join(tie[:21]),
        " ".join(tie[4:]),
        "One  two\nthree",
        "one TWO three",
        "É a",
        "é a",
    ]
    texts += ["the same page again and again"] * 40
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("tile_weight", [2**18, 6000])
def test_clusters_match_brute_force_for_any_tile_size(spark, tile_weight):
    rows = make_near_duplicate_clusters() + make_edge_case_documents()
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), MinMaxHash(threshold=0.85, tile_weight=tile_weight)
    )
    assert_same_rows(clusters_df, brute_force_near_duplicates(rows, 85))


def test_drop_keeps_min_id_per_cluster_and_preserves_columns(spark):
    words = generate_words(5, 100)
    docs = documents(
        spark,
        [
            (7, " ".join(words)),
            (3, apply_random_edits(words, 0, 1)),
            (5, None),
            (6, None),
            (8, "other"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df, [row for row in collect_rows(docs) if row[0] != 7]
    )


def test_min_max_hash_similarity_estimate_is_unbiased():
    hasher, estimates = MinMaxHash(), []
    for seed in range(150):
        words = generate_words(seed, 104)
        left, right = hasher.signatures(
            hasher.shingle_sets(pa.array([" ".join(words[:84]), " ".join(words[20:])]))
        )
        estimates.append(np.mean(left.view(np.uint32) == right.view(np.uint32)))
    signature_length = 2 * hasher.bands * hasher.band_permutations
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.01)
    assert np.var(estimates) < 1.3 * 0.6 * 0.4 / signature_length


def test_band_count_is_derived_from_threshold():
    assert [MinMaxHash(threshold=t).bands for t in (0.8, 0.85, 1)] == [38, 25, 1]
    with pytest.raises(ValueError):
        MinMaxHash(threshold=0)


def make_two_similar_clusters(size):
    """Return two near-duplicate clusters with a Jaccard similarity of about 0.79 to each other."""
    first = generate_words(11, 300)
    second = first[:266] + generate_words(12, 34)
    return [
        (doc_id, apply_random_edits((first, second)[doc_id % 2], doc_id, 1))
        for doc_id in range(size)
    ]


def test_two_large_clusters_below_threshold_scale_linearly(spark, monkeypatch):
    tile_row_counts = []
    original_deal_tiles = minhash.deal_tiles

    def count_tile_rows(*args):
        tiles = original_deal_tiles(*args)
        tile_row_counts[-1] += tiles.count()
        return tiles

    monkeypatch.setattr(minhash, "deal_tiles", count_tile_rows)
    for size in (500, 2000):
        tile_row_counts.append(0)
        clusters_df = cluster_near_duplicates(
            documents(spark, make_two_similar_clusters(size)),
            MinMaxHash(0.85, tile_weight=2**15),
        )
        assert_same_rows(
            clusters_df.select("doc_id", "component_id"),
            [(doc_id, doc_id % 2) for doc_id in range(size)],
        )
    assert tile_row_counts[1] < 5 * tile_row_counts[0] and tile_row_counts[1] < 5 * 2000


def test_finds_single_edge_to_large_cluster(spark):
    rows = make_two_similar_clusters(300)
    rows += [
        (1000 + doc_id, f"{text} {' '.join(generate_words(doc_id, 51))}")
        for doc_id, text in rows[40:46]
    ]
    expected = brute_force_near_duplicates(rows, 85)
    assert_same_rows(
        cluster_near_duplicates(
            documents(spark, rows), MinMaxHash(0.85, tile_weight=2**13)
        ),
        expected,
    )
    assert {component for _, _, component, _ in expected} == {0, 1}


def test_documents_match_on_trimmed_or_original_text(spark):
    a, b, c, d, e, f = (" ".join(generate_words(seed, 200, 10**9)) for seed in range(6))
    min_id, max_id = -(2**63), 2**63 - 1
    # Flipping the sign bit maps 0 to the minimum id and -1 to the maximum id.
    trimmed_rows = [
        (min_id, d),
        (-1, e),
        (0, f),
        (2, a),
        (3, "rest"),
        (4, b),
        (5, b),
        (6, c),
        (7, None),
        (max_id, "x"),
    ]
    original_rows = [
        (min_id, d),
        (0, f),
        (1, c),
        (2, a),
        (3, f"{a} rest"),
        (5, f"{a} more"),
        (6, c),
        (7, None),
        (max_id, e),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, trimmed_rows), uncut=documents(spark, original_rows)
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(min_id,), (-1,), (0,), (2,), (6,), (7,)]
    )


def test_document_is_not_compared_with_its_own_original_text(spark, monkeypatch):
    trimmed_rows = [
        (seed, " ".join(generate_words(seed, 200, 10**9))) for seed in range(20)
    ]
    original_rows = [(doc_id, f"{text} and a footer") for doc_id, text in trimmed_rows]
    captured_tiles = []
    original_deal_tiles = minhash.deal_tiles
    monkeypatch.setattr(
        minhash,
        "deal_tiles",
        lambda *args: captured_tiles.append(original_deal_tiles(*args))
        or captured_tiles[-1],
    )
    assert drop_near_duplicates(
        documents(spark, trimmed_rows), uncut=documents(spark, original_rows)
    ).count() == len(trimmed_rows)
    assert captured_tiles and all(tiles.isEmpty() for tiles in captured_tiles)
