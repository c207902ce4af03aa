"""Test the set similarity operators against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import array_append, col, greatest, least, lit

from tallywalk.operators import similarity
from tallywalk.workspace import materialize
from tests.helpers import assert_same_rows, frame, collect_rows


@pytest.fixture(scope="module")
def sets():
    """Generate token sets by random walks over a small vocabulary, so transitive matches and near misses are common."""
    rng, unique_sets = random.Random(7), set()
    for scope, size in itertools.product((1, 2), (4, 5, 9, 10, 16, 30)):
        tokens = set(rng.sample(range(45), size))
        for _ in range(30):
            tokens ^= set(rng.sample([*tokens, *range(size)], rng.choice([1, 1, 2])))
            unique_sets.add((scope, frozenset(tokens)))
    return [
        (i, scope, sorted(map(str, tokens)))
        for i, (scope, tokens) in enumerate(sorted(unique_sets, key=repr))
        if tokens
    ]


def create_sets_df(spark, sets):
    return frame(spark, sets, "set_id long, scope int, tokens array<string>")


def brute_force_similar_pairs(sets, threshold):
    for (a, scope, left), (b, other_scope, right) in itertools.combinations(sets, 2):
        n_shared = len({*left} & {*right})
        n_union = len({*left, *right})
        if scope == other_scope and Fraction(n_shared, n_union) >= threshold:
            yield a, b, n_shared, n_union


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_pairs_match_brute_force(spark, sets, threshold):
    pairs = similarity.find_similar_pairs(
        create_sets_df(spark, sets), ["scope"], threshold
    )
    actual = pairs.select(
        least("src", "dst"), greatest("src", "dst"), "n_shared", "n_union"
    )
    assert_same_rows(actual, brute_force_similar_pairs(sets, threshold))


@pytest.mark.parametrize("crowded_bucket", [2, 1_000])
def test_similarity_groups_match_brute_force(spark, sets, crowded_bucket):
    expected = {set_id: frozenset([set_id]) for set_id, _, _ in sets}
    for a, b, _, _ in brute_force_similar_pairs(sets, Fraction(4, 5)):
        expected |= dict.fromkeys(merged := expected[a] | expected[b], merged)
    groups = defaultdict(set)
    result = similarity.group_similar_sets(
        create_sets_df(spark, sets), ["scope"], Fraction(4, 5), crowded_bucket
    )
    for set_id, group_id in collect_rows(result.select("set_id", "group_id")):
        groups[group_id].add(set_id)
    assert set(map(frozenset, groups.values())) == set(expected.values())


@pytest.mark.parametrize(("n_common", "n_groups"), [(9, 1), (5, 20_000)])
def test_grouping_near_duplicates_avoids_pairwise_comparison(
    spark, monkeypatch, n_common, n_groups
):
    candidate_counts = []
    tiled_join = similarity.tiled_join

    def counting_join(*args):
        matches = tiled_join(*args)
        candidate_counts.append(matches.count())
        return matches

    monkeypatch.setattr(similarity, "tiled_join", counting_join)
    tokens = array_append(
        lit([f"common{i}" for i in range(n_common)]), col("id").cast("string")
    )
    sets_df = materialize(
        spark.range(20_000).select(col("id").alias("set_id"), tokens.alias("tokens"))
    )
    assert (
        similarity.group_similar_sets(sets_df, [], Fraction(4, 5))
        .select("group_id")
        .distinct()
        .count()
        == n_groups
    )
    assert sum(candidate_counts) < 20_000
