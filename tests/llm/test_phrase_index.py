from __future__ import annotations

import re

import pytest

from tallywalk.llm.phrase_index import (
    PhraseIndex,
    extract_benchmark_phrases,
    drop_contaminated,
)
from tests.helpers import assert_same_rows, frame, collect_rows
from tests.llm.corpora import (
    deduplicate_by_id,
    documents,
    lower_ascii,
    make_edge_case_documents,
    generate_words,
)

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_match_end(words, start, phrase, slop):
    remaining = list(phrase)
    for end, word in enumerate(words[start : start + len(phrase) + slop], start + 1):
        remaining = remaining[1:] if word == remaining[0] else remaining
        if not remaining:
            return end
    return None


def brute_force_phrase_matches(rows, items, window, slop):
    phrases_by_first_word = {}
    for item_id, text in items:
        words = tokenize(text)
        for offset in range(max(len(words) - window + 1, 1) if words else 0):
            phrases_by_first_word.setdefault(words[offset], []).append(
                (item_id, words[offset : offset + window])
            )
    for doc_id, text in deduplicate_by_id(rows).items():
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for start, word in enumerate(words):
            for item_id, phrase in phrases_by_first_word.get(word, ()):
                if end := find_match_end(words, start, phrase, slop):
                    matched_positions.update(range(start, end))
                    matched_item_ids.update([] if item_id is None else [str(item_id)])
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids
        ), bool(matched_positions)


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (seed, ", ".join(generate_words(seed, seed % 60, 6)).title())
        for seed in range(120)
    ] + make_edge_case_documents()
    return rows, PhraseIndex.build(documents(spark, rows), segment_bytes=3000)


@pytest.mark.parametrize("slop", [0, 2])
def test_contamination_matches_brute_force(spark, corpus, slop):
    rows, index = corpus
    items = [
        (seed, " ".join(generate_words(seed + 500, 3 + seed, 7))) for seed in range(12)
    ]
    items += [
        (None, "w1 w1 w1"),
        (20, None),
        (21, "?!"),
        (22, "Été à"),
        (23, "ÉTÉ à"),
        (24, "x"),
        (24, "least ID"),
        items[1],
    ]
    contamination_df = index.contamination(
        frame(spark, items, ITEM_SCHEMA), window=5, slop=slop
    ).drop("spans")
    assert_same_rows(contamination_df, brute_force_phrase_matches(rows, items, 5, slop))


def test_matched_documents_are_independent_of_phrase_block_size(spark, corpus):
    phrases = extract_benchmark_phrases(
        frame(
            spark,
            [(seed, " ".join(generate_words(seed, 30, 6))) for seed in range(9)],
            ITEM_SCHEMA,
        ),
        6,
    )
    single_block_df, multi_block_df = (
        corpus[1].search(phrases, 0, size).select("doc_id", "item_id").distinct()
        for size in (1000, 20)
    )
    assert single_block_df.count() > 0
    assert_same_rows(single_block_df, multi_block_df)


def test_saved_index_distinguishes_exact_and_near_matches(spark, tmp_path):
    docs = documents(
        spark,
        [(1, "so: A b, c"), (2, "a then b c"), (3, "a c b"), (4, "end a"), (5, "b c")],
    ).coalesce(1)
    PhraseIndex.build(docs.orderBy("doc_id"), str(tmp_path / "index"))
    matches_df = PhraseIndex.open(spark, str(tmp_path / "index")).search(
        extract_benchmark_phrases(frame(spark, [(7, "a b c")], ITEM_SCHEMA)), 1
    )
    assert_same_rows(matches_df, [(1, "7", 1, 4, True), (2, "7", 0, 4, False)])


@pytest.mark.parametrize(("items", "kept"), [([(1, "b c")], {2, 3}), ([], {1, 2, 3})])
def test_drop_contaminated_preserves_clean_rows(spark, items, kept):
    docs = documents(spark, [(1, "a b c"), (2, "c b"), (3, None)])
    assert_same_rows(
        drop_contaminated(docs, frame(spark, items, ITEM_SCHEMA)),
        [r for r in collect_rows(docs) if r[0] in kept],
    )
