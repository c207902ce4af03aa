from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, pmod

from tallywalk.llm import corpus, mixing
from tallywalk.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from tallywalk.llm.mixing import MixConfig, mix_sources, read_mix
from tallywalk.llm.queries import mixed_sources
from tests.helpers import assert_same_rows, frame, collect_rows, sample_dir
from tests.llm.corpora import (
    deduplicate_by_id,
    documents,
    make_edge_case_documents,
    split_on_whitespace,
)

PARTY_SCHEMA = "party int, votes double, room long"
SOURCES = ["hot", "hot", "hot", "Zulu", "é", None, ""]


def allocate_by_highest_quotient(parties, n_seats):
    """Allocate seats one at a time, following the definition of the Sainte-Lague method."""
    seat_counts, seats = Counter(), []
    while len(seats) < n_seats and (
        eligible := [
            (p, v) for p, v, capacity in parties if v > 0 and seat_counts[p] < capacity
        ]
    ):
        party, _ = min(
            eligible,
            key=lambda entry: (
                -Fraction(entry[1]) / (2 * seat_counts[entry[0]] + 1),
                entry[0],
            ),
        )
        seats.append((party, seat_counts[party], len(seats)))
        seat_counts[party] += 1
    return seats


def compute_capped_targets(sizes, weights, total):
    """Compute exact targets, capping each source at three times its size and redistributing the excess."""
    capped = {}
    while True:
        remaining, uncapped_weights = total - sum(capped.values()), {
            s: w for s, w in weights.items() if s not in capped
        }
        shares = {
            s: Fraction(remaining * w, sum(uncapped_weights.values()))
            for s, w in uncapped_weights.items()
        }
        newly_capped = {
            s: 3 * sizes[s] for s, share in shares.items() if share > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_mix_matches_weights(usage, texts, sources, block_words):
    sizes = {doc_id: len(split_on_whitespace(text)) for doc_id, text in texts.items()}
    source_sizes = Counter()
    for doc_id, size in sizes.items():
        source_sizes[sources[doc_id]] += size
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = compute_capped_targets(
        source_sizes,
        {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted_sources)},
        sum(sizes.values()),
    )
    expected = [
        (i, size, source_sizes[sources[i]], float(targets[sources[i]]))
        for i, size in sizes.items()
    ]
    assert_same_rows([row[:4] for row in usage], expected)
    assert all(
        0 <= sampled_words <= 3 * size for _, size, _, _, sampled_words, _ in usage
    )
    for source, target in targets.items():
        assert (
            abs(sum(row[4] for row in usage if row[5] == source) - target)
            <= 2 * block_words
        )


@pytest.mark.parametrize("n_seats", [0, 7, 300, 5000])
def test_sainte_lague_allocates_by_highest_quotient(spark, monkeypatch, n_seats):
    monkeypatch.setattr(corpus, "COPIES_PER_RUN", 16)
    rng = random.Random(n_seats)
    parties = [(0, 900.0, 120)] + [
        (p, float(rng.choice([0, 1, 3, 9])), rng.choice([0, 2, 99]))
        for p in range(1, 40)
    ]
    seats = allocate_sainte_lague(
        frame(spark, parties, PARTY_SCHEMA), "party", col("votes"), col("room"), n_seats
    )
    assert_same_rows(seats, allocate_by_highest_quotient(parties, n_seats))


@pytest.mark.parametrize(
    ("total", "expected"),
    [(8, [5, 2, 1, 0]), (80, [10, 30, 40, 0]), (999, [10, 30, 90, 0])],
)
def test_capped_shares_redistribute_excess(spark, total, expected):
    parties = frame(
        spark, [(0, 5.0, 10), (1, 2.0, 30), (2, 1.0, 90), (3, 0.0, 50)], PARTY_SCHEMA
    )
    assert collect_rows(
        parties.select(
            allocate_capped_shares(parties, col("votes"), col("room"), total)
        )
    ) == list(zip(expected))


def test_mixed_sources_query_meets_targets(spark):
    table = pq.read_table(f"{sample_dir('sf0.01')}/documents.parquet")
    texts, sources = (
        dict(collect_rows(table.select(["doc_id", name])))
        for name in ("text", "source")
    )
    assert_mix_matches_weights(
        collect_rows(mixed_sources(spark, sample_dir("sf0.01"))),
        texts,
        sources,
        block_words=6,
    )


def test_handles_edge_case_documents_and_skewed_source(spark):
    rows = make_edge_case_documents() + [
        (doc_id, "same text " * 9) for doc_id in range(70)
    ]
    docs = documents(spark, rows).withColumn(
        "source", lit(SOURCES)[pmod("doc_id", lit(7)).cast("int")]
    )
    mix = mix_sources(
        docs.withColumns(dict.fromkeys(["size", "target", "draw"], lit("other"))),
        MixConfig((5, 2, 1)),
    )
    texts = deduplicate_by_id(rows)
    assert_mix_matches_weights(
        collect_rows(mix.usage()),
        texts,
        {i: SOURCES[i % 7] for i in texts},
        mix.block_words,
    )
    assert_same_rows(mix.usage(mix.texts(docs)), mix.usage())


def test_partial_epoch_reads_only_sampled_documents_and_preserves_text(
    spark, monkeypatch
):
    texts = {
        i: "\t" * (i % 2) + f"é{i}  🙂\r\n" * (1 + i % 9) + "end" * (i % 3)
        for i in range(200)
    }
    docs = frame(
        spark,
        [(*row, "web") for row in texts.items()],
        "doc_id bigint, text string, source string",
    )
    mix = mix_sources(docs, MixConfig([1], budget=0.5, block_words=7, min_blocks=1))
    reassembled = defaultdict(str)
    pieces = sorted(collect_rows(mix.texts(docs).select("doc_id", "start", "text")))
    for doc_id, _, text in pieces:
        reassembled[doc_id] += text
    assert 70 < len(reassembled) < 130 and all(
        texts[doc_id].startswith(text) for doc_id, text in reassembled.items()
    )
    assert sum(texts[doc_id] != text for doc_id, text in reassembled.items()) <= 1
    assert {doc_id for doc_id, _ in collect_rows(mix.candidates(docs))} == set(
        reassembled
    )

    monkeypatch.setattr(mixing, "is_small", lambda sources: False)
    assert (
        sorted(collect_rows(mix.texts(docs).select("doc_id", "start", "text")))
        == pieces
    )
    with pytest.raises(PySparkException, match="fewer words"):
        mix.texts(docs.withColumn("text", lit("changed"))).collect()


def test_shards_have_full_blocks_match_weights_and_are_deterministic(spark, tmp_path):
    doc_sources = ["web"] * 150 + [None] * 30 + ["unweighted"] * 5
    rows = [
        (i, " ".join(f"{i}:{position}" for position in range(i % 40)), source)
        for i, source in enumerate(doc_sources)
    ]
    docs = frame(spark, rows, "doc_id bigint, text string, source string")
    config = MixConfig(
        {"web": 1, None: 1},
        budget=0.8,
        block_words=16,
        min_blocks=1,
        blocks_per_shard=20,
    )
    mix = mix_sources(docs, config)
    mix.write(docs, f"{tmp_path}/mix")
    blocks = defaultdict(list)
    for piece in pq.read_table(tmp_path / "mix").to_pylist():
        words = blocks[piece["shard"], piece["slot"]]
        assert piece["block_offset"] == len(words) and piece["text"].startswith(
            f"{piece['doc_id']}:{piece['start']}"
        )
        words += piece["text"].split()
    assert sorted(blocks) == [
        divmod(block_index, 20)
        for block_index in range(round(0.8 * sum(i % 40 for i in range(185)) / 16))
    ]
    assert {len(words) for words in blocks.values()} == {16}
    quotas = collect_rows(mix.quotas())
    assert {(source, n) for shard, source, n in quotas if shard < max(blocks)[0]} == {
        ("web", 10),
        (None, 10),
    }

    word_counts = Counter(word for words in blocks.values() for word in words)
    repeats_by_source = defaultdict(set)
    for _, text, source in rows:
        repeats_by_source[source] |= {word_counts[word] for word in text.split()}
    assert repeats_by_source == {"web": {0, 1}, None: {2, 3}, "unweighted": {0}}
    assert_same_rows(mix_sources(docs.repartition(5), config).pieces(), mix.pieces())


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_input_without_words_produces_empty_mix(spark, tmp_path, rows):
    docs = frame(spark, rows, "doc_id bigint, text string, source string")
    mix = mix_sources(docs, MixConfig((5, 2, 1)))
    mix.write(docs, f"{tmp_path}/mix")
    for usage in (mix.usage(), mix.usage(read_mix(spark, f"{tmp_path}/mix"))):
        assert_same_rows(
            usage, [(doc_id, 0, 0, 0.0, 0, source) for doc_id, _, source in rows]
        )
