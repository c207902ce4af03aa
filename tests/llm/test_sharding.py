from __future__ import annotations

import struct
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tallywalk.llm.sharding import (
    assign_shards,
    sample_communication_matrix,
    draw_hypergeometric,
    write_shards,
)
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows, write_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    deduplicate_by_id,
    documents,
    make_edge_case_documents,
)


@pytest.mark.parametrize("shards", [1, 7, 200])
def test_shards_have_exact_sizes_and_contiguous_slots(spark, shards):
    rows = [(doc_id, "equal") for doc_id in range(150)] + make_edge_case_documents()
    assignments = (
        assign_shards(documents(spark, rows), shards)
        .select("doc_id", "shard", "slot", "block")
        .collect()
    )
    assert sorted(row["doc_id"] for row in assignments) == list(
        deduplicate_by_id(rows)
    ) and {row["block"] for row in assignments} == {"block"}
    assert sorted((row["shard"], row["slot"]) for row in assignments) == sorted(
        (i % shards, i // shards) for i in range(len(assignments))
    )


def test_assignment_depends_on_seed_not_input_order(spark):
    ids_df = spark.range(30_000).toDF("doc_id")
    seed0_rows, seed1_rows = (
        np.array(sorted(collect_rows(assign_shards(ids_df, 6, seed))))
        for seed in (0, 1)
    )
    assert_same_rows(
        assign_shards(ids_df.repartition(5), 6), map(tuple, seed0_rows.tolist())
    )
    correlations = np.corrcoef(np.column_stack([seed0_rows, seed1_rows[:, 1:]]).T)
    assert np.abs(correlations - np.eye(5)).max() < 0.03
    assert np.mean(np.diff(seed0_rows[:, 1]) == 0) == pytest.approx(1 / 6, abs=0.01)


def test_communication_matrix_follows_hypergeometric_distribution():
    counts = Counter(
        sample_communication_matrix([3, 0, 3], 2, seed)[0, 0] for seed in range(4000)
    )
    assert [counts[k] / 4000 for k in range(4)] == pytest.approx(
        [1 / 20, 9 / 20, 9 / 20, 1 / 20], abs=0.025
    )


def test_hypergeometric_sampling_handles_small_and_large_populations():
    rng = np.random.default_rng(0)
    small_counts = Counter(draw_hypergeometric(rng, 3, 3, 3) for _ in range(3000))
    assert [small_counts[k] / 3000 for k in range(4)] == pytest.approx(
        [1 / 20, 9 / 20, 9 / 20, 1 / 20], abs=0.03
    )
    large_samples = [
        draw_hypergeometric(rng, 10**10, 3 * 10**10, 10**6) for _ in range(500)
    ]
    assert np.mean(large_samples) == pytest.approx(250_000, abs=80) and np.std(
        large_samples
    ) == pytest.approx(433, rel=0.12)
    matrix = sample_communication_matrix([10**8] * 30 + [2], 4, 0)
    assert matrix.sum(axis=1).tolist() == [10**8] * 30 + [2]
    assert matrix.sum(axis=0).tolist() == [
        750_000_001,
        750_000_001,
        750_000_000,
        750_000_000,
    ]


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        documents(spark, [(doc_id, "a") for doc_id in range(90)]),
        str(tmp_path / "out"),
        3,
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("part-*"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(30))


def spark_hash(salt, seed, doc_id):
    hash_value = 42
    for data in (salt.encode(), struct.pack("<i", seed), struct.pack("<q", doc_id)):
        hash_value = xxhash.xxh64_intdigest(data, hash_value)
    return hash_value - 2**64 * (hash_value >= 2**63)


@pytest.mark.parametrize(("shards", "blocks"), [(5, 7), (33, 200)])
def test_shard_assignment_matches_python_reference(spark, shards, blocks):
    by_block = defaultdict(list)
    by_shard = defaultdict(list)
    for doc_id in sorted(
        range(-1000, 1000), key=lambda doc_id: spark_hash("rank", 3, doc_id)
    ):
        by_block[spark_hash("block", 3, doc_id) % blocks].append(doc_id)
    matrix = sample_communication_matrix(
        [len(by_block[block]) for block in range(blocks)], shards, 3
    )
    for block, counts in enumerate(matrix):
        for doc_id, shard in zip(
            by_block[block], np.repeat(range(shards), counts).tolist(), strict=True
        ):
            by_shard[shard].append((spark_hash("order", 3, doc_id), doc_id))
    expected = [
        (row[1], shard, slot)
        for shard, shard_rows in by_shard.items()
        for slot, row in enumerate(sorted(shard_rows))
    ]
    ids_df = spark.range(-1000, 1000).toDF("doc_id")
    assert_same_rows(
        assign_shards(
            ids_df, shards, 3, matrix_cells=shards * blocks, rows_per_part=50
        ),
        expected,
    )


def test_text_column_is_scanned_and_shuffled_once(spark, tmp_path, stored_plans):
    write_table(
        tmp_path / "docs.parquet",
        [(doc_id, "a") for doc_id in range(90)],
        DOCUMENT_SCHEMA,
    )
    plan = get_executed_plan(assign_shards(spark.read.parquet(str(tmp_path)), 3))
    assert (
        plan.count("ShuffleQueryStage")
        == plan.count("FileScan")
        == plan.count("Sort [")
        == 1
    )
    assert stored_plans and not any(
        "text:string" in stored_plan for stored_plan in stored_plans
    )
