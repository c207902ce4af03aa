"""End-to-end tests for the LLM queries and the corpus pipeline on full input directories."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallywalk.llm import queries
from tallywalk.llm.sharding import assign_shards
from tallywalk.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import (
    assert_meets_specification,
    get_executed_plan,
    frame,
    collect_rows,
    sample_dir,
    write_table,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    deduplicate_by_id,
    documents,
    make_edge_case_documents,
    generate_words,
)

TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
QUERIES = [
    queries.near_duplicate_documents,
    queries.quality_scores,
    queries.deduplicated_lines,
    queries.packed_sequences,
    queries.benchmark_overlap,
    queries.shuffled_shards,
    queries.repeated_passages,
    queries.near_duplicate_embeddings,
    queries.secret_findings,
    queries.token_file_round_trip,
    queries.embedding_clusters,
    corpus_pipeline.run,
]


def write_input_tables(path, **rows_by_table):
    for name, schema in TABLE_SCHEMAS.items():
        write_table(path / f"{name}.parquet", rows_by_table.get(name, []), schema)
    return str(path)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_input_tables(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_overlap, queries.repeated_passages],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql(spark, query):
    assert_meets_specification(
        query, query(spark, sample_dir("sf0.01")), sample_dir("sf0.01")
    )


@pytest.mark.parametrize(
    "query",
    [queries.shuffled_shards, queries.secret_findings],
    ids=lambda query: query.__name__,
)
def test_query_plans_contain_no_python_udfs(spark, query, monkeypatch):
    plans, dataframe_cls = [], type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or checkpoint(df),
    )
    plans.append(get_executed_plan(query(spark, sample_dir("sf0.001"))))
    assert len(plans) > 1 and not any(
        keyword in plan for plan in plans for keyword in ("Python", "Pandas", "Arrow")
    )


def test_written_shards_match_report(spark, tmp_path, monkeypatch):
    rows = [(doc_id, f"é {doc_id}") for doc_id in range(60)] + [(60, None)]
    shards_dir = tmp_path / "shards"
    monkeypatch.setattr(queries, "new_folder", lambda spark, label: str(shards_dir))
    report_df = queries.shuffled_shards(
        spark, write_input_tables(tmp_path, documents=rows)
    )
    written_rows = collect_rows(
        spark.read.parquet(str(shards_dir)).select("doc_id", "text", "shard", "slot")
    )
    assignments = collect_rows(
        assign_shards(spark.range(61).toDF("doc_id"), queries.N_SHARDS)
    )
    assert sorted(written_rows) == sorted(
        (doc_id, rows[doc_id][1] or "", *position) for doc_id, *position in assignments
    )
    assert sorted(collect_rows(report_df)) == sorted(
        (
            doc_id,
            len(text.encode()) + 8,
            zlib.crc32(text.encode()),
            "rows",
            *position,
            None,
        )
        for doc_id, text, *position in written_rows
    )


def test_each_stage_removes_expected_documents(spark, tmp_path):
    def generate_lines(seed):
        return [
            " ".join(generate_words(seed * 100 + line_no, 30)) for line_no in range(6)
        ]

    texts = {doc_id: "\n".join(generate_lines(doc_id)) for doc_id in range(40)}
    # Simulate low-quality documents with uppercase text and exclamation marks.
    low_quality_texts = {
        doc_id + 100: text.upper().replace(" ", "!! ") for doc_id, text in texts.items()
    }
    texts |= {
        50: texts[1],
        51: "\n".join(generate_lines(51) + generate_lines(2)[:3]),
        52: " ".join(generate_lines(3)) + " w1",
        53: "\n".join(generate_lines(53) + [" ".join(generate_words(999, 20)[5:15])]),
        54: texts[4].replace("\n", " w2\n", 2),
    }
    data_dir = write_input_tables(
        tmp_path,
        documents=list((texts | low_quality_texts).items()),
        labels=[(doc_id, int(doc_id in texts)) for doc_id in texts | low_quality_texts],
        benchmark=[(1, " ".join(generate_words(999, 20)))],
    )
    packed_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    stage_outputs = {
        name: dict(collect_rows(spark.read.parquet(f"{data_dir}/out/{name}")))
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert [set(texts) - set(output) for output in stage_outputs.values()] == [
        set(),
        {50},
        {50, 52, 54},
        {50, 52, 53, 54},
    ]
    assert set(stage_outputs["quality"]) == set(texts) and stage_outputs[
        "decontamination"
    ][51] == "\n".join(generate_lines(51))
    assert {row["doc_id"] for row in packed_df.collect()} == set(
        stage_outputs["decontamination"]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_for_edge_case_documents(spark, tmp_path, name, stage):
    docs_df = documents(spark, make_edge_case_documents())
    result_df = stage(spark, docs_df, write_input_tables(tmp_path))
    assert (
        result_df.dtypes == docs_df.dtypes
        and result_df.where("text IS NULL").count() == 1
    )


def test_query_and_stage_remove_single_duplicate_line(spark, tmp_path):
    line = " ".join(generate_words(1, 60))
    rows = [(1, line), (2, f"own\n{line}"), (3, line)]
    query_df = queries.deduplicated_lines(
        spark, write_input_tables(tmp_path, documents=rows)
    )
    assert sorted(collect_rows(query_df)) == [(1, line, 0), (2, "own", 1), (3, "", 1)]
    stage_df = corpus_pipeline.deduplicate_lines(
        spark, frame(spark, rows, DOCUMENT_SCHEMA), ""
    )
    assert sorted(collect_rows(stage_df)) == [(1, line), (2, "own")]


def test_line_deduplication_updates_character_count(spark):
    docs_df = frame(
        spark,
        [(1, "a\nb\nc", 5), (2, "a\nb\nc\né", 7), (3, None, None)],
        f"{DOCUMENT_SCHEMA}, n_chars bigint",
    )
    assert sorted(
        collect_rows(corpus_pipeline.deduplicate_lines(spark, docs_df, ""))
    ) == [(1, "a\nb\nc", 5), (2, "é", 1), (3, None, None)]


def test_pack_stage_covers_all_edge_case_documents(spark):
    chunks_df = corpus_pipeline.pack(
        spark, documents(spark, make_edge_case_documents()), ""
    )
    totals = collect_rows(chunks_df.groupBy("doc_id", "doc_tokens").sum("length"))
    assert sorted(row[0] for row in totals) == list(
        deduplicate_by_id(make_edge_case_documents())
    ) and all(row[1] == row[2] for row in totals)


def test_token_queries_match_reference_tokenizers(spark, tmp_path):
    rows = [
        (3, "a <|endoftext|> b"),
        (1, None),
        (2, "<|startoftext|>" + " ".join(generate_words(1, 900))),
    ]
    data_dir = write_input_tables(tmp_path, documents=rows)

    def encode_documents(name, eos_id):
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
        encoded = {
            doc_id: tokenizer.encode(text, add_special_tokens=False).ids
            for doc_id, text in deduplicate_by_id(rows).items()
        }
        return {
            doc_id: np.array([*ids, eos_id], "<u4") for doc_id, ids in encoded.items()
        }

    ids_by_doc = encode_documents("byte_bpe_50k.json", 2)
    expected = [
        (
            i,
            sum(len(ids_by_doc[j]) for j in ids_by_doc if j < i),
            len(ids),
            zlib.crc32(ids),
        )
        for i, ids in ids_by_doc.items()
    ]
    assert (
        sorted(collect_rows(queries.token_file_round_trip(spark, data_dir))) == expected
    )

    ids_by_doc, offsets = encode_documents("word_bpe_49k.json", 1), dict.fromkeys(
        ids_by_doc, 0
    )
    for doc_id, start, length, crc, doc_tokens, *_ in sorted(
        collect_rows(queries.packed_sequences(spark, data_dir))
    ):
        assert (start, crc, doc_tokens) == (
            offsets[doc_id],
            zlib.crc32(ids_by_doc[doc_id][start:][:length]),
            len(ids_by_doc[doc_id]),
        )
        offsets[doc_id] += length
    assert offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}


def test_near_duplicate_documents_require_at_least_85_percent_similarity(
    spark, tmp_path
):
    at_threshold = generate_words(1, 24)
    below_threshold = generate_words(2, 29)
    rows = list(
        enumerate(
            map(
                " ".join,
                [
                    at_threshold,
                    at_threshold[:21],
                    below_threshold,
                    below_threshold[:25],
                ],
            )
        )
    )
    clusters_df = queries.near_duplicate_documents(
        spark, write_input_tables(tmp_path, documents=rows)
    )
    assert sorted(collect_rows(clusters_df)) == [
        (0, 20, 0, True),
        (1, 17, 0, False),
        (2, 25, 2, True),
        (3, 21, 3, True),
    ]


def test_near_duplicate_embeddings_require_same_label_and_98_percent_cosine_similarity(
    spark, tmp_path
):
    above_threshold, below_threshold = (
        [cosine, sign * math.sqrt(1 - cosine**2)]
        for cosine, sign in ((0.980001, 1), (0.979999, -1))
    )
    rows = [
        (0, [1.0, 0.0], 1),
        (1, above_threshold, 1),
        (2, below_threshold, 1),
        (3, [1.0, 0.0], 2),
    ]
    clusters_df = queries.near_duplicate_embeddings(
        spark, write_input_tables(tmp_path, embeddings=rows)
    )
    assert sorted(collect_rows(clusters_df)) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
        (3, 0, 3, True),
    ]
