"""Tests for tokenization, sequence packing, Simple-8b encoding and token files."""

from __future__ import annotations

import json
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallywalk.llm import simple8b, tokenizing
from tallywalk.llm.packing import decompose_documents, pack_documents
from tallywalk.llm.token_files import read_frames, read_token_files, write_token_files
from tallywalk.llm.tokenizing import CachingEncoder, resolve_tokenizer_path
from tallywalk.workspace import stored
from tests.helpers import assert_same_rows, frame
from tests.llm.corpora import (
    deduplicate_by_id,
    documents,
    make_edge_case_documents,
    load_sample_documents,
)

TOKENIZER_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
EDGE_CASE_FRAGMENTS = [
    *",!#?×\u0338 \n\t\r\x0b\x1c\x85\xa0 　́aZ9.'sΣİéß漢😀",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name):
    return CachingEncoder(Path(resolve_tokenizer_path(name)).read_text("utf-8"))


def encode_with_reference_tokenizer(name, text, eos_id):
    return [*library(name).encode(text, add_special_tokens=False).ids, eos_id]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_caching_encoder_matches_reference_tokenizer(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts), 1)
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        encode_with_reference_tokenizer(name, text, 1) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_special_token_is_encoded_as_text_only_when_enabled(name):
    texts = pa.array(["a <|endoftext|> b"])
    special_id = library(name).token_to_id("<|endoftext|>")
    as_text_encoder = CachingEncoder(
        Path(resolve_tokenizer_path(name)).read_text("utf-8"), special_as_text=True
    )
    assert (
        special_id in encoder(name).encode(texts, 1)[0]
        and special_id not in as_text_encoder.encode(texts, 1)[0]
    )


def test_encoding_is_correct_after_full_cache_is_reset(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED", 50)
    for _, text in load_sample_documents()[:5]:
        assert encoder(TOKENIZER_FILES[0]).encode(pa.array([text]), 2)[
            0
        ].tolist() == encode_with_reference_tokenizer(TOKENIZER_FILES[0], text, 2)


def test_text_is_not_split_for_context_dependent_tokenizer():
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(TOKENIZER_FILES[0])).read_text("utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one\ntwo three"
    tokenizer_config = json.dumps(tokenizer_config)
    assert (
        CachingEncoder(tokenizer_config).encode(pa.array([text]), 0)[0][:-1].tolist()
        == Tokenizer.from_str(tokenizer_config).encode(text).ids
    )


def test_packed_chunks_reconstruct_every_document(spark):
    rows = load_sample_documents() + make_edge_case_documents()
    chunks = (
        pack_documents(
            documents(spark, rows), resolve_tokenizer_path(TOKENIZER_FILES[1]), 1
        )
        .orderBy("doc_id", "start")
        .collect()
    )
    ids_by_doc = {}
    short_chunk_counts = Counter(
        (c["doc_id"], c["length"]) for c in chunks if c["length"] < 2048
    )
    for chunk in chunks:
        ids = ids_by_doc.setdefault(chunk["doc_id"], [])
        assert chunk["start"] == len(ids) and chunk["ids_crc32"] == zlib.crc32(
            chunk["ids"]
        )
        assert chunk["length"] == len(chunk["ids"]) // 4 and chunk["length"] in [
            2**power for power in range(12)
        ]
        ids += np.frombuffer(chunk["ids"], "<u4").tolist()
    assert ids_by_doc == {
        doc_id: encode_with_reference_tokenizer(TOKENIZER_FILES[1], text, 1)
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    assert all(
        chunk["doc_tokens"] == len(ids_by_doc[chunk["doc_id"]]) for chunk in chunks
    )
    assert set(short_chunk_counts.values()) == {1}
    sorted_chunks = sorted(chunks, key=lambda chunk: chunk["sequence_id"])
    assert [chunk["sequence_id"] for chunk in sorted_chunks] == list(range(len(chunks)))
    assert [chunk["length"] for chunk in sorted_chunks] == sorted(
        (chunk["length"] for chunk in chunks), reverse=True
    )


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError):
        pack_documents(
            documents(spark, []),
            resolve_tokenizer_path(TOKENIZER_FILES[1]),
            1,
            max_length=1000,
        )


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8),
    st.integers(0, 3000),
    st.integers(0, 3000),
)
def test_simple8b_round_trips_any_range(runs, start, length):
    rng = np.random.default_rng(start)
    ids = np.concatenate(
        [
            np.empty(0, np.int64),
            *(rng.integers(2**bits, size=size) for bits, size in runs),
        ]
    )
    encoded = simple8b.encode(ids)
    assert simple8b.decode(encoded).tolist() == ids.tolist()
    assert (
        simple8b.decode(encoded, start, start + length).tolist()
        == ids[start : start + length].tolist()
    )


def test_simple8b_words_and_escapes_match_hand_computed_values():
    encoded = simple8b.encode(np.array([1, 2, 2**14, 3, -100, *[0] * 239]))
    assert encoded.words.tolist() == [12 << 60 | 3 << 45 | 2**14 << 30 | 2 << 15 | 1, 0]
    assert encoded.escapes.tolist() == [
        4 << 32 | 2**32 - 100
    ] and encoded.block_offsets.tolist() == [0, 2]


def test_token_files_contain_all_ids_in_document_order(spark, tmp_path):
    rows = load_sample_documents() + make_edge_case_documents()
    output_dir = tmp_path / "ids"
    write_token_files(
        documents(spark, rows),
        str(output_dir),
        resolve_tokenizer_path(TOKENIZER_FILES[0]),
        2,
        20_000,
        frames_per_file=2,
    )
    expected, token_stream = [], []
    for doc_id, text in deduplicate_by_id(rows).items():
        ids = encode_with_reference_tokenizer(TOKENIZER_FILES[0], text, 2)
        expected.append(
            (doc_id, len(token_stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += ids
    assert_same_rows(read_token_files(spark, str(output_dir)), expected)

    file_contents = [
        path.read_bytes() for path in sorted((output_dir / "data").glob("part-*"))
    ]
    decoded = [
        simple8b.decode(frame.coded)
        for content in file_contents
        for frame in read_frames(content)
    ]
    assert (
        len(file_contents) > 3
        and np.concatenate(decoded).tolist() == token_stream
        and sum(map(len, file_contents)) < 2.4 * len(token_stream)
    )
    with pytest.raises(ValueError):
        list(read_frames(file_contents[0][:-16]))


def test_large_document_is_chunked_in_single_pass(spark):
    """Guard against copying the 8 MB document for every chunk, which would total 1 TB."""
    ids = np.arange(2**21 + 5, dtype="<u4").tobytes()
    tokens_df = frame(
        spark, [(7, 2**21 + 5, ids)], "doc_id long, doc_tokens long, ids binary"
    )
    chunks = (
        decompose_documents(stored(tokens_df, "tokens"), max_length=16)
        .toArrow()
        .sort_by("start")
    )
    assert chunks["length"].to_pylist() == [16] * 2**17 + [4, 1]
    assert b"".join(chunks["ids"].to_pylist()) == ids
    assert sorted(chunks["sequence_id"].to_pylist()) == list(range(2**17 + 2))
