"""Cached tokenization that produces the same ids as the ``tokenizers`` library, many times faster.

Tokenizers that pre-split text into words never merge across word boundaries. Texts are therefore
split at those boundaries, only uncached pieces go to the library, and NumPy gathers the resulting ids.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tallywalk.llm.arrays import (
    to_binary_array,
    byte_mask,
    get_bytes_and_offsets,
    isin_sorted,
    sizes_to_offsets,
    concat_ranges,
    iter_text_chunks,
)
from tallywalk.llm.corpus import select_document_texts
from tallywalk.workspace import ship_library_to_workers

TOKEN_ID_DTYPE = np.dtype("<u4")
# Cache size limit, counting both pieces and token ids (about 60 MB).
MAX_REMEMBERED = 2**23
PIECES_PER_CALL = 2048
PROBE_TEXT = "It's  one, two\tand 3 4 in the end.\n\nU.S. e.g. http://a.com Été à Zürich! \n of the  \r\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_tokenizer(spark: SparkSession, file: str) -> Broadcast:
    """Broadcast the tokenizer file so executors need no local copy. Its size depends only on the vocabulary."""
    return spark.sparkContext.broadcast(Path(file).read_text("utf-8"))


def _cuts(data: np.ndarray) -> np.ndarray:
    """Return split offsets: ASCII whitespace after a known non-whitespace character, or punctuation after an ASCII letter."""
    space_positions = np.flatnonzero(byte_mask(data, r"[ \t\r\n]")[2:]) + 2
    prev_byte = data[space_positions - 1]
    lead_byte = data[space_positions - 2]
    punct_positions = np.flatnonzero(byte_mask(data, "[!#$%&*,.:;?]")[1:]) + 1
    follows_word = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    return np.concatenate(
        [
            space_positions[follows_word],
            punct_positions[byte_mask(data[punct_positions - 1], "[A-Za-z]")],
        ]
    )


class CachingEncoder:
    """A tokenizer with a bounded, array-backed cache of encoded pieces, keyed by 64-bit hash.

    If splitting changes the ids of ``PROBE_TEXT`` or the tokenizer's added tokens, the encoder falls
    back to encoding whole texts. As in the library, a special token's literal text is encoded as that
    token. With ``special_as_text`` it is treated as ordinary text, so documents cannot inject a boundary token.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe_texts = pa.array(
            [PROBE_TEXT, *(f"a  {token} b{token}, c" for token in added_tokens)]
        )
        self._splits = np.array_equal(
            self._encode(probe_texts, True)[0], self._encode(probe_texts, False)[0]
        )

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, TOKEN_ID_DTYPE)
        self._starts, self._sizes = np.empty(0, np.int32), np.empty(0, np.int32)

    def _learn(self, pieces: np.ndarray, hashes: np.ndarray) -> None:
        """Tokenize new pieces and add them to the cache. The pieces must be sorted by hash."""
        sizes, ids = [], array("I")
        for batch_start in range(0, len(pieces), PIECES_PER_CALL):
            strings = [
                piece.decode("utf-8", "replace")
                for piece in pieces[batch_start : batch_start + PIECES_PER_CALL]
            ]
            batch_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            sizes.extend(map(len, batch_ids))
            ids.extend(chain.from_iterable(batch_ids))
        insert_indices = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_indices, hashes)
        self._starts = np.insert(
            self._starts, insert_indices, len(self._ids) + sizes_to_offsets(sizes)[:-1]
        )
        self._sizes = np.insert(self._sizes, insert_indices, sizes)
        self._ids = np.concatenate([self._ids, np.asarray(ids, TOKEN_ID_DTYPE)])

    def _places(self, pieces: np.ndarray) -> np.ndarray:
        """Return the cache index of each piece, adding any cache misses first. The pieces must be distinct."""
        if len(self._hashes) + len(self._ids) > MAX_REMEMBERED:
            self._forget()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(pieces)
        )
        order = np.argsort(hashes)
        cache_indices = np.empty(len(pieces), np.int64)
        misses = order[~isin_sorted(hashes[order], self._hashes)]
        self._learn(pieces[misses], hashes[misses])
        cache_indices[order] = np.searchsorted(self._hashes, hashes[order])
        return cache_indices

    def _encode(self, texts: pa.Array, split: bool) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if split:
            is_boundary[_cuts(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._places(pieces.dictionary.to_numpy(zero_copy_only=False))[
            pieces.indices.to_numpy()
        ]
        sizes = self._sizes[cache_indices]
        return (
            self._ids[concat_ranges(self._starts[cache_indices], sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(boundaries, offsets)],
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the per-text offsets."""
        ids, offsets = self._encode(texts, self._splits)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def encoder_for(definition: str, special_as_text: bool) -> CachingEncoder:
    """Return this worker's encoder, which is reused across tasks."""
    return CachingEncoder(definition, special_as_text)


def narrowest_id_type(tokenizer_file: str, end_id: int) -> np.dtype:
    """Return uint16 if every token id fits in it, otherwise `TOKEN_ID_DTYPE`."""
    max_id = max(end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values())
    return np.dtype("<u2") if max_id < 2**16 else TOKEN_ID_DTYPE


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    id_type: np.dtype = TOKEN_ID_DTYPE,
    special_as_text: bool = False,
) -> DataFrame:
    """Return ``doc_id, doc_tokens, ids``, with each text's token ids and ``end_id`` packed as little-endian ``id_type``."""
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            ids, offsets = encoder_for(
                tokenizer_broadcast.value, special_as_text
            ).encode(chunk["text"], end_id)
            packed = to_binary_array(ids.astype(id_type, copy=False), offsets)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "doc_tokens": np.diff(offsets),
                    "ids": packed,
                }
            )

    return ship_library_to_workers(select_document_texts(docs)).mapInArrow(
        encode, "doc_id long, doc_tokens long, ids binary"
    )
