"""Build training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into full-length sequences, and the remainder by the binary representation of its length.
Every piece becomes its own sequence, bucketed by length, so there is no padding or truncation and no
sequence crosses a document boundary. Each batch takes a fixed number of tokens from a single bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    crc32,
    create_map,
    floor,
    inline,
    lit,
    sequence,
    struct,
    substr,
    transform,
    when,
)

from tallywalk.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    slices_by_weight,
)
from tallywalk.llm.corpus import bind_once, add_shuffled_position
from tallywalk.llm.tokenizing import TOKEN_ID_DTYPE, narrowest_id_type, tokenize
from tallywalk.workspace import ship_library_to_workers, stored

SEQUENCES_PER_PART = 2**14
IDS_PER_CHUNK = 2**20
STORED_SEQUENCES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, batch long, ids binary"


def _bucket_lengths(max_length: int) -> list[int]:
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two.")
    return [max_length >> shift for shift in range(max_length.bit_length())]


def _pieces(n_tokens: Column, max_length: int) -> Column:
    """Return the ``start`` and ``length`` of each piece of a document with ``n_tokens`` tokens, longest first."""

    def make_piece(start: Column, length: int) -> Column:
        return struct(
            start.cast("long").alias("start"), lit(length).cast("long").alias("length")
        )

    starts = F.filter(
        sequence(lit(0), n_tokens, lit(max_length)),
        lambda start: start + max_length <= n_tokens,
    )
    remainder_pieces = [
        when(
            n_tokens.bitwiseAND(length) != 0,
            make_piece(n_tokens - n_tokens % (2 * length), length),
        )
        for length in _bucket_lengths(max_length)[1:]
    ]
    full_pieces = transform(starts, lambda start: make_piece(start, max_length))
    return (
        concat(full_pieces, array_compact(array(*remainder_pieces)))
        if remainder_pieces
        else full_pieces
    )


def _attach_token_ids(pieces: Column, ids: Column, id_bytes: int) -> Column:
    """Add token ids to each piece before exploding. Slicing afterwards would copy the whole document per piece."""

    def slice_ids(doc_token_ids: Column, piece: Column) -> Column:
        byte_offset, byte_length = (
            (piece[name] * id_bytes).cast("int") for name in ("start", "length")
        )
        return piece.withField(
            "ids", substr(doc_token_ids, byte_offset + 1, byte_length)
        )

    return bind_once(
        ids,
        lambda doc_token_ids: transform(
            pieces, lambda piece: slice_ids(doc_token_ids, piece)
        ),
    )


def decompose_documents(
    tokens: DataFrame,
    max_length: int = 2048,
    batch_tokens: int = 2**19,
    seed: int = 0,
    id_bytes: int = 4,
) -> DataFrame:
    """Split a stored table of ``doc_id, doc_tokens, ids``, unique by ``doc_id``, into sequences.

    Each sequence has its ``start`` in the document, its ``length``, its ``ids`` and their checksum, ``ids_crc32``.
    ``sequence_id`` is contiguous from 0, ordered by bucket (longest first) and shuffled with ``seed``
    within each bucket. ``batch`` is the batch index within a bucket; the last batch may be partial.
    """
    length = col("length")
    piece_spans = _pieces(col("doc_tokens"), max_length)
    spans_df = tokens.select("doc_id", inline(piece_spans))
    pieces_df = tokens.select(
        "doc_id",
        "doc_tokens",
        inline(_attach_token_ids(piece_spans, col("ids"), id_bytes)),
    )
    lengths = _bucket_lengths(max_length)
    bucket_counts = dict(spans_df.groupBy("length").count().collect())
    bucket_offsets = accumulate(
        (bucket_counts.get(bucket, 0) for bucket in lengths), initial=0
    )
    bucket_offset = create_map(
        *(
            lit(value).cast("long")
            for pair in zip(lengths, bucket_offsets)
            for value in pair
        )
    )[length]
    checksummed_df = pieces_df.withColumn("ids_crc32", crc32("ids"))
    return add_shuffled_position(
        checksummed_df,
        "length",
        ["doc_id", "start"],
        seed,
        SEQUENCES_PER_PART,
        spans_df,
    ).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        (bucket_offset + col("position")).alias("sequence_id"),
        floor(col("position") * length / max(batch_tokens, max_length)).alias("batch"),
        "ids",
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Tokenize the documents once, append ``end_id`` to each, and split them with `decompose_documents`.

    A null or empty text produces one sequence containing only ``end_id``. Null and duplicate ids follow
    the package-wide convention, and other columns are ignored.
    """
    _bucket_lengths(max_length)
    return decompose_documents(
        stored(tokenize(docs, tokenizer_file, end_id), "tokens"), max_length, seed=seed
    )


def write_sequences(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    max_length: int = 2048,
    seed: int = 0,
    special_as_text: bool = False,
) -> None:
    """Write the sequences of `pack_documents` to a new Parquet folder.

    Token ids are shuffled and stored as 16-bit integers if the vocabulary fits.
    """
    _bucket_lengths(max_length)
    id_type = narrowest_id_type(tokenizer_file, end_id)
    tokens = stored(
        tokenize(docs, tokenizer_file, end_id, id_type, special_as_text), "tokens"
    )
    sequences = decompose_documents(
        tokens, max_length, seed=seed, id_bytes=id_type.itemsize
    )
    sequences.drop("ids_crc32").write.parquet(folder, compression="zstd")


def _widen_token_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (
            batch[rows]
            for rows in slices_by_weight(batch["length"].to_numpy(), IDS_PER_CHUNK)
        ):
            data, offsets = get_bytes_and_offsets(chunk["ids"])
            id_bytes = offsets[1] // chunk["length"][0].as_py()
            ids = to_binary_array(
                data.view(f"<u{id_bytes}").astype(TOKEN_ID_DTYPE), offsets // id_bytes
            )
            yield chunk.drop_columns("ids").append_column("ids", ids)


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_sequences`, with 32-bit ``ids`` and ``ids_crc32`` matching `pack_documents`."""
    sequences = ship_library_to_workers(
        spark.read.schema(STORED_SEQUENCES_SCHEMA).parquet(folder)
    )
    return sequences.mapInArrow(_widen_token_ids, STORED_SEQUENCES_SCHEMA).withColumn(
        "ids_crc32", crc32("ids")
    )
