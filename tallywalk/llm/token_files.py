"""Read and write token ids as Simple-8b encoded binary files, sorted by ``doc_id``.

An output folder contains ``data``, whose files are ordered by name, and ``index``, a Parquet table
with each file's ``first_doc_id``, ``n_ids`` and ``start``. The index is written last and serves as the
completion marker. A file is a sequence of frames of whole documents, in little-endian 64-bit words:

    MAGIC, then the counts of documents, ids, block offsets, escapes and encoded words
    the document ids, then their token counts
    the ``simple8b`` block offsets, escapes and encoded words
    END

Files are committed by Spark's built-in writer, so any storage backend works and failed tasks leave
no partial output.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index

from tallywalk.llm import simple8b
from tallywalk.llm.arrays import (
    CHUNK_BYTES,
    to_binary_array,
    sizes_to_offsets,
    iter_text_chunks,
)
from tallywalk.llm.corpus import select_document_texts
from tallywalk.llm.tokenizing import encoder_for, broadcast_tokenizer
from tallywalk.operators.joins import broadcast_if_small
from tallywalk.workspace import materialize, ship_library_to_workers

MAGIC, END = b"S8B-ids1", b"S8B-end\n"
WORD_DTYPE = np.dtype("<u8")
HEADER_WORDS = 6
INDEX_SCHEMA = "file string, first_doc_id long, n_ids long, start long"


@dataclass(frozen=True)
class Frame:
    """A batch of consecutive documents. Use ``simple8b.decode`` to read any range of their token ids."""

    doc_ids: np.ndarray
    n_tokens: np.ndarray
    coded: simple8b.EncodedIds

    def to_bytes(self) -> bytes:
        """Serialize the frame without ``END``, which the writer appends as its record separator."""
        sections = self.coded.block_offsets, self.coded.escapes, self.coded.words
        header = np.array([len(self.doc_ids), self.coded.size, *map(len, sections)])
        return MAGIC + b"".join(
            part.astype(WORD_DTYPE).tobytes()
            for part in (header, self.doc_ids, self.n_tokens, *sections)
        )


def read_frames(content: bytes | memoryview) -> Iterator[Frame]:
    """Yield a file's frames as zero-copy views. Raise ``ValueError`` if the file is malformed or truncated."""
    words = np.frombuffer(content, WORD_DTYPE)
    while len(words):
        if len(words) < HEADER_WORDS or words[:1].tobytes() != MAGIC:
            raise ValueError("Not a frame of token ids.")
        n_docs, n_ids, *section_sizes = words[1:HEADER_WORDS].tolist()
        split_points = sizes_to_offsets(
            [HEADER_WORDS, n_docs, n_docs, *section_sizes, 1]
        )[1:]
        (
            _,
            doc_ids,
            n_tokens,
            block_offsets,
            escapes,
            encoded_words,
            end_marker,
            words,
        ) = np.split(words, split_points)
        if end_marker.tobytes() != END:
            raise ValueError("A frame of token ids is cut short.")
        yield Frame(
            doc_ids.view("<i8"),
            n_tokens.view("<i8"),
            simple8b.EncodedIds(n_ids, block_offsets, escapes, encoded_words),
        )


def _files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{folder}/data").filter("length > 0")
    return ship_library_to_workers(
        files.select(substring_index("path", "/", -1).alias("file"), "content")
    )


def _summarize_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        frames_by_file = [
            list(read_frames(content.as_buffer())) for content in batch["content"]
        ]
        first_doc_ids = pa.array(
            [frames[0].doc_ids[0] for frames in frames_by_file], pa.int64()
        )
        id_counts = pa.array(
            [sum(frame.coded.size for frame in frames) for frames in frames_by_file],
            pa.int64(),
        )
        yield pa.record_batch(
            {"file": batch["file"], "first_doc_id": first_doc_ids, "n_ids": id_counts}
        )


def _write_index(spark: SparkSession, folder: str) -> None:
    """Write the file index, computing start offsets as prefix sums within each writer task and across task totals."""
    files = _files(spark, folder).mapInArrow(
        _summarize_files, "file string, first_doc_id long, n_ids long"
    )
    files = materialize(files.withColumn("task", substring_index("file", "-", 2)))
    n_ids = col("n_ids")
    tasks = files.groupBy("task").agg(
        F.min("first_doc_id").alias("first_doc_id"), F.sum(n_ids).alias("n_ids")
    )
    tasks = tasks.select(
        "task",
        (F.sum(n_ids).over(Window.orderBy("first_doc_id")) - n_ids).alias("before"),
    )
    start = (
        col("before")
        + F.sum(n_ids).over(Window.partitionBy("task").orderBy("first_doc_id"))
        - n_ids
    )
    index = files.join(tasks, "task").select(
        "file", "first_doc_id", "n_ids", start.alias("start")
    )
    index.write.parquet(f"{folder}/index")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    frame_bytes: int = CHUNK_BYTES,
    frames_per_file: int = 8,
    special_as_text: bool = False,
) -> None:
    """Tokenize each text, append ``end_id`` and write the ids to ``folder``, which must not already contain token files.

    A frame covers about ``frame_bytes`` of text, or a single longer text. A null or empty text yields only
    ``end_id``. Null and duplicate document ids follow the package's conventions; other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, frame_bytes):
            ids, offsets = encoder_for(
                tokenizer_broadcast.value, special_as_text
            ).encode(chunk["text"], end_id)
            frame = Frame(
                chunk["doc_id"].to_numpy(), np.diff(offsets), simple8b.encode(ids)
            )
            yield pa.record_batch({"frame": pa.array([frame.to_bytes()], pa.binary())})

    sorted_docs = (
        select_document_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    frames = (
        ship_library_to_workers(sorted_docs)
        .mapInArrow(encode, "frame binary")
        .select(col("frame").cast("string"))
    )
    writer = frames.write.option("maxRecordsPerFile", frames_per_file)
    writer.text(f"{folder}/data", compression="none", lineSep=END.decode())
    _write_index(docs.sparkSession, folder)


def _decode_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, start in zip(batch["content"], batch["start"].to_pylist()):
            for frame in read_frames(content.as_buffer()):
                offsets = sizes_to_offsets(frame.n_tokens)
                ids = to_binary_array(simple8b.decode(frame.coded), offsets)
                yield pa.record_batch(
                    {
                        "doc_id": frame.doc_ids,
                        "start": start + offsets[:-1],
                        "n_tokens": frame.n_tokens,
                        "ids": ids,
                    }
                )
                start += frame.coded.size


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` per document, where ``start`` is its global token offset.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    index = (
        spark.read.schema(INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .select("file", "start")
    )
    files = _files(spark, folder).join(broadcast_if_small(index), "file")
    return files.mapInArrow(
        _decode_files, "doc_id long, start long, n_tokens long, ids binary"
    )
