"""Substring deduplication: remove repeated passages using fixed-size blocks as anchors.

Any window of ``w`` words contains a complete aligned block of ``(w + 1) // 2`` words. Only these
non-overlapping blocks are indexed, and every rolling window of the block size probes the index. Each
hit is extended to every ``w``-word window that contains it, these candidates are verified against
each other, and the confirmed windows are merged into maximal repeated spans.

Documents are hash-partitioned into chunks and fingerprints into buckets, both of fixed size. The two
exchange packed arrays at four bytes per probe. Responses contain fingerprints rather than positions,
so matching pairs are never materialized. A chunk sends each fingerprint at most twice, which keeps a
passage found in most documents from becoming a hot key. The texts are shuffled once, and all three
passes reuse that shuffle.

The numbers of chunks and buckets both grow with the corpus, so one packet per chunk-bucket pair would
scale quadratically. When there are many buckets, they are grouped into *zones*, and a *relay* merges
the packets that a group of chunks sends to one zone. This limits the fan-out of each chunk and relay
to about the square root of the number of buckets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, octet_length, pmod, xxhash64

from tallywalk.llm.arrays import (
    CHUNK_BYTES,
    ROW_BYTES,
    TokenizedTexts,
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    distinct,
    run_start_mask,
    isin_sorted,
    merge_spans,
    sizes_to_offsets,
    concat_ranges,
)
from tallywalk.llm.corpus import deduplicate_by_key, select_document_texts
from tallywalk.session import shuffle_partitions
from tallywalk.workspace import ship_library_to_workers

PACKET_SCHEMA = "bucket long, chunk long, indexed boolean, prints binary"
ZONE_PACKET_SCHEMA = (
    "zone long, chunk long, indexed boolean, prints binary, places binary"
)
RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"
# An anchor collision only adds candidates to verify. Candidates are identified by a 64-bit fingerprint plus their bucket.
ANCHOR_PRINT = np.dtype("<u4")
WINDOW_PRINT = np.dtype("<u8")
# Index of a bucket within its zone.
POSITION_DTYPE = np.dtype("<u2")


def _unpack_fingerprints(
    packets: pa.Table, dtype: np.dtype, column: str = "prints"
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(packets[column])
    return np.frombuffer(data.tobytes(), dtype), offsets // dtype.itemsize


def _build_packets(
    sender_id: int, buckets: np.ndarray, fingerprints: np.ndarray, indexed: bool
) -> pa.Table:
    """Pack fingerprints into one row per bucket. The input must be sorted by bucket."""
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    return pa.table(
        {
            "bucket": buckets[bucket_starts].astype(np.int64),
            "chunk": np.full(len(bucket_starts), sender_id, np.int64),
            "indexed": np.full(len(bucket_starts), indexed),
            "prints": to_binary_array(
                fingerprints, np.append(bucket_starts, len(fingerprints))
            ),
        }
    )


def _filter_packets(packets: pa.Table, indexed: bool) -> pa.Table:
    return packets.filter(pa.array(packets["indexed"].to_numpy() == indexed))


def _first_two_occurrences_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first two occurrences of each value in a sorted array."""
    mask = np.ones(len(sorted_values), bool)
    mask[2:] = sorted_values[2:] != sorted_values[:-2]
    return mask


def _filter_matching_fingerprints(
    packets: pa.Table, sorted_matches: np.ndarray, dtype: np.dtype
) -> pa.Table:
    """Keep only the fingerprints found in ``sorted_matches``, and drop packets that end up empty."""
    fingerprints, offsets = _unpack_fingerprints(packets, dtype)
    hit_indices = np.flatnonzero(isin_sorted(fingerprints, sorted_matches))
    hit_offsets = np.searchsorted(hit_indices, offsets)
    filtered = packets.drop_columns("prints").append_column(
        "prints", to_binary_array(fingerprints[hit_indices], hit_offsets)
    )
    return filtered.filter(pa.array(np.diff(hit_offsets) > 0))


def _match_bucket_fingerprints(packets: pa.Table, dtype: np.dtype) -> pa.Table:
    """Return each sender's fingerprints that match another occurrence in the bucket's index."""
    blocks = _filter_packets(packets, True)
    probes = _filter_packets(packets, False)
    index = np.sort(_unpack_fingerprints(blocks, dtype)[0])
    return pa.concat_tables(
        [
            _filter_matching_fingerprints(blocks, index[~run_start_mask(index)], dtype),
            _filter_matching_fingerprints(probes, index, dtype),
        ]
    )


@dataclass(frozen=True)
class _FingerprintRouter:
    """Routes fingerprints to their buckets and back: directly if ``zone_size`` is 1, otherwise through relays."""

    buckets: int
    zone_size: int

    def bucket(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to buckets by their upper 32 bits, preserving sort order."""
        return (hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)

    def pack(
        self,
        chunk: pa.Table,
        buckets: np.ndarray,
        fingerprints: np.ndarray,
        indexed: bool,
    ) -> pa.Table:
        """Build a chunk's outgoing packets. The fingerprints must be sorted by bucket."""
        zones, positions = np.divmod(buckets, np.uint64(self.zone_size))
        packets = _build_packets(
            chunk["chunk"][0].as_py(), zones, fingerprints, indexed
        )
        if self.zone_size == 1:
            return packets
        positions = to_binary_array(
            positions.astype(POSITION_DTYPE),
            np.append(np.flatnonzero(run_start_mask(zones)), len(zones)),
        )
        return packets.rename_columns({"bucket": "zone"}).append_column(
            "places", positions
        )

    @property
    def schema(self) -> str:
        return PACKET_SCHEMA if self.zone_size == 1 else ZONE_PACKET_SCHEMA

    def answers(self, packets: DataFrame, dtype: np.dtype) -> DataFrame:
        """Return ``chunk, prints`` with the fingerprints that match another indexed occurrence."""

        def match_by_bucket(requests: DataFrame) -> DataFrame:
            return requests.groupBy("bucket").applyInArrow(
                lambda table: _match_bucket_fingerprints(table, dtype), PACKET_SCHEMA
            )

        def group_id(column: str) -> Column:
            return call_function("div", col(column), lit(self.zone_size))

        def group_by_relay():
            return packets.withColumn("relay", group_id("chunk")).groupBy(
                "zone", "relay"
            )

        if self.zone_size == 1:
            return match_by_bucket(packets).select("chunk", "prints")
        responses = match_by_bucket(
            group_by_relay().applyInArrow(
                lambda table: self._forward(table, dtype), PACKET_SCHEMA
            )
        )
        responses = responses.select(
            group_id("bucket").alias("zone"),
            col("chunk").alias("relay"),
            "indexed",
            "prints",
        )
        cogrouped = group_by_relay().cogroup(responses.groupBy("zone", "relay"))
        return cogrouped.applyInArrow(
            lambda table, matches: self._hand_back(table, matches, dtype),
            "chunk long, prints binary",
        )

    def _forward(self, packets: pa.Table, dtype: np.dtype) -> pa.Table:
        """Regroup a relay's packets by bucket. Like a chunk, a relay sends each fingerprint at most twice."""
        zone = packets["zone"][0].as_py()
        relay = packets["relay"][0].as_py()
        outgoing = []
        for indexed in (True, False):
            subset = _filter_packets(packets, indexed)
            fingerprints = _unpack_fingerprints(subset, dtype)[0]
            positions = _unpack_fingerprints(subset, POSITION_DTYPE, "places")[0]
            order = np.lexsort((fingerprints, positions))
            order = order[
                _first_two_occurrences_mask(fingerprints[order])
                | _first_two_occurrences_mask(positions[order])
            ]
            outgoing.append(
                _build_packets(
                    relay,
                    zone * self.zone_size + positions[order].astype(np.int64),
                    fingerprints[order],
                    indexed,
                )
            )
        return pa.concat_tables(outgoing)

    @staticmethod
    def _hand_back(packets: pa.Table, responses: pa.Table, dtype: np.dtype) -> pa.Table:
        """Route the fingerprints matched by the buckets back to the relay's chunks that sent them."""
        results = []
        for indexed in (True, False):
            matches = distinct(
                _unpack_fingerprints(_filter_packets(responses, indexed), dtype)[0]
            )
            results.append(
                _filter_matching_fingerprints(
                    _filter_packets(packets, indexed).select(["chunk", "prints"]),
                    matches,
                    dtype,
                )
            )
        return pa.concat_tables(results)


@dataclass(frozen=True)
class _ChunkProcessor:
    """Per-chunk logic for the three passes: probe, extend and cut."""

    window: int
    routing: _FingerprintRouter

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probe(self, chunk: pa.Table) -> pa.Table:
        """Emit the aligned blocks as index entries and all remaining rolling windows as probes."""
        words = TokenizedTexts.of(chunk["text"])
        window_starts, windows_per_text = words.windows(self.block)
        hashes = words.span_hashes(window_starts, self.block)
        block_hashes = distinct(
            hashes[
                (window_starts - np.repeat(words.bounds[:-1], windows_per_text))
                % self.block
                == 0
            ]
        )
        hashes.sort()
        is_block = isin_sorted(hashes, block_hashes)
        outgoing = {
            True: hashes[is_block & _first_two_occurrences_mask(hashes)],
            False: hashes[~is_block & run_start_mask(hashes)],
        }
        return pa.concat_tables(
            self.routing.pack(
                chunk, self.routing.bucket(subset), subset.astype(ANCHOR_PRINT), indexed
            )
            for indexed, subset in outgoing.items()
        )

    def extend(self, chunk: pa.Table, hits: pa.Table) -> pa.Table:
        """Emit the fingerprint of every full-length window that contains an anchor hit."""
        words = TokenizedTexts.of(chunk["text"])
        anchor_starts, _ = words.windows(self.block)
        fingerprints = words.span_hashes(anchor_starts, self.block).astype(ANCHOR_PRINT)
        is_hit = np.zeros(len(words.starts), bool)
        is_hit[anchor_starts] = isin_sorted(
            fingerprints, distinct(_unpack_fingerprints(hits, ANCHOR_PRINT)[0])
        )
        cumulative_hits, (window_starts, _) = sizes_to_offsets(is_hit), words.windows(
            self.window
        )
        window_starts = window_starts[
            cumulative_hits[window_starts + self.window - self.block + 1]
            > cumulative_hits[window_starts]
        ]
        fingerprints = words.span_hashes(window_starts, self.window)
        buckets = self.routing.bucket(
            words.span_hashes(window_starts, self.window, variant=1)
        )
        order = np.lexsort((fingerprints, buckets))
        order = order[_first_two_occurrences_mask(fingerprints[order])]
        return self.routing.pack(chunk, buckets[order], fingerprints[order], True)

    def cut(self, chunk: pa.Table, confirmed: pa.Table) -> pa.Table:
        """Merge the confirmed windows into spans and delete their words, including trailing whitespace."""
        words = TokenizedTexts.of(chunk["text"])
        window_starts, _ = words.windows(self.window)
        window_starts = window_starts[
            isin_sorted(
                words.span_hashes(window_starts, self.window),
                distinct(_unpack_fingerprints(confirmed, WINDOW_PRINT)[0]),
            )
        ]
        starts, ends = merge_spans(window_starts, window_starts + self.window)
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        span_offsets = np.searchsorted(starts, words.bounds)
        byte_starts = words.starts[starts]
        n_bytes = (
            np.minimum(
                np.append(words.starts, len(words.data))[ends],
                words.offsets[text_indices + 1],
            )
            - byte_starts
        )
        remaining_bytes = np.delete(words.data, concat_ranges(byte_starts, n_bytes))
        spans = pa.StructArray.from_arrays(
            [starts - words.bounds[text_indices], ends - words.bounds[text_indices]],
            ["start", "end"],
        )
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "text": to_binary_array(
                    remaining_bytes,
                    words.offsets - sizes_to_offsets(n_bytes)[span_offsets],
                    pa.string(),
                ),
                "n_words": words.counts,
                "n_removed": np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
                "spans": to_list_array(spans, span_offsets),
            }
        )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    chunk_bytes: int = CHUNK_BYTES,
    bucket_bytes: int = 2**24,
    direct_buckets: int = 1024,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    on the original input, and all occurrences are removed, including the first. ``text`` is the
    remaining text (empty for null input), ``n_words`` the input word count, ``n_removed`` the number
    of words removed, and ``spans`` the maximal repeats as zero-based word indices, ``end`` exclusive.

    A task holds about ``chunk_bytes`` of text, a single longer text, or the fingerprints of
    ``bucket_bytes`` of text. With more than ``direct_buckets`` buckets, fingerprints are routed through
    relays, which does not change the result. Ids and other columns follow the package's conventions.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    texts = select_document_texts(docs)
    total_bytes = (
        texts.agg(F.sum(octet_length("text").cast("long") + ROW_BYTES)).first()[0] or 0
    )
    n_partitions = shuffle_partitions(docs.sparkSession)
    n_buckets = max(n_partitions, total_bytes // bucket_bytes)
    router = _FingerprintRouter(
        n_buckets, 1 if n_buckets <= direct_buckets else math.isqrt(n_buckets)
    )
    processor = _ChunkProcessor(window, router)
    chunk_id = pmod(
        xxhash64("doc_id"), lit(max(n_partitions, total_bytes // chunk_bytes))
    ).alias("chunk")

    def group_by_chunk():
        return (
            ship_library_to_workers(texts)
            .select(chunk_id, "doc_id", "text")
            .groupBy("chunk")
        )

    def find_matches(packets: DataFrame, dtype: np.dtype):
        return router.answers(packets, dtype).groupBy("chunk")

    hits = find_matches(
        group_by_chunk().applyInArrow(
            lambda chunk: processor.probe(chunk), router.schema
        ),
        ANCHOR_PRINT,
    )
    candidates = (
        group_by_chunk()
        .cogroup(hits)
        .applyInArrow(
            lambda chunk, matches: processor.extend(chunk, matches), router.schema
        )
    )
    confirmed = find_matches(candidates, WINDOW_PRINT)
    result = (
        group_by_chunk()
        .cogroup(confirmed)
        .applyInArrow(
            lambda chunk, matches: processor.cut(chunk, matches), RESULT_SCHEMA
        )
    )
    if not docs.drop(*result.columns).columns:
        return result
    return deduplicate_by_key(docs).drop(*result.columns[1:]).join(result, "doc_id")
