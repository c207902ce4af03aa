"""A positional inverted index of training text, and benchmark decontamination by phrase search.

The index is a Parquet table of postings with the columns ``segment, term, n, gaps``. A segment is a
few megabytes of whole documents, which bounds the row size even for the most frequent term. ``gaps``
holds the term's delta-encoded word positions in the segment, as little-endian 32-bit integers.
Each segment also has a directory row, keyed by the empty term, that lists its documents.

A phrase is routed only to the segments that contain its rarest term, and only the postings of query
terms are shuffled. Within a segment, each posting list is shifted by its term's offset in the phrase
and the lists are intersected, rarest first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallywalk.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    get_bytes_and_offsets,
    distinct,
    merge_spans,
    sizes_to_offsets,
    concat_ranges,
    slices_by_weight,
    iter_text_chunks,
)
from tallywalk.llm.corpus import bind_once, deduplicate_by_key, select_document_texts
from tallywalk.operators.joins import broadcast_if_small, null_safe_join, tiled_join
from tallywalk.workspace import materialize, new_folder, ship_library_to_workers

WORD_CHARACTER_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
POSTINGS_SCHEMA = "segment long, term string, n long, gaps binary, doc_ids array<long>, doc_words array<long>"
MATCHES_SCHEMA = "doc_id long, item_id string, start long, end long, exact boolean"
DIRECTORY_TERM = ""
SEGMENT_BYTES = 2**22
PHRASES_PER_BLOCK = 2**17
CANDIDATES_PER_BATCH = 2**19
# A posting list index and a word position are packed into one integer, with the position in the low bits.
POSITION_BITS = 32
SENTINEL_POSITION = 2**POSITION_BITS - 1


def _build_segment_rows(
    chunk: pa.RecordBatch, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    words = TokenizedTexts.of(chunk["text"], WORD_CHARACTER_PATTERN, lower=True)
    positions = (
        np.sort(
            words.term_ids.astype(np.int64) << POSITION_BITS
            | np.arange(len(words.term_ids))
        )
        & SENTINEL_POSITION
    )
    offsets = sizes_to_offsets(np.bincount(words.term_ids, minlength=len(words.terms)))
    gaps = np.diff(positions, prepend=0)
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    segment = chunk["doc_id"][0]
    nulls = pa.nulls(len(words.terms), schema.field("doc_ids").type)
    directory = [
        [segment.as_py()],
        [DIRECTORY_TERM],
        [0],
        [b""],
        [chunk["doc_id"].to_numpy()],
        [words.counts],
    ]
    yield pa.record_batch(directory, schema=schema)
    posting_columns = [
        words.terms.view(pa.string()),
        np.diff(offsets),
        to_binary_array(gaps.astype("<u4"), offsets),
    ]
    yield pa.record_batch(
        [pa.repeat(segment, len(words.terms)), *posting_columns, nulls, nulls],
        schema=schema,
    )


class _Segment:
    """The postings of one segment, decoded into a sorted array of packed (posting list index, position) keys."""

    def __init__(self, postings: pa.Table):
        is_directory = pc.equal(postings["term"], DIRECTORY_TERM)
        directory = postings.filter(is_directory)
        posting_lists = postings.filter(pc.invert(is_directory))
        self.doc_ids = pc.list_flatten(directory["doc_ids"]).to_numpy()
        self.bounds = sizes_to_offsets(
            pc.list_flatten(directory["doc_words"]).to_numpy()
        )
        self.terms = posting_lists["term"].combine_chunks()
        self.sizes = posting_lists["n"].to_numpy()
        self.firsts = sizes_to_offsets(self.sizes)[:-1]
        cumulative_gaps = sizes_to_offsets(
            np.frombuffer(
                get_bytes_and_offsets(posting_lists["gaps"])[0].tobytes(), "<u4"
            )
        )
        key_offsets = (np.arange(len(self.sizes)) << POSITION_BITS) - cumulative_gaps[
            self.firsts
        ]
        self.keys = np.append(
            cumulative_gaps[1:] + np.repeat(key_offsets, self.sizes),
            np.iinfo(np.int64).max,
        )

    def next_at(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or ``SENTINEL_POSITION`` if none."""
        base_keys = term_ids << POSITION_BITS
        return np.minimum(
            self.keys[np.searchsorted(self.keys, base_keys + positions)] - base_keys,
            SENTINEL_POSITION,
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def intersect(
        self, term_ids: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start and end of every match of the equal-length phrases in ``term_ids``."""
        rarity_order = np.argsort(self.sizes[term_ids], axis=1)
        rarest = term_ids[np.arange(len(term_ids)), rarity_order[:, 0]]
        rows = np.repeat(np.arange(len(term_ids)), self.sizes[rarest])
        starts = (
            self.keys[concat_ranges(self.firsts[rarest], self.sizes[rarest])]
            & SENTINEL_POSITION
        ) - rarity_order[rows, 0]
        starts = starts[:, None] - np.arange(slop + 1)
        candidates = distinct(((rows[:, None] << POSITION_BITS) + starts)[starts >= 0])
        rows = candidates >> POSITION_BITS
        starts = candidates & SENTINEL_POSITION
        for offsets in rarity_order.T[1:]:
            expected = starts + offsets[rows]
            within_slop = (
                self.next_at(term_ids[rows, offsets[rows]], expected) <= expected + slop
            )
            rows = rows[within_slop]
            starts = starts[within_slop]
        ends = starts
        for column in term_ids.T:
            ends = self.next_at(column[rows], ends) + 1
        in_order = (self.next_at(term_ids[rows, 0], starts) == starts) & (
            ends - starts <= term_ids.shape[1] + slop
        )
        is_match = in_order & (self.owners(starts) == self.owners(ends - 1))
        return rows[is_match], starts[is_match], ends[is_match]

    def search(self, phrases: pa.Table, slop: int) -> Iterator[pa.Table]:
        """Yield the matching spans, merging overlapping matches with the same ``item_id`` and ``exact`` flag."""
        items = phrases["item_id"].combine_chunks().dictionary_encode("encode")
        lengths = pc.list_value_length(phrases["terms"]).to_numpy()
        flat_term_ids = (
            pc.index_in(pc.list_flatten(phrases["terms"]), self.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        for length in distinct(lengths):
            phrase_indices = np.flatnonzero(lengths == length)
            term_ids = flat_term_ids[
                sizes_to_offsets(lengths)[phrase_indices, None] + np.arange(length)
            ]
            has_all_terms = (term_ids >= 0).all(axis=1)
            term_ids = term_ids[has_all_terms]
            item_indices = items.indices.to_numpy()[
                phrase_indices[has_all_terms]
            ].astype(np.int64)
            for batch_slice in slices_by_weight(
                self.sizes[term_ids].min(axis=1) * (slop + 1), CANDIDATES_PER_BATCH
            ):
                rows, starts, ends = self.intersect(term_ids[batch_slice], slop)
                base_keys = (
                    2 * item_indices[batch_slice][rows] + (ends - starts == length)
                ) << POSITION_BITS
                order = np.argsort(base_keys + starts)
                starts, ends = merge_spans(
                    (base_keys + starts)[order], (base_keys + ends)[order]
                )
                groups = starts >> POSITION_BITS
                starts = starts & SENTINEL_POSITION
                ends = ends & SENTINEL_POSITION
                doc_indices = self.owners(starts)
                id_columns = self.doc_ids[doc_indices], items.dictionary.take(
                    groups // 2
                )
                span_columns = (
                    starts - self.bounds[doc_indices],
                    ends - self.bounds[doc_indices],
                    groups % 2 == 1,
                )
                yield pa.table(
                    [*id_columns, *span_columns],
                    ["doc_id", "item_id", "start", "end", "exact"],
                )


def extract_benchmark_phrases(items: DataFrame, window: int = 10) -> DataFrame:
    """Return distinct ``item_id, terms`` rows for each item's ``window``-word n-grams; a shorter item is one phrase."""
    if window < 1:
        raise ValueError("window must be at least 1.")
    lowercase_text = translate(
        col("text").cast("string"), ascii_uppercase, ascii_lowercase
    )

    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window + 1, lit(1)))
        return when(
            size(words) > 0,
            transform(starts, lambda start: F.slice(words, start, window)),
        )

    phrases = explode(
        bind_once(
            regexp_extract_all(lowercase_text, lit(f"{WORD_CHARACTER_PATTERN}+"), 0),
            build_ngrams,
        )
    )
    return items.select(
        col("item_id").cast("string"), phrases.alias("terms")
    ).distinct()


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted inverted index that can be reused across benchmarks.

    Words are runs of digits, letters and non-ASCII characters. Only ASCII letters are case-folded.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PhraseIndex:
        """Index every word and write the postings to a new ``folder``, by default under the shared workspace.

        Null and empty texts have no words. Null and duplicate ids follow the package-wide convention.
        """
        spark = docs.sparkSession
        schema = to_arrow_schema(spark.createDataFrame([], POSTINGS_SCHEMA).schema)

        def build_postings(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches, segment_bytes):
                yield from _build_segment_rows(chunk, schema)

        folder = folder or new_folder(spark, "postings")
        ship_library_to_workers(select_document_texts(docs)).mapInArrow(
            build_postings, POSTINGS_SCHEMA
        ).write.parquet(folder, compression="zstd")
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PhraseIndex:
        return cls(spark.read.schema(POSTINGS_SCHEMA).parquet(folder))

    def word_counts(self) -> DataFrame:
        """Return ``doc_id, n_words`` for every indexed document."""
        directory = self.postings.where(col("term") == DIRECTORY_TERM)
        return directory.select(inline(arrays_zip("doc_ids", "doc_words"))).toDF(
            "doc_id", "n_words"
        )

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        phrases_per_block: int = PHRASES_PER_BLOCK,
    ) -> DataFrame:
        """Return ``doc_id, item_id, start, end, exact`` for spans that match a phrase, as zero-based word offsets.

        A match contains the phrase's words in order with at most ``slop`` intervening words, and is
        ``exact`` if there are none. Spans may overlap. Phrases are searched in blocks, so a task holds
        only one segment and one block in memory, regardless of the number of phrases.
        """
        phrases = materialize(phrases)
        n_blocks = max(1, -(-phrases.count() // phrases_per_block))
        phrases = phrases.withColumn(
            "block", pmod(xxhash64("item_id", "terms"), lit(n_blocks))
        )
        query_terms = phrases.select(
            "block", explode(array_append("terms", DIRECTORY_TERM)).alias("term")
        ).distinct()
        postings = self.postings.join(
            broadcast_if_small(materialize(query_terms)), "term"
        )
        term_segments = materialize(postings.select("block", "term", "segment", "n"))
        frequencies = term_segments.groupBy("block", "term").agg(
            F.sum("n").alias("frequency")
        )
        rarest_terms = (
            null_safe_join(
                phrases.withColumn("term", explode("terms")),
                frequencies,
                ["block", "term"],
                "left",
            )
            .groupBy("block", "item_id", "terms")
            .agg(
                min_by("term", struct(coalesce("frequency", lit(0)), "term")).alias(
                    "term"
                )
            )
        )
        routed = tiled_join(
            materialize(rarest_terms), term_segments, ["block", "term"]
        ).select("segment", "block", "item_id", "terms")
        empty_table = to_arrow_schema(
            self.postings.sparkSession.createDataFrame([], MATCHES_SCHEMA).schema
        ).empty_table()

        def search_segment(
            segment_postings: pa.Table, segment_phrases: pa.Table
        ) -> pa.Table:
            return (
                pa.concat_tables(
                    [
                        empty_table,
                        *_Segment(segment_postings).search(segment_phrases, slop),
                    ]
                )
                if segment_phrases.num_rows
                else empty_table
            )

        keys = ["segment", "block"]
        routed = routed.select(*(col(name).alias(name) for name in routed.columns))
        return (
            ship_library_to_workers(postings)
            .groupBy(*keys)
            .cogroup(routed.groupBy(*keys))
            .applyInArrow(search_segment, MATCHES_SCHEMA)
        )

    def contamination(
        self, items: DataFrame, window: int = 10, slop: int = 0
    ) -> DataFrame:
        """Return ``doc_id, n_words, n_hit, item_ids, spans, contaminated`` for every indexed document.

        ``n_hit`` counts the words covered by any match of an item's n-grams, and ``item_ids`` lists the
        matched items' ids as sorted strings. Items without words match nothing. An item with a null id
        produces hits but is not listed, and items that share an id are treated as one.
        """
        matches = self.search(extract_benchmark_phrases(items, window), slop).groupBy(
            "doc_id"
        )
        matches = matches.agg(
            array_sort(collect_set("item_id")).alias("item_ids"),
            array_sort(collect_set(struct("start", "end"))).alias("spans"),
        )

        def accumulate_coverage(acc: Column, span: Column) -> Column:
            max_end = greatest(acc[1], span["end"])
            return array(acc[0] + max_end - greatest(acc[1], span["start"]), max_end)

        spans = coalesce("spans", array())
        n_hit = aggregate(
            spans,
            lit([0, 0]).cast("array<long>"),
            accumulate_coverage,
            lambda acc: acc[0],
        )
        return (
            self.word_counts()
            .join(matches, "doc_id", "left")
            .select(
                "doc_id",
                "n_words",
                n_hit.alias("n_hit"),
                coalesce("item_ids", array()).alias("item_ids"),
                spans.alias("spans"),
                (size(spans) > 0).alias("contaminated"),
            )
        )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows of ``docs`` that contain no n-gram of any benchmark item, preserving all columns."""
    docs = deduplicate_by_key(docs)
    matches = PhraseIndex.build(docs).search(
        extract_benchmark_phrases(items, window), slop
    )
    contaminated_ids = materialize(matches.select("doc_id").distinct())
    return docs.join(
        broadcast_if_small(contaminated_ids), "doc_id", "left_anti"
    ).select(*(f"`{name}`" for name in docs.columns))
