"""Mix sources to target weights, using fixed-size word blocks allocated by the Sainte-Laguë method.

1. Each source gets a target word count: its weighted share of the budget, capped at a maximum number of epochs.
2. Its documents are shuffled with a seed into a stream that repeats every epoch and is split into blocks.
3. Each block position in the mix is a seat, allocated by highest quotient. A shard is a range of consecutive
   seats, so every shard has an integer quota per source and is itself a representative mix.
4. A source has one block per seat. Blocks are assigned to seats in seeded random order, finishing one
   epoch before starting the next, so a partial epoch is a random sample of whole documents.

Planning needs only ids and word counts, and offsets, ranks and permutations are computed in parallel for
sources of any size. Writing shuffles the selected texts to join them to their pieces, then the pieces by shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallywalk.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from tallywalk.llm.arrays import (
    NON_WHITESPACE_PATTERN,
    byte_mask,
    get_bytes_and_offsets,
    iter_text_chunks,
)
from tallywalk.llm.corpus import replicate_rows, deduplicate_by_key, add_rank
from tallywalk.operators.joins import is_small, null_safe_join, salted_lookup
from tallywalk.operators.slicing import plan_slices
from tallywalk.operators.windows import add_running_sums
from tallywalk.workspace import materialize, ship_library_to_workers

SourceWeights = Mapping[str | None, float] | Sequence[float]

TEXT_PIECES_SCHEMA = "shard long, slot long, block_offset long, doc_id long, start long, length long, text string"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    Attributes:
        weights: a mapping from source to weight, where unlisted sources get 0; or a sequence of weights
            assigned round-robin to the sources in code point order, nulls last.
        budget: the size of the mix, as a multiple of the total word count of all documents.
        max_passes: the maximum number of epochs per source. Any shortfall is redistributed to the other sources.
        block_words: the number of words per block, reduced if the mix would have fewer than ``min_blocks``.
            Each source ends up within about one block of its target.
    """

    weights: SourceWeights
    budget: float = 1.0
    max_passes: int = 3
    block_words: int = 1024
    min_blocks: int = 2**15
    blocks_per_shard: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget) < 0:
            raise ValueError(
                "A recipe needs weights, and neither they nor its budget may be negative."
            )
        if (
            min(
                self.max_passes,
                self.block_words,
                self.min_blocks,
                self.blocks_per_shard,
            )
            < 1
        ):
            raise ValueError(
                "Passes, blocks and shards must be at least 1 in number and size."
            )

    def weight(self) -> Column:
        """Return an expression for a row's weight, based on its ``source`` or ``source_no``."""
        if not isinstance(self.weights, Mapping):
            return lit(list(map(float, self.weights)))[
                (col("source_no") % len(self.weights)).cast("int")
            ]
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        )
        return coalesce(*cases, lit(0.0))

    def draw(self, *keys: str) -> Column:
        return xxhash64(lit(self.seed), *keys).alias("draw")


@dataclass(frozen=True)
class MixPlan:
    """The plan for a mix made of blocks of ``block_words`` words.

    Attributes:
        sources: ``source_no, source, n_docs, source_size, weight, target, n_seats``.
        documents: ``doc_id, size``, the random sort key ``draw``, the ``offset`` of the document's
            first word in its source's stream, and the columns of ``sources``.
        blocks: the zero-based ``shard`` and ``slot`` within it, and the ``source_no`` and ``block`` assigned to it.
    """

    sources: DataFrame
    documents: DataFrame
    blocks: DataFrame
    block_words: int
    recipe: MixConfig

    def quotas(self) -> DataFrame:
        """Return the block count, ``n_blocks``, per ``shard`` and ``source``."""
        counts = self.blocks.groupBy("shard", "source_no").agg(
            count("*").alias("n_blocks")
        )
        return counts.join(self.sources, "source_no").select(
            "shard", "source", "n_blocks"
        )

    def pieces(self) -> DataFrame:
        """Return each block's spans: ``length`` words of ``doc_id`` from ``start``, at ``shard, slot, block_offset``."""
        size = col("size")
        doc_start = col("first")
        block_start = col("block") * self.block_words
        block_range = sequence(
            *(
                _integer_divide(pos, self.block_words)
                for pos in (doc_start, doc_start + size - 1)
            )
        )
        begin = greatest(doc_start, block_start)
        end = least(doc_start + size, block_start + self.block_words)
        return (
            self.documents.filter((size > 0) & (col("n_seats") > 0))
            .withColumn(
                "pass",
                explode(
                    sequence(lit(0), _last_epoch(col("n_seats"), self.block_words))
                ),
            )
            .withColumn("first", col("pass") * col("source_size") + col("offset"))
            .select(
                "doc_id",
                "source_no",
                size,
                doc_start,
                explode(block_range).alias("block"),
            )
            .join(self.blocks, ["source_no", "block"])
            .select(
                "shard",
                "slot",
                (begin - block_start).alias("block_offset"),
                "doc_id",
                (begin - doc_start).alias("start"),
                (end - begin).alias("length"),
            )
        )

    def usage(self, texts: DataFrame | None = None) -> DataFrame:
        """Return each document's ``size``, its source's size and target, and the words ``taken``, including repeats.

        If ``texts`` is given, for example from `read_mix`, words are counted from it instead of from the plan.
        """
        if texts is None:
            sizes = self.pieces().select("doc_id", col("length").alias("size"))
        else:
            sizes = (
                ship_library_to_workers(texts)
                .select("doc_id", "text")
                .mapInArrow(_count_words, "doc_id long, size long")
            )
        sampled_words = sizes.groupBy("doc_id").agg(F.sum("size").alias("taken"))
        usage_df = self.documents.join(sampled_words, "doc_id", "left").fillna(
            0, "taken"
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return `pieces` with their ``text``, extracted from the ``docs`` used to build the plan.

        Whitespace stays with the preceding word, so one epoch's pieces concatenate to the exact document.
        """
        pieces = self.pieces()
        pieces_by_doc = pieces.groupBy("doc_id").agg(
            collect_list(struct(*pieces.columns)).alias("pieces")
        )
        joined_df = self.candidates(docs).join(pieces_by_doc.hint("merge"), "doc_id")
        return (
            ship_library_to_workers(joined_df)
            .select("text", "pieces")
            .mapInArrow(_split_into_pieces, TEXT_PIECES_SCHEMA)
        )

    def candidates(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, text`` for the documents that may appear in the mix.

        Documents are pre-filtered by their source's largest used ``draw``, unless there are too many sources to broadcast.
        """
        used_docs = self.documents.filter(
            col("offset") < col("n_seats") * self.block_words
        )
        df = _select_texts_with_source(docs)
        cutoffs = materialize(
            used_docs.groupBy("source").agg(F.max("draw").alias("last_draw"))
        )
        if is_small(cutoffs):
            df = null_safe_join(df, broadcast(cutoffs), ["source"]).filter(
                self.recipe.draw("doc_id") <= col("last_draw")
            )
        return df.select("doc_id", "text")

    def write(self, docs: DataFrame, folder: str) -> None:
        """Write `texts` to a new Parquet folder, partitioned by shard and sorted in reading order.

        The config bounds the shard size, so a single task writes each shard.
        """
        sorted_df = (
            self.texts(docs)
            .repartition("shard")
            .sortWithinPartitions("shard", "slot", "block_offset")
        )
        sorted_df.write.partitionBy("shard").parquet(folder, compression="zstd")


def read_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pieces written by `MixPlan.write`."""
    return spark.read.schema(TEXT_PIECES_SCHEMA).parquet(folder)


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide using integer arithmetic, which stays exact where a double would lose precision."""
    return call_function("div", dividend, lit(divisor))


def _last_epoch(n_blocks: Column, block_words: int) -> Column:
    """Return the zero-based epoch in which a source's first ``n_blocks`` blocks end."""
    return _integer_divide(n_blocks * block_words - 1, col("source_size"))


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_word_byte = byte_mask(data, NON_WHITESPACE_PATTERN)
    prev_is_word_byte = np.concatenate([[False], is_word_byte])
    prev_is_word_byte[offsets] = False
    return np.flatnonzero(is_word_byte & ~prev_is_word_byte[:-1])


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        data, offsets = get_bytes_and_offsets(chunk["text"])
        word_counts = np.diff(np.searchsorted(_word_starts(data, offsets), offsets))
        yield chunk.drop_columns("text").append_column("size", pa.array(word_counts))


def _split_into_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per piece. Each document is split into words only once, regardless of its piece count."""
    for chunk in iter_text_chunks(batches):
        data, offsets = get_bytes_and_offsets(chunk["text"])
        word_starts = _word_starts(data, offsets)
        doc_bounds = np.searchsorted(word_starts, offsets)
        doc_indices = chunk["pieces"].value_parent_indices().to_numpy()
        pieces = pa.RecordBatch.from_struct_array(chunk["pieces"].flatten())
        start_word = doc_bounds[doc_indices] + pieces["start"].to_numpy()
        end_word = start_word + pieces["length"].to_numpy()
        if (end_word > doc_bounds[doc_indices + 1]).any():
            raise ValueError(
                "A document has fewer words than when the mix was planned."
            )
        byte_starts = np.where(
            start_word == doc_bounds[doc_indices],
            offsets[doc_indices],
            word_starts[start_word],
        )
        byte_ends = np.where(
            end_word == doc_bounds[doc_indices + 1],
            offsets[doc_indices + 1],
            word_starts.take(end_word, mode="clip"),
        )
        texts = [
            data[start:end].tobytes()
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ]
        yield pieces.append_column(
            "text", pa.array(texts, pa.binary()).view(pa.string())
        )


def _select_texts_with_source(docs: DataFrame) -> DataFrame:
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), col("source").cast("string"), text)
    )


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    df = ship_library_to_workers(_select_texts_with_source(docs))
    return materialize(
        df.mapInArrow(_count_words, "doc_id long, source string, size long")
    )


def _compute_source_weights(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    totals = doc_sizes.groupBy("source").agg(
        count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    ranked_df = add_rank(
        totals.withColumn("is_null", col("source").isNull()),
        ["is_null", "source"],
        "source_no",
    )
    return materialize(ranked_df.drop("is_null").withColumn("weight", config.weight()))


def _assign_document_offsets(
    doc_sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Add each document's word ``offset`` in its source's shuffled order, and join the source's columns."""
    df = doc_sizes.select("*", config.draw("doc_id"))
    cumulative_df = add_running_sums(
        df, plan_slices(df, ["source"], ["draw", "doc_id"]), ["size"]
    )
    offsets_df = cumulative_df.select(
        *df.columns, (col("running_size") - col("size")).alias("offset")
    )
    return materialize(
        salted_lookup(offsets_df, sources, ["source"], col("n_docs"), ["doc_id"])
    )


def _sample_blocks(
    sources: DataFrame, block_words: int, config: MixConfig
) -> DataFrame:
    """Return ``source_no, block, nth``: the block for a source's nth seat. A block belongs to the epoch it ends in."""
    blocks = replicate_rows(sources, col("n_seats"), "block")
    epoch = _last_epoch(col("block") + 1, block_words).alias("pass")
    keyed_blocks = blocks.select(
        "source_no", "block", epoch, config.draw("source_no", "block")
    )
    return add_rank(
        keyed_blocks, ["pass", "draw", "block"], "nth", ["source_no"]
    ).select("source_no", "block", "nth")


def mix_sources(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a weighted mix of documents by ``source``. The result is deterministic for the same documents and config.

    Words are delimited by ASCII whitespace. Null is treated as a regular source. Null and blank
    texts have size 0 and are never sampled. Texts of any length are split at block boundaries, and
    duplicate texts count separately. Null and duplicate ids are handled by `deduplicate_by_key`,
    other columns are ignored, and empty input produces an empty mix.
    """
    doc_sizes = _compute_document_sizes(docs)
    sources = _compute_source_weights(doc_sizes, config)
    budget = config.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    max_words = col("source_size") * config.max_passes
    sources = sources.withColumn(
        "target", allocate_capped_shares(sources, col("weight"), max_words, budget)
    )

    total_words = (
        sources.agg(F.sum(col("target").cast("decimal(38, 6)"))).first()[0] or 0
    )
    block_words = max(
        1, min(config.block_words, round(total_words) // config.min_blocks)
    )
    n_seats = round(round(total_words) / block_words)
    capacity = _integer_divide(max_words, block_words)
    seats = materialize(
        allocate_sainte_lague(sources, "source_no", col("target"), capacity, n_seats)
    )
    seat_counts = seats.groupBy("source_no").agg(count("*").alias("n_seats"))
    sources = materialize(
        sources.join(seat_counts, "source_no", "left").fillna(0, "n_seats")
    )

    shard = _integer_divide(col("seat"), config.blocks_per_shard)
    slot = col("seat") % config.blocks_per_shard
    blocks = seats.join(
        _sample_blocks(sources, block_words, config), ["source_no", "nth"]
    )
    blocks = materialize(
        blocks.select(shard.alias("shard"), slot.alias("slot"), "source_no", "block")
    )
    return MixPlan(
        sources,
        _assign_document_offsets(doc_sizes, sources, config),
        blocks,
        block_words,
        config,
    )
