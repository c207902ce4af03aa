"""Queries that run each operator on a data directory with production settings and report counts and digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallywalk.llm.conversations import (
    COUNT_COLUMNS,
    retained_steps,
    repair_conversations,
)
from tallywalk.llm.corpus import select_document_texts
from tallywalk.llm.line_runs import remove_repeated_lines
from tallywalk.llm.minhash import MinMaxHash, cluster_near_duplicates
from tallywalk.llm.mixing import MixConfig, mix_sources, read_mix
from tallywalk.llm.multi_index import cluster_near_duplicate_vectors
from tallywalk.llm.orchard import IntegerKMeans, cluster_vectors
from tallywalk.llm.packing import read_sequences, write_sequences
from tallywalk.llm.phrase_index import PhraseIndex
from tallywalk.llm.quality import QualityModel, fit_quality_model
from tallywalk.llm.secret_scan import SECRET_KINDS, RANDOM_KIND, find_secrets
from tallywalk.llm.sharding import write_shards
from tallywalk.llm.substrings import remove_repeated_passages
from tallywalk.llm.token_files import read_token_files, write_token_files
from tallywalk.llm.tokenizing import resolve_tokenizer_path
from tallywalk.operators.joins import null_safe_join
from tallywalk.sources.tables import read_table
from tallywalk.workspace import new_folder

N_FOLDS = 5
QUALITY_CUTOFF = 0.3
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2
N_SHARDS = 24
ROW_OVERHEAD_BYTES = 8
KMEANS_CONFIG = IntegerKMeans(clusters=16, rounds=3, dimension=64, scale=64, seed=1)
MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.0, max_passes=3)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout fold, the fifth of the documents excluded from training."""
    return crc32(col("doc_id").cast("string")) % N_FOLDS == 0


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the quality model on ``labels.quality`` from ``data_dir``, excluding the held-out documents."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    return fit_quality_model(docs.where(~is_held_out()), labels)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 on five-word shingles."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir), MinMaxHash(threshold=0.85)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, and whether it was held out from training."""
    docs = _read_documents(spark, data_dir)
    scored = train_quality_model(spark, docs, data_dir).score(docs, QUALITY_CUTOFF)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines that occur in runs, are long or frequent, or make up a whole document."""
    return remove_repeated_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "text", "n_lines_removed"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as sequences of up to 2,048 tokens, one chunk per sequence, and read them back."""
    folder = new_folder(spark, "sequences")
    write_sequences(
        _read_documents(spark, data_dir),
        folder,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        PACKING_END_ID,
    )
    sequences = read_sequences(spark, folder)
    offset = lit(0).cast("long").alias("offset")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        offset,
        "batch",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items matched."""
    contamination = PhraseIndex.build(_read_documents(spark, data_dir)).contamination(
        read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards whose sizes differ by at most one row, and read them back."""
    folder = new_folder(spark, "shards")
    write_shards(
        select_document_texts(_read_documents(spark, data_dir)), folder, N_SHARDS
    )
    sharded = spark.read.schema(
        "doc_id bigint, text string, slot bigint, shard int"
    ).parquet(folder)
    size = (octet_length("text").cast("long") + ROW_OVERHEAD_BYTES).alias("size")
    law_col = lit("rows").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        size,
        crc32("text").alias("text_crc32"),
        law_col,
        "shard",
        "slot",
        grown_shard_col,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35 or more words, and report word counts and a digest of the remaining text."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    cleaned = remove_repeated_passages(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster within its label, at a cosine similarity of 0.98."""
    return cluster_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, by="label"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based findings."""
    docs = _read_documents(spark, data_dir)
    kind = col("kind")
    entry = struct(
        "start",
        array_position(lit(SECRET_KINDS), kind),
        concat_ws(":", kind, "start", "end").alias("span"),
    )
    pattern_kinds = [name for name in SECRET_KINDS if name != RANDOM_KIND]

    def concat_sorted_spans(entries: Column) -> Column:
        return array_join(array_sort(collect_list(entries))["span"], ",")

    findings = (
        find_secrets(docs)
        .groupBy("doc_id")
        .agg(
            *(count_if(kind == name).alias(name) for name in pattern_kinds),
            concat_sorted_spans(when(kind != RANDOM_KIND, entry)).alias("base"),
            concat_sorted_spans(entry).alias("spans"),
        )
    )
    return (
        select_document_texts(docs)
        .select("doc_id")
        .join(findings, "doc_id", "left")
        .select(
            "doc_id",
            *(coalesce(name, lit(0)).alias(f"n_{name}") for name in pattern_kinds),
            sha2(coalesce("base", lit("")), 256).alias("base_sha256"),
            coalesce("spans", lit("")).alias("spans"),
        )
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to binary files, then read them back and report one row per document."""
    folder = new_folder(spark, "token_files")
    write_token_files(
        _read_documents(spark, data_dir),
        folder,
        resolve_tokenizer_path(FILE_TOKENIZER),
        FILE_END_ID,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's k-means cluster (k=16, three iterations), with the inertia and a centroid digest."""
    clustering = cluster_vectors(
        read_table(spark, data_dir, "embeddings"), KMEANS_CONFIG
    )
    clusters = clustering.clusters().select(
        "cluster",
        "cluster_inertia",
        F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    members = clustering.members.join(broadcast(clusters), "cluster")
    return members.select("vec_id", "cluster", "distance", *clusters.columns[1:])


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a corpus-sized mix with source weights cycling through 5, 2, 1, and count the words in its shards."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_folder(spark, "mix")
    mix = mix_sources(docs, MIX_CONFIG)
    mix.write(docs, folder)
    return mix.usage(read_mix(spark, folder))


def summarize_repairs(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Return error counts, the repair ``audit`` and a digest of the repaired ``turns`` for each of ``conv_ids``.

    A conversation without turns gets zero counts, no edits and the digest of the empty string. SHA-256
    cannot be computed in parallel, so the parts of a long conversation are hashed incrementally, in order.
    """
    lines = transform(
        retained_steps(), lambda step: concat_ws(":", step["role"], step["text"])
    )
    audit = array_join(col("steps")["edit"], "").alias("audit")
    parts = (
        repair_conversations(turns)
        .select("*", audit, array_join(lines, "\n").alias("lines"))
        .drop("steps")
    )
    single_part = parts.where("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", sha2("lines", 256).alias("repaired_sha256")
    )
    schema = to_arrow_schema(single_part.schema)

    def merge_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            counts, audits, digest, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                "",
            )
            for part in conv_parts:
                counts = {name: count + part[name] for name, count in counts.items()}
                audits.append(part["audit"])
                if part["lines"]:
                    digest.update((separator + part["lines"]).encode())
                    separator = "\n"
            merged_row = {
                "conv_id": conv_id,
                **counts,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([merged_row], schema)

    sorted_parts = (
        parts.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    digests = single_part.union(
        sorted_parts.mapInArrow(merge_parts, single_part.schema)
    )
    defaults = dict.fromkeys(COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return null_safe_join(
        conv_ids.select("conv_id").distinct(), digests, ["conv_id"], "left"
    ).fillna(defaults)
