"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes a session, the previous stage's output and the data directory. Every stage except
the last preserves its input columns. See ``tallywalk.llm`` and each stage's operator for how null
texts, null or duplicate IDs, empty input and extra columns are handled.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallywalk.llm.line_runs import remove_repeated_lines
from tallywalk.llm.minhash import MinMaxHash, drop_near_duplicates
from tallywalk.llm.packing import pack_documents
from tallywalk.llm.phrase_index import drop_contaminated
from tallywalk.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    QUALITY_CUTOFF,
    train_quality_model,
)
from tallywalk.llm.tokenizing import resolve_tokenizer_path
from tallywalk.session import build_session
from tallywalk.sources.tables import read_table
from tallywalk.storage import expiring_work
from tallywalk.workspace import new_folder, unique_name


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled subset of ``docs`` and keep the documents that pass the cutoff."""
    return train_quality_model(spark, docs, sf_dir).keep_good(docs, QUALITY_CUTOFF)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier lines and line runs, update ``n_chars`` and drop documents that become blank."""
    count_column = unique_name("removed")
    cleaned_df = remove_repeated_lines(docs, count_column=count_column)
    is_changed = col(count_column) > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned_df = cleaned_df.withColumn(
            "n_chars", when(is_changed, length).otherwise(col("n_chars"))
        )
    return cleaned_df.filter(~is_changed | col("text").rlike(r"\S")).select(
        *(f"`{name}`" for name in docs.columns)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, at 80% similarity of five-word shingles.

    Line deduplication removes exactly the lines that identify a near duplicate, so the original
    texts from the data directory are compared as well.
    """
    return drop_near_duplicates(
        docs, MinMaxHash(threshold=0.8), uncut=read_table(spark, sf_dir, "documents")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into unpadded sequences of up to 2,048 token IDs."""
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Each stage writes Parquet to its own subdirectory of ``output_dir``, which the next stage reads.
    ``output_dir`` defaults to a new directory in the shared workspace. A stage's intermediate
    tables are dropped once its output is written.
    """
    output_dir = output_dir or new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with expiring_work(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets one folder per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
