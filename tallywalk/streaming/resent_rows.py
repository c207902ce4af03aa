"""Streaming detection of duplicate (resent) amount rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tallywalk.operators.joins import null_safe_join
from tallywalk.plans.series.model import (
    AMOUNT_COLUMN,
    DATE_COLUMN,
    ROW_COLUMNS,
    SERIES_KEY,
    filter_valid_amounts,
)
from tallywalk.sinks.keyed_table import KeyedTable
from tallywalk.sources.tables import SCHEMAS, stream_table
from tallywalk.streaming.upkeep import IncrementalJob
from tallywalk.workspace import materialize, new_folder

DEDUP_KEY = (DATE_COLUMN, *SERIES_KEY, AMOUNT_COLUMN)


class ResentRows(IncrementalJob):
    """Keeps the earliest-loaded row per date, series and amount as the original and records the rest as duplicates.

    Duplicates are joined to their original at read time instead of storing a reference to it. If an
    earlier row arrives late, only one original needs updating, regardless of the number of duplicates.
    """

    @property
    def originals(self) -> KeyedTable:
        return self.table(
            "originals", DEDUP_KEY, SCHEMAS["series_amounts"] + ", has_copies boolean"
        )

    @property
    def copies(self) -> KeyedTable:
        return self.table("copies", ["row_id"], SCHEMAS["series_amounts"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        valid_rows = filter_valid_amounts(batch)
        candidates = valid_rows.unionByName(
            self.originals.matching(valid_rows).drop("has_copies")
        )
        earliest = F.min(struct("loaded_at", "row_id"))
        originals = materialize(
            candidates.groupBy(*DEDUP_KEY).agg(
                earliest["row_id"].alias("row_id"),
                earliest["loaded_at"].alias("loaded_at"),
                (count("*") > 1).alias("has_copies"),
            )
        )
        resent_originals = originals.filter("has_copies").select(
            *DEDUP_KEY, col("row_id").alias("original_row_id")
        )
        duplicates = null_safe_join(candidates, resent_originals, DEDUP_KEY).filter(
            col("row_id") != col("original_row_id")
        )
        # Commit duplicates first: a replay can only recompute them while the originals are in their pre-batch state.
        self.copies.commit(batch_id, duplicates)
        self.originals.commit(batch_id, originals)

    def result(self) -> DataFrame:
        column_mapping = {"row_id": "original_row_id", "loaded_at": "first_loaded_at"}
        resent_originals = (
            self.originals.read()
            .filter("has_copies")
            .withColumnsRenamed(column_mapping)
        )
        duplicates = null_safe_join(self.copies.read(), resent_originals, DEDUP_KEY)
        delay = (
            (col("loaded_at") - col("first_loaded_at"))
            .cast("interval second")
            .cast("long")
        )
        return duplicates.select(
            *ROW_COLUMNS, "original_row_id", delay.alias("delay_seconds")
        )


def stream_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in the amounts stream that duplicate an earlier row and would inflate the sums."""
    return ResentRows(spark, new_folder(spark, "resent_rows")).catch_up(
        stream_table(spark, data_dir, "series_amounts")
    )
