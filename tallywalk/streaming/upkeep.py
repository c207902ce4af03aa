"""Base class and merge helper shared by the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywalk.operators.slicing import spread
from tallywalk.sinks.keyed_table import KeyedTable


@dataclass(frozen=True)
class IncrementalJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``folder``.

    Each micro-batch is one commit per table, versioned by the batch ID. After a restart, Spark replays
    the last batch with the same ID and rows, and tables that already committed it skip it, so every
    row is processed exactly once.

    The tables are the only state. Rows can arrive arbitrarily late, so no watermark could bound the same
    data in Spark's state store. Each batch is pre-aggregated before its keys are looked up in the tables.
    """

    spark: SparkSession
    folder: str

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches processed so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval`` if given, otherwise process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(self.apply).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def table(self, name: str, key: Sequence[str], schema: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", key, schema)


def merge_increments(
    table: KeyedTable,
    batch_id: int,
    increments: DataFrame,
    n_rows: int,
    deal_by: Sequence[str] = (),
) -> None:
    """Upsert about ``n_rows`` ``increments`` into ``table``, summing their non-key columns with the existing rows.

    Pre-aggregate the increments so that each key has only a few rows. Before summing, they are repartitioned into
    bounded partitions by the table key or its subset ``deal_by``. If `spread` already did so, they are not reshuffled.
    """
    repartition = partial(spread, keys=deal_by or table.key, n_rows=n_rows)
    sums = (
        F.sum(column).alias(column)
        for column in increments.columns
        if column not in table.key
    )
    increments = repartition(increments)
    # A union of co-partitioned inputs preserves their partitioning, so the aggregation needs no extra shuffle.
    combined = increments.unionByName(repartition(table.matching(increments)))
    table.commit(batch_id, combined.groupBy(*table.key).agg(*sums))
