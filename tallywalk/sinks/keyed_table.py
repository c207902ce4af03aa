"""Atomic, idempotent upserts and deletes on plain Parquet directories."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, row_number
from pyspark.sql.types import DateType, IntegralType, StringType, StructType

from tallywalk.operators.joins import broadcast_if_small, null_safe_join
from tallywalk.storage import exists, list_folder
from tallywalk.workspace import materialize, unique_name

MAX_LISTED_VALUES = 1_000
_SUCCESS_MARKER = "_SUCCESS"
_PRUNABLE_TYPES = (DateType, IntegralType, StringType)


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per ``key``, updated in numbered commits (steps).

    Each step writes only its changed rows to a new directory and becomes visible once Spark writes
    the ``_SUCCESS`` marker. Commits are therefore atomic, and a replayed commit is detected by its
    step number. A full snapshot is written every ``snapshot_every`` steps, which bounds the number
    of directories a read must merge. Files are never deleted: directories older than the latest
    snapshot can be expired by a storage lifecycle policy.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    columns: str
    snapshot_every: int = 32

    def last_step(self) -> int | None:
        """Return the latest committed step number, or None if there are no commits."""
        commits = self._folders()
        return commits[-1][0] if commits else None

    def has_step(self, step: int) -> bool:
        """Return whether this step or a later one has been committed."""
        latest_step = self.last_step()
        return latest_step is not None and step <= latest_step

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by key. Later commits do not affect the result."""
        paths = [path for _, path in self._folders()]
        predicate = lit(True) if key_filter is None else key_filter
        df = self._scan(paths[:1]).filter(predicate)
        if change_paths := paths[1:]:
            changes_df = self._scan(change_paths).filter(predicate)
            recency_rank = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("_step"))
            )
            latest_df = (
                changes_df.withColumn("_age", recency_rank)
                .filter(col("_age") == 1)
                .drop("_age")
            )
            changed_keys = broadcast_if_small(changes_df.select(*self.key))
            df = null_safe_join(df, changed_keys, self.key, "left_anti").unionByName(
                latest_df
            )
        return df.filter(~col("_deleted")).drop("_step", "_deleted")

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``keys``.

        A small key set is broadcast to avoid shuffling the table. Min/max bounds on the key columns are
        pushed down to the scan, along with an IN list for the first if it has few distinct values. One
        late-arriving date among recent ones therefore reads that date's files and skips those in between.
        """
        if self.last_step() is None:
            return self.read()
        lookup_keys = materialize(keys.select(*self.key).distinct())
        return null_safe_join(
            self.read(self._scan_filter(lookup_keys)),
            broadcast_if_small(lookup_keys),
            self.key,
            "left_semi",
        )

    def commit(
        self, step: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Commit upserts and deletes as ``step``. No-op if this step or a later one is already committed.

        Keys must be unique across ``upserts`` and ``deletes`` combined.
        """
        if step < 0:
            raise ValueError(f"Steps are numbered from 0, so there is no step {step}.")
        commits = self._folders()
        if commits and step <= commits[-1][0]:
            return
        changes_df = upserts.select(*self._schema.names[:-2]).withColumn(
            "_deleted", lit(False)
        )
        if deletes is not None:
            tombstones_df = deletes.select(*self.key).withColumn("_deleted", lit(True))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(changes_df, step, "changes")
        if len(commits) >= self.snapshot_every:
            snapshot_df = self.read().sortWithinPartitions(*self.key)
            self._write(
                snapshot_df.withColumn("_deleted", lit(False)), step, "snapshot"
            )

    @cached_property
    def _schema(self) -> StructType:
        return StructType.fromDDL(f"{self.columns}, _step bigint, _deleted boolean")

    def _scan_filter(self, lookup_keys: DataFrame) -> Column:
        """Build a pushdown predicate for Parquet data skipping that retains every key in ``lookup_keys``."""
        prunable_columns = [
            name
            for name in self.key
            if isinstance(self._schema[name].dataType, _PRUNABLE_TYPES)
        ]
        if not prunable_columns:
            return lit(True)
        bounds = lookup_keys.agg(
            *(array(F.min(name), F.max(name)) for name in prunable_columns)
        ).first()
        predicates = [
            (name, col(name).between(*min_max))
            for name, min_max in zip(prunable_columns, bounds)
        ]
        first_key_values = (
            lookup_keys.select(prunable_columns[0])
            .dropna()
            .distinct()
            .limit(MAX_LISTED_VALUES + 1)
            .collect()
        )
        if len(first_key_values) <= MAX_LISTED_VALUES:
            predicates.append(
                (
                    prunable_columns[0],
                    col(prunable_columns[0]).isin(
                        sorted(value for (value,) in first_key_values)
                    ),
                )
            )
        return reduce(
            and_, (predicate | col(name).isNull() for name, predicate in predicates)
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        df = self.spark.read.schema(self._schema).parquet(*paths)
        # limit(0) marks the relation as empty, so the optimizer can eliminate joins against it.
        return df if paths else df.limit(0)

    def _write(self, df: DataFrame, step: int, kind: str) -> None:
        output_df = df.withColumn("_step", lit(step)).to(self._schema)
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{unique_name(f'{step:020d}_{kind}')}")

    def _folders(self) -> list[tuple[int, str]]:
        """Return ``(step, path)`` for each committed directory in the current table state, oldest first."""
        commits = []
        for name in sorted(list_folder(self.spark, self.path), reverse=True):
            if name[0].isdigit() and exists(
                self.spark, f"{self.path}/{name}/{_SUCCESS_MARKER}"
            ):
                step, kind, _ = name.split("_")
                commits.append((int(step), f"{self.path}/{name}"))
                if kind == "snapshot":
                    break
        return commits[::-1]
