"""Working storage that outlives any executor: the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

PAGE_SIZE = 1_000

_recorded: ContextVar[list[str] | None] = ContextVar("recorded", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallywalk-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def unique_name(label: str) -> str:
    """Return ``label`` with a random suffix that makes it unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    folder = f"{shared_folder(spark)}/{unique_name(label)}"
    if (tracked_folders := _recorded.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def recording_folders() -> Iterator[list[str]]:
    """Track the paths `new_folder` returns to this thread inside the block. Nested blocks are tracked separately."""
    token = _recorded.set(folders := [])
    try:
        yield folders
    finally:
        _recorded.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, computing it once and truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_counted(
    df: DataFrame, weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count or total ``weight``. Task retries can inflate the total."""
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation, F.sum(lit(1) if weight is None else weight).alias("total")
        )
    )
    return materialized, observation.get["total"] or 0


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back. Use for column pruning on wide rows and in loops.

    A checkpoint inherits its plan's size estimate, and a join multiplies the estimates of its inputs. In a loop, the
    estimate's digit count grows exponentially until the driver runs out of memory. Files report their actual size.
    """
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def pages(df: DataFrame, size: int | None = None) -> Iterator[list]:
    """Yield a single-column DataFrame's sorted, distinct, non-null values to the driver in pages of ``size``."""
    value, size = col("value"), size or PAGE_SIZE
    values = remaining = materialize(
        df.toDF("value").filter(value.isNotNull()).distinct()
    )
    while page := [row[0] for row in remaining.orderBy(value).limit(size).collect()]:
        yield page
        if len(page) < size:
            return
        remaining = values.filter(value > page[-1])


def ship_library_to_workers(df: DataFrame) -> DataFrame:
    """Add this library to the Python workers' ``PYTHONPATH`` in case it is not installed, and return ``df``.

    Call this before applying a UDF to a column, because the worker environment is captured at that point.
    """
    environment = df.sparkSession.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[1])
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
    return df
