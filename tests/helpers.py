"""Test helpers for building inputs and comparing results."""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywalk.session import using_settings
from tallywalk.sources import tables
from tallywalk.specifications import specification
from tallywalk.workspace import unique_name

SCHEMAS = tables.SCHEMAS | {
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "customer": "c_custkey bigint, c_name string, c_nationkey int",
    "part": "p_partkey bigint, p_name string, p_type string, p_brand string",
    "supplier": "s_suppkey bigint, s_name string",
}
SCHEMAS |= {
    name: "id smallint, code string, weight double"
    for name in tables.SHARED_TABLES
    if name not in SCHEMAS
}


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def _arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or a table name in `SCHEMAS`."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_arrow_table(rows, schema), schema)


def write_table(path: Path, rows: Iterable[Sequence], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(rows, SCHEMAS.get(schema, schema)), path)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | None)]
    return exact_values, [
        f"{value:.4f}" if isinstance(value, float) else repr(value) for value in row
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=1e-9, abs_tol=1e-7
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, with a float tolerance to allow for summation order."""
    left, right = (
        sorted(collect_rows(x) if isinstance(x, DataFrame) else x, key=_sort_key)
        for x in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"


def assert_meets_specification(
    job: Callable, result: DataFrame | pa.Table, data_dir: str | Path
) -> None:
    """Assert that ``result`` has the same schema and rows as the job's reference query on the same tables."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(specification(job), data_dir)
    assert [(f.name, str(f.type)) for f in actual.schema] == [
        (f.name, str(f.type)) for f in expected.schema
    ]
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return get_physical_plan(df)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of records written by its shuffles."""

    def count_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_subtree(node.plan())
        n_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return n_written + sum(
            count_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def max_rows_per_task(df: DataFrame) -> int:
    """Return the row count of the largest output partition, with AQE partition coalescing disabled."""
    with using_settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids = df.withColumn("_task", spark_partition_id()).toArrow()["_task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = unique_name("counted")
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


class SimulatedCrash(BaseException):
    """Raised to simulate the process being killed."""


@contextmanager
def stopped_at(step: int, module: object, *names: str) -> Iterator[list[int]]:
    """Patch the named functions so that every call after the first ``step`` calls raises `SimulatedCrash`.

    Cleanup code therefore has no effect, as in a killed process. Yields a list of the failed calls' indices.
    """
    call_counter, failed_calls = itertools.count(), []

    def inject_crash(func: Callable) -> Callable:
        def wrapper(*args):
            if (call_index := next(call_counter)) >= step:
                failed_calls.append(call_index)
                raise SimulatedCrash
            return func(*args)

        return wrapper

    with pytest.MonkeyPatch.context() as monkeypatch, suppress(SimulatedCrash):
        for name in names:
            monkeypatch.setattr(module, name, inject_crash(getattr(module, name)))
        yield failed_calls
