from __future__ import annotations

import pytest

from tallywalk.operators import joins
from tallywalk.session import build_session
from tallywalk.sinks.managed import create_scratch_database
from tests.helpers import get_physical_plan, write_table
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings=settings)
    yield session
    session.stop()


@pytest.fixture
def database(spark):
    return create_scratch_database(spark, "test")


@pytest.fixture(scope="session")
def odd_rows():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows):
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_rows.items():
        write_table(data_dir / f"{name}.parquet", rows, name)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, odd_rows):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in odd_rows:
        write_table(data_dir / f"{name}.parquet", [], name)
    return str(data_dir)


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed during the test."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    return plans


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Make the join size check report every input as too large to broadcast."""
    monkeypatch.setattr(joins, "is_small", lambda *args: False)
