from __future__ import annotations

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tallywalk.session import using_settings
from tallywalk.sinks.keyed_table import KeyedTable
from tallywalk.sinks.managed import Table
from tallywalk.workspace import materialize_counted, pages, shared_folder
from tests.helpers import assert_same_rows, get_executed_plan, frame
from tests.odd_tables import EDGE_CASE_STRINGS

KEY_VALUE_SCHEMA = "k int, v string"


@pytest.fixture(scope="module")
def texts():
    """Synthetic rows of random strings built from characters that commonly break CSV handling."""
    rng = random.Random(5)
    alphabet = [
        "a",
        ";",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "N",
        "#",
        "%",
        "25",
        "🙂",
        "\0",
        "\ufeff",
        "\u2028",
    ]
    values = [*EDGE_CASE_STRINGS, "long " * 100_000]
    values += ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(3_000)]
    return [(value, i, i % 2, values[-i]) for i, value in enumerate(values)]


def parts(folder):
    return sorted(Path(folder).glob("part-*"))


def test_table_appends_by_position_and_resets(spark, database):
    table = Table(spark, database, "t", "k int, v varchar(9)").create()
    table.append(frame(spark, [(1, "a")], "v long, k string")).append_values(
        2, "it's'); --"[:9]
    ).create()
    assert_same_rows(table.read(), [(1, "a"), (2, "it's'); -")])
    assert Table(spark, database, "t", "other string").reset().read().columns == [
        "other"
    ]
    assert table.read().isEmpty()


@pytest.mark.parametrize("snapshot_every", [2, 32])
def test_keyed_table_applies_upserts_and_deletes(spark, tmp_path, snapshot_every):
    rng, expected = random.Random(2), {}
    table = KeyedTable(
        spark, str(tmp_path / "t"), ["k"], KEY_VALUE_SCHEMA, snapshot_every
    )
    assert table.last_step() is None and table.read().isEmpty()
    for step in range(0, 60, 10):
        keys = rng.sample([None, *range(8)], 5)
        upserts, deletes = {
            key: rng.choice([None, f"v{step}"]) for key in keys[:3]
        }, keys[3:]
        table.commit(
            step,
            frame(spark, upserts.items(), KEY_VALUE_SCHEMA),
            frame(spark, zip(deletes), "k int"),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        assert_same_rows(table.read(), expected.items())
    assert len(table.read().inputFiles()) <= 8 * min(snapshot_every, 6)


def test_keyed_table_ignores_replayed_and_incomplete_commits(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], KEY_VALUE_SCHEMA)
    table.commit(5, frame(spark, [(1, "kept")], KEY_VALUE_SCHEMA))
    snapshot_df = table.read()
    for step in (5, 4):
        table.commit(step, frame(spark, [(1, "again")], KEY_VALUE_SCHEMA))
    table.commit(6, frame(spark, [(1, "half written")], KEY_VALUE_SCHEMA))
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert table.last_step() == 5
    assert_same_rows(table.read(), [(1, "kept")])
    table.commit(6, frame(spark, [(1, "redone")], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [(1, "redone")])
    assert_same_rows(snapshot_df, [(1, "kept")])


def test_lookup_pushes_down_key_range_filter(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], KEY_VALUE_SCHEMA)
    table.commit(
        0,
        frame(
            spark,
            [(None, "a"), (1, "b"), (7, "c"), (8, "d"), (9, "e")],
            KEY_VALUE_SCHEMA,
        ),
    )
    table.commit(1, frame(spark, [(9, "f"), (20, "g")], KEY_VALUE_SCHEMA))
    matched_df = table.matching(
        frame(spark, [(None,), (7,), (9,), (9,), (10,)], "k int")
    )
    assert_same_rows(matched_df, [(None, "a"), (7, "c"), (9, "f")])
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        assert (
            get_executed_plan(matched_df).count(
                "And(GreaterThanOrEqual(k,7),LessThanOrEqual(k,10))"
            )
            == 3
        )


def test_lookup_with_late_key_skips_intermediate_dates(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["day", "k"], "day date, k int")
    schema = "day date, k int"
    days = [date(2024, 1, day_of_month) for day_of_month in range(1, 31)]
    table.commit(
        0,
        frame(
            spark, [(day, k) for day in [None, *days] for k in (None, 1, 2, 3)], schema
        ),
    )
    keys = [(days[0], 2), (days[-1], 3), (days[-1], None), (None, 2)]
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        matched_df = table.matching(frame(spark, keys, schema))
        plan = get_executed_plan(matched_df)
    assert_same_rows(matched_df, keys)
    assert (
        "In(day, [2024-01-01,2024-01-30])" in plan
        and "And(GreaterThanOrEqual(k,2),LessThanOrEqual(k,3))" in plan
    )
    assert_same_rows(
        table.matching(frame(spark, [(None, None)], schema)), [(None, None)]
    )
    assert table.matching(frame(spark, [], schema)).isEmpty()


@pytest.mark.parametrize("count", [0, 1000])
def test_materialize_counted_returns_row_count(spark, count):
    df, n_rows = materialize_counted(
        spark.range(count).union(spark.range(count)).distinct()
    )
    assert n_rows == df.count() == count


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


@pytest.mark.parametrize("count", [0, 999, 1000, 2001])
def test_pagination_returns_all_distinct_values_in_order(spark, count):
    result_pages = list(
        pages(spark.range(2 * count).select((col("id") % max(count, 1)).alias("value")))
    )
    assert [value for page in result_pages for value in page] == list(range(count))
    assert all(0 < len(page) <= 1000 for page in result_pages)
