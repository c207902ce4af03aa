from __future__ import annotations

import pytest

from tallywalk.plans.catalog import relationships
from tallywalk.plans.catalog.relationships import (
    read_catalog_tables,
    find_relationships,
    store_relationships,
)
from tallywalk.sinks.managed import create_scratch_database
from tallywalk.sources.crawls import TableSelection
from tests.helpers import assert_same_rows, frame

LONG_STRING = "x" * 40


@pytest.fixture(scope="module")
def tables(spark):
    codes = [
        "",
        "a",
        "A",
        "a ",
        "1",
        "2",
        f"{LONG_STRING}1",
        f"{LONG_STRING}2",
        "y",
        "z",
    ]
    sales = [(shop, "", "1", 1.0) for shop in range(9)] + [
        (99, f"{LONG_STRING}1", f"{LONG_STRING}3", 2.0)
    ] * 3
    return {
        "Shop": frame(
            spark,
            [(i, code, i or None) for i, code in enumerate(codes)],
            "Id bigint, code string, n int",
        ),
        "sale": frame(
            spark,
            [*sales, (None,) * 4],
            "`shop.no` tinyint, tag string, other string, price double",
        ),
        "twice": frame(spark, [(1,), (2,)] * 2, "k int"),
        "empty": frame(spark, [], "k int"),
        "measures": frame(spark, [(1.0, [1])], "x double, nested array<int>"),
    }


def test_finds_expected_relationships(spark, tables, monkeypatch):
    monkeypatch.setattr(relationships, "TABLES_PER_JOB", 3)
    assert_same_rows(
        find_relationships(spark, tables),
        [
            ("sale", "shop.no", "Shop", "Id", 10, 9, 3, 0.9),
            ("sale", "tag", "Shop", "code", 2, 2, 0, 0.2),
            ("twice", "k", "Shop", "Id", 2, 2, 0, 0.2),
        ],
    )


def test_store_relationships_applies_match_threshold_and_overwrites_table(
    spark, tables, database
):
    for min_match_ratio, expected_columns in (
        (0.5, {"shop.no", "tag", "other", "k"}),
        (0.91, {"tag", "k"}),
    ):
        stored_df = store_relationships(spark, tables, database, min_match_ratio).read()
        assert {row["column_name"] for row in stored_df.collect()} == expected_columns
    assert store_relationships(spark, {}, database).read().isEmpty()
    with pytest.raises(ValueError):
        find_relationships(spark, tables, 0)


def test_finds_relationships_in_live_catalog(spark, tables):
    live_db = create_scratch_database(spark, "live")
    for name in ("Shop", "twice"):
        tables[name].write.saveAsTable(f"{live_db}.{name}")
    actual = find_relationships(
        spark, read_catalog_tables(spark, TableSelection(live_db))
    )
    assert_same_rows(
        actual, [(f"{live_db}.twice", "k", f"{live_db}.shop", "Id", 2, 2, 0, 0.2)]
    )
