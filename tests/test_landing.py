from __future__ import annotations

import itertools
from datetime import datetime
from pathlib import Path

import pytest

from tallywalk import storage
from tallywalk.plans.landing import entities
from tallywalk.plans.landing.transactions import (
    TransactionStore,
    publish_transactions,
    transaction_text_table,
)
from tallywalk.sinks.text_tables import register_external_table
from tallywalk.sources.transaction_files import (
    ExternalTransactions,
    write_period_folders,
)
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    frame,
    collect_rows,
    stopped_at,
)

JANUARY = datetime(2024, 1, 31, 23, 59, 59)
FEBRUARY = datetime(2024, 2, 29, 23, 59, 59)


def lines(spark, *rows):
    return frame(spark, [(i, *row) for i, row in enumerate(rows)], "transaction_lines")


def test_entity_tables_are_recreated_with_declared_schemas(spark, odd_dir, database):
    sources = entities.read_entity_sources(spark, odd_dir)
    for _ in range(2):
        entities.load_entities(spark, database, sources)
        assert entities.read_entities(spark, database).count() == sum(
            df.count() for df in sources.values()
        )
    assert ("product_cd", "varchar(50)", None) in spark.sql(
        f"DESCRIBE {database}.product"
    ).collect()


def test_external_table_discovers_new_partitions_and_keeps_files_on_drop(
    spark, database, tmp_path
):
    table = ExternalTransactions(spark, database, "text", str(tmp_path))
    write_period_folders(lines(spark, (JANUARY, "1\ta")), table.folder)
    assert table.declare().count() == 1
    write_period_folders(
        lines(spark, (FEBRUARY, "2\t\t\\N\tc\tsurplus"), (None, "")), table.folder
    )
    expected = [
        (1, "a", None, None, JANUARY),
        (2, "", None, "c", FEBRUARY),
        (None, None, None, None, None),
    ]
    assert_same_rows(table.declare(), expected)
    assert "PartitionFilters: [isnull(reporting_dt" in get_executed_plan(
        table.declare().filter("reporting_dt IS NULL")
    )
    table.drop()
    assert not spark.catalog.tableExists(table.lines.full_name)
    assert_same_rows(table.declare(), expected)


@pytest.mark.parametrize(
    ("period", "was_filled_before"),
    [(FEBRUARY, False), (None, False), (FEBRUARY, True)],
)
def test_reload_overwrites_only_its_own_partition(
    spark, database, period, was_filled_before
):
    store = TransactionStore(spark, database)
    if was_filled_before:
        store.accepted.create().append_values(9, "by", "another", "tool", period)

    def assert_store_contents(accepted, rejected):
        assert_same_rows(
            store.accepted.read().select("reporting_dt", "transaction_id"),
            [(JANUARY, 1), *accepted],
        )
        quarantined = store.rejected.read().select("reporting_dt", "line_id", "line")
        assert_same_rows(quarantined, [(JANUARY, 1, "x"), *rejected])

    store.load(
        lines(spark, (JANUARY, "1"), (JANUARY, "x"), (period, "2"), (period, "y"))
    )
    store.load(lines(spark, (period, "3"), (period, "3")))
    assert_store_contents([(period, 3)] * 2, [])
    store.load(lines(spark, (period, "z")))
    assert_store_contents([], [(period, 0, "z")])


@pytest.mark.parametrize("is_new", [False, True])
def test_interrupted_load_never_exposes_partially_written_partition(
    spark, database, is_new
):
    store = TransactionStore(spark, database)

    def load(period, batch_label):
        store.load(lines(spark, (period, f"1\t{batch_label}"), (period, batch_label)))

    def read_visible_labels(period):
        """Return the period's batch labels as seen by plain SQL, bypassing the store."""
        accepted_query = (
            f"SELECT transaction_name, reporting_dt FROM {store.accepted.full_name}"
        )
        combined_df = spark.sql(
            f"{accepted_query} UNION ALL SELECT line, reporting_dt FROM {store.rejected.full_name}"
        )
        return [
            batch_label
            for batch_label, row_period in collect_rows(combined_df)
            if row_period == period
        ]

    for step in itertools.count():
        period, old_labels = datetime(2024, 1, 1 + step), [] if is_new else ["old"] * 2
        if old_labels:
            load(period, "old")
        with stopped_at(step, storage, "rename", "write_file") as failed_calls:
            load(period, "new")
        assert read_visible_labels(period) in (old_labels, [], ["new"] * 2)
        store.periods.declare()
        assert read_visible_labels(period) in (old_labels, ["new"] * 2)
        if not failed_calls:
            break
    assert step >= 3 and read_visible_labels(period) == ["new"] * 2


def describe_table(table):
    return dict(
        row[:2]
        for row in table.spark.sql(f"DESCRIBE FORMATTED {table.full_name}").collect()
    )


def test_typed_table_reads_externally_written_files(spark, database, tmp_path):
    partition_dir = tmp_path / "reporting_dt=2024-01-31 23%3A59%3A59"
    partition_dir.mkdir()
    (partition_dir / "000000_0").write_text('1\t"a\t b \t\\N\n\nx\tshort\n')
    table = register_external_table(
        register_external_table(
            transaction_text_table(spark, database, "received", tmp_path)
        )
    )
    assert_same_rows(
        table.read(),
        [(1, '"a', " b ", None, JANUARY), (None, "short", None, None, JANUARY)],
    )
    assert describe_table(table)["Type"] == "EXTERNAL"


def test_publishes_latest_valid_record_per_transaction(spark, database, tmp_path):
    # Synthetic malformed lines.
    raw_lines = [
        (FEBRUARY, "7\tsuperseded on the same day"),
        (FEBRUARY, '+07\t"open\t\t a\\ \tsurplus'),
        (JANUARY, "7\tearlier period"),
        (FEBRUARY, "7\trejected\t\t" + "x" * 51),
        (None, "8\t\0a\ta\rb\t" + "🙂" * 50),
        (JANUARY, " 9\tunreadable id"),
    ]
    table = publish_transactions(
        lines(spark, *raw_lines), database, "latest", str(tmp_path)
    )
    assert_same_rows(
        table.read(),
        [(7, '"open', None, " a\\ ", FEBRUARY), (8, "\0a", "a\rb", "🙂" * 50, None)],
    )
    details = describe_table(table)
    expected_types = ["int", "string", "string", "varchar(50)", "timestamp_ntz"]
    assert [
        details[name] for name in table.read().columns
    ] == expected_types and "# Partition Information" in details
    assert details["Type"] == "EXTERNAL" and "sep=\t" in details["Storage Properties"]
    [file] = Path(details["Location"].removeprefix("file:")).glob(
        "reporting_dt=2024-02-29*/part-*"
    )
    assert file.read_text() == '7\t"open\t\\N\t a\\ \n'
    assert "PartitionFilters: [isnull(reporting_dt" in get_executed_plan(
        table.read().filter("reporting_dt IS NULL")
    )
