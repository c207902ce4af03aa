"""Test the inventory job against saved crawls and the live session catalog."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, replace

from tallywalk.plans.catalog import audit, changes, ddl, history, name_matching, steps
from tallywalk.sinks.managed import Table, create_scratch_database
from tallywalk.sources import live_catalog
from tallywalk.sources.crawls import Crawls, TableSelection
from tallywalk.sources.transaction_files import TRANSACTION_SCHEMA
from tests.helpers import (
    assert_meets_specification,
    assert_same_rows,
    frame,
    collect_rows,
    write_table,
)
from tests.odd_tables import RUN_TIMESTAMPS_MS

WIDE_TYPE = "struct<" + ",".join(f"f{i}:int" for i in range(40)) + ">"


@pytest.fixture(scope="module")
def live(spark):
    db_name = create_scratch_database(spark, "live")
    spark.sql(
        f"""CREATE TABLE {db_name}.booking (id int COMMENT "it's; a\\\\ key", Type string, cd varchar(50), dt timestamp)
        USING parquet PARTITIONED BY (dt) TBLPROPERTIES ('note' = "it's kept")"""
    )
    spark.sql(
        f"CREATE TABLE {db_name}.clustered (id int, wide {WIDE_TYPE}) USING parquet CLUSTER BY (id)"
    )
    spark.sql(f"CREATE VIEW {db_name}.codes AS SELECT cd FROM {db_name}.booking")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW cached AS SELECT * FROM {db_name}.booking"
    )
    spark.range(0).select().write.format("json").saveAsTable(f"{db_name}.no_columns")
    yield db_name
    spark.catalog.dropTempView("cached")


@pytest.mark.parametrize(
    ("selection", "tables"),
    [
        (TableSelection("N.A.", "N.A.,x"), 5),
        (TableSelection("landing"), 4),
        (TableSelection("landing", "c,p"), 2),
        (TableSelection(None, "c, p,"), 2),
        (TableSelection("landing", "customer"), 0),
        (TableSelection("LANDING"), 0),
    ],
)
def test_table_selection_filters_match_exactly(spark, selection, tables):
    rows = [("landing", name) for name in ("customer", "product", "Country", "")] + [
        ("other", "city")
    ]
    listing = frame(spark, rows, "owner string, table_name string")
    assert (
        listing.filter(selection.keeps_database() & selection.keeps_table()).count()
        == tables
    )


def test_job_requires_only_its_input_tables(spark, odd_rows, tmp_path):
    write_table(
        tmp_path / "column_listing.parquet",
        odd_rows["column_listing"],
        "column_listing",
    )
    assert not steps.column_positions(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "job", [changes.schema_drift, name_matching.columns_by_name_match]
)
def test_handles_very_wide_table(spark, tmp_path, job):
    rows = [
        (
            run_ms,
            "d",
            "t",
            pos,
            f"c{pos % 19_990}",
            "int" if pos % 3 == run_ms else "date",
            None,
        )
        for run_ms in (1, 2)
        for pos in range(20_000)
    ]
    write_table(tmp_path / "table_descriptions.parquet", rows, "table_descriptions")
    write_table(
        tmp_path / "column_listing.parquet", [row[:5] for row in rows], "column_listing"
    )
    assert_meets_specification(job, job(spark, str(tmp_path)), tmp_path)


def test_saved_live_crawl_is_valid_input_for_downstream_jobs(
    spark, live, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_catalog, "TABLES_PER_CHUNK", 3)
    live_catalog.crawl_catalog(
        spark, TableSelection(live), list_columns=True
    ).append_to(str(tmp_path))
    assert steps.persistent_tables(spark, str(tmp_path)).count() == 4
    assert audit.crawl_audit(spark, str(tmp_path)).isEmpty()
    attributes_df = name_matching.table_attributes_by_pattern(spark, str(tmp_path))
    assert attributes_df.filter("table_name = 'booking'").first()["table_type"] == "NA"


def test_generated_ddl_recreates_tables(spark, live, database):
    statements = ddl.build_create_statements(
        live_catalog.crawl_catalog(spark, TableSelection(live)).table_descriptions
    )
    for row in statements.collect():
        spark.sql(row["ddl"].replace(live, database))
    recreated = ddl.build_create_statements(
        live_catalog.crawl_catalog(spark, TableSelection(database)).table_descriptions
    )
    assert statements.count() == 2
    assert_same_rows(
        recreated.select(replace("ddl", lit(database), lit(live))),
        statements.select("ddl"),
    )


def test_append_preserves_existing_rows_and_assigns_unique_ids(
    spark, odd_dir, database
):
    crawls = Crawls.read(spark, odd_dir)
    table = Table(
        spark, database, "column_list", name_matching.COLUMN_LIST_SCHEMA
    ).reset()
    name_matching.append_column_lists(table, crawls.of_run(RUN_TIMESTAMPS_MS[1]))
    initial_rows = collect_rows(table.read())
    name_matching.append_column_lists(table, crawls)
    assert [row[1:4] + row[5:] for row in initial_rows] == sorted(
        row[1:4] + row[5:] for row in initial_rows
    )
    assert_same_rows(
        table.read().filter(col("run_ms") == RUN_TIMESTAMPS_MS[1]), initial_rows
    )
    jobs = (name_matching.column_list_sorted_append, steps.column_ids)
    for result in (table.read(), *(job(spark, odd_dir) for job in jobs)):
        ids = [row[0] for row in collect_rows(result)]
        assert min(ids) > 0 and len(set(ids)) == len(ids)
        assert_same_rows(
            result.drop("column_id"), steps.column_positions(spark, odd_dir)
        )


def test_applying_duplicate_or_older_run_is_noop(spark, odd_dir, tmp_path):
    crawls = Crawls.read(spark, odd_dir)
    current = history.current_inventory_table(spark, str(tmp_path / "current"))
    versions = history.history_table(spark, str(tmp_path / "versions"))

    def apply_runs_and_snapshot(*run_timestamps):
        for run in map(crawls.of_run, run_timestamps):
            history.upsert_inventory(current, run)
            history.merge_column_history(versions, run.table_descriptions)
        return [set(collect_rows(table.read())) for table in (current, versions)]

    assert apply_runs_and_snapshot(
        RUN_TIMESTAMPS_MS[1], RUN_TIMESTAMPS_MS[2]
    ) == apply_runs_and_snapshot(RUN_TIMESTAMPS_MS[2], RUN_TIMESTAMPS_MS[0])
    expected = (
        steps.partition_flags(spark, odd_dir)
        .filter(col("run_ms") == RUN_TIMESTAMPS_MS[1])
        .select(*history.COLUMN_KEY)
        .distinct()
    )
    assert_same_rows(
        history.columns_as_of(versions.read(), RUN_TIMESTAMPS_MS[2] - 1).select(
            *history.COLUMN_KEY
        ),
        expected,
    )
