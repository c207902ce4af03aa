"""Check jobs against hand-computed results on small inputs."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallywalk import workspace
from tallywalk.operators.clustering import NotConvergedWarning, refine_clusters
from tallywalk.operators.slicing import SLICE_COL, plan_slices
from tallywalk.plans.catalog.changes import detect_column_drift, find_renames
from tallywalk.plans.catalog.column_lineage import find_impacted_view_columns
from tallywalk.plans.catalog.profile import profile_database
from tallywalk.plans.catalog.storage import rank_by_size
from tallywalk.plans.catalog.type_suggestion import (
    fit_type_model,
    suggest_type_families,
)
from tallywalk.plans.catalog.views import (
    count_dependents,
    compute_view_build_order,
    trace_view_dependencies,
)
from tallywalk.plans.landing.transactions import TransactionStore
from tallywalk.plans.series.seasons import adjust_for_weekdays
from tallywalk.sinks.managed import Table, create_scratch_database
from tests.helpers import assert_same_rows, frame
from tests.odd_tables import make_description_rows, description


def entry(run_ms, table_name, schema, **details):
    """Build a table's description rows from a ``"name type, ..."`` schema. Underscores in detail keys become spaces."""
    columns = [(*column.split(), None) for column in schema.split(", ")]
    detail_rows = [
        (label.replace("_", " "), value)
        for label, value in (details or {"Type": "MANAGED"}).items()
    ]
    return make_description_rows(
        run_ms, "d", table_name, description(columns, details=detail_rows)
    )


def create_descriptions_df(spark, *entries):
    return frame(
        spark, [row for rows in entries for row in rows] * 2, "table_descriptions"
    )


def test_dropped_and_retyped_columns_impact_views_from_previous_run(spark):
    tables_df = create_descriptions_df(
        spark,
        entry(1, "T", "a int, b int, unused int, moved int"),
        entry(2, "t", "moved int, A bigint, added int"),
        entry(1, "vanished", "x int"),
        entry(3, "t", "moved int"),
    )
    views_df = create_descriptions_df(
        spark,
        entry(
            1,
            "v",
            "s int, m int, x int",
            View_Text="SELECT a + b + a AS s, moved m, x FROM t JOIN vanished",
        ),
        entry(1, "w", "u int", View_Text="SELECT s u FROM v"),
        entry(2, "t", "hidden int"),
    )
    changes = [("a", "retyped", "int", "bigint"), ("b", "dropped", "int", None)]
    expected = [
        (2, "d.t", *change, *column)
        for change in changes
        for column in (("d.v", "s"), ("d.w", "u"))
    ]
    assert_same_rows(find_impacted_view_columns(tables_df, views_df), expected)


@pytest.fixture
def views(spark):
    sql_by_view = {
        "a": "SELECT * FROM t JOIN `D`.`T`",
        "b": "SELECT * FROM A JOIN other.gone",
        "c": "select 1 from b join t",
        "loop": "SELECT 1 FROM loop",
        "blocked": "SELECT 1 FROM loop",
        "constant": "SELECT valid_from x",
    }
    return create_descriptions_df(
        spark,
        *(entry(1, name, "x int", View_Text=sql) for name, sql in sql_by_view.items()),
    )


def test_build_order_follows_deepest_dependency_and_is_null_for_cycles(views):
    expected = [
        ("a", 1, 1),
        ("b", 2, 2),
        ("c", 2, 3),
        ("loop", 1, None),
        ("blocked", 1, None),
        ("constant", 0, 1),
    ]
    assert_same_rows(
        compute_view_build_order(views),
        [(1, f"d.{name}", *rest) for name, *rest in expected],
    )


def test_lineage_depth_is_shortest_path(views):
    lineage_df = trace_view_dependencies(views).filter("view_name IN ('d.c', 'd.loop')")
    sources = [
        ("d.b", 1, True),
        ("d.t", 1, False),
        ("d.a", 2, True),
        ("other.gone", 2, False),
    ]
    expected = [
        ("d.loop", "d.loop", 1, True),
        *(("d.c", *source) for source in sources),
    ]
    assert_same_rows(
        lineage_df.select("view_name", "source_name", "depth", "is_view"), expected
    )


def test_dependent_counts_ignore_duplicates_and_self_references(views):
    expected = [
        ("d.t", 2, 3, 2),
        ("d.a", 1, 2, 2),
        ("d.b", 1, 1, 1),
        ("other.gone", 1, 2, 2),
        ("d.loop", 1, 1, 1),
    ]
    assert_same_rows(count_dependents(views), [(1, *row) for row in expected])


def test_only_consecutive_runs_are_compared(spark):
    descriptions_df = create_descriptions_df(
        spark,
        entry(10, "t", "a int, b int", Statistics="5 bytes"),
        entry(20, "t", "a bigint, c int", Statistics="8 bytes, 2 rows"),
        entry(10, "skips", "a int", Statistics="1 bytes"),
        entry(30, "skips", "z int", Statistics="4 bytes"),
    )
    expected_drift = [
        ("a", "retyped", "int", "bigint"),
        ("b", "dropped", "int", None),
        ("c", "added", None, "int"),
    ]
    assert_same_rows(
        detect_column_drift(descriptions_df),
        [(20, "d", "t", *change) for change in expected_drift],
    )
    expected_sizes = [
        (10, 1, "t", 5, None, None),
        (10, 2, "skips", 1, None, None),
        (20, 1, "t", 8, 2, 3),
    ]
    assert_same_rows(
        rank_by_size(descriptions_df).drop("owner"),
        [*expected_sizes, (30, 1, "skips", 4, None, None)],
    )


def test_rename_requires_exactly_one_dropped_and_one_added_table(spark):
    tables = [
        (1, "old", "x"),
        (2, "new", "x"),
        (1, "one", "y"),
        (2, "two", "y"),
        (2, "three", "y"),
    ]
    descriptions_df = create_descriptions_df(
        spark,
        *(
            entry(run_ms, name, "a int", Created_Time=created_at)
            for run_ms, name, created_at in tables
        ),
    )
    assert_same_rows(find_renames(descriptions_df), [(2, "d", "old", "new", 1)])


def test_adjusts_for_weekday_seasonality(spark):
    amounts = [
        (1, 1, 10.0),
        (1, 1, 20.0),
        (1, 2, 10.0),
        (1, 8, 50.0),
        (1, 9, math.nan),
        (None, 1, -5.0),
    ]
    rows = [
        (i, date(2024, 1, day), key, 7, amount, datetime(2024, 2, 1))
        for i, (key, day, amount) in enumerate(amounts)
    ]
    expected = [
        (1, 1, 30.0, 20.0, 8 / 7, 26.25),
        (1, 2, 10.0, 20.0, 0.5, 20.0),
        (1, 8, 50.0, 50.0, 8 / 7, 43.75),
    ]
    expected += [(None, 1, -5.0, -5.0, None, None)]
    adjusted_df = adjust_for_weekdays(frame(spark, rows, "series_amounts"))
    assert_same_rows(
        adjusted_df,
        [(key, 7, date(2024, 1, day), *rest) for key, day, *rest in expected],
    )


def test_column_profile_overwrites_previous_profile(spark, database):
    schema = "`N.o` double, Name string, tags array<int>"
    target_db = create_scratch_database(spark, "profile")
    rows = [
        (0.0, "", [1]),
        (-0.0, " 😀", None),
        (math.nan, "", []),
        (math.inf, None, None),
        (None, "a", None),
    ]
    Table(spark, database, "t", schema).create().append(
        frame(spark, [*rows, (-2.5, "A", None)], schema)
    )
    Table(spark, database, "empty", "k int").create()
    for _ in range(2):
        profile_table = profile_database(spark, database, target_db)
    expected = [
        ("N.o", 6, 1, 4, -2.5, 0.0, None),
        ("Name", 6, 1, 4, None, None, 2),
        ("tags", 6, 4, *[None] * 4),
    ]
    assert_same_rows(
        profile_table.read(),
        [("empty", "k", 0, 0, 0, None, None, None), *(("t", *row) for row in expected)],
    )


def test_emptied_periods_are_dropped_across_page_boundaries(
    spark, database, monkeypatch
):
    monkeypatch.setattr(workspace, "PAGE_SIZE", 2)
    store = TransactionStore(spark, database)
    periods = [None, *(datetime(2024, month, 28) for month in (1, 2, 3))]
    store.load(
        frame(
            spark,
            [(i, period, "1\ta\tb\tc") for i, period in enumerate(periods)],
            "transaction_lines",
        )
    )
    store.load(
        frame(
            spark,
            [(i, period, "junk") for i, period in enumerate(periods[:3])],
            "transaction_lines",
        )
    )
    expected = [*((period, 0, 1) for period in periods[:3]), (periods[3], 1, 0)]
    assert_same_rows(
        store.summary().select("reporting_dt", "n_rows", "n_rejected"), expected
    )


def test_slices_stay_balanced_when_row_count_is_underestimated(spark):
    df = spark.range(300_000).select(
        when(col("id") >= 200_000, -1).otherwise(col("id") % 5000).alias("k"), "id"
    )
    slice_sizes_df = (
        plan_slices(df, ["k"], ["id"], n_rows=30_000)
        .assign(df)
        .groupBy("k", SLICE_COL)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 1500


def test_k_means_warns_when_not_converged(spark):
    points_df = frame(
        spark, [(float(x), int(x > 0)) for x in range(100)], "x double, cluster int"
    )
    with pytest.warns(NotConvergedWarning):
        refine_clusters(points_df, ["x"], 2, max_passes=1)
    assert refine_clusters(points_df, ["x"], 2).filter("cluster = 0").count() in range(
        45, 56
    )


def test_unseen_column_name_falls_back_to_most_common_type_family(spark):
    schema = "column_name string, actual_family string"
    model = fit_type_model(
        frame(
            spark,
            [("a", "string"), ("b", "string"), ("c", "string"), *[("x_id", "int")] * 2],
            schema,
        )
    )
    suggestions_df = suggest_type_families(
        frame(spark, [("new", "?"), ("y_id", "?")], schema), model
    ).drop("actual_family")
    assert_same_rows(suggestions_df, [("new", "string", 3 / 6), ("y_id", "int", 2 / 3)])
