from __future__ import annotations

import dataclasses

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tallywalk.operators.sql_frames import FramedView
from tallywalk.session import using_settings
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    frame,
    max_rows_per_task,
    collect_rows,
    write_table,
)

SCHEMA = "shop int, `sale no` int, price double"
N_ROWS = 12_000
SALES_VIEW = FramedView(
    "sales",
    ["shop"],
    ["sale no"],
    {"total": "SUM(price)", "dearest": "MAX(price)"},
    max_rows=7,
)


@pytest.fixture(scope="module", autouse=True)
def sales(spark, tmp_path_factory):
    """Publish a skewed sales view in which half of the rows have a null shop key."""
    path = tmp_path_factory.mktemp("sales") / "sales.parquet"
    write_table(
        path,
        [(i % 400 if i % 2 else None, i, float(i % 13) or None) for i in range(N_ROWS)],
        SCHEMA,
    )
    SALES_VIEW.publish(spark.read.parquet(str(path)))


def test_view_and_table_functions_hide_slicing_internals(spark):
    assert spark.table("global_temp.sales").columns == ["shop", "sale no", "price"]
    assert spark.table("global_temp.sales").count() == N_ROWS
    assert spark.sql("SELECT * FROM sales_trailing()").columns == [
        "shop",
        "sale no",
        "price",
        "total",
        "dearest",
    ]


@pytest.mark.parametrize(
    ("argument", "preceding"), [("", 6), ("1", 0), ("frame_rows => 3", 2)]
)
def test_table_function_matches_plain_window(spark, argument, preceding):
    window_clause = (
        f"WINDOW w AS (PARTITION BY shop ORDER BY `sale no` ROWS {preceding} PRECEDING)"
    )
    expected_df = spark.sql(
        f"SELECT *, SUM(price) OVER w, MAX(price) OVER w FROM global_temp.sales {window_clause}"
    )
    assert_same_rows(
        spark.sql(f"SELECT * FROM sales_trailing({argument})"), expected_df
    )


@pytest.mark.parametrize("function", ["sales_trailing", "sales_report"])
def test_hot_key_is_split_with_one_shuffle_and_one_window_frame(spark, function):
    result = spark.sql(f"SELECT shop, total FROM {function}(3)")
    plan = get_executed_plan(result)
    assert (
        plan.count("Exchange") == 1
        and plan.count("specifiedwindowframe") == 1
        and "Join" not in plan
    )
    assert max_rows_per_task(result) < N_ROWS / 3


def test_report_is_sorted(spark):
    sort_keys = [
        (shop is not None, shop, sale)
        for shop, sale, *_ in collect_rows(spark.sql("SELECT * FROM sales_report()"))
    ]
    assert sort_keys == sorted(sort_keys)


def test_key_filter_is_pushed_down_to_scan(spark):
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "EqualTo(shop,17)" in get_executed_plan(
            spark.sql("SELECT * FROM sales_trailing(2) WHERE shop = 17")
        )


@pytest.mark.parametrize("size", ["0", "8", "NULL"])
def test_rejects_unsupported_frame_size(spark, size):
    with pytest.raises(SparkRuntimeException, match="1 to 7 rows"):
        spark.sql(f"SELECT * FROM sales_trailing({size})").collect()


def test_attached_session_sees_republished_view(spark):
    view = dataclasses.replace(SALES_VIEW, name="returns", max_rows=2)
    other_session = spark.newSession()
    df = frame(spark, [(1, 1, 2.0), (1, 2, 3.0), (1, 3, 4.0)], SCHEMA)
    view.publish(df).attach(other_session)
    assert collect_rows(other_session.sql("SELECT total FROM returns_report()")) == [
        (2.0,),
        (5.0,),
        (7.0,),
    ]
    view.publish(df.filter(col("price") != 3))
    assert collect_rows(other_session.sql("SELECT total FROM returns_report()")) == [
        (2.0,),
        (6.0,),
    ]
