from __future__ import annotations

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallywalk.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    salted_join,
    tiled_join,
)
from tallywalk.session import using_settings
from tests.helpers import assert_same_rows, get_executed_plan, frame, max_rows_per_task

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def test_null_keys_match_each_other_and_not_zero(spark):
    left = frame(spark, [(None, "a"), (0, "b"), (1, "c")], "k int, l string")
    right = frame(spark, [(None, "x"), (0, "y")], "k int, r string")
    assert_same_rows(
        null_safe_join(left, right, ["k"], "left"),
        [(None, "a", "x"), (0, "b", "y"), (1, "c", None)],
    )
    assert_same_rows(null_safe_join(left, right, ["k"], "left_anti"), [(1, "c")])


def test_aqe_splits_skewed_key_when_joining_to_aggregate(spark):
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS k", "hash(id)"
    )
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with using_settings(spark, NO_BROADCAST_CONF | skew_conf):
        assert "skew=true" in get_executed_plan(
            null_safe_join(df, df.groupBy("k").count(), ["k"])
        )


def test_broadcasts_only_within_row_limit(spark):
    with using_settings(spark, NO_BROADCAST_CONF):
        right_dfs = [broadcast_if_small(spark.range(10), limit) for limit in (10, 9)]
        plans = [
            get_executed_plan(spark.range(99).join(right, "id")) for right in right_dfs
        ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


@pytest.mark.parametrize("wide", ["repeat('x', 1000)", "array_repeat(id, 500)"])
def test_broadcasts_wide_rows_only_within_byte_limit(spark, wide):
    with using_settings(spark, NO_BROADCAST_CONF):
        right_dfs = [
            broadcast_if_small(spark.range(10).selectExpr("id", wide), max_bytes=n)
            for n in (11_000, 9_000)
        ]
        plans = [
            get_executed_plan(spark.range(99).join(right, "id")) for right in right_dfs
        ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_distributes_hot_key_by_row_count(spark, how):
    df = spark.range(9_000).selectExpr("if(id % 2 = 0, NULL, id % 999) AS k", "id")
    counts = df.groupBy("k").count().filter("k IS DISTINCT FROM 7")
    joined = salted_join(
        df, counts.hint("merge"), ["k"], col("count"), ["id"], how, rows_per_salt=50
    )
    assert_same_rows(joined, null_safe_join(df, counts, ["k"], how))
    assert max_rows_per_task(joined) < 9_000 / 4


def test_tiled_join_returns_each_match_once_and_balances_partitions(spark):
    left, right = ([(0, i) for i in range(n)] + [(1, 1), (n, 2)] for n in (200, 150))
    joined = tiled_join(
        frame(spark, left, "k int, l int"),
        frame(spark, right, "k int, r int"),
        ["k"],
        tile_rows=20,
    )
    assert_same_rows(
        joined, [(k, a, b) for k, a in left for right_key, b in right if k == right_key]
    )
    partition_counts = joined.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 200 * 150 / 3
