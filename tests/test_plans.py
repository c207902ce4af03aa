"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import pytest

from tallywalk.plans.catalog import (
    audit,
    ddl,
    descriptions,
    name_matching,
    steps,
    storage,
)
from tallywalk.plans.catalog.inventory import build_table_inventory, build_table_records
from tallywalk.plans.series import calendar_frames, quality, row_frames
from tallywalk.session import using_settings
from tallywalk.sources.crawls import Crawls, TableSelection
from tests.helpers import get_executed_plan, collect_rows, sample_dir


@pytest.fixture(autouse=True)
def whole_plan_texts(spark):
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (descriptions.description_sections, 1),
        (ddl.table_ddl, 1),
        (storage.table_property_pairs, 1),
        (name_matching.columns_by_name_match, 2),
        (audit.crawl_audit, 3),
        (row_frames.moving_average_rows, 1),
        (row_frames.series_spikes, 1),
        (calendar_frames.trailing_sum_horizons, 2),
    ],
)
def test_number_of_shuffles(spark, job, shuffles):
    assert (
        get_executed_plan(job(spark, sample_dir("sf0.001"))).count(
            "Exchange hashpartitioning"
        )
        == shuffles
    )


def test_table_inventory_pushes_down_filters_and_prunes_comment_column(spark):
    crawls = Crawls.read(spark, sample_dir("sf0.001")).selected(
        TableSelection("raw_intake")
    )
    plan = get_executed_plan(
        build_table_inventory(
            build_table_records(crawls.listed_tables(), crawls.table_descriptions)
        )
    )
    assert plan.count("EqualTo(owner,raw_intake)") == 2
    assert "comment" not in plan and "Broadcast" not in plan


def test_series_gaps_reads_only_key_and_date_columns(spark):
    plan = get_executed_plan(quality.series_gaps(spark, sample_dir("sf0.001")))
    assert "ReadSchema: struct<year_month:date,func_id:int,country_cd:int>" in plan


def test_sorted_insert_preserves_row_order(spark, odd_dir):
    rows = collect_rows(steps.sorted_table_list(spark, odd_dir))
    assert rows == sorted(rows)
