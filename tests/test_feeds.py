"""Tests for loading delimited files with a user-supplied schema. All data is synthetic, including malformed lines."""

from __future__ import annotations

import itertools
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tallywalk import storage
from tallywalk.plans.landing.feeds import FeedStore, load_feed
from tallywalk.session import using_settings
from tallywalk.sinks.managed import create_scratch_database
from tallywalk.sources.delimited import FeedFormat, Quoting, read_records, scan_csv
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    frame,
    collect_rows,
    stopped_at,
)

VISIT_SCHEMA = "day date, `guest.no` int, note string"
VISIT_FILE = """Any|Names|Here
31.01.2024|7|"a|b"
01.02.2024||

2024-02-02|8|other date form
03.02.2024|eight|word
04.02.2024|9
05.02.2024|9|x|surplus
"""


def parse_feed_lines(spark, feed_format, *lines):
    lines_df = frame(
        spark,
        [(0, line_no, line) for line_no, line in enumerate(lines, 2)],
        "series_lines",
    )
    return [
        row[3:]
        for row in sorted(
            collect_rows(read_records(lines_df, feed_format)), key=lambda row: row[1]
        )
    ]


@pytest.fixture
def visits(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "visits [1].csv").write_text(VISIT_FILE)
    return tmp_path / "in"


def test_scan_reports_error_for_each_malformed_record(spark, visits):
    scanned_df = scan_csv(spark, str(visits), VISIT_SCHEMA, "|", "dd.MM.yyyy")
    assert collect_rows(scanned_df) == [
        (date(2024, 1, 31), 7, "a|b", None, None),
        (date(2024, 2, 1), None, None, None, None),
        (None, 8, "other date form", "day", "2024-02-02|8|other date form"),
        (date(2024, 2, 3), None, "word", "guest.no", "03.02.2024|eight|word"),
        (date(2024, 2, 4), 9, None, "field_count", "04.02.2024|9"),
        (date(2024, 2, 5), 9, "x", "field_count", "05.02.2024|9|x|surplus"),
    ]
    assert scanned_df.filter(
        "line IS NOT NULL"
    ).count() == 4 and "Exchange" not in get_executed_plan(scanned_df)


def test_strict_scan_fails_regardless_of_selected_columns(spark, visits):
    with pytest.raises(PySparkException, match=r"\(day\): 2024-02-02"):
        scan_csv(
            spark, str(visits), VISIT_SCHEMA, "|", "dd.MM.yyyy", strict=True
        ).select("note").collect()


def test_scan_accepts_csv_reader_options(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,'two\nlines'\nNULL,x\nbad,'also\ntwo'\n")
    options = {"quote": "'", "nullValue": "NULL", "multiLine": True}
    scanned_df = scan_csv(
        spark, str(tmp_path), "k int, v string", ",", header=False, **options
    ).drop("line")
    assert collect_rows(scanned_df) == [
        (1, "two\nlines", None),
        (None, "x", None),
        (None, "also\ntwo", "k"),
    ]


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        ("tinyint", {"-128": -128, "+007": 7}, ["128", " 1", "1.0", "٣"]),
        ("bigint", {"9223372036854775807": 2**63 - 1}, ["9223372036854775808", "1L"]),
        ("float", {" 1.5e1 ": 15.0}, ["1e39", "NaN", "1f"]),
        (
            "decimal(4, 2)",
            {"99.990": Decimal("99.99"), "-.5": Decimal("-0.50")},
            ["100", "1.005", "1e1", "."],
        ),
        ("boolean", {"TRUE": True, "false": False}, ["1", "yes", " true"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024-02-29 ", "0000-01-01"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-31 02:30:00.5": datetime(2024, 3, 31, 2, 30, 0, 500_000)},
            ["2024-03-31"],
        ),
        ("varchar(2)", {"🙂🙂": "🙂🙂", " ": " "}, ["ab ", "abc"]),
    ],
)
def test_fields_are_parsed_strictly(spark, kind, readable, unreadable):
    actual = parse_feed_lines(
        spark, FeedFormat(f"v {kind}", skip_blank=False), "", *readable, *unreadable
    )
    valid_rows = [(value, [], None) for value in (None, *readable.values())]
    assert actual == valid_rows + [(None, ["v"], "v")] * len(unreadable)


@pytest.mark.parametrize(
    ("quoting", "line", "expected"),
    [
        (Quoting.NONE, '"a"||', ('"a"', "", [], None)),
        (Quoting.NONE, "-||a|b", (None, "a|b", [], None)),
        (Quoting.ENCLOSING, '""a""||"-"', ('"a"', None, [], None)),
        (Quoting.ENCLOSING, '"a||b"||c', ('"a', 'b"', [], "field_count")),
        (Quoting.CSV, '"a||""b"""||5" nail', ('a||"b"', '5" nail', [], None)),
        (
            Quoting.CSV,
            '||"' + 'long "" ' * 20_000 + '"',
            ("", 'long " ' * 20_000, [], None),
        ),
        (Quoting.CSV, '"open||"a"b', (None, None, ["a", "b"], "a")),
    ],
    ids=range(7),
)
def test_quoting(spark, quoting, line, expected):
    assert parse_feed_lines(
        spark,
        FeedFormat("a string, b string", "||", quoting=quoting, null_marker="-"),
        line,
    ) == [expected]


@pytest.mark.parametrize(
    "schema", ["a int, A int", "line string", "load_no int", "a array<int>"]
)
def test_load_rejects_unsupported_schema(spark, database, visits, schema):
    with pytest.raises(ValueError):
        load_feed(spark, str(visits), FeedFormat(schema), database, "refused")


def test_feed_load_is_idempotent_and_reports_column_stats(
    spark, database, visits, tmp_path
):
    feed_format = FeedFormat(
        VISIT_SCHEMA.replace("string", "varchar(9)"), "|", date_format="dd.MM.yyyy"
    )
    tables_dir = f"{tmp_path}/tables"
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "40"}):
        load_feed(spark, str(visits), feed_format, database, "visits", tables_dir).load(
            str(visits)
        )
    for name in ("b.csv", "c.csv"):
        (visits / name).write_text("\r\n31.01.2024|+07|a\r\n")
    store = FeedStore(
        spark,
        create_scratch_database(spark, "later"),
        "visits",
        feed_format,
        tables_dir,
    ).load(str(visits), 1)
    assert_same_rows(
        store.report(),
        [("day", 2, 1, 0, 4, 2), ("guest.no", 2, 1, 1, 3, 1), ("note", 2, 1, 1, 3, 2)],
    )
    assert_same_rows(
        store.rejected.read().drop("file_id"),
        [
            (5, "2024-02-02|8|other date form", "day", ["day", "note"], 1),
            (6, "03.02.2024|eight|word", "guest.no", ["guest.no"], 1),
            (7, "04.02.2024|9", "field_count", [], 1),
            (8, "05.02.2024|9|x|surplus", "field_count", [], 1),
        ],
    )
    assert_same_rows(
        store.files.read().drop("file_id"), [(len(VISIT_FILE), 1), (20, 2), (20, 3)]
    )
    assert ("note", "varchar(9)", None) in spark.sql(
        f"DESCRIBE {store.accepted.full_name}"
    ).collect()


def test_interrupted_load_can_be_retried_without_data_loss_or_duplicates(
    spark, database, visits
):
    for step in itertools.count():
        store = FeedStore(
            spark,
            database,
            f"visits_{step}",
            FeedFormat(VISIT_SCHEMA, "|", date_format="dd.MM.yyyy"),
        )
        with stopped_at(step, storage, "rename", "write_file") as injected_failures:
            store.load(str(visits))
        store.load(str(visits))
        assert [
            table.read().count()
            for table in (store.accepted, store.rejected, store.files)
        ] == [2, 4, 1]
        if not injected_failures:
            break
