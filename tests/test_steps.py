"""Check individual job steps against hand-computed results on minimal catalog, series and delivery data."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tallywalk.jobs import find_jobs
from tallywalk.session import map_concurrently
from tests.helpers import assert_same_rows, collect_rows, write_table
from tests.odd_tables import make_description_rows, description

ACCOUNT = (2, "raw_intake", "account")
BARE = (1, "other", "bare")
# Rows 0 and 1 are columns, row 4 repeats the partition column, and rows 7 and 8 are table details.
DESCRIPTION_ROWS = make_description_rows(
    *ACCOUNT,
    description(
        [("Type", "int", None), ("day", "date", "when")],
        ["day"],
        [("Type", "VIEW"), ("Serde Library", "S")],
    ),
)
RAW_NAMES = [
    "Type",
    "day",
    "# Partition Information",
    "# col_name",
    "",
    "# Detailed Table Information",
    "Serde Library",
]
LOWERCASE_NAMES = [
    "type",
    "day",
    "# partition information",
    "# col_name",
    "",
    "# detailed table information",
    "serde library",
]
COMPACT_NAMES = [
    "type",
    "day",
    "#partitioninformation",
    "#col_name",
    "",
    "#detailedtableinformation",
    "serdelibrary",
]
POSITIONS = [1, 2, None, None, 2, None, None, 1, None]
ROWS_WITH_COUNTS = [
    (*DESCRIPTION_ROWS[i][:3], *DESCRIPTION_ROWS[i][4:], 2 if i == 1 else 1)
    for i in (0, 1, 2, 3, 5, 6, 7, 8)
]
TEMP_TABLE_ROW = (2, "", "cache", True)

MONDAY = date(2024, 1, 1)
SUNDAY = date(2024, 1, 7)
LOADED = datetime(2024, 1, 31)
AMOUNTS = [(1, SUNDAY, 5, 9, 10.0), (2, MONDAY, 5, 9, 30.0), (3, MONDAY, None, 9, 20.0)]
RECEIVED_LINES = [(1, LOADED, "7\ta"), (2, LOADED, "seven"), (3, LOADED, "")]

INPUT_TABLES = {
    "db_listing": [ACCOUNT[:2]] * 2,
    "table_listing": [
        (*ACCOUNT, False),
        (*ACCOUNT, False),
        (*BARE, False),
        TEMP_TABLE_ROW,
    ],
    "column_listing": [
        (*ACCOUNT, 7, "day"),
        (*ACCOUNT, 7, "day"),
        (*ACCOUNT, 3, "Type"),
    ],
    "table_descriptions": DESCRIPTION_ROWS * 2,
    "series_amounts": [(*row, LOADED) for row in AMOUNTS],
    "transaction_lines": RECEIVED_LINES,
    "orders": [
        (n, 4, float(n), datetime(2024, 1, day), "3-MEDIUM")
        for n, day in ((1, 1), (2, 7))
    ],
    "customer": [(4, "c", 8)],
    "part": [(1, "bolt", "steel", "x" * 60)],
    "supplier": [(2, "forge")],
}
ATTRIBUTES_ROW = (*ACCOUNT, "VIEW", "NA", "NA", "NA", "S", "NA")
PLACEHOLDER_ROW = (*BARE, "XML", "NA", "NA", "NA", "NA", "NA")
EXPECTED_ROWS = {
    "visited_databases": [ACCOUNT[:2]],
    "stored_database_list": [ACCOUNT[:2]],
    "listing_entries": [(*ACCOUNT, False), (*BARE, False), TEMP_TABLE_ROW],
    "persistent_tables": [ACCOUNT, BARE],
    "exported_table_list": [ACCOUNT, BARE],
    "newest_table_list": [ACCOUNT],
    "tables_of_database": [ACCOUNT],
    "tables_by_initial": [ACCOUNT],
    "crawled_objects": [
        (*ACCOUNT, "table"),
        (*BARE, "table"),
        (2, "raw_intake", None, "database"),
    ],
    "saved_row_counts": [
        (1, "table_listing", 1),
        (2, "db_listing", 2),
        (2, "table_listing", 3),
        (2, "column_listing", 3),
        (2, "table_descriptions", 18),
    ],
    "column_entries": [(*ACCOUNT, 3, "Type"), (*ACCOUNT, 7, "day")],
    "column_positions": [(*ACCOUNT, "Type", 1), (*ACCOUNT, "day", 2)],
    "listed_descriptions": DESCRIPTION_ROWS,
    "lines_with_positions": [
        (*line, position) for line, position in zip(DESCRIPTION_ROWS, POSITIONS)
    ],
    "lines_naming_columns": [
        (*DESCRIPTION_ROWS[0], 1),
        (*DESCRIPTION_ROWS[1], 2),
        (*DESCRIPTION_ROWS[4], 2),
        (*DESCRIPTION_ROWS[7], 1),
    ],
    "lines_naming_no_column": [DESCRIPTION_ROWS[i] for i in (2, 3, 5, 6, 8)],
    "line_counts": ROWS_WITH_COUNTS,
    "repeated_line_flags": [
        (*line[:-1], "Y" if line[3] == "day" else "N") for line in ROWS_WITH_COUNTS
    ],
    "lower_cased_labels": list(zip(RAW_NAMES, LOWERCASE_NAMES)),
    "compact_labels": list(zip(RAW_NAMES, COMPACT_NAMES)),
    "lines_matching_labels": [DESCRIPTION_ROWS[i] for i in (0, 7, 8)],
    "first_matching_lines": [(*ACCOUNT, "int", None, None, None, "S", None)],
    "described_attributes": [ATTRIBUTES_ROW],
    "columnless_tables": [PLACEHOLDER_ROW],
    "exported_table_inventories": [ATTRIBUTES_ROW, PLACEHOLDER_ROW],
    "partition_flags": [(*ACCOUNT, "Type", 1, "N"), (*ACCOUNT, "day", 2, "Y")],
    "uncommented_columns": [(*ACCOUNT, 1, "Type", "int")],
    "amounts_as_delivered": [row[1:] for row in AMOUNTS],
    "amounts_by_view_name": INPUT_TABLES["series_amounts"],
    "unsorted_row_sums": [
        (*AMOUNTS[0], 40.0),
        (*AMOUNTS[1], 30.0),
        (*AMOUNTS[2], 20.0),
    ],
    "order_sums_by_statement": [
        (1, MONDAY, 3, 8, 1.0, 1.0),
        (2, SUNDAY, 3, 8, 2.0, 3.0),
    ],
    "order_sums_by_day": [
        (1, MONDAY, 3, 8, 1.0, 1, 1.0),
        (2, SUNDAY, 3, 8, 2.0, 1, 2.0),
    ],
    "keep_raw_lines": RECEIVED_LINES,
    "load_products": [(1, "bolt", "steel", "x" * 50)],
    "load_organizations": [(2, "forge", None, None)],
    "load_transactions": [(7, "a", None, None, LOADED)],
    "count_text_periods": [(LOADED, 2, 1)],
}
EXPECTED_ORDERED_ROWS = {
    "sorted_table_list": [BARE, ACCOUNT],
    "amounts_in_report_order": AMOUNTS[::-1],
    "delivery_layout_sorted": [row[1:] for row in AMOUNTS[::-1]],
    "largest_amounts": [AMOUNTS[1], AMOUNTS[2], AMOUNTS[0]],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("steps")
    jobs = find_jobs()
    job_names = [*EXPECTED_ROWS, *EXPECTED_ORDERED_ROWS]
    for table_name, rows in INPUT_TABLES.items():
        write_table(input_dir / f"{table_name}.parquet", rows, table_name)
    return dict(
        zip(
            job_names,
            map_concurrently(
                spark,
                lambda name: collect_rows(jobs[name](spark, str(input_dir))),
                job_names,
            ),
        )
    )


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_step_returns_expected_rows(results, name):
    assert_same_rows(results[name], EXPECTED_ROWS[name])


@pytest.mark.parametrize("name", EXPECTED_ORDERED_ROWS)
def test_step_returns_expected_rows_in_order(results, name):
    assert results[name] == EXPECTED_ORDERED_ROWS[name]
