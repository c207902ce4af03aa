"""Generators for small edge-case test tables. All data is synthetic, including the malformed text."""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from tallywalk.sources.tables import SHARED_TABLES

RUN_TIMESTAMPS_MS = (1_000, 2_000, 3_500, 9_000)
EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "NA",
    "null",
    "\\N",
    "a;b",
    'say "hi"',
    '"',
    "it's",
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    " padded\t",
    "100%",
    "%0A",
    "Größe in cm",
    "E Mail",
    "🙂 phone",
    "#1",
)


def description(
    columns: Sequence[tuple],
    partitions: Sequence[str] = (),
    details: Sequence[tuple[str, str]] = (),
) -> list[tuple]:
    """Build DESCRIBE TABLE output rows from (name, type, comment) columns and (label, value) details."""
    lines = list(columns)
    if partitions:
        lines += [
            ("# Partition Information", "", ""),
            ("# col_name", "data_type", "comment"),
        ]
        lines += [
            column for name in partitions for column in columns if column[0] == name
        ]
    if details:
        lines += [("", "", ""), ("# Detailed Table Information", "", "")]
        lines += [(label, value, "") for label, value in details]
    return lines


def make_description_rows(
    run_ms: int, database: str, table: str, lines: Sequence[tuple]
) -> list[tuple]:
    return [(run_ms, database, table, pos, *line) for pos, line in enumerate(lines)]


def _generate_amounts(rng: random.Random) -> list[tuple]:
    """Generate skewed amounts: about a third of the rows are in one series, many with the same or a null date."""
    other_series = [
        (func_id, country_cd)
        for func_id in (None, 0, 1, 2, -3)
        for country_cd in (None, 0, 10)
    ]
    rows = []
    for row_id in rng.sample(range(-500, 50_000), 1_500):
        series_key = (7, 10) if rng.random() < 0.35 else rng.choice(other_series)
        day = date(2023, 10, 1) + timedelta(
            days=rng.choice([rng.randrange(460), 400 + rng.randrange(60), 427])
        )
        loaded_at = datetime(
            day.year, day.month, day.day, 23, 59, 59, rng.choice([0, 1, 999_999])
        )
        loaded_at += timedelta(days=rng.choice([-3, 0, 1, 1, 1, 14, 15, 200]))
        typical_amount = rng.randrange(-2_000, 20_000) / 100
        amount = rng.choice(
            [typical_amount] * 20 + [5_000.0, 10.0, 10.0, -10.0, 0.0, -0.0, None, None]
        )
        if series_key[0] == 2 and rng.random() < 0.1:
            amount = rng.choice([math.nan, math.inf, -math.inf])
        rows.append(
            (
                row_id,
                None if rng.random() < 0.08 else day,
                *series_key,
                amount,
                loaded_at,
            )
        )
    isolated_rows = [
        (None, 90, 1, None),
        (date(2024, 2, 29), 91, 1, 1.5),
        (date(2019, 1, 1), 1, 10, 2.0),
    ]
    return rows + [
        (60_000 + i, *row, datetime(2024, 12, 1)) for i, row in enumerate(isolated_rows)
    ]


def _generate_series_lines(rng: random.Random) -> list[tuple]:
    dates = ["20250101", "20241201", "20240229", '"20250102"', "", " "]
    dates += ["20250230", "2025-01-01", "00000101", "２０２５０１０１"]
    func_ids = [
        "7",
        "+0007",
        "1",
        "-3",
        '"2"',
        "",
        " 1",
        "1.0",
        "2147483647",
        "2147483648",
        '"',
        "x",
    ]
    amounts = [
        "1",
        "-2.50",
        " 3e2 ",
        ".5",
        "5.",
        '"4"',
        '""',
        "",
        " ",
        "1,5",
        "NaN",
        "1e999",
        "1d",
        "0x10",
        "1e",
    ]
    headers = [
        "YM;FUNC_ID;COUNTRY_CD;LOCAL_AMT",
        "\ufeffyearmonth;func_id;country_cd;local_amt",
    ]
    headers += ["A;B;C;D", "20250101;7;10;9"]
    rows = []
    for file_id in range(8):
        rows.append((file_id, 1, headers[file_id % 4]))
        for line_no in range(2, rng.choice([2, 40, 250])):
            valid_fields = [
                f"2025010{rng.randrange(1, 9)}",
                "7",
                "10",
                str(rng.randrange(100)),
            ]
            fuzzed_fields = [
                rng.choice(dates),
                rng.choice(func_ids),
                rng.choice(["10", "0", "", "?"]),
                rng.choice(amounts),
            ]
            fields = rng.choice(
                [
                    valid_fields,
                    fuzzed_fields,
                    fuzzed_fields,
                    fuzzed_fields[:2],
                    [*valid_fields, ""],
                    [""],
                    ["   "],
                    ["\t"],
                    [""] * 4,
                ]
            )
            rows += [(file_id, line_no, ";".join(fields))] * rng.choice(
                [0, 1, 1, 1, 1, 1, 2, 3]
            )
    return [*rows, (20, 5, "20250101;7;10;1")]


def _generate_transaction_lines(rng: random.Random) -> list[tuple]:
    periods = [
        None,
        datetime(2024, 1, 31, 23, 59, 59),
        datetime(2024, 3, 31, 2, 30, 0, 500),
        datetime(2024, 5, 31),
    ]
    ids = ["1", "+01", "-5", "7", " 7", "", "\\N", "T1", "2147483648", "1.0"]
    texts = [
        "plain",
        "",
        "\\N",
        "\\\\N",
        '"open',
        " padded ",
        "a\rb",
        "é" * 50,
        "🙂" * 51,
        "x" * 50 + " ",
    ]
    rows = [
        (
            rng.choice(periods),
            [rng.choice(ids), *rng.choices(texts, k=rng.randrange(6))],
        )
        for _ in range(300)
    ]
    rows += [
        (datetime(2023, 1, 31), ["all rejected"]),
        (datetime(2023, 2, 28), ["3", "all accepted"]),
    ]
    return [
        (line_id, period, "\t".join(fields))
        for line_id, (period, fields) in enumerate(rows)
    ]


def _generate_table_metadata(rng: random.Random, table_names: Sequence[str]) -> dict:
    regular_names = [
        "id",
        "ID",
        "name",
        "unit price",
        "customer_id",
        "GRÖßE",
        "email",
        "load_ts",
        "a",
        "b",
    ]
    edge_case_names = [
        "Type",
        "Location",
        "Provider",
        "# of units",
        "odd`name",
        " padded",
        "Table Properties",
        "name",
    ]
    types = [
        "int",
        "string",
        "varchar(10)",
        "varchar(50)",
        "struct<a:int,b:array<string>>",
        "map<string,int>",
    ]
    column_names = rng.choice(
        [
            regular_names[:8],
            regular_names[1:9],
            rng.sample(regular_names, rng.randrange(9)),
        ]
    )
    column_names += rng.sample(edge_case_names, rng.randrange(3))
    columns = [
        (
            name,
            rng.choice(types) if rng.random() < 0.1 else "int",
            rng.choice(EDGE_CASE_STRINGS),
        )
        for name in column_names
    ]
    ref_templates = ["{0}", "`raw_intake`.`{0}`", "Other.{0}"]
    table_refs = [
        rng.choice(ref_templates).format(rng.choice(table_names))
        for _ in range(rng.randrange(3))
    ]
    locations = [
        "/a",
        "/a/",
        "/a/b",
        "/a/b_bak",
        "/a//b/c",
        "/",
        "",
        "s3://x/it's",
        "s3:",
        "/A",
    ]
    sizes = [
        "5 bytes",
        "7 bytes, 2 rows",
        "7 bytes, many rows",
        "9" * 18 + " bytes",
        "9" * 19 + " bytes",
        "?",
    ]
    details = {
        "Created Time": rng.choice(["Monday", "Tuesday"]),
        "Partition Provider": "Catalog",
        "Type": rng.choice(["MANAGED", "EXTERNAL", "EXTERNAL", "VIEW", "XML"]),
        "Provider": rng.choice(["hive", "Parquet", "parquet"]),
        "Comment": rng.choice(EDGE_CASE_STRINGS[1:]),
        "Location": rng.choice([*locations, f"/t/{rng.random()}"]),
        "Statistics": rng.choice(sizes),
        "Table Properties": rng.choice(
            ["[]", "[", "[a=1, b=x, y, a=, c.d-e=[1=2]]", "[junk, k=it's\t]", "a=1"]
        ),
        "Storage Properties": '[sep=,, quote="]',
        "Serde Library": "some.SerDe",
        "View Text": "SELECT valid_from x"
        + "".join(rng.choice([" FROM ", "\nJoin\t"]) + name for name in table_refs),
    }
    return {
        "columns": columns,
        "partitions": rng.sample(
            column_names, min(len(column_names), rng.choice([0, 0, 1, 2]))
        ),
        "details": [item for item in details.items() if rng.random() < 0.7]
        + [("Type", "SECOND")] * rng.randrange(2),
    }


def _generate_crawl_tables(rng: random.Random) -> dict[str, list[tuple]]:
    databases = [
        "raw_intake",
        "raw_intake",
        "raw_intake",
        "other",
        "Other",
        "it's `odd`",
    ]
    table_names = ["a", "a_1", "a_01", "a_4", "A_2", "c", "c_1", "c_1234567890", "_1"]
    table_names += ["", "über", "🙂", " pad", "v1", "v2", "v3", "x;y"]
    catalog = {
        (rng.choice(databases), rng.choice(table_names)): _generate_table_metadata(
            rng, table_names
        )
        for _ in range(70)
    }
    tables = {
        name: []
        for name in (
            "db_listing",
            "table_listing",
            "column_listing",
            "table_descriptions",
        )
    }
    for run_ms in RUN_TIMESTAMPS_MS:
        for key in rng.sample(sorted(catalog), 12):
            table, replacement_table = catalog.pop(key), _generate_table_metadata(
                rng, table_names
            )
            columns = [
                rng.choice([c, c, (c[0], "bigint", c[2]), (*c[:2], "new")])
                for c in table["columns"][1:]
            ]
            altered_table = table | {"columns": columns}
            new_key, new_table = rng.choice(
                [
                    (key, replacement_table),
                    (key, altered_table),
                    ((key[0], f"r{run_ms}{key[1]}"), table),
                ]
            )
            catalog[new_key] = new_table
        tables["db_listing"] += [
            (run_ms, database)
            for database in [*databases, "empty"]
            if rng.random() < 0.8
        ]
        tables["table_listing"] += [(run_ms, "", "scratch", True)] * 3
        tables["table_descriptions"] += make_description_rows(
            run_ms, "", "scratch", [("id", "int", None)]
        )
        keyword_view_lines = description(
            [], details=[("View Text", "from JOIN v1.x.y rejoin a, from(c) join\nv2.")]
        )
        tables["table_descriptions"] += make_description_rows(
            run_ms, "other", "keywords", keyword_view_lines
        )
        for key, table in catalog.items():
            lines = description(**table)
            if rng.random() < 0.15:
                num_columns = len(table["columns"])
                lines[num_columns:num_columns] = [
                    ("# Clustering Information", "", ""),
                    *table["columns"][:1],
                ]
            lines = lines[: rng.choice([0, 3, 99, 99, 99, 99, 99, 99])]
            listed_columns = [name for name, _, _ in table["columns"]][
                rng.random() < 0.1 :
            ]
            num_copies, step = rng.choice([1, 1, 1, 2]), rng.choice([1, 3])
            tables["table_listing"] += [(run_ms, *key, False)] * rng.choice(
                [0, 1, 1, 1, 1, 1, 1, 2]
            )
            tables["column_listing"] += [
                (run_ms, *key, step * pos, name)
                for pos, name in enumerate(listed_columns)
            ] * num_copies
            rows = [(run_ms, *key, step * pos, *line) for pos, line in enumerate(lines)]
            tables["table_descriptions"] += rows * num_copies
    return tables


def _make_reporting_views() -> list[tuple]:
    """Build description rows for a view and its base table, whose column type changes on every run."""
    view_lines = description(
        [("twice", "int", None)],
        details=[("View Text", "SELECT 2 * n AS twice FROM base")],
    )
    table_lines_by_run = {
        run_ms: description(
            [("N", f"char({run_ms})", None)], details=[("Type", "MANAGED")]
        )
        for run_ms in RUN_TIMESTAMPS_MS
    }
    rows_per_run = [
        make_description_rows(run_ms, "R", "base", table_lines_by_run[run_ms])
        + make_description_rows(run_ms, "R", "v", view_lines)
        for run_ms in RUN_TIMESTAMPS_MS
    ]
    return [row for rows in rows_per_run for row in rows]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    filters = itertools.product(
        (None, "N.A.", "raw_intake", "OTHER", ""),
        (None, "N.A.,a", "a,a,🙂", "", "a_1, c"),
    )
    priorities = ["1-URGENT", "1-URGENT", "2-HIGH", " 3", "", None, "٣", "x"]
    order_dates = [
        None,
        datetime(2020, 1, 1, 23),
        datetime(2020, 1, 1, 1),
        datetime(2020, 1, 3),
        datetime(2020, 1, 9),
    ]
    tables = {
        "series_amounts": _generate_amounts(rng),
        "series_lines": _generate_series_lines(rng),
        "transaction_lines": _generate_transaction_lines(rng),
        **_generate_crawl_tables(rng),
        "view_descriptions": _make_reporting_views(),
        "inventory_requests": [
            (request_id, *pair) for request_id, pair in enumerate(filters)
        ],
        "orders": [
            (
                i,
                *map(
                    rng.choice,
                    ([0, 0, 1, 2, 99, None], [None, i / 4], order_dates, priorities),
                ),
            )
            for i in range(900)
        ],
        "customer": [
            (i, text, i % 2 or None) for i, text in enumerate(EDGE_CASE_STRINGS)
        ],
        "part": [
            (i, text, text, text and text * 30)
            for i, text in enumerate(EDGE_CASE_STRINGS)
        ],
        "supplier": list(enumerate(EDGE_CASE_STRINGS)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    for size, name in enumerate(sorted(set(SHARED_TABLES) - set(tables)), 8):
        tables[name] = [
            (i, text, float(i))
            for i, text in enumerate(rng.sample(EDGE_CASE_STRINGS, size))
        ] * (1 + size % 2)
    return tables
