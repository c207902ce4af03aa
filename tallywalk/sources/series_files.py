"""Readers for series files: ``;``-delimited text with a header line and four fields per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, size, split, trim, when

from tallywalk.functions.fields import read_compact_date, read_double, read_int, unquote
from tallywalk.sources.delimited import scan_csv
from tallywalk.sources.tables import SCHEMAS
from tallywalk.sources.text_lines import with_line_numbers

# Input file format: delimiter, date format, fields in file order, and recognized headers.
SEPARATOR = ";"
DATE_FORMAT = "yyyyMMdd"
FILE_SCHEMA = "year_month date, func_id int, country_cd int, local_amt double"
FIELD_READERS = {
    "year_month": read_compact_date,
    "func_id": read_int,
    "country_cd": read_int,
    "local_amt": read_double,
}
HEADERS = ("YearMonth;FUNC_ID;COUNTRY_CD;LOCAL_AMT", "YM;FUNC_ID;COUNTRY_CD;LOCAL_AMT")

LINE_KEY = ("file_id", "line_no")


def read_series_csv(
    spark: SparkSession, path: str, date_format: str = DATE_FORMAT
) -> DataFrame:
    """Read trusted files in a single pass, without line numbers. A malformed line fails the job."""
    return scan_csv(spark, path, FILE_SCHEMA, SEPARATOR, date_format, strict=True)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_id``, ``line_no`` and ``line`` for every input line.

    ``path`` points to either text files, whose paths are used as file IDs, or a ``.parquet`` archive of lines.
    """
    if str(path).rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["series_lines"]).parquet(str(path))
    return with_line_numbers(spark.read.text(str(path)))


def is_data_line() -> Column:
    """Return a predicate that excludes blank lines and line 1, which is always treated as the header."""
    return (col("line_no") != 1) & (trim("line") != "")


def is_known_header(line: Column) -> Column:
    """Check whether a line matches one of `HEADERS`, ignoring ASCII case and a byte order mark."""
    return line.rlike(rf"(?i)\A\uFEFF?(?:{'|'.join(HEADERS)})\z")


def with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Parse the four typed fields by position and add a ``problem`` column for parse errors.

    Missing, empty and unparseable fields become null. ``problem`` is ``field_count`` if the number of
    fields is wrong, otherwise the name of the first non-empty field that fails to parse, if any.
    """
    raw_cols = {name: f"_{name}_text" for name in FIELD_READERS}
    parse_errors = [
        when(col(name).isNull() & (col(raw_col) != ""), name)
        for name, raw_col in raw_cols.items()
    ]
    return (
        lines.withColumn("_pieces", split("line", SEPARATOR))
        .withColumns(
            {
                raw_col: unquote(get("_pieces", i))
                for i, raw_col in enumerate(raw_cols.values())
            }
        )
        .withColumns(
            {name: parse(col(raw_cols[name])) for name, parse in FIELD_READERS.items()}
        )
        .withColumn(
            "problem",
            coalesce(
                when(size("_pieces") != len(raw_cols), "field_count"), *parse_errors
            ),
        )
        .drop("_pieces", *raw_cols.values())
    )


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Filter to data lines, deduplicate redelivered ones, and parse their fields."""
    return with_parsed_fields(
        lines.filter(is_data_line()).dropDuplicates([*LINE_KEY, "line"])
    )
