"""Read delimited files with a caller-supplied schema and separator. Fields map to columns by position.

Neither reader silently converts an invalid field to null. Both report errors in a ``problem`` column:
``field_count``, or otherwise the name of the first column that failed to parse.

- `scan_csv` uses Spark's CSV reader: a single pass with no shuffle and Spark's lenient type parsing.
- `read_records` parses strictly, keeps line numbers, and distinguishes empty strings from nulls.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    format_string,
    from_csv,
    get,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    size,
    split,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallywalk.functions.fields import (
    DATE_FORMAT,
    TIMESTAMP_FORMAT,
    parse_field,
    unquote,
)
from tallywalk.functions.text import identifier, escape_regex

FIELD_COUNT_ERROR = "field_count"
# Reserved metadata columns that the readers add to the caller's schema.
RECORD_COLUMNS = ("file_id", "line_no", "line", "problem", "unreadable")

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


class Quoting(Enum):
    """How double quotes are interpreted when parsing a line."""

    NONE = "none"
    """Quotes are treated as literal characters."""
    ENCLOSING = "enclosing"
    """The line is split on every separator, then one pair of enclosing quotes is stripped from each field."""
    CSV = "csv"
    """Quoted fields may contain separators, and a literal quote is escaped by doubling it."""


def _as_struct(schema: str | StructType) -> StructType:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = [name.lower() for name in struct_type.names]
    if not names or len(set(names)) < len(names) or set(names) & set(RECORD_COLUMNS):
        raise ValueError(
            f"A feed needs columns of distinct names, none of them one of {', '.join(RECORD_COLUMNS)}."
        )
    return struct_type


@dataclass(frozen=True)
class FeedFormat:
    """Format options for a delimited feed with one record per line.

    Attributes:
        schema: the columns in field order; see `parse_field` for the values each type accepts.
        header: whether to skip the first line of each file, regardless of its content.
        null_marker: the only value read as null, compared after unquoting; None to disable.
        skip_blank: whether to skip empty or space-only lines instead of parsing them as records.
        line_end: the line terminator; by default LF, CR or CRLF.
    """

    schema: str | StructType
    separator: str = ";"
    header: bool = True
    quoting: Quoting = Quoting.CSV
    null_marker: str | None = ""
    date_format: str = DATE_FORMAT
    timestamp_format: str = TIMESTAMP_FORMAT
    skip_blank: bool = True
    line_end: str | None = None

    def __post_init__(self) -> None:
        if not self.separator:
            raise ValueError("A feed needs a separator.")

    @cached_property
    def fields(self) -> StructType:
        return _as_struct(self.schema)

    def pieces(self, line: Column) -> Column:
        """Split a line into raw fields, preserving any quotes."""
        separator = escape_regex(self.separator)
        if self.quoting is not Quoting.CSV:
            return split(line, separator)
        field_pattern = rf"(?s)\G{separator}({_QUOTED_FIELD_PATTERN}(?={separator}|\z)|(?:(?!{separator}).)*+)"
        return regexp_extract_all(
            concat(lit(self.separator), line), lit(field_pattern), 1
        )

    def text_of(self, raw_field: Column) -> Column:
        """Unquote a raw field. In CSV mode, an unterminated quote yields null."""
        if self.quoting is not Quoting.CSV:
            return (
                unquote(raw_field) if self.quoting is Quoting.ENCLOSING else raw_field
            )
        unescaped = replace(unquote(raw_field), lit('""'), lit('"'))
        return when(~raw_field.startswith('"'), raw_field).when(
            raw_field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unescaped
        )


def read_records(lines_df: DataFrame, feed: FeedFormat) -> DataFrame:
    """Parse the output of `with_line_numbers` into the feed's columns, plus ``problem`` and ``unreadable``.

    ``unreadable`` lists the columns that failed to parse. It is empty for records with the wrong field
    count, since their fields cannot be reliably mapped to columns. Missing or unparseable fields are null.
    """
    if feed.header:
        lines_df = lines_df.filter(col("line_no") != 1)
    if feed.skip_blank:
        lines_df = lines_df.filter(trim("line") != "")
    text_columns = {
        f"_text_{index}": feed.text_of(get("_pieces", index))
        for index in range(len(feed.fields))
    }
    parsed_columns, parse_errors = {}, []
    for field, text in zip(feed.fields, map(col, text_columns)):
        is_null = coalesce(text == lit(feed.null_marker), lit(False))
        parsed_columns[field.name] = when(
            ~is_null,
            parse_field(text, field.dataType, feed.date_format, feed.timestamp_format),
        )
        parse_errors.append(
            when(col(identifier(field.name)).isNull() & ~is_null, field.name)
        )
    field_count_matches = size("_pieces") == len(text_columns)
    return (
        lines_df.withColumn("_pieces", feed.pieces(col("line")))
        .withColumns(text_columns)
        .withColumns(parsed_columns)
        .withColumn(
            "unreadable",
            when(field_count_matches, array_compact(array(*parse_errors))).otherwise(
                array()
            ),
        )
        .withColumn(
            "problem",
            when(field_count_matches, get("unreadable", 0)).otherwise(
                FIELD_COUNT_ERROR
            ),
        )
        .drop("_pieces", *text_columns)
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    sep: str = ";",
    date_format: str = DATE_FORMAT,
    *,
    header: bool = True,
    strict: bool = False,
    **options: str | bool,
) -> DataFrame:
    """Read CSV files with ``schema``, adding ``problem`` and raw ``line`` columns that are set for malformed records.

    Header names and blank lines are ignored. With ``strict``, only the schema's columns are returned,
    and any malformed record fails the job, regardless of which columns are selected.
    ``options`` are passed to Spark's CSV reader, for example ``quote``, ``nullValue`` or ``multiLine``.
    """
    data_schema = _as_struct(schema)
    csv_options = {
        name: str(value)
        for name, value in {"sep": sep, "dateFormat": date_format, **options}.items()
    }
    reader = spark.read.options(
        header=header,
        columnPruning=False,
        enableDateTimeParsingFallback=False,
        **csv_options,
    )
    read_schema = StructType([*data_schema, StructField("line", StringType())])
    records_df = reader.csv(
        path, schema=read_schema, mode="PERMISSIVE", columnNameOfCorruptRecord="line"
    )

    # Re-parse only the few corrupt records, with an all-string schema, to identify the error.
    string_schema = ", ".join(
        f"{identifier(name)} string" for name in [*data_schema.names, "line"]
    )
    reparse_expr = from_csv(
        "line", string_schema, csv_options | {"columnNameOfCorruptRecord": "line"}
    )
    raw_fields = col("_texts")
    parse_errors = (
        when(col(identifier(name)).isNull() & raw_fields[name].isNotNull(), name)
        for name in data_schema.names
    )
    # Avoid coalesce: Spark would simplify a null check on it to a query on only the corrupt record column, which it disallows.
    errors = array(
        when(raw_fields["line"].isNotNull(), FIELD_COUNT_ERROR),
        *parse_errors,
        lit(FIELD_COUNT_ERROR),
    )
    first_error = get(array_compact(errors), 0)
    validated_df = records_df.withColumn("_texts", reparse_expr).withColumn(
        "problem", when(col("line").isNotNull(), first_error)
    )
    columns = map(identifier, data_schema.names)
    is_valid = col("problem").isNull()
    if strict:
        error_expr = raise_error(
            format_string(
                "A record does not fit the schema (%s): %s", "problem", "line"
            )
        )
        return validated_df.filter(when(is_valid, True).otherwise(error_expr)).select(
            *columns
        )
    return validated_df.select(
        *columns, "problem", when(~is_valid, col("line")).alias("line")
    )
