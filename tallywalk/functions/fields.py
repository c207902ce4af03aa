"""Strict parsers for text fields. Values that do not fully match the expected format become null.

Spark's built-in casts are more lenient: they parse ``' 7'`` as 7 and ``'NaN'`` as a number, which
would let malformed records pass as valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    length,
    lit,
    substring,
    to_timestamp_ntz,
    try_to_timestamp,
    when,
    year,
)
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_COMPACT_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values, and null for null. Spark orders NaN above infinity."""
    return (number > float("-inf")) & (number < float("inf"))


def finite_or_null(number: Column) -> Column:
    return when(is_finite(number), number)


def read_int(text: Column) -> Column:
    """Parse a 32-bit integer written as an optional sign followed by ASCII digits."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def read_double(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point, exponent and surrounding spaces."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def read_compact_date(text: Column) -> Column:
    """Parse a valid calendar date in eight-digit ``yyyyMMdd`` format."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


def _parse_decimal(text: Column, data_type: DecimalType) -> Column:
    pattern = (
        rf"\A *+[+-]?(?=\.?[0-9])[0-9]*+(?:\.[0-9]{{0,{data_type.scale}}}0*+)? *+\z"
    )
    return when(text.rlike(pattern), text.try_cast(data_type))


def _parse_datetime(text: Column, data_type: DataType, fmt: str) -> Column:
    if isinstance(data_type, DateType) and fmt == "yyyyMMdd":
        return read_compact_date(text)
    timestamp = try_to_timestamp(text, lit(fmt))
    value = (
        timestamp
        if isinstance(data_type, TimestampType)
        else to_timestamp_ntz(text, lit(fmt)).cast(data_type)
    )
    return when(year(timestamp).between(1, 9999), value)


def parse_field(
    text: Column,
    data_type: DataType,
    date_format: str = DATE_FORMAT,
    timestamp_format: str = TIMESTAMP_FORMAT,
) -> Column:
    """Parse ``text`` as ``data_type``, returning null if invalid. Values are not truncated or rounded to fit.

    Integers are an optional sign and ASCII digits within the type's range. Floats and doubles follow
    `read_double`. Decimals must have no exponent and fit the type's precision and scale. Booleans are
    ``true`` or ``false``, case-insensitive. Dates and timestamps must fully match their format, and
    CHAR and VARCHAR values must not exceed the declared length.
    """
    match data_type:
        case StringType():
            return text
        case VarcharType() | CharType():
            return when(length(text) <= data_type.length, text)
        case IntegralType():
            return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
        case FloatType() | DoubleType():
            return when(
                text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast(data_type))
            )
        case DecimalType():
            return _parse_decimal(text, data_type)
        case BooleanType():
            return when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast(data_type))
        case DateType():
            return _parse_datetime(text, data_type, date_format)
        case TimestampType() | TimestampNTZType():
            return _parse_datetime(text, data_type, timestamp_format)
    raise ValueError(f"A text field cannot be read as {data_type.simpleString()}.")


def unquote(text: Column) -> Column:
    """Strip one pair of enclosing double quotes, if present."""
    is_quoted = text.startswith('"') & text.endswith('"') & (text != '"')
    return when(is_quoted, substring(text, 2, length(text) - 2)).otherwise(text)
