"""SQL quoting and string comparison helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    unhex,
)


def identifier(*parts: str) -> str:
    """Build a backtick-quoted, dot-separated identifier that is safe to embed in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(value: str) -> str:
    """Escape and single-quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def escape_regex(text: str) -> str:
    """Escape ``text`` so that it matches literally in a regular expression."""
    return "".join(c if c.isalnum() or c in "\t ,;" else f"\\{c}" for c in text)


def identifier_column(name: Column) -> Column:
    """Quote each value as a SQL identifier; the column equivalent of `identifier`."""
    return concat(lit("`"), replace(name, lit("`"), lit("``")), lit("`"))


def quote_literal_column(value: Column) -> Column:
    """Quote each value as a SQL string literal; the column equivalent of `quote_literal`."""
    return concat(lit("'"), regexp_replace(value, r"([\\'])", r"\\$1"), lit("'"))


def remove_spaces(text: Column) -> Column:
    """Remove all spaces (U+0020), preserving other whitespace."""
    return replace(text, lit(" "), lit(""))


def is_filled(text: Column) -> Column:
    """Check whether the text contains anything other than spaces, tabs and line breaks. False for null."""
    return coalesce(text.rlike(r"[^ \t\r\n]"), lit(False))


def fingerprint(*values: Column | str) -> Column:
    """Compute a SHA-256 digest to use in place of long values as a grouping or join key."""
    return unhex(sha2(to_json(struct(*values)), 256))
