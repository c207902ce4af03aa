"""Parse nested type strings such as ``struct<a:array<int>>``.

The strings come from catalog descriptions and may be abbreviated or truncated. Spark's own type
parser fails on such input, so it cannot be used here.
"""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

NESTED_TYPE_PATTERN = r"(?s)\A(?:struct|array|map)<.*>\z"

_PUNCTUATION = re.compile(r"[<>(),]")
_OPENING_BRACKETS = {">": "<", ")": "("}
_MEMBER_PATHS = {"array": ["[]"], "map": [".key", ".value"]}

# Pickle the helpers below by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _split_top_level(text: str) -> list[str] | None:
    """Split on commas outside brackets. Return None if the brackets are unbalanced."""
    parts, bracket_stack, start = [], [], 0
    for token in _PUNCTUATION.finditer(text):
        if token[0] in "<(":
            bracket_stack.append(token[0])
        elif token[0] in _OPENING_BRACKETS:
            if not bracket_stack or bracket_stack.pop() != _OPENING_BRACKETS[token[0]]:
                return None
        elif not bracket_stack:
            parts.append(text[start : token.start()])
            start = token.end()
    return None if bracket_stack else [*parts, text[start:]]


def parse_leaf_fields(type_text: str) -> list[tuple[str, str, int]]:
    """Return ``(path, type, depth)`` for each leaf field from left to right, or an empty list if malformed."""
    leaf_fields, stack = [], [("", type_text, 0)]
    while stack:
        path, text, depth = stack.pop()
        type_name, bracket, rest = text.partition("<")
        if (
            type_name not in ("struct", "array", "map")
            or not bracket
            or not rest.endswith(">")
        ):
            leaf_fields.append((path, text, depth))
            continue
        members = _split_top_level(rest[:-1])
        if members is None:
            return []
        if type_name == "struct":
            fields = (member.partition(":") for member in members)
            children = [(f".{name}", child) for name, colon, child in fields if colon]
        elif len(members) == len(_MEMBER_PATHS[type_name]):
            children = list(zip(_MEMBER_PATHS[type_name], members))
        else:
            return []
        stack.extend(
            (path + segment, child, depth + 1) for segment, child in reversed(children)
        )
    return leaf_fields


def _parse_leaf_fields_batch(texts: pa.Array) -> pa.Array:
    leaf_struct = pa.struct(
        [("path", pa.string()), ("leaf_type", pa.string()), ("depth", pa.int32())]
    )
    encoded = texts.dictionary_encode()
    parsed = pa.array(
        [parse_leaf_fields(text) for text in encoded.dictionary.to_pylist()],
        pa.list_(leaf_struct),
    )
    return parsed.take(encoded.indices)


def leaf_fields_column(type_text: Column) -> Column:
    """Apply `parse_leaf_fields` to a column, parsing each distinct type string once per Arrow batch."""
    return arrow_udf(
        _parse_leaf_fields_batch,
        "array<struct<path:string,leaf_type:string,depth:int>>",
    )(type_text)
