"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq

from tests.helpers import frame, sample_dir

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Names that the operators also use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "count",
    "score",
    "shard",
    "position",
    "block",
    "chunk",
    "spans",
    "n_lines_removed",
    "a.b",
)


def generate_words(seed: int, length: int, vocab_size: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def make_edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, blank, tiny, non-ASCII and very long texts, plus a duplicate row, duplicate id and null id."""
    long_text = "\n".join(" ".join(generate_words(line, 12)) for line in range(9000))
    texts = [
        None,
        "",
        " \t\r\n\x0b",
        "x",
        "X",
        "Été à  Zürich 😀 漢字   İ\x00 <|endoftext|> it's",
        long_text,
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[3],
        (first_id + 4, "A lesser text"),
        (None, "no id"),
        (-(2**62), "the least id"),
    ]


def deduplicate_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Keep the lexicographically greatest text for each non-null id, as the operators do."""
    texts = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return dict(sorted(texts.items()))


def documents(spark, rows: Iterable[tuple]):
    """Create a multi-partition DataFrame of the rows, with ``CONFLICTING_COLUMN_NAMES`` as extra columns."""
    schema = DOCUMENT_SCHEMA + "".join(
        f", `{name}` string" for name in CONFLICTING_COLUMN_NAMES
    )
    return frame(
        spark, [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows], schema
    ).repartition(3)


def load_sample_documents(scale: str = "sf0.001") -> list[tuple]:
    table = pq.read_table(f"{sample_dir(scale)}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
