"""Remove repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each fixed-width window of line hashes selects its minimum, so identical runs of that width always
share a fingerprint. Positions are joined on fingerprint, and each match is extended in both
directions using the context lines stored with it. Identical runs are found by aggregation rather
than pairwise comparison, and hot keys are salted, so the cost of a line shared by most documents is
linear in its occurrences.

A window cannot detect runs shorter than itself, so all widths up to the maximum are winnowed in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    btrim,
    col,
    collect_list,
    count,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallywalk.llm.corpus import bind_once, deduplicate_by_key, select_document_texts
from tallywalk.operators.joins import salted_join
from tallywalk.workspace import materialize, unique_name

TRIM_CHARS = " \t\r"
# A one- or two-line repeat that reaches either threshold is unlikely to be a coincidence.
LONG_RUN_CHARS = 20
FREQUENT_RUN_COUNT = 5


def _hash_lines(text: Column) -> Column:
    """Return the ``hash``, line number (``line``) and ``length`` of each non-blank line."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        fields = (
            xxhash64(line).alias("hash"),
            line_number.alias("line"),
            length(line).alias("length"),
        )
        return when(line != "", struct(*fields))

    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(TRIM_CHARS)))
    return array_compact(transform(trimmed, build_line_struct))


def _window_starts(lines: Column, width: Column | int) -> Column:
    return when(size(lines) >= width, sequence(lit(1), size(lines) - width + 1))


def compute_fingerprints(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Select the first minimum hash in every window of each ``width``, as a ``fingerprint`` and its ``line``.

    ``around`` holds the lines of all windows containing that line. ``is_whole`` is true if one window covers the text.
    """

    def winnow(lines: Column, width: int) -> Column:
        def find_min_position(start: Column) -> Column:
            hashes = F.slice(lines, start, width)["hash"]
            return start + array_position(hashes, array_min(hashes)).cast("int") - 1

        def build_fingerprint(position: Column) -> Column:
            context_start = greatest(position - width + 1, lit(1))
            selected_line = get(lines, position - 1)
            return struct(
                lit(width).alias("width"),
                selected_line["hash"].alias("fingerprint"),
                selected_line["line"].alias("line"),
                F.slice(lines, context_start, position + width - context_start).alias(
                    "around"
                ),
                (size(lines) == width).alias("is_whole"),
            )

        return transform(
            array_distinct(transform(_window_starts(lines, width), find_min_position)),
            build_fingerprint,
        )

    def winnow_all_widths(lines: Column) -> Column:
        return flatten(
            array_compact(array(*(winnow(lines, width) for width in widths)))
        )

    return texts.select(
        "doc_id", inline(bind_once(_hash_lines(col("text")), winnow_all_widths))
    )


def _extend_matches(fingerprints: DataFrame) -> DataFrame:
    """Return one row per window whose fingerprint occurs more than once, with its ``content`` hash."""
    join_keys = ["width", "fingerprint"]
    context = col("around")
    width = col("width")
    run = col("run")
    repeated_fingerprints = materialize(
        fingerprints.groupBy(*join_keys).count().filter("count > 1")
    )
    matches = salted_join(
        fingerprints,
        repeated_fingerprints,
        join_keys,
        col("count"),
        ["doc_id", "line"],
        "left_semi",
    )
    candidate_runs = transform(
        _window_starts(context, width), lambda start: F.slice(context, start, width)
    )
    return (
        matches.withColumn("run", explode(candidate_runs))
        .filter(array_min(run)["line"] == col("line"))
        .select(
            "doc_id",
            run[0]["line"].alias("first_line"),
            element_at(run, -1)["line"].alias("last_line"),
            "width",
            aggregate(run["length"], lit(0), lambda acc, x: acc + x).alias("n_chars"),
            "is_whole",
            xxhash64(run["hash"]).alias("content"),
        )
    )


def find_repeated_runs(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return ``doc_id, first_line, last_line`` (0-based) for each run of the given ``widths`` that repeats an earlier one.

    Runs are ordered by document id, then by first line. A longer repeat appears as overlapping
    runs. Each row also has the run's ``width, n_chars, is_whole`` and total ``occurrences``.
    """
    if min(widths, default=0) < 1:
        raise ValueError("A run has at least one line.")
    runs = materialize(
        _extend_matches(
            materialize(compute_fingerprints(select_document_texts(docs), widths))
        )
    )
    join_keys = ["width", "content"]
    position = struct("doc_id", "first_line")
    occurrences = col("occurrences")
    run_stats = runs.groupBy(*join_keys).agg(
        F.min(position).alias("earliest"), count("*").alias("occurrences")
    )
    runs_with_stats = salted_join(
        runs,
        materialize(run_stats.filter(occurrences > 1)),
        join_keys,
        occurrences,
        [position],
    )
    return runs_with_stats.filter(position > col("earliest")).drop(
        "content", "earliest"
    )


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = LONG_RUN_CHARS,
    min_occurrences: int = FREQUENT_RUN_COUNT,
    count_column: str = "n_lines_removed",
) -> DataFrame:
    """Remove repeated runs of lines from each document and add the number of lines removed.

    A repeat of at least ``min_lines`` lines is always removed. A shorter one is removed if it has at least
    ``min_chars`` characters, occurs at least ``min_occurrences`` times in total, or is the entire document.

    Lines are compared after trimming spaces, tabs and carriage returns. Blank lines neither count
    towards a run nor break it, and are removed only inside a removed run. Runs are detected on the
    original input, and the first occurrence of any line is kept. Texts with no such run, including
    null and empty ones, are unchanged. Null ids, duplicate ids and other columns follow the package convention.
    """
    docs = deduplicate_by_key(docs)
    removed_column = unique_name("removed")
    line_numbers = array_distinct(
        flatten(collect_list(sequence("first_line", "last_line")))
    )
    is_significant = (
        (col("n_chars") >= min_chars)
        | (col("occurrences") >= min_occurrences)
        | col("is_whole")
    )
    runs = find_repeated_runs(docs, range(1, min_lines + 1)).filter(
        (col("width") == min_lines) | is_significant
    )
    removals = runs.groupBy("doc_id").agg(line_numbers.alias(removed_column))
    removed_lines = col(removed_column)

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_lines
        )
        return array_join(transform(remaining_indices, lambda i: get(lines, i)), "\n")

    text = when(removed_lines.isNull(), col("text")).otherwise(
        bind_once(split("text", "\n"), join_remaining_lines)
    )
    n_removed = (
        when(removed_lines.isNull(), 0).otherwise(size(removed_lines)).cast("long")
    )
    return (
        docs.join(removals, "doc_id", "left")
        .withColumns({"text": text, count_column: n_removed})
        .drop(removed_column)
    )
