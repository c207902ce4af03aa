"""Repair conversation structure: an optional system turn, then alternating user and assistant turns.

Each row is flagged with the first fault that applies: *blank* if it contains only ASCII whitespace,
*duplicate* if its role and text appeared earlier, and *truncated* if its last non-whitespace
character is not one of ``.!?``. The repair is the minimum-cost path through an edit lattice,
computed by `auction`.

Conversations are processed in parts of bounded size, and most fit in a single part. The Python UDFs
receive one symbol per row, never the text. Longer conversations are split in parallel. Two
`min_plus` scans give each part its remaining costs and its entry state, so the per-part edits are
identical to those for the whole conversation.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_min,
    array_position,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    floor,
    get,
    left,
    lit,
    posexplode,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallywalk.llm import auction
from tallywalk.llm.auction import CLOSING_COSTS, START, STATES, EditLattice
from tallywalk.llm.corpus import bind_once, replicate_rows
from tallywalk.llm.min_plus import LINKS_PER_BLOCK, min_plus_prefix_scan
from tallywalk.operators.joins import null_safe_join, salted_lookup
from tallywalk.operators.slicing import plan_slices
from tallywalk.operators.windows import add_running_sums
from tallywalk.workspace import materialize, ship_library_to_workers, stored

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
VALID_ROLE_PAIRS = ("su", "ua", "au")
WHITESPACE = " \t\n\x0b\x0c\r"
ROWS_PER_PART = 256
PART_CACHE_SIZE = 2**12

_PART_KEYS = ["conv_id", "part"]
_TURN_FIELDS = ("turn", "role", "text")


def _unit_cost_vector(state: int) -> list[float]:
    return [0.0 if other == state else math.inf for other in STATES]


@lru_cache(PART_CACHE_SIZE)
def _compute_cost_matrix(symbols: str) -> list[float]:
    lattices = (EditLattice(symbols, _unit_cost_vector(state)) for state in STATES)
    return [float(lattice.cost_from(entry)) for lattice in lattices for entry in STATES]


@lru_cache(PART_CACHE_SIZE)
def _compute_exit_state_matrix(symbols: str, *onward: float) -> list[float]:
    lattice = EditLattice(symbols, onward)
    return [
        cost for entry in STATES for cost in _unit_cost_vector(lattice.trace(entry)[1])
    ]


@lru_cache(PART_CACHE_SIZE)
def _compute_edits(
    symbols: str, entry: int, is_last: bool, *onward: float
) -> list[auction.Edit]:
    edits, state = EditLattice(symbols, onward).trace(entry)
    return edits + auction.get_closing_edits(state, len(symbols)) if is_last else edits


def _apply_part_solver(solver: Callable, return_type: str, *args: Column) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def solve_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(solver, *(column.to_pylist() for column in columns)), arrow_type
        )

    return arrow_udf(solve_batch, return_type)(*args)


def _normalized_remaining_costs() -> list[Column]:
    """Return the remaining costs minus their minimum, so that equivalent parts share a cache entry."""
    return [col("onward")[state] - array_min("onward") for state in STATES]


def _flag_fault(row: Column, is_duplicate: Column) -> Column:
    last_char = right(rtrim(row["text"], lit(WHITESPACE)), lit(1))
    fault = (
        when(last_char == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~last_char.isin(*".!?"), TRUNCATED)
    )
    return row.withField("fault", fault)


def _role_initial(row: Column) -> Column:
    return left(row["role"], lit(1))


def _symbols() -> Column:
    def encode_row(row: Column) -> Column:
        letter = when(_role_initial(row).isin(*"sua"), _role_initial(row)).otherwise(
            auction.OTHER_ROLE
        )
        return when(row["fault"].isNull(), letter).when(
            row["fault"] == TRUNCATED, upper(letter)
        )

    return array_join(transform("rows", encode_row), "", auction.MUST_GO)


def _collect_short_conversations(rows: DataFrame) -> DataFrame:
    """Collect each short conversation into a single part, shuffling its texts only once."""

    def flag_faults(contents: Column) -> Column:
        return transform(
            "rows",
            lambda row, i: _flag_fault(row, array_position(contents, contents[i]) <= i),
        )

    grouped = rows.groupBy("conv_id").agg(
        sort_array(collect_list(struct(*_TURN_FIELDS))).alias("rows")
    )
    return grouped.withColumn(
        "rows",
        bind_once(transform("rows", lambda row: row.dropFields("turn")), flag_faults),
    ).select(
        "conv_id",
        lit(0).cast("long").alias("part"),
        "rows",
        _symbols().alias("symbols"),
        lit(None).cast("struct<turn: long, role: string>").alias("before"),
        lit(list(map(float, CLOSING_COSTS))).alias("onward"),
        lit(START).alias("entry"),
        lit(True).alias("is_last"),
    )


def _split_long_conversations(rows: DataFrame, rows_per_part: int) -> DataFrame:
    """Split long conversations into stored parts. Identical rows are collapsed during numbering to avoid skew from ties."""
    content_hash = unhex(sha2(to_json(struct("role", "text")), 256)).alias("content")
    distinct_rows = stored(
        rows.groupBy("conv_id", *_TURN_FIELDS)
        .agg(count("*").alias("copies"))
        .select("*", content_hash),
        "turns",
    )
    turn = struct("turn")
    first_turns = distinct_rows.groupBy("conv_id", "content").agg(
        F.min(turn).alias("first"), count("*").alias("n_turns")
    )
    first_turns = materialize(first_turns.where(col("n_turns") > 1))
    numbered = add_running_sums(
        distinct_rows, plan_slices(distinct_rows, ["conv_id"], _TURN_FIELDS), ["copies"]
    )
    numbered = salted_lookup(
        numbered, first_turns, ["conv_id", "content"], col("n_turns"), ["turn"], "left"
    )

    position = col("running_copies") - col("copies") + col("copy")
    row = _flag_fault(struct(*_TURN_FIELDS), (col("copy") > 0) | (turn > col("first")))
    parts = (
        replicate_rows(numbered, col("copies"), "copy")
        .groupBy("conv_id", floor(position / rows_per_part).alias("part"))
        .agg(
            sort_array(collect_list(struct(position, row.alias("row"))))["row"].alias(
                "rows"
            ),
            bool_or(position + 1 == col("total_copies")).alias("is_last"),
        )
    )
    last_row = element_at("rows", -1).dropFields("text", "fault")
    return stored(
        parts.withColumns({"symbols": _symbols(), "last_row": last_row}), "parts"
    )


def _add_boundary_state(parts: DataFrame, parts_per_block: int) -> DataFrame:
    """Add each part's preceding row (``before``), remaining costs (``onward``) and entry state (``entry``)."""
    symbols = col("symbols")
    cost_matrices = parts.select(
        *_PART_KEYS,
        _apply_part_solver(_compute_cost_matrix, "array<double>", symbols).alias(
            "matrix"
        ),
    )
    remaining_costs = min_plus_prefix_scan(
        materialize(cost_matrices), "conv_id", CLOSING_COSTS, True, parts_per_block
    ).withColumnRenamed("carried", "onward")
    exit_matrix = _apply_part_solver(
        _compute_exit_state_matrix,
        "array<double>",
        symbols,
        *_normalized_remaining_costs(),
    ).alias("matrix")
    transitions = materialize(
        null_safe_join(parts, remaining_costs, _PART_KEYS).select(
            *_PART_KEYS, "onward", exit_matrix
        )
    )
    entry = (array_position("carried", 0.0) - 1).alias("entry")
    entry_states = min_plus_prefix_scan(
        transitions, "conv_id", _unit_cost_vector(START), False, parts_per_block
    ).select(*_PART_KEYS, entry)
    prev_rows = parts.select(
        "conv_id", (col("part") + 1).alias("part"), col("last_row").alias("before")
    )
    return null_safe_join(
        parts,
        null_safe_join(
            null_safe_join(transitions, entry_states, _PART_KEYS),
            prev_rows,
            _PART_KEYS,
            "left",
        ),
        _PART_KEYS,
    )


def _repair_parts(parts: DataFrame, is_whole: bool) -> DataFrame:
    rows = col("rows")

    def array_sum(values: Column) -> Column:
        return aggregate(
            array_compact(values), lit(0).cast("long"), lambda acc, x: acc + x
        )

    def sum_over_adjacent_rows(metric: Callable[[Column, Column], Column]) -> Column:
        def get_prev_row(i: Column) -> Column:
            return when(i > 0, get(rows, i - 1).dropFields("text", "fault")).otherwise(
                col("before")
            )

        return array_sum(transform(rows, lambda row, i: metric(get_prev_row(i), row)))

    def count_missing_turns(prev_row: Column, row: Column) -> Column:
        return when(row["turn"] > prev_row["turn"], row["turn"] - prev_row["turn"] - 1)

    def is_illegal_transition(prev_row: Column, row: Column) -> Column:
        return (
            ~concat(_role_initial(prev_row), _role_initial(row)).isin(*VALID_ROLE_PAIRS)
        ).cast("long")

    def count_faults(fault_type: str) -> Column:
        return (
            size(F.filter(rows, lambda row: row["fault"] == fault_type))
            .cast("long")
            .alias(fault_type)
        )

    def build_step(edit: Column) -> Column:
        row = when(edit["edit"] != auction.INSERT, get(rows, edit["row"]))
        return struct(
            edit["edit"].alias("edit"),
            row["turn"].alias("turn"),
            coalesce(edit["role"], row["role"]).alias("role"),
            coalesce(row["text"], lit("")).alias("text"),
            row["fault"].alias("fault"),
        )

    return_type = "array<struct<edit: string, row: int, role: string, cost: int>>"
    edits = _apply_part_solver(
        _compute_edits,
        return_type,
        col("symbols"),
        col("entry"),
        col("is_last"),
        *_normalized_remaining_costs(),
    )
    return parts.withColumn("edits", edits).select(
        *_PART_KEYS,
        lit(is_whole).alias("is_whole"),
        sum_over_adjacent_rows(count_missing_turns).alias("gaps"),
        *map(count_faults, FAULTS),
        sum_over_adjacent_rows(is_illegal_transition).alias("illegal"),
        array_sum(col("edits")["cost"]).alias("cost"),
        transform("edits", build_step).alias("steps"),
    )


def repair_conversations(
    turns: DataFrame,
    rows_per_part: int = ROWS_PER_PART,
    parts_per_block: int = LINKS_PER_BLOCK,
) -> DataFrame:
    """Return the minimum-cost repair of ``conv_id, turn, role, text`` rows, one row per ``conv_id`` and ``part``.

    Keeping a row costs 0, relabelling it as user or assistant 1, deleting it 2, and inserting an
    empty turn 5. Blank and duplicate rows are always deleted, and keeping a truncated row adds 5.
    Roles are identified by their first letter. Ties go to the repair whose edit initials sort first.

    ``steps`` lists a part's edits in order, each with the ``turn``, resulting ``role``, ``text`` and
    ``fault`` of its row. The `COUNT_COLUMNS` are additive across parts: missing turn numbers, faults,
    illegal role transitions, and cost. ``is_whole`` is true for single-part conversations.

    Rows are ordered by turn (nulls first), then role and text; duplicate rows count individually.
    A null role or text is treated as a single space, and null ids form one conversation. Texts are
    compared in full, whatever their length. Other columns are ignored, and empty input gives empty output.
    """
    if rows_per_part < 1 or parts_per_block < 2:
        raise ValueError(
            "A part needs at least one row, and a block at least two parts."
        )
    string_columns = (
        coalesce(col(name).cast("string"), lit(" ")).alias(name)
        for name in ("role", "text")
    )
    rows = ship_library_to_workers(turns).select(
        "conv_id", col("turn").cast("long"), *string_columns
    )
    long_conversations = materialize(
        rows.groupBy("conv_id").count().where(col("count") > rows_per_part)
    )
    if long_conversations.isEmpty():
        return _repair_parts(_collect_short_conversations(rows), True)
    short_rows, long_rows = (
        salted_lookup(
            rows, long_conversations, ["conv_id"], col("count"), _TURN_FIELDS, how
        )
        for how in ("left_anti", "left_semi")
    )
    parts = _add_boundary_state(
        _split_long_conversations(long_rows, rows_per_part), parts_per_block
    )
    return _repair_parts(_collect_short_conversations(short_rows), True).union(
        _repair_parts(parts, False)
    )


def retained_steps() -> Column:
    """Return a part's ``steps`` without deletions, i.e. the turns of the repaired conversation."""
    return F.filter("steps", lambda step: step["edit"] != auction.DELETE)


def explode_repaired_turns(repaired_parts: DataFrame) -> DataFrame:
    """Explode repaired conversations to one row per turn. Sort by ``part`` and ``place`` to get turn order."""
    turns = repaired_parts.select(
        *_PART_KEYS, posexplode(retained_steps()).alias("place", "step")
    )
    return turns.select(
        *_PART_KEYS, "place", "step.role", "step.text", "step.edit", "step.turn"
    )
