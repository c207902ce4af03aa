"""SQL table functions for trailing window aggregates that split large groups across tasks.

A plain ``OVER (PARTITION BY ...)`` sends a whole group to one task. These functions compute the
same values over slices, without exposing the slicing to the caller::

    SELECT * FROM global_temp.sales
    SELECT shop, day, trailing_price FROM sales_trailing(3) WHERE shop = 17
    SELECT * FROM sales_report()
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallywalk.functions.text import identifier
from tallywalk.operators.slicing import IS_OVERLAP_COL, SLICE_COL, plan_slices

# Frame bounds must be literals, so a window is generated for every size. Spark constant-folds the
# argument and prunes the unused windows. Both subqueries must share an alias, or the sort will not
# recognise that it can reuse the existing partitioning.
FRAME_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {function}(frame_rows INT DEFAULT {max_rows}) RETURNS TABLE RETURN
SELECT {columns}, {chosen}
FROM (SELECT *, {windows} FROM (SELECT {hint} * FROM {slices} series) series) series
WHERE NOT {is_overlap}
{order_by}
"""


def global_view_name(name: str) -> str:
    return identifier("global_temp", name)


def publish(df: DataFrame, name: str) -> str:
    """Create or replace a global temporary view of ``df`` and return its qualified name."""
    df.createOrReplaceGlobalTempView(identifier(name))
    return global_view_name(name)


def _format_identifiers(names: Sequence[str]) -> str:
    return ", ".join(map(identifier, names))


@dataclass(frozen=True)
class FramedView:
    """A global temporary view called ``name``, and two table functions over it.

    Both functions take a frame size from 1 to ``max_rows`` (the default). They return the view's columns
    plus ``measures``, a mapping of names to SQL aggregates, computed over each row's trailing frame within
    its group. ``<name>_trailing`` is unordered, while ``<name>_report`` is sorted by keys and order.
    Each needs a single shuffle and pushes filters on the keys down to the scan.
    """

    name: str
    keys: Sequence[str]
    order: Sequence[str]
    measures: Mapping[str, str]
    max_rows: int = 5

    def __post_init__(self) -> None:
        if self.max_rows < 1 or not self.measures:
            raise ValueError(
                "A framed view needs a measure, and frames of at least one row."
            )

    @property
    def trailing(self) -> str:
        return identifier(f"{self.name}_trailing")

    @property
    def report(self) -> str:
        return identifier(f"{self.name}_report")

    def publish(self, df: DataFrame) -> FramedView:
        """Create or replace the view from ``df`` and call `attach` on its session.

        Split points are computed at publish time, so publish again whenever the data changes.
        """
        view_df = df.sparkSession.table(publish(df, self.name))
        slice_plan = plan_slices(
            view_df, self.keys, self.order, overlap=self.max_rows - 1
        )
        publish(slice_plan.assign_with_overlap(view_df), self._slices)
        return self.attach(df.sparkSession)

    def attach(self, spark: SparkSession) -> FramedView:
        """Register the table functions in a session of the same application. Temporary functions are session-scoped."""
        columns = spark.table(global_view_name(self.name)).columns
        for function_name, is_sorted in ((self.trailing, False), (self.report, True)):
            spark.sql(self._definition(function_name, columns, is_sorted))
        return self

    @property
    def _slices(self) -> str:
        return f"_{self.name}_slices"

    def _definition(
        self, function_name: str, columns: Sequence[str], is_sorted: bool
    ) -> str:
        partition_cols = _format_identifiers([*self.keys, SLICE_COL])
        order_cols = _format_identifiers(self.order)
        sizes = range(1, self.max_rows + 1)
        error_expr = f"raise_error('A frame has 1 to {self.max_rows} rows.')"
        window_exprs, measure_exprs = [], []
        for index, (name, aggregate) in enumerate(self.measures.items()):
            frames = {
                size: f"PARTITION BY {partition_cols} ORDER BY {order_cols} ROWS {size - 1} PRECEDING"
                for size in sizes
            }
            window_exprs += [
                f"{aggregate} OVER ({frame}) AS _measure_{index}_{size}"
                for size, frame in frames.items()
            ]
            cases = " ".join(
                f"WHEN {size} THEN _measure_{index}_{size}" for size in sizes
            )
            measure_exprs.append(
                f"CASE {function_name}.frame_rows {cases} ELSE {error_expr} END AS {identifier(name)}"
            )
        return FRAME_FUNCTION_SQL.format(
            function=function_name,
            max_rows=self.max_rows,
            columns=_format_identifiers(columns),
            chosen=", ".join(measure_exprs),
            windows=", ".join(window_exprs),
            hint=f"/*+ REPARTITION_BY_RANGE({partition_cols}) */" if is_sorted else "",
            slices=global_view_name(self._slices),
            is_overlap=IS_OVERLAP_COL,
            order_by=f"ORDER BY {partition_cols}, {order_cols}" if is_sorted else "",
        )
