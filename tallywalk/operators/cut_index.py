"""A B-tree-style index for counting the cut points at or before each row's position, for any number of cuts.

Cuts are stored in fixed-size pages. The last cut of each full page is copied to the level above,
until a level fits in a single root page. Only the root is collected to the driver. Each row
binary-searches the root, joins to the child page it points to, and repeats down to the leaf level.
Two levels cover four million cuts. Lower levels are shuffled instead of broadcast once they are too large.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    get,
    inline,
    lit,
    sort_array,
    when,
)

from tallywalk.operators.joins import salted_lookup
from tallywalk.workspace import materialize

CUTS_PASSED_COL = "_passed"
NEXT_CUT_COL = "_next_cut"

CUTS_PER_PAGE = 2_048


def _collect_page() -> Column:
    return sort_array(collect_list("cut")).alias("_page")


def _bisect(df: DataFrame, page: Column, size: int) -> DataFrame:
    """Binary-search ``page`` and add ``_on_page``, the number of its cuts at or before ``_position``.

    Each step is a separate projection, which whole-stage codegen fuses into the scan loop.
    """
    df = df.withColumn("_on_page", lit(0))
    for bit in reversed(range(size.bit_length())):
        candidate_count = col("_on_page") + 2**bit
        is_passed = get(page, candidate_count - 1)["start"] <= col("_position")
        df = df.withColumn(
            "_on_page", when(is_passed, candidate_count).otherwise(col("_on_page"))
        )
    return df


@dataclass(frozen=True)
class CutIndex:
    """A paged index over cuts, which are structs whose first field, ``start``, is a unique sort key.

    ``root`` is a single row holding a page of ``root_size`` cuts. ``levels`` are the page tables
    below it, ordered top-down, and are absent if all cuts fit in the root.
    """

    n_cuts: int
    page_size: int
    root: DataFrame
    root_size: int
    levels: tuple[DataFrame, ...] = ()

    @classmethod
    def on_one_page(
        cls, cuts: DataFrame, page_size: int = CUTS_PER_PAGE
    ) -> CutIndex | None:
        """Index the ``cut`` column in a single Spark action, or return None if the cuts exceed one page."""
        page = cuts.orderBy("cut").limit(page_size + 1).agg(_collect_page())
        page_table = page.toArrow()
        size = len(page_table["_page"][0])
        if size > page_size:
            return None
        return cls(
            size,
            page_size,
            cuts.sparkSession.createDataFrame(page_table, page.schema),
            size,
        )

    @classmethod
    def build(
        cls, cuts: DataFrame, n_rows: int, page_size: int = CUTS_PER_PAGE
    ) -> CutIndex:
        """Build an index for about ``n_rows`` lookups. ``cuts`` must be materialized and have a 1-based ``cut_no``."""
        if page_size < 2:
            raise ValueError("A page must hold at least two cuts.")
        n_cuts = level_size = cuts.count()
        levels, cut_no = [], col("cut_no")
        while level_size > page_size:
            level_size //= page_size
            pages = cuts.groupBy(
                floor((cut_no - 1) / page_size).cast("int").alias(CUTS_PASSED_COL)
            ).agg(_collect_page())
            levels.insert(
                0,
                materialize(pages.withColumn("_page_rows", lit(n_rows // level_size))),
            )
            cuts = cuts.filter(cut_no % page_size == 0).withColumn(
                "cut_no", floor(cut_no / page_size)
            )
        return cls(
            n_cuts,
            page_size,
            cls.on_one_page(cuts, page_size).root,
            level_size,
            tuple(levels),
        )

    def cuts(self) -> DataFrame:
        """Return one row per cut, with its struct fields as columns."""
        return (self.levels[-1] if self.levels else self.root).select(inline("_page"))

    def search(self, df: DataFrame, position: Column) -> DataFrame:
        """Add `CUTS_PASSED_COL`, the number of cuts starting at or before ``position``, and `NEXT_CUT_COL`, if any.

        Pass the result through a generator expression such as ``explode``. Filters on its output cannot
        be pushed below it, which stops predicate pushdown from inlining the search steps into each other.
        """
        page = self.root.scalar()
        df = _bisect(
            df.withColumn("_position", position), page, self.root_size
        ).withColumn(CUTS_PASSED_COL, col("_on_page"))
        for pages in self.levels:
            page = col("_page")
            df = salted_lookup(
                df.drop("_page"),
                pages,
                [CUTS_PASSED_COL],
                col("_page_rows"),
                ["_position"],
                "left",
            )
            df = _bisect(df.drop("_page_rows"), page, self.page_size)
            df = df.withColumn(
                CUTS_PASSED_COL, col(CUTS_PASSED_COL) * self.page_size + col("_on_page")
            )
        return df.withColumn(NEXT_CUT_COL, get(page, col("_on_page"))).drop(
            "_position", "_page", "_on_page"
        )
