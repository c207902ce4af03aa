"""Catalog crawls: stored metadata snapshots, each identified by its run's start timestamp."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lag,
    lead,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
)

from tallywalk.operators.joins import broadcast_if_small
from tallywalk.sources.tables import read_table, table_path
from tallywalk.workspace import materialize, new_folder, pages

RUN = "run_ms"
PREVIOUS_RUN = "previous_run_ms"
NEXT_RUN = "next_run_ms"
DATABASE_KEY = (RUN, "owner")
TABLE_KEY = (*DATABASE_KEY, "table_name")

CRAWL_TABLES = ("db_listing", "table_listing", "column_listing", "table_descriptions")

# Sentinel value that disables a filter.
NO_FILTER = "N.A."


@dataclass(frozen=True)
class TableSelection:
    """Filters the tables to inventory by ``database`` and by comma-separated first characters of table names.

    Both use exact matching, so a full table name in ``initials`` matches nothing.
    """

    database: str | None = None
    initials: str | None = None

    def keeps_database(self) -> Column:
        return (
            lit(True)
            if self.database in (None, NO_FILTER)
            else col("owner") == self.database
        )

    def keeps_table(self) -> Column:
        initials = (NO_FILTER if self.initials is None else self.initials).split(",")
        if initials[0] == NO_FILTER:
            return lit(True)
        return substring("table_name", 1, 1).isin(
            [initial for initial in initials if initial]
        )


@dataclass(frozen=True)
class Crawls:
    """One or more crawls. ``owner`` is the database name, and retried commands may produce duplicate rows.

    ``load`` returns one of the `CRAWL_TABLES` by name. Tables are loaded lazily, so a job requires
    only the ones it reads.
    """

    load: Callable[[str], DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Crawls:
        return cls(cache(partial(read_table, spark, data_dir)))

    @property
    def db_listing(self) -> DataFrame:
        return self.load("db_listing")

    @property
    def table_listing(self) -> DataFrame:
        return self.load("table_listing")

    @property
    def column_listing(self) -> DataFrame:
        return self.load("column_listing")

    @property
    def table_descriptions(self) -> DataFrame:
        return self.load("table_descriptions")

    def append_to(self, data_dir: str) -> None:
        """Append these crawls to ``data_dir``. The database listing is written last, as it makes a run visible."""
        for name in reversed(CRAWL_TABLES):
            self.load(name).write.parquet(table_path(data_dir, name), mode="append")

    def of_run(self, run_ms: int) -> Crawls:
        return Crawls(lambda name: self.load(name).filter(col(RUN) == run_ms))

    def selected(self, selection: TableSelection) -> Crawls:
        """Filter the crawls to the selected tables. The predicates are pushed down to the scans."""

        def load_filtered(name: str) -> DataFrame:
            df = self.load(name).filter(selection.keeps_database())
            return df if name == "db_listing" else df.filter(selection.keeps_table())

        return Crawls(load_filtered)

    def databases(self) -> DataFrame:
        """Return the distinct databases crawled in each run."""
        return self.db_listing.select(*DATABASE_KEY).distinct()

    def listed_tables(self) -> DataFrame:
        """Return each run's tables and persistent views, excluding temporary views (which have an empty owner)."""
        return (
            self.table_listing.filter(col("owner") != "").select(*TABLE_KEY).distinct()
        )

    def listed_names(self) -> DataFrame:
        """Return each table's ordered column ``names`` and an ``is_repeated`` flag for duplicate listing rows."""
        distinct_columns = collect_set(struct("pos", "col_name"))
        return self.column_listing.groupBy(*TABLE_KEY).agg(
            sort_array(distinct_columns)["col_name"].alias("names"),
            (count("*") > size(distinct_columns)).alias("is_repeated"),
        )

    def listed_columns(self) -> DataFrame:
        """Return the deduplicated column listing with a consecutive, 1-based ``column_order_id`` per table."""
        columns_df = self.listed_names().select(
            *TABLE_KEY, posexplode("names").alias("index", "col_name")
        )
        return columns_df.select(
            *TABLE_KEY, "col_name", (col("index") + 1).alias("column_order_id")
        )

    def visited_tables(self) -> DataFrame:
        """Return the listed tables whose database was crawled in the same run."""
        return self.listed_tables().join(
            self.db_listing, list(DATABASE_KEY), "left_semi"
        )


def table_id() -> Column:
    """Return a struct of database and table name, which sorts by database first."""
    return struct("owner", "table_name")


def join_by_table(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    keys: Sequence[str] = TABLE_KEY,
) -> DataFrame:
    """Sort-merge join two DataFrames that both scale with the size of the catalog.

    Crawl data compresses so well that Spark's file-size estimates would otherwise broadcast millions of rows.
    """
    return left.join(right.hint("merge"), list(keys), how)


def with_run_total(counts_df: DataFrame, column: str) -> DataFrame:
    """Add ``n_total``, the per-run sum of ``column``, without shuffling an entire run into one partition."""
    counts_df = materialize(counts_df)
    totals_df = materialize(counts_df.groupBy(RUN).agg(F.sum(column).alias("n_total")))
    return counts_df.join(broadcast_if_small(totals_df), RUN)


def iter_run_timestamps(df: DataFrame) -> Iterator[int]:
    """Iterate over the run timestamps in ``df``, oldest first, fetching one page at a time."""
    return chain.from_iterable(pages(df.select(RUN)))


def with_neighbouring_runs(df: DataFrame, crawled: DataFrame) -> DataFrame:
    """Add `PREVIOUS_RUN` and `NEXT_RUN` based on the runs in ``crawled``, or null where there is no such run."""
    run_window = Window.orderBy(RUN)
    adjacent_run_columns = {
        PREVIOUS_RUN: lag(RUN).over(run_window),
        NEXT_RUN: lead(RUN).over(run_window),
    }
    runs_df = materialize(
        crawled.select(RUN).distinct().withColumns(adjacent_run_columns)
    )
    return df.join(broadcast_if_small(runs_df), RUN, "left")


def materialize_by_run(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` in a new ``folder``, partitioned by run so single-run reads benefit from partition pruning."""
    folder = folder or new_folder(df.sparkSession, "runs")
    df.write.partitionBy(RUN).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)
