"""Trailing sums, updated incrementally from a stream of amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    count,
    desc,
    element_at,
    flatten,
    lit,
    reverse,
    size,
    sort_array,
    struct,
    when,
)

from tallywalk.operators.medians import explode_frame_end_dates
from tallywalk.operators.slicing import (
    needs_explicit_repartition,
    plan_slices,
    spread,
    repartition_for_aggregation,
)
from tallywalk.operators.windows import top_n_per_group
from tallywalk.plans.series.model import (
    AMOUNT_COLUMN,
    DATE_COLUMN,
    WINDOW_SIZE,
    ROW_ORDER,
    SERIES_KEY,
    daily_totals,
    days_late,
    filter_valid_amounts,
)
from tallywalk.sinks.keyed_table import KeyedTable
from tallywalk.sources.tables import SCHEMAS, stream_table
from tallywalk.streaming.upkeep import IncrementalJob, merge_increments
from tallywalk.workspace import new_folder

MAX_DAYS_LATE = 14
WINDOW = ("window_end", *SERIES_KEY)


class LatestSums(IncrementalJob):
    """Maintains each series' latest five rows by date and their sum, regardless of arrival order."""

    @property
    def series(self) -> KeyedTable:
        schema = (
            "func_id int, country_cd int, last_row_id bigint, last_date date, from_date date, n_rows bigint, "
            "trailing_amt double, tail array<struct<year_month: date, row_id: bigint, local_amt: double>>"
        )
        return self.table("series", SERIES_KEY, schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*SERIES_KEY).agg(count("*").alias("n_rows"))
        latest_rows = top_n_per_group(
            batch, SERIES_KEY, [desc(column) for column in ROW_ORDER], WINDOW_SIZE
        )
        batch_tails = latest_rows.select(
            *SERIES_KEY, array(struct(*ROW_ORDER, AMOUNT_COLUMN)).alias("tail")
        )
        partial_states = (
            self.series.matching(counts)
            .select(*SERIES_KEY, "n_rows", "tail")
            .unionByName(counts, allowMissingColumns=True)
            .unionByName(batch_tails, allowMissingColumns=True)
        )
        merged_tail = reverse(
            F.slice(
                sort_array(flatten(collect_list("tail")), asc=False), 1, WINDOW_SIZE
            )
        )
        tail = col("tail")
        amounts = array_compact(col("tail")[AMOUNT_COLUMN])
        derived_columns = {
            "last_row_id": element_at(tail, -1)["row_id"],
            "last_date": element_at(tail, -1)[DATE_COLUMN],
            "from_date": tail[0][DATE_COLUMN],
            "trailing_amt": when(
                size(amounts) > 0, aggregate(amounts, lit(0.0), lambda acc, x: acc + x)
            ),
        }
        updates = partial_states.groupBy(*SERIES_KEY).agg(
            F.sum("n_rows").alias("n_rows"), merged_tail.alias("tail")
        )
        self.series.commit(batch_id, updates.withColumns(derived_columns))

    def result(self) -> DataFrame:
        return self.series.read().drop("tail")


def _batch_totals(amounts: DataFrame, n_rows: int) -> DataFrame:
    """Compute `daily_totals` for about ``n_rows`` rows while bounding the number of rows each task holds.

    Small series have few rows per day, so map-side aggregation would keep most of an input split in memory.
    They are repartitioned first. Large series are aggregated map-side, which reduces them to one row per day.
    """
    if not needs_explicit_repartition(amounts.sparkSession, n_rows):
        return daily_totals(amounts)
    slice_plan = plan_slices(amounts, SERIES_KEY, ROW_ORDER, n_rows=n_rows)
    small_series = repartition_for_aggregation(
        slice_plan.whole_groups(amounts), SERIES_KEY, n_rows
    )
    return daily_totals(small_series).unionByName(
        daily_totals(slice_plan.cut_groups(amounts))
    )


class SlidingSums(IncrementalJob):
    """Maintains five-day sums that slide by one day, excluding rows loaded more than two weeks after their date.

    Lateness is based on each row's own load time rather than a watermark, which would make the
    result depend on batch boundaries and on future-dated rows. Closed windows precede every key
    that a batch looks up, so their files are not read again.
    """

    @property
    def windows(self) -> KeyedTable:
        schema = "func_id int, country_cd int, window_end date, n_rows bigint, trailing_amt double"
        return self.table("windows", WINDOW, schema)

    @property
    def late_rows(self) -> KeyedTable:
        return self.table("late_rows", ["row_id"], SCHEMAS["series_amounts"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_late = days_late() > MAX_DAYS_LATE
        self.late_rows.commit(batch_id, filter_valid_amounts(batch).filter(is_late))
        n_rows = batch.count()
        daily_sums = _batch_totals(batch.filter(~is_late), n_rows).withColumnRenamed(
            "day_amt", "trailing_amt"
        )
        # A series has at most one total per day, which limits skew, so repartition by series before exploding into windows.
        increments = (
            spread(daily_sums, SERIES_KEY, WINDOW_SIZE * n_rows)
            .withColumn("window_end", explode_frame_end_dates(DATE_COLUMN, WINDOW_SIZE))
            .drop(DATE_COLUMN)
        )
        merge_increments(
            self.windows, batch_id, increments, WINDOW_SIZE * n_rows, deal_by=SERIES_KEY
        )

    def result(self) -> DataFrame:
        return self.windows.read()


def stream_latest_trailing_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' latest five-row trailing sum from the amounts stream."""
    return LatestSums(spark, new_folder(spark, "latest_sums")).catch_up(
        stream_table(spark, data_dir, "series_amounts")
    )


def stream_five_day_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-day sliding sums from the amounts stream, excluding rows past the lateness threshold."""
    job = SlidingSums(spark, new_folder(spark, "sliding_sums"))
    return job.catch_up(stream_table(spark, data_dir, "series_amounts"))
