"""Daily totals per series, updated incrementally from a stream of series file lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallywalk.operators.joins import null_safe_join
from tallywalk.plans.series.model import (
    AMOUNT_COLUMN,
    DATE_COLUMN,
    SERIES_DAY_KEY,
    SERIES_KEY,
)
from tallywalk.sinks.keyed_table import KeyedTable
from tallywalk.sources.series_files import LINE_KEY, parse_data_lines
from tallywalk.sources.tables import SCHEMAS, stream_table
from tallywalk.streaming.upkeep import IncrementalJob, merge_increments
from tallywalk.workspace import materialize, new_folder


class DailyTotals(IncrementalJob):
    """Maintains daily totals, deduplicating lines across all batches and quarantining those without a valid date."""

    @property
    def totals(self) -> KeyedTable:
        schema = "func_id int, country_cd int, year_month date, n_rows bigint, n_amounts bigint, day_amt double"
        return self.table("totals", (DATE_COLUMN, *SERIES_KEY), schema)

    @property
    def quarantine(self) -> KeyedTable:
        return self.table("quarantine", LINE_KEY, SCHEMAS["series_lines"])

    @property
    def seen(self) -> KeyedTable:
        return self.table("seen", LINE_KEY, "file_id bigint, line_no int")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        has_date = col(DATE_COLUMN).isNotNull()
        new_lines = null_safe_join(
            parse_data_lines(batch), self.seen.matching(batch), LINE_KEY, "left_anti"
        )
        new_rows = materialize(
            new_lines.withColumn("line", when(~has_date, col("line"))).drop("problem")
        )
        increments = (
            new_rows.filter(has_date)
            .groupBy(*SERIES_DAY_KEY)
            .agg(
                count("*").alias("n_rows"),
                count(AMOUNT_COLUMN).alias("n_amounts"),
                F.sum(AMOUNT_COLUMN).alias("day_amt"),
            )
        )
        self.quarantine.commit(batch_id, new_rows.filter(~has_date))
        merge_increments(self.totals, batch_id, increments, new_rows.count())
        # Commit this last: a replay can only identify the batch's new lines until they are marked as seen.
        self.seen.commit(batch_id, new_rows)

    def result(self) -> DataFrame:
        return self.totals.read()


def stream_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals per series from a stream of series file lines."""
    return DailyTotals(spark, new_folder(spark, "daily_totals")).catch_up(
        stream_table(spark, data_dir, "series_lines")
    )
