"""Read transactions in place as text, load them into a managed table by period, or publish them as text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    length,
    lit,
    nullif,
    when,
)

from tallywalk.operators.windows import top_n_per_group
from tallywalk.sinks.managed import Table, create_scratch_database
from tallywalk.sinks.partitions import PartitionedTables
from tallywalk.sinks.text_tables import publish_text, text_table
from tallywalk.sources.tables import read_table
from tallywalk.sources.transaction_files import (
    CODE_LENGTH,
    FIELD_EXPRESSIONS,
    PERIOD_COLUMN_NAME,
    TRANSACTION_SCHEMA,
    ExternalTransactions,
    with_transaction_fields,
    write_period_folders,
)
from tallywalk.workspace import new_folder

QUARANTINE_SCHEMA = "line_id bigint, line string, problem string"
PERIOD_COLUMN_DDL = f"{PERIOD_COLUMN_NAME} timestamp_ntz"


def problem() -> Column:
    """Return the name of the first invalid field (an unparsable ID, then an overlong code), or null for a valid line."""
    is_code_too_long = length("transaction_cd") > CODE_LENGTH
    return when(col("transaction_id").isNull(), "transaction_id").when(
        is_code_too_long, "transaction_cd"
    )


@dataclass(frozen=True)
class TransactionStore:
    """The tables ``transaction`` and ``transaction_quarantine``, both partitioned by period."""

    spark: SparkSession
    database: str

    @property
    def accepted(self) -> Table:
        return self._by_period("transaction", TRANSACTION_SCHEMA)

    @property
    def rejected(self) -> Table:
        return self._by_period("transaction_quarantine", QUARANTINE_SCHEMA)

    @property
    def periods(self) -> PartitionedTables:
        """Both tables as one unit, in which each period partition is replaced atomically."""
        return PartitionedTables(
            [self.accepted, self.rejected],
            f"{self.accepted.database_folder()}/_periods",
        )

    def load(self, lines: DataFrame) -> None:
        """Overwrite the period partitions present in ``lines`` and leave all others unchanged.

        Even if the load is interrupted, a period's accepted and rejected lines come from the same batch.
        """
        parsed_df = with_transaction_fields(
            lines.hint("rebalance", PERIOD_COLUMN_NAME)
        ).withColumn("problem", problem())
        target_table = when(col("problem").isNull(), self.accepted.name).otherwise(
            self.rejected.name
        )
        self.periods.replace_partitions(parsed_df, target_table)

    def summary(self) -> DataFrame:
        """Return the accepted row counts, ID statistics and rejected line count for each period."""
        transaction_id = col("transaction_id")
        combined_df = self.accepted.read().unionByName(
            self.rejected.read(), allowMissingColumns=True
        )
        return combined_df.groupBy(PERIOD_COLUMN_NAME).agg(
            count(transaction_id).alias("n_rows"),
            count_distinct(transaction_id).alias("n_ids"),
            count_if(transaction_id.isNotNull() & col("transaction_cd").isNull()).alias(
                "n_without_code"
            ),
            F.min(transaction_id).alias("min_id"),
            F.max(transaction_id).alias("max_id"),
            count("line_id").alias("n_rejected"),
        )

    def _by_period(self, name: str, schema: str) -> Table:
        return Table(
            self.spark,
            self.database,
            name,
            f"{schema}, {PERIOD_COLUMN_DDL}",
            [PERIOD_COLUMN_NAME],
        )


def transaction_text_table(
    spark: SparkSession, database: str, name: str, folder: str
) -> Table:
    """Return the definition of a tab-delimited external table with the four typed fields, partitioned by period."""
    return text_table(
        spark,
        database,
        name,
        f"{TRANSACTION_SCHEMA}, {PERIOD_COLUMN_DDL}",
        [PERIOD_COLUMN_NAME],
        folder,
    )


def get_latest_transactions(lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines by ID, keeping the last line received in the latest period. Empty fields become null.

    Each task keeps only its local latest line per ID, so a hot key does not cause skew.
    """
    valid_df = with_transaction_fields(lines).filter(problem().isNull())
    latest_df = top_n_per_group(
        valid_df,
        ["transaction_id"],
        [desc_nulls_last(PERIOD_COLUMN_NAME), desc("line_id")],
        1,
    )
    key_col, *string_cols = FIELD_EXPRESSIONS
    return latest_df.select(
        key_col,
        *(nullif(name, lit("")).alias(name) for name in string_cols),
        PERIOD_COLUMN_NAME,
    )


def publish_transactions(
    lines: DataFrame, database: str, name: str, folder: str
) -> Table:
    """Atomically overwrite a `transaction_text_table` with the latest record of each transaction.

    Existing records in all periods are replaced, but remain readable if the write fails. The table's
    location points to the newest version in ``folder``. Dropping the table does not delete the files.
    """
    return publish_text(
        transaction_text_table(lines.sparkSession, database, name, folder),
        get_latest_transactions(lines),
    )


def read_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_lines")


def land_as_text(lines: DataFrame) -> ExternalTransactions:
    """Write raw lines to a new directory in the shared folder, partitioned by period."""
    spark = lines.sparkSession
    folder = new_folder(spark, "transaction_text")
    write_period_folders(lines, folder)
    return ExternalTransactions(
        spark, create_scratch_database(spark, "landing"), "transaction_text", folder
    )


def transactions_external_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw lines as text, register an external table over them and read it with typed columns."""
    return land_as_text(read_transaction_lines(spark, data_dir)).declare()


def transactions_partitioned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all periods, reload the latest one to simulate a correction, and summarize each period."""
    lines = read_transaction_lines(spark, data_dir)
    store = TransactionStore(spark, create_scratch_database(spark, "landing"))
    store.load(lines)
    latest_period = lines.agg(F.max(PERIOD_COLUMN_NAME).cast("string")).first()[0]
    store.load(
        lines.filter(
            col(PERIOD_COLUMN_NAME).eqNullSafe(lit(latest_period).cast("timestamp_ntz"))
        )
    )
    return store.summary()


def transactions_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest record of each transaction as a typed external text table, and read it back by name."""
    lines = read_transaction_lines(spark, data_dir)
    folder = new_folder(spark, "published")
    return publish_transactions(
        lines, create_scratch_database(spark, "published"), "transaction_latest", folder
    ).read()
