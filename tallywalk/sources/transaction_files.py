"""Tab-separated transaction files, partitioned by reporting period, with no header or quoting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallywalk.functions.text import identifier
from tallywalk.sinks.managed import Table

PERIOD_COLUMN_NAME = "reporting_dt"
CODE_LENGTH = 50
TRANSACTION_SCHEMA = f"transaction_id int, transaction_name string, transaction_desc string, transaction_cd varchar({CODE_LENGTH})"

# Fields are parsed by position. \N and missing fields become null; extra fields are ignored.
_FIELD_EXPR_TEMPLATE = r"nullif(get(split(line, '\t'), {}), r'\N')"
FIELD_EXPRESSIONS = {
    "transaction_id": rf"try_cast(regexp_extract({_FIELD_EXPR_TEMPLATE.format(0)}, r'\A[+-]?[0-9]+\z', 0) AS INT)",
    "transaction_name": _FIELD_EXPR_TEMPLATE.format(1),
    "transaction_desc": _FIELD_EXPR_TEMPLATE.format(2),
    "transaction_cd": _FIELD_EXPR_TEMPLATE.format(3),
}


def with_transaction_fields(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into typed columns. The ID is null unless the entire field is a valid 32-bit integer."""
    return lines.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in FIELD_EXPRESSIONS.items())
    )


def write_period_folders(lines: DataFrame, output_dir: str) -> None:
    """Append lines to their period partitions. Large partitions are written by multiple tasks."""
    lines.select("line", PERIOD_COLUMN_NAME).hint(
        "rebalance", PERIOD_COLUMN_NAME
    ).write.partitionBy(PERIOD_COLUMN_NAME).mode("append").text(output_dir)


@dataclass(frozen=True)
class ExternalTransactions:
    """Exposes every line of the files under ``folder`` as a row of the typed view ``name``, partitioned by period.

    A plain `text_table` skips blank lines and cannot distinguish empty fields from nulls. The
    external table ``<name>_lines`` therefore holds raw lines, and ``name`` is a view that
    splits them on tabs. Filters on the period still benefit from partition pruning.
    """

    spark: SparkSession
    database: str
    name: str
    folder: str

    @property
    def lines(self) -> Table:
        return Table(
            self.spark,
            self.database,
            f"{self.name}_lines",
            f"line string, {PERIOD_COLUMN_NAME} timestamp_ntz",
            partition_by=[PERIOD_COLUMN_NAME],
            provider="text",
            options={"lineSep": "\n"},
            location=self.folder,
        )

    def declare(self) -> DataFrame:
        """Create the external table if needed, recover its partitions, and create and return the typed view."""
        table_name = self.lines.create().full_name
        view_name = identifier(self.database, self.name)
        self.spark.catalog.recoverPartitions(table_name)
        field_exprs = FIELD_EXPRESSIONS | {
            "transaction_cd": f"left({FIELD_EXPRESSIONS['transaction_cd']}, {CODE_LENGTH})"
        }
        columns = ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {columns}, {PERIOD_COLUMN_NAME} FROM {table_name}"
        )
        return self.spark.table(view_name)

    def drop(self) -> None:
        """Drop the view and the external table without deleting the data files."""
        self.spark.sql(f"DROP VIEW IF EXISTS {identifier(self.database, self.name)}")
        self.lines.drop()
