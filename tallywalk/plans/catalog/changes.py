"""Detect schema and table changes between consecutive crawls.

Each table is compared with its earlier records using a window whose partitions have one row per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    lit,
    map_from_arrays,
    map_zip_with,
    size,
    struct,
    transform,
    when,
)

from tallywalk.functions.text import fingerprint
from tallywalk.plans.catalog.descriptions import (
    parse_descriptions,
    detail_value,
    detail_or_missing,
    deduplicate_columns_by_name,
    section_size,
    read_descriptions,
)
from tallywalk.plans.catalog.inventory import ATTRIBUTE_LABELS, build_table_records
from tallywalk.sources.crawls import (
    DATABASE_KEY,
    NEXT_RUN,
    PREVIOUS_RUN,
    RUN,
    TABLE_KEY,
    Crawls,
    with_neighbouring_runs,
)

ADJACENT_RUN_COLUMNS = {-1: PREVIOUS_RUN, 1: NEXT_RUN}


def value_in_adjacent_run(value: Column, offset: int) -> Column:
    """Return the table's ``value`` in the previous (-1) or next (1) run, or null if the table is absent from it.

    Requires the columns added by `with_neighbouring_runs`.
    """
    history_window = Window.partitionBy("owner", "table_name").orderBy(RUN)
    is_adjacent = lead(RUN, offset).over(history_window) == col(
        ADJACENT_RUN_COLUMNS[offset]
    )
    return when(is_adjacent, lead(value, offset).over(history_window))


def _table_presence_flags() -> dict[str, Column]:
    """Return ``is_new`` and ``is_gone``, true when the previous or next run, respectively, exists but lacks the table."""
    return {
        name: col(ADJACENT_RUN_COLUMNS[offset]).isNotNull()
        & value_in_adjacent_run(col(RUN), offset).isNull()
        for name, offset in (("is_new", -1), ("is_gone", 1))
    }


def detect_column_drift(descriptions_df: DataFrame) -> DataFrame:
    """Find added and dropped columns, and type or comment changes, in tables that have columns in both runs."""
    before = col("before")
    after = col("after")
    old_column = col("sides.old")
    new_column = col("sides.new")
    column_definitions = transform(
        deduplicate_columns_by_name(), lambda line: line.dropFields("pos")
    )
    changed_df = (
        parse_descriptions(descriptions_df, comments=True)
        .select(*TABLE_KEY, column_definitions.alias("after"))
        .transform(with_neighbouring_runs, descriptions_df)
        .withColumn("before", value_in_adjacent_run(after, -1))
        .filter((size(before) > 0) & (size(after) > 0) & (before != after))
    )

    def index_by_name(columns: Column) -> Column:
        return map_from_arrays(columns["col_name"], columns)

    column_pairs = map_zip_with(
        index_by_name(before),
        index_by_name(after),
        lambda _, old, new: struct(old.alias("old"), new.alias("new")),
    )
    change_type = (
        when(old_column.isNull(), "added")
        .when(new_column.isNull(), "dropped")
        .when(old_column["data_type"] != new_column["data_type"], "retyped")
        .otherwise("recommented")
    )
    return (
        changed_df.select(
            *TABLE_KEY, explode(column_pairs).alias("column_name", "sides")
        )
        .filter(~old_column.eqNullSafe(new_column))
        .withColumns(
            {
                "change": change_type,
                "old_type": old_column["data_type"],
                "new_type": new_column["data_type"],
            }
        )
        .select(*TABLE_KEY, "column_name", "change", "old_type", "new_type")
    )


def detect_table_changes(crawls: Crawls) -> DataFrame:
    """Find created and dropped tables, and attribute changes, in databases crawled by both runs."""
    labels = list(ATTRIBUTE_LABELS.values())
    before = col("before")
    after = col("after")
    null_string = lit(None).cast("string")
    attribute_values = when(
        section_size("details") > 0, array(*map(detail_or_missing, labels))
    )
    tables_df = (
        build_table_records(crawls.visited_tables(), crawls.table_descriptions)
        .select(*TABLE_KEY, attribute_values.alias("after"))
        .transform(with_neighbouring_runs, crawls.db_listing)
        .withColumns(
            _table_presence_flags() | {"before": value_in_adjacent_run(after, -1)}
        )
    )

    def build_event(
        condition: Column,
        change_type: str,
        old_value: Column = null_string,
        new_value: Column = null_string,
    ) -> Column:
        return when(
            condition,
            struct(
                lit(change_type).alias("change"),
                old_value.alias("old_value"),
                new_value.alias("new_value"),
            ),
        )

    events = array(
        build_event(col("is_new"), "created"),
        build_event(col("is_gone"), "dropped"),
        *(
            build_event(before[i] != after[i], label, before[i], after[i])
            for i, label in enumerate(labels)
        ),
    )
    other_run = when(col("change") == "dropped", col(NEXT_RUN)).otherwise(
        col(PREVIOUS_RUN)
    )
    return (
        tables_df.select(
            *TABLE_KEY, PREVIOUS_RUN, NEXT_RUN, inline(array_compact(events))
        )
        .withColumn("other_run", other_run)
        .join(
            crawls.db_listing.withColumnRenamed(RUN, "other_run"),
            ["other_run", "owner"],
            "left_semi",
        )
        .select(
            greatest(RUN, "other_run").alias(RUN),
            "owner",
            "table_name",
            "change",
            "old_value",
            "new_value",
        )
    )


def find_renames(descriptions_df: DataFrame) -> DataFrame:
    """Pair dropped and new tables that match one-to-one on database, creation time and columns."""
    created_time = detail_value("Created Time")
    signature = fingerprint(
        created_time.alias("created"), col("columns.col_name"), col("columns.data_type")
    )
    table_name = col("table_name")
    is_added = col("came")
    return (
        parse_descriptions(descriptions_df)
        .withColumn("n_columns", section_size("columns"))
        .withColumn(
            "signature",
            when(created_time.isNotNull() & (col("n_columns") > 0), signature),
        )
        .transform(with_neighbouring_runs, descriptions_df)
        .withColumns(_table_presence_flags())
        .withColumn(
            "came",
            explode(array(when(col("is_new"), True), when(col("is_gone"), False))),
        )
        .filter(is_added.isNotNull() & col("signature").isNotNull())
        .withColumn(RUN, when(is_added, col(RUN)).otherwise(col(NEXT_RUN)))
        .groupBy(*DATABASE_KEY, "signature", "n_columns")
        .agg(
            F.max(when(~is_added, table_name)).alias("old_name"),
            F.max(when(is_added, table_name)).alias("new_name"),
            ((count_if(is_added) == 1) & (count_if(~is_added) == 1)).alias("is_unique"),
        )
        .filter("is_unique")
        .select(*DATABASE_KEY, "old_name", "new_name", "n_columns")
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column changes between consecutive crawls."""
    return detect_column_drift(read_descriptions(spark, data_dir))


def table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tables created, dropped, moved or reformatted between consecutive crawls."""
    return detect_table_changes(Crawls.read(spark, data_dir))


def renamed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report renamed tables, which appear as a drop and a create between consecutive crawls."""
    return find_renames(read_descriptions(spark, data_dir))
