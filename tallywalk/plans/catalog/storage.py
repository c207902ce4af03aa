"""Table storage reports: sizes, formats, properties, partitioning and locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    grouping,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    rtrim,
    sequence,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from tallywalk.operators.joins import null_safe_join, tiled_join
from tallywalk.operators.windows import top_n_per_group
from tallywalk.plans.catalog.changes import value_in_adjacent_run
from tallywalk.plans.catalog.descriptions import (
    MISSING_PLACEHOLDER,
    parse_descriptions,
    parse_description_details,
    detail_value,
    detail_or_missing,
    is_view,
    section_size,
    read_descriptions,
)
from tallywalk.sources.crawls import (
    DATABASE_KEY,
    RUN,
    TABLE_KEY,
    with_neighbouring_runs,
    table_id,
    with_run_total,
)
from tallywalk.workspace import materialize

PROPERTY_LABELS = ("Table Properties", "Storage Properties")
PROPERTY_KEY_PATTERN = "[A-Za-z0-9._-]+"
SIZE_PATTERN = r"\A([0-9]{1,18}) bytes"
ROW_COUNT_PATTERN = r"\A[0-9]{1,18} bytes, ([0-9]{1,18}) rows\z"


def _extract_statistic(pattern: str) -> Column:
    return regexp_extract(detail_value("Statistics"), pattern, 1).try_cast("long")


def rank_by_size(descriptions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` largest tables per database and run, with their growth since the previous run."""
    size = F.col("size_bytes")
    table_sizes = (
        parse_description_details(descriptions, "Statistics")
        .select(
            *TABLE_KEY,
            _extract_statistic(SIZE_PATTERN).alias("size_bytes"),
            _extract_statistic(ROW_COUNT_PATTERN).alias("n_rows"),
        )
        .filter(size.isNotNull())
        .transform(with_neighbouring_runs, descriptions)
        .withColumn("growth_bytes", size - value_in_adjacent_run(size, -1))
    )
    ranked = top_n_per_group(
        table_sizes, DATABASE_KEY, [size.desc(), "table_name"], top_n
    )
    return ranked.select(
        *DATABASE_KEY, "place", "table_name", "size_bytes", "n_rows", "growth_bytes"
    )


def summarize_formats(descriptions: DataFrame) -> DataFrame:
    """Aggregate table counts and recorded bytes by type and provider, with subtotals per database and per run."""
    format_key = (*DATABASE_KEY, "table_type", "provider")
    tables = (
        parse_descriptions(descriptions)
        .filter(section_size("details") > 0)
        .select(
            *DATABASE_KEY,
            detail_or_missing("Type").alias("table_type"),
            coalesce(lower(detail_value("Provider")), lit(MISSING_PLACEHOLDER)).alias(
                "provider"
            ),
            _extract_statistic(SIZE_PATTERN).cast("decimal(38, 0)").alias("size"),
        )
    )
    level = (
        when(grouping("owner") == 1, "run")
        .when(grouping("provider") == 1, "database")
        .otherwise("format")
    )
    totals = tables.groupingSets([format_key, DATABASE_KEY, [RUN]], *format_key).agg(
        level.alias("level"),
        count("*").alias("n_tables"),
        count("size").alias("n_sized"),
        coalesce(F.sum("size"), lit(0)).alias("total_bytes"),
    )
    return totals.select("level", *format_key, "n_tables", "n_sized", "total_bytes")


def explode_properties(descriptions: DataFrame) -> DataFrame:
    """Explode ``[k=v, k=v]`` property lists into rows. Values are unquoted, so only ``, key=`` acts as a delimiter."""
    text, pair = F.col("text"), F.col("piece")
    text_by_label = create_map(
        *(
            part
            for label in PROPERTY_LABELS
            for part in (lit(label), detail_value(label))
        )
    )
    tokens = split(
        substring(text, 2, length(text) - 2), f", (?={PROPERTY_KEY_PATTERN}=)"
    )
    pairs = F.filter(tokens, lambda token: token.rlike(rf"\A{PROPERTY_KEY_PATTERN}="))
    return (
        parse_description_details(descriptions, *PROPERTY_LABELS)
        .select(*TABLE_KEY, explode(text_by_label).alias("source", "text"))
        .filter(text.startswith("[") & text.endswith("]"))
        .select(*TABLE_KEY, "source", posexplode(pairs).alias("index", "piece"))
        .select(
            *TABLE_KEY,
            "source",
            (F.col("index") + 1).alias("seq"),
            substring_index(pair, "=", 1).alias("property"),
            split(pair, "=", 2)[1].alias("value"),
        )
    )


def count_partition_layouts(descriptions: DataFrame) -> DataFrame:
    """Count the tables and databases that use each ordered list of partition columns, per run."""
    partition_cols = transform(
        "partitions",
        lambda col: concat_ws(" ", lower(col["col_name"]), col["data_type"]),
    )
    layouts = (
        parse_descriptions(descriptions)
        .filter((section_size("columns") > 0) & ~is_view())
        .groupBy(RUN, array_join(partition_cols, ", ").alias("layout"))
        .agg(count("*").alias("n_tables"), count_distinct("owner").alias("n_databases"))
    )
    return (
        with_run_total(layouts, "n_tables")
        .withColumn("share", F.col("n_tables") / F.col("n_total"))
        .drop("n_total")
    )


def _table_paths(descriptions: DataFrame) -> DataFrame:
    """Return each ``table`` that has a location, with the location as ``path``, stripped of trailing slashes."""
    path = rtrim(detail_value("Location"), lit("/")).alias("path")
    paths = parse_description_details(descriptions, "Location").select(
        RUN, table_id().alias("table"), path
    )
    return paths.filter(F.col("path") != "")


def _explode_ancestor_paths() -> Column:
    """Explode ``path`` into one row for the path itself and one for each ancestor directory."""
    path, slash = F.col("path"), lit("/")
    depths = sequence(lit(1), regexp_count(path, slash) + 1)
    return explode(
        transform(
            depths, lambda depth: call_function("substring_index", path, slash, depth)
        )
    )


def find_location_overlaps(descriptions: DataFrame) -> DataFrame:
    """Find pairs of tables whose locations are identical or nested.

    Each table is joined on its few ancestor paths, so only actual overlaps are generated. A location
    shared by n tables yields n(n-1)/2 pairs; `find_folders_at_risk` returns a single row instead.
    """
    paths = materialize(_table_paths(descriptions))
    join_keys = [RUN, "outer_path"]
    outer = paths.toDF(RUN, "outer", "outer_path")
    inner = paths.withColumnRenamed("table", "inner").withColumn(
        "outer_path", _explode_ancestor_paths()
    )
    inner = materialize(
        null_safe_join(
            inner, outer.select(*join_keys).distinct(), join_keys, "left_semi"
        )
    )
    is_same_path = F.col("path") == F.col("outer_path")
    return (
        tiled_join(outer, inner, join_keys)
        .filter(~is_same_path | (F.col("outer") < F.col("inner")))
        .select(
            RUN,
            "outer.*",
            "inner.*",
            when(is_same_path, "same").otherwise("inside"),
            "outer_path",
        )
        .toDF(
            RUN,
            "outer_owner",
            "outer_table",
            "inner_owner",
            "inner_table",
            "relation",
            "outer_path",
        )
    )


def find_folders_at_risk(descriptions: DataFrame) -> DataFrame:
    """Find table locations that also contain other tables' data, with counts of the tables at and under each."""
    is_same_path = F.col("path") == F.col("folder")
    first_table = F.min(when(is_same_path, F.col("table")))
    return (
        _table_paths(descriptions)
        .withColumn("folder", _explode_ancestor_paths())
        .groupBy(RUN, "folder")
        .agg(
            first_table["owner"].alias("owner"),
            first_table["table_name"].alias("table_name"),
            count_if(is_same_path).alias("n_sharing"),
            count_if(~is_same_path).alias("n_inside"),
        )
        .filter((F.col("n_sharing") > 0) & (F.col("n_sharing") + F.col("n_inside") > 1))
    )


def largest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest tables per database and crawl."""
    return rank_by_size(read_descriptions(spark, data_dir))


def storage_format_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table count and total bytes for each storage format."""
    return summarize_formats(read_descriptions(spark, data_dir))


def table_property_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table and storage properties as one row per key-value pair."""
    return explode_properties(read_descriptions(spark, data_dir))


def partition_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partitioning schemes in use, with their usage counts."""
    return count_partition_layouts(read_descriptions(spark, data_dir))


def overlapping_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of tables where dropping one would delete the other's data."""
    return find_location_overlaps(read_descriptions(spark, data_dir))


def folders_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per table location whose removal would delete other tables' data."""
    return find_folders_at_risk(read_descriptions(spark, data_dir))
