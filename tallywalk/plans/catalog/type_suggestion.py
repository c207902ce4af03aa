"""Learn a catalog's naming conventions and predict a column's type from its name.

Each name yields several features: the full name, its last two words, its last word, and an empty
baseline feature that matches any name. The model stores the most frequent type family per feature,
and a column is assigned the family of its highest-confidence feature. The model is a DataFrame, so
it scales with the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract,
    struct,
    substring_index,
)

from tallywalk.operators.joins import null_safe_join
from tallywalk.plans.catalog.descriptions import (
    explode_columns,
    parse_descriptions,
    deduplicate_columns_by_name,
    read_descriptions,
)
from tallywalk.plans.catalog.history import COLUMN_KEY
from tallywalk.sources.crawls import RUN
from tallywalk.workspace import materialize

# Pseudocount of counterexamples added to each feature, which lowers the confidence of rare features.
CONFIDENCE_SMOOTHING = 1
BASELINE_FEATURE = ""


def _explode_features(*extra_features: Column) -> Column:
    name = lower("column_name")
    suffixes = (
        concat(lit(f"{n_words}:"), substring_index(name, "_", -n_words))
        for n_words in (1, 2)
    )
    return explode(array(concat(lit("name:"), name), *suffixes, *extra_features))


def fit_type_model(columns: DataFrame) -> DataFrame:
    """Compute the most frequent type family in ``columns`` and its ``confidence`` for each feature (``clue``)."""
    most_frequent = F.min(struct((-col("count")).alias("negated"), "actual_family"))
    return (
        columns.select(
            _explode_features(lit(BASELINE_FEATURE)).alias("clue"), "actual_family"
        )
        .groupBy("clue", "actual_family")
        .count()
        .groupBy("clue")
        .agg(
            most_frequent["actual_family"].alias("suggested_family"),
            (-most_frequent["negated"] / (F.sum("count") + CONFIDENCE_SMOOTHING)).alias(
                "confidence"
            ),
        )
    )


def suggest_type_families(columns: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``suggested_family`` and ``confidence`` to distinct rows that have a ``column_name``.

    The baseline feature matches every row, so it is fetched with a scalar subquery instead of being
    used as a join key. ``model`` is read twice.
    """
    prediction = struct("confidence", "suggested_family")
    baseline = (
        model.filter(col("clue") == BASELINE_FEATURE).agg(F.max(prediction)).scalar()
    )
    best = greatest("best", baseline)
    return (
        null_safe_join(
            columns.withColumn("clue", _explode_features()), model, ["clue"], "left"
        )
        .groupBy(*columns.columns)
        .agg(F.max(prediction).alias("best"))
        .withColumns(
            {
                "suggested_family": best["suggested_family"],
                "confidence": best["confidence"],
            }
        )
        .drop("best")
        .fillna(0.0, "confidence")
    )


def find_first_appearances(descriptions: DataFrame) -> DataFrame:
    """Return each column with the run in which it first appeared and its type family in that run."""
    family = regexp_extract("data_type", r"\A[^(<]*", 0)
    first_seen = F.min(struct(RUN, family.alias("family")))
    return (
        explode_columns(
            parse_descriptions(descriptions).withColumn(
                "columns", deduplicate_columns_by_name()
            )
        )
        .withColumnRenamed("col_name", "column_name")
        .groupBy(*COLUMN_KEY)
        .agg(first_seen[RUN].alias(RUN), first_seen["family"].alias("actual_family"))
    )


def column_type_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first crawl only and suggest a type for every column that appeared later."""
    descriptions = read_descriptions(spark, data_dir)
    is_first_run = col(RUN) == descriptions.agg(F.min(RUN)).first()[0]
    columns = materialize(find_first_appearances(descriptions))
    return suggest_type_families(
        columns.filter(~is_first_run),
        materialize(fit_type_model(columns.filter(is_first_run))),
    )
