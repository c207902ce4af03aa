"""Null-safe and skew-resistant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tallywalk.functions.text import identifier
from tallywalk.session import shuffle_partitions
from tallywalk.workspace import materialize

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 * 2**20
FIELD_BYTES = 8
ROWS_PER_SALT = 100_000
TILE_ROWS = 500


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` using null-safe equality.

    Also use this to join an aggregate back to its source rows. A plain join would reuse the
    aggregate's partitioning, which prevents adaptive query execution (AQE) from splitting a skewed
    key. Null-safe keys force a separate shuffle on each side, which AQE can split.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _estimate_field_bytes(field: StructField) -> Column:
    value = col(identifier(field.name))
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        value = to_json(value)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return lit(FIELD_BYTES)
    return FIELD_BYTES + coalesce(octet_length(value), lit(0))


def is_small(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> bool:
    """Return whether a stored or materialized DataFrame measures within the broadcast row and byte limits."""
    row_bytes = sum(map(_estimate_field_bytes, df.schema), lit(0).cast("long"))
    n_rows, n_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return n_rows <= max_rows and (n_bytes or 0) <= max_bytes


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Measure a stored or materialized DataFrame and hint a broadcast join if it is small, else a sort-merge join."""
    return df.hint("broadcast" if is_small(df, max_rows, max_bytes) else "merge")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    n_rows: Column,
    salt_by: Sequence[Column | str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run `null_safe_join` against a materialized ``lookup_df`` of any size, salting skewed keys.

    ``lookup_df`` must have one row per key, from which ``n_rows`` gives the key's row count in ``df``.
    Keys with more than ``rows_per_salt`` rows are salted by a hash of ``salt_by``, and their lookup
    row is replicated once per salt value.
    """
    n_salts = greatest(ceil(n_rows / rows_per_salt), lit(1))
    skewed_keys = lookup_df.filter(n_salts > 1).select(*keys, n_salts.alias("_salts"))
    if not skewed_keys.count():
        return null_safe_join(df, lookup_df, keys, how)
    salt = pmod(xxhash64(*salt_by), coalesce("_salts", lit(1)))
    salted = (
        null_safe_join(df, broadcast_if_small(skewed_keys), keys, "left")
        .withColumn("_salt", salt)
        .drop("_salts")
    )
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    n_rows: Column,
    salt_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough, otherwise fall back to `salted_join`."""
    if is_small(lookup_df):
        return null_safe_join(df, broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df.hint("merge"), keys, n_rows, salt_by, how)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join that distributes each skewed key's matches across tasks.

    Such a key has small input but large output, so AQE does not detect the skew. Its rows are
    hashed into tiles of about ``tile_rows`` on each side, and each pair of tiles becomes a separate
    join key. Both inputs are read twice, so materialize them first.
    """
    is_left = col("_is_left")
    tagged_keys = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    skewed_keys = materialize(
        tagged_keys.groupBy(*keys)
        .agg(
            ceil(count_if(is_left) / tile_rows).alias("_left_tiles"),
            ceil(count_if(~is_left) / tile_rows).alias("_right_tiles"),
        )
        .filter(col("_left_tiles") * col("_right_tiles") > 1)
    )
    if skewed_keys.isEmpty():
        return left.join(right, list(keys))
    skewed_keys = broadcast_if_small(skewed_keys)
    tile_keys = [*keys, "_left_tile", "_right_tile"]

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        n_tiles, n_other_tiles = (
            coalesce(f"_{side}_tiles", lit(1)) for side in (this_side, other_side)
        )
        return (
            df.join(skewed_keys, list(keys), "left")
            .withColumn(f"_{this_side}_tile", pmod(xxhash64(*df.columns), n_tiles))
            .withColumn(
                f"_{other_side}_tile", explode(sequence(lit(0), n_other_tiles - 1))
            )
            .drop("_left_tiles", "_right_tiles")
            .repartition(shuffle_partitions(df.sparkSession), *tile_keys)
        )

    return (
        assign_tiles(left, "left", "right")
        .join(assign_tiles(right, "right", "left"), tile_keys)
        .drop("_left_tile", "_right_tile")
    )
