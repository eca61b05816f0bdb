"""Lookup joins against the master data and office tables. Unmatched keys yield nulls.

A query typically joins these two tables many times. Lookups that select scalar columns by name
reuse a single broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    concat,
    length,
    lit,
    posexplode,
    row_number,
    struct,
)

from fareledger.functions.columns import ColumnOrName, col, alias_columns
from fareledger.operators.scale.joins import (
    broadcast_if_small,
    coalesce_if_tiny,
    is_small,
)


def filter_master_by_kind(master: DataFrame, kind: str) -> DataFrame:
    """Return the master data rows of the given kind."""
    return master.where(F.col("kind") == kind)


def join_lookup(
    df: DataFrame,
    key: ColumnOrName,
    lookup_df: DataFrame,
    lookup_key: str,
    /,
    **fields: ColumnOrName,
) -> DataFrame:
    """Left join ``fields`` from ``lookup_df`` on ``key == lookup_key``. ``lookup_key`` must be unique."""
    projected_df = broadcast_if_small(
        lookup_df.select(*alias_columns(_key=lookup_key, **fields))
    )
    return df.join(projected_df, col(key) == F.col("_key"), "left").drop("_key")


def with_master_fields(
    df: DataFrame,
    key: ColumnOrName,
    master: DataFrame,
    kind: str,
    /,
    **fields: ColumnOrName,
) -> DataFrame:
    """Add ``fields`` from the master data row of this ``kind`` whose code matches ``key``."""
    if not _can_reuse_broadcast(master, fields):
        return join_lookup(
            df, key, filter_master_by_kind(master, kind), "code", **fields
        )
    join_key = _master_key(lit(kind), key)
    lookup_key = _master_key("kind", "code")
    return _join_reusable_broadcast(df, join_key, master, lookup_key, fields)


def with_office_fields(
    df: DataFrame, key: ColumnOrName, offices: DataFrame, /, **fields: ColumnOrName
) -> DataFrame:
    """Add ``fields`` from the office that matches ``key``."""
    if not _can_reuse_broadcast(offices, fields):
        return join_lookup(df, key, offices, "office", **fields)
    return _join_reusable_broadcast(df, key, offices, "office", fields)


def join_lookup_with_alt_code(
    df: DataFrame,
    key: ColumnOrName,
    lookup_df: DataFrame,
    code: str,
    /,
    **fields: ColumnOrName,
) -> DataFrame:
    """Like :func:`join_lookup`, but match ``key`` against either ``code`` or ``alt_code``.

    Primary codes take precedence, with ties broken by the lowest code. Exploding both codes into
    rows keeps this a hash join; an OR in the condition would force a nested loop join.
    """
    exploded_df = coalesce_if_tiny(lookup_df).select(
        "*", posexplode(array(code, "alt_code")).alias("_preference", "_spelling")
    )
    window = Window.partitionBy("_spelling").orderBy("_preference", code)
    deduplicated_df = exploded_df.withColumn("_place", row_number().over(window)).where(
        "_place = 1"
    )
    return join_lookup(df, key, deduplicated_df, "_spelling", **fields)


def _master_key(kind: ColumnOrName, code: ColumnOrName) -> Column:
    """Build a composite join key, so predicate pushdown does not create a separate scan per kind."""
    return concat(length(kind), lit(":"), kind, code)


def _scalar_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if not dtype.startswith(("array", "map", "struct"))
    ]


def _can_reuse_broadcast(lookup_df: DataFrame, fields: dict[str, ColumnOrName]) -> bool:
    all_by_name = all(isinstance(field, str) for field in fields.values())
    return (
        all_by_name
        and set(fields.values()) <= set(_scalar_columns(lookup_df))
        and is_small(lookup_df)
    )


def _join_reusable_broadcast(
    df: DataFrame,
    key: ColumnOrName,
    lookup_df: DataFrame,
    lookup_key: ColumnOrName,
    fields: dict[str, ColumnOrName],
) -> DataFrame:
    """Like :func:`join_lookup` for a small table, with a broadcast that is independent of ``fields``.

    Spark reuses identical broadcasts within a query, so all scalar columns are broadcast as a
    struct. Fields are extracted after the join, through a no-op coalesce that blocks column pruning.
    """
    scalar_df = lookup_df.drop(
        *set(lookup_df.columns) - set(_scalar_columns(lookup_df))
    )
    broadcast_df = broadcast(
        scalar_df.select(*alias_columns(_key=lookup_key, _listed=struct("*")))
    )
    matched_row = coalesce("_listed", "_listed")
    joined_df = df.join(broadcast_df, col(key) == F.col("_key"), "left")
    lookup_cols = [matched_row[field].alias(name) for name, field in fields.items()]
    return joined_df.select("*", *lookup_cols).drop("_key", "_listed")
