"""Skew join that uses a broadcast join for hot keys and a shuffle join for the rest.

Adaptive query execution splits a skewed partition only above a size threshold, which a session may
have set high, and only if that adds no extra shuffle. This join has neither limitation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, when, xxhash64

from fareledger.functions.columns import make_struct
from fareledger.operators.scale.joins import prevent_broadcast_if_large
from fareledger.operators.scale.ordering import find_large_groups
from fareledger.sources.sizes import is_auto_broadcast

# Limits the broadcast size. Any key outside the top 1,000 has under 0.1% of the rows.
MAX_HOT_KEYS = 1000


def find_hot_keys(df: DataFrame, key: Column, lookup: DataFrame) -> list:
    """Sample ``df`` for keys, including null, too frequent to join to ``lookup`` in a single task.

    Returns an empty list if Spark will broadcast ``lookup`` anyway. The keys affect only the query
    plan, never the join result.
    """
    if df.isStreaming or is_auto_broadcast(lookup):
        return []
    large_groups = find_large_groups(df.select(key.alias("key")), ["key"])
    return [
        row.key
        for row in large_groups.orderBy(desc("pieces")).limit(MAX_HOT_KEYS).collect()
    ]


def skew_left_join(
    df: DataFrame, key: Column, lookup: DataFrame, lookup_key: str, hot_keys: list
) -> DataFrame:
    """Left-join ``df`` to ``lookup``, which has one row per key, scanning ``df`` only once.

    Rows with a hot key are salted with a hash of their ids to spread them across tasks. They match
    nothing in the shuffle join and are matched by a broadcast join with one row per hot key.
    """
    non_null_keys = [value for value in hot_keys if value is not None]
    id_cols = [
        name for name, dtype in df.dtypes if name.endswith("_id") and dtype == "bigint"
    ]
    no_salt = lit(0).cast("long")
    salt = when(
        key.isNull() | key.isin(non_null_keys), xxhash64(key, *id_cols)
    ).otherwise(no_salt)

    lookup, is_hot = lookup.dropna(subset=lookup_key), col(lookup_key).isin(
        non_null_keys
    )
    join_condition = make_struct(key=key, lane=salt) == make_struct(
        key=lookup_key, lane=no_salt
    )
    joined = df.join(
        prevent_broadcast_if_large(lookup.where(~is_hot)), join_condition, "left"
    )
    hot_lookup = lookup.where(is_hot).toDF(*[f"_hot_{name}" for name in lookup.columns])
    joined = joined.join(
        broadcast(hot_lookup), key == col(f"_hot_{lookup_key}"), "left"
    )
    lookup_cols = [
        coalesce(f"_hot_{name}", name).alias(name) for name in lookup.columns
    ]
    return joined.select(*df.columns, *lookup_cols)
