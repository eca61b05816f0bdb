"""Shared helpers for corpus operators: reading tables, building row keys and nesting rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from fareledger.functions.columns import alias_columns, make_struct


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long")


def row_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return make_struct(doc_id=doc_id(), text_hash=xxhash64(text_or_empty()))


def nest_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select the given columns, nesting the input in a ``row`` struct to avoid name collisions."""
    return docs.select(*alias_columns(row=struct("*"), **columns))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even inside a higher-order function."""
    return transform(array(value), lambda x: func(x))[0]
