"""Helpers for array columns. Null arrays are treated as empty."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    get,
    inline,
    lit,
    transform,
    try_element_at,
)

from fareledger.functions.columns import ColumnOrName, is_true

Predicate = Callable[[Column], Column]


def entries(values: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(values, array())


def array_length(values: ColumnOrName) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return coalesce(array_size(values), lit(0))


def find_first(values: ColumnOrName, predicate: Predicate) -> Column:
    """Return the first element matching the predicate, or null if none matches."""
    return get(F.filter(values, predicate), 0)


def find_last(values: ColumnOrName, predicate: Predicate) -> Column:
    """Return the last element matching the predicate, or null if none matches."""
    return try_element_at(F.filter(values, predicate), lit(-1))


def any_match(values: ColumnOrName, predicate: Predicate) -> Column:
    """Return whether any element matches the predicate; never null."""
    return is_true(exists(values, predicate))


def array_of_non_nulls(*values: Column) -> Column:
    """Build an array from the non-null values."""
    return array_compact(array(*values))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used per array element."""
    return transform(array(value), lambda x: func(x))[0]


def select_struct_fields(array_col: str, *fields: str) -> Column:
    """Project an array of structs to the given fields, so the scan can prune the others."""
    return arrays_zip(*[col(f"{array_col}.{field}").alias(field) for field in fields])


def inline_once(array_col: ColumnOrName) -> Column:
    """Apply ``inline`` to an expensive array column without evaluating it twice.

    For a plain column reference, Spark infers a non-empty filter and pushes it down towards the
    scan, where it recomputes the array. Wrapping the column in any expression prevents this.
    """
    return inline(concat(array_col))
