"""General helpers for building column expressions."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, when

ColumnOrName = Column | str


def col(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_true(flag: ColumnOrName) -> Column:
    """Return whether the flag is true, treating null as false."""
    return col(flag).eqNullSafe(True)


def null_if_zero(number: ColumnOrName) -> Column:
    """Replace 0 with null."""
    return when(col(number) != 0, col(number))


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword, for use in ``select``, ``agg`` and ``struct``."""
    return [col(column).alias(name) for name, column in columns.items()]


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given named fields."""
    return struct(*alias_columns(**fields))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
