"""The input tables of a billing run."""

from collections.abc import Callable
from copy import copy
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fareledger.sources.ranges import (
    FIRST,
    LAST,
    IdRanges,
    should_prune,
    filter_by_ranges,
)
from fareledger.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS, read_schema

# Tables that can be pruned by booking id. Charges and payments are matched by their item instead.
BOOKING_TABLES = ("bookings", "tickets", "booked_services", "flight_segments")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


class Tables:
    """The tables in a directory, exposed as attributes and read lazily with their declared schemas.

    A DataFrame passed by keyword overrides the table of that name, so any table can come from a
    catalog, a JDBC source or an earlier step instead. Missing optional columns are filled with
    null.
    """

    bookings: DataFrame
    billing_queue: DataFrame
    tickets: DataFrame
    booked_services: DataFrame
    flight_segments: DataFrame
    booking_charges: DataFrame
    booking_payments: DataFrame
    invoice_requests: DataFrame
    client_accounts: DataFrame
    fee_rules: DataFrame
    offices: DataFrame
    master_data: DataFrame

    def __init__(
        self, spark: SparkSession, data_dir: str, **overrides: DataFrame
    ) -> None:
        self._scan = cache(
            lambda name: spark.read.schema(read_schema(name)).parquet(
                table_path(data_dir, name)
            )
        )
        self._given = _fill_missing_tables(overrides)
        self._wanted: Callable[[], IdRanges] | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name in self._given:
            return self._given[name]
        df = self._scan(name)
        if self._wanted and name in BOOKING_TABLES and should_prune(df):
            df = filter_by_ranges(df, "booking_id", self._wanted())
        return df.drop(FIRST, LAST) if FIRST in df.columns else df

    def replace(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden."""
        tables = copy(self)
        tables._given = self._given | _fill_missing_tables(overrides)
        return tables

    def for_bookings(self, booking_ids: DataFrame | IdRanges) -> "Tables":
        """Return a copy that prunes ``BOOKING_TABLES`` to the id ranges of the given bookings.

        Rows of other bookings may remain. The ranges are computed only if a table can use them.
        """
        tables = copy(self)
        is_precomputed = isinstance(booking_ids, IdRanges)
        tables._wanted = cache(
            lambda: (
                booking_ids
                if is_precomputed
                else IdRanges.of(booking_ids, "booking_id")
            )
        )
        return tables


def _fill_missing_tables(overrides: dict[str, DataFrame]) -> dict[str, DataFrame]:
    unknown_tables = sorted(set(overrides) - set(SCHEMAS))
    if unknown_tables:
        raise ValueError(f"not input tables: {', '.join(unknown_tables)}")
    for name in overrides.keys() & OPTIONAL_COLUMNS.keys():
        for column, dtype in OPTIONAL_COLUMNS[name].items():
            if column not in overrides[name].columns:
                overrides[name] = overrides[name].withColumn(
                    column, lit(None).cast(dtype)
                )
    return overrides
