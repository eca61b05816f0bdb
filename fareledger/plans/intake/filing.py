"""Range-partition the large tables so that jobs on a short queue can prune partitions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from fareledger.functions.columns import alias_columns
from fareledger.sources.ranges import FIRST, LAST, write_range_partitioned
from fareledger.sources.scratch import new_scratch_path
from fareledger.sources.tables import BOOKING_TABLES, Tables, table_path


def file_by_booking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Partition bookings, tickets, services and flights by booking id range; return partition counts.

    The copies are written to ``out_dir`` under the original table names. When they replace the
    originals, jobs on queued bookings read only the partitions that contain queued ids.
    """
    tables, out_dir = Tables(spark, data_dir), out_dir or new_scratch_path(
        spark, "filed"
    )

    def write_and_read_back(table_name: str) -> DataFrame:
        path = table_path(out_dir, table_name)
        write_range_partitioned(getattr(tables, table_name), "booking_id", path)
        written = spark.read.schema(
            f"booking_id long, {FIRST} long, {LAST} long"
        ).parquet(path)
        return written.withColumn("table_name", lit(table_name))

    combined = reduce(
        lambda acc, df: acc.union(df), map(write_and_read_back, BOOKING_TABLES)
    )
    by_range = combined.groupBy("table_name", FIRST, LAST)
    return by_range.agg(
        *alias_columns(row_count=count("*"), booking_count=count_distinct("booking_id"))
    )
