"""DataFrame input size estimates taken from plan statistics, without running a job."""

from pyspark.sql import DataFrame


def source_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's source files.

    Non-file sources use Spark's size estimate, which is very large when there are no statistics.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size())
    )


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's source size is within the auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return source_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()
