"""Checkpointing and staging of intermediate results in storage that survives executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fareledger.functions.columns import alias_columns
from fareledger.sources.sizes import source_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Size staged files so that each core gets a few, estimating the row count from the input bytes.
_FILES_PER_CORE = 4
_INPUT_BYTES_PER_ROW = 50
_MIN_ROWS_PER_FILE = 10_000
_MAX_ROWS_PER_FILE = 50_000_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    If none is configured, a local session falls back to a temporary directory and any other
    session raises ``RuntimeError``.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fareledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, preserving its partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a Parquet staging table and read it back.

    Unlike a checkpoint, this allows column pruning and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    target_file_count = spark.sparkContext.defaultParallelism * _FILES_PER_CORE
    target_rows_per_file = source_bytes(df) // (
        target_file_count * _INPUT_BYTES_PER_ROW
    )
    rows_per_file = min(
        max(target_rows_per_file, _MIN_ROWS_PER_FILE), _MAX_ROWS_PER_FILE
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_with_metrics(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Run :func:`staged` and return aggregates observed during the write, avoiding an extra job."""
    observation = Observation()
    return (
        staged(df.observe(observation, *alias_columns(**aggregates))),
        observation.get,
    )
