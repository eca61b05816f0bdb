"""Read input tables as streams and run streaming queries until they have caught up.

Each stream keeps its checkpoint inside its store's directory, so the two stay consistent. Writes
are idempotent, so Spark can safely reprocess a micro-batch after a restart.

These streams use no watermark: queue rows can arrive weeks late, and dropping one loses revenue.
"""

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fareledger.sources.background import background
from fareledger.sources.folders import Folder
from fareledger.sources.ranges import FIRST, LAST
from fareledger.sources.schemas import SCHEMAS
from fareledger.sources.store import Store
from fareledger.sources.tables import table_path

DEFAULT_NUM_BATCHES = 3
POLL_SECONDS = 5

# By default, Spark ignores new files that are more than a week older than the latest file.
_MAX_FILE_AGE = "36500d"

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_MIN_BYTES_PER_PARTITION = 512 * 1024
_MAX_BYTES_PER_PARTITION = 64 * 1024 * 1024

# State grows unbounded without a watermark, so keep it on disk (RocksDB) rather than on the heap.
_ROCKSDB_SETTINGS = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Serialize query starts so that none mistakes another's temporary overrides for the session config.
_START_LOCK = threading.Lock()


class Replay:
    """A single streaming run over the input files that have not been processed yet.

    If ``poll_seconds`` is set, the run keeps polling for new files until it is stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        poll_seconds: int | None = None,
    ) -> None:
        self.store = Store(spark, out_dir)
        self.resumable = out_dir is not None
        self._spark = spark
        self._data_dir = data_dir
        self._poll_seconds = poll_seconds
        self._input_bytes: dict[str, int] = {}
        self._delivered_as_of: dict[str, tuple[int, int]] = {}

    def table(self, name: str, in_batches: bool = True) -> DataFrame:
        """Read a table as a stream. Unless polling, ``in_batches`` splits the backlog into batches.

        A directory is streamed in place, file by file. A single-file table cannot be, so it is
        first staged in the store as multiple files, and later runs append only its new rows.
        A non-resumable run also stages directories that contain too few files.
        """
        path = table_path(self._data_dir, name)
        source = Folder(self._spark, path)
        files = self._read(name, path).inputFiles()
        self._input_bytes[name] = source.size()
        if len(files) < DEFAULT_NUM_BATCHES and not (
            self.resumable and source.is_folder()
        ):
            path = self._delivered(name)
            files = self._read(name, path).inputFiles()
        reader = self._spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if in_batches and self._poll_seconds is None:
            reader = reader.option(
                "maxFilesPerTrigger",
                max(1, math.ceil(len(files) / DEFAULT_NUM_BATCHES)),
            )
        return reader.parquet(path).drop(FIRST, LAST)

    def tables(self, *names: str, in_batches: bool = True) -> list[DataFrame]:
        """Read multiple tables as streams, staging them concurrently."""
        with background(self._spark) as submit:
            futures = [submit(partial(self.table, name, in_batches)) for name in names]
        return [future.result() for future in futures]

    def redeliver(self) -> None:
        """Stage new rows from single-file tables that were replaced during this run."""
        for name, version in list(self._delivered_as_of.items()):
            if (
                Folder(self._spark, table_path(self._data_dir, name)).version()
                != version
            ):
                self._delivered(name)

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start the streaming query, checkpointing under the store's directory."""
        writer = writer.option(
            "checkpointLocation", f"{self.store.root}/_checkpoints/{name}"
        )
        if self._poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self._poll_seconds} seconds")
        with _START_LOCK, _temporary_settings(self._spark, self._state_settings()):
            return writer.start()

    def run(self, writer: DataStreamWriter, name: str) -> None:
        """Run the streaming query until it has caught up."""
        self.start(writer, name).awaitTermination()

    def upsert(
        self,
        aggregate_df: DataFrame,
        table: str,
        keys: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Apply ``transform`` to each batch's changed rows, upsert them and return the table."""
        if not self.store.has_table(table):
            empty_df = self._spark.createDataFrame([], aggregate_df.schema)
            self.store.declare(**{table: transform(empty_df).schema})

        def commit_batch(batch_df: DataFrame, _: int) -> None:
            # Rewrite a retried batch instead of skipping it. The upsert is idempotent, and Spark
            # only commits a batch's state when its rows are consumed.
            self.store.commit(**{table: transform(batch_df)})

        self.run(
            aggregate_df.writeStream.outputMode("update").foreachBatch(commit_batch),
            table,
        )
        return self.store.current(table, keys)

    def _read(self, name: str, path: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[name]).parquet(path)

    def _delivered(self, name: str) -> str:
        """Append missing rows to the staged copy and return its path. Repairs partial copies too."""
        staging_root = f"{self.store.root}/deliveries"
        source_path = table_path(self._data_dir, name)
        self._delivered_as_of[name] = Folder(self._spark, source_path).version()
        staged_path = f"{staging_root}/{name}"
        df = self._read(name, source_path)
        is_initial_load = not Folder(self._spark, staging_root).has(name)
        if not is_initial_load:
            df = df.exceptAll(self._read(name, staged_path))
        rows_per_file = math.ceil(df.count() / DEFAULT_NUM_BATCHES)
        if rows_per_file or is_initial_load:
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                staged_path, mode="append"
            )
        return staged_path

    def _state_settings(self) -> dict[str, str]:
        """Return the shuffle partition and state store settings for a streaming query.

        The state partition count is fixed at first start, and every partition writes files in
        every batch. A resumable stream therefore uses the session's count to leave room for
        growth, while a non-resumable one uses only as many partitions as its input size needs.
        """
        num_partitions = int(self._spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
        input_bytes = sum(self._input_bytes.values())
        if not self.resumable:
            size_based_limit = input_bytes // _MIN_BYTES_PER_PARTITION
            num_partitions = min(
                num_partitions,
                self._spark.sparkContext.defaultParallelism,
                size_based_limit,
            )
        num_partitions = max(num_partitions, input_bytes // _MAX_BYTES_PER_PARTITION, 2)
        has_custom_provider = (
            self._spark.conf.get(_STATE_STORE_SETTING, None) is not None
        )
        return {
            _SHUFFLE_PARTITIONS_SETTING: str(num_partitions),
            **({} if has_custom_provider else _ROCKSDB_SETTINGS),
        }


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Remove duplicate rows from a stream, however late the duplicates arrive.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task. Deduplicating within
    each Arrow batch first limits the skew caused by heavily duplicated rows.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for a query to capture at start, then restore the originals."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
