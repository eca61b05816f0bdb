"""Parquet output tables with atomic multi-table commits.

An invoice spans several tables, and plain Parquet has no cross-table transactions. A batch
therefore writes each table to its own directory and then publishes a small commit marker listing
them. Readers only follow commit markers, so a partially written batch is never visible. Nothing is
ever overwritten or deleted::

    <root>/<table>/batch=<number>/attempt=<id>/*.parquet
    <root>/_batches/<number>.json

A table can be *range-partitioned* by an id (see ``ranges``). Its markers then record the id range
of each partition, so lookups by id can prune partitions across all batches. Any other table can be
given an *index*: a range-partitioned table of its keys. An upserted table without an id is
*compacted* periodically instead, which limits the number of row versions a reader has to scan.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from fareledger.sources.background import TaskSubmitter, background
from fareledger.sources.folders import Folder
from fareledger.sources.ranges import (
    FIRST,
    LAST,
    IdBounds,
    IdRanges,
    write_range_partitioned,
)
from fareledger.sources.scratch import new_scratch_path, staged

Rows = DataFrame | Callable[[], DataFrame]

MAX_VERSIONS = 8


@dataclass(frozen=True)
class _CommitMarker:
    number: int
    name: str | None
    attempt: str | None
    schemas: dict[str, dict]
    supersedes: bool = False
    filed: dict[str, dict] = field(default_factory=dict)

    def path(self, root: str, table: str) -> str:
        return f"{root}/{table}/batch={self.number}/attempt={self.attempt}"

    def folders(self, root: str, table: str, id_ranges: IdRanges | None) -> list[str]:
        """Return the table's partition paths that overlap ``id_ranges``, or all if not given."""
        partitions = IdRanges(**self.filed[table]["ranges"])
        spans = (
            filter(id_ranges.overlaps, partitions.spans)
            if id_ranges
            else partitions.spans
        )
        return [f"{self.path(root, table)}/{partitions.folder(span)}" for span in spans]


class Batch:
    """An open batch of table writes, invisible to other readers until it is committed."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        marker: _CommitMarker,
        start: TaskSubmitter,
    ) -> None:
        self._spark = spark
        self._root = root
        self._marker = marker
        self._start = start
        self._writes: dict[str, Future] = {}

    def write(self, **tables: Rows) -> None:
        """Start writing the tables concurrently. Callables run in their table's writer thread."""
        for table, df in tables.items():
            self._writes[table] = self._start(partial(self._write, table, df))

    def file_by(
        self, key: str, bounds: IdBounds | None = None, /, **tables: Rows
    ) -> None:
        """Like :meth:`write`, but range-partition the tables by the id column ``key``.

        The id must never be null. See :func:`write_range_partitioned`.
        """
        for table, df in tables.items():
            self._writes[table] = self._start(
                partial(self._write, table, df, key, bounds)
            )

    def read(self, table: str) -> DataFrame:
        """Wait for a table's write to finish and read it back, to derive other tables from it."""
        return self._writes[table].result()

    def _write(
        self,
        table: str,
        df: Rows,
        key: str | None = None,
        bounds: IdBounds | None = None,
    ) -> DataFrame:
        df = df if isinstance(df, DataFrame) else df()
        path = self._marker.path(self._root, table)
        if key:
            ranges = write_range_partitioned(df, key, path, bounds)
            self._marker.filed[table] = {"key": key, "ranges": asdict(ranges)}
        else:
            df.write.parquet(path)
        self._marker.schemas[table] = df.schema.jsonValue()
        return self._spark.read.schema(df.schema).parquet(path).drop(FIRST, LAST)


class Store:
    """The output tables under one root directory, as of the time the store was opened.

    A store supports a single writer at a time. If another writer commits first, the stale writer
    fails on its next commit instead of issuing duplicate invoice numbers.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")
        self._spark = spark
        self._marker_folder = Folder(spark, f"{self.root}/_batches")
        self._markers: list[_CommitMarker] = []
        while self._marker_folder.has(self._next_marker):
            self._markers.append(
                _CommitMarker(**json.loads(self._marker_folder.read(self._next_marker)))
            )

    @property
    def next_number(self) -> int:
        """The sequence number of the next batch."""
        return len(self._markers)

    @contextmanager
    def batch(
        self, name: str | None = None, supersedes: bool = False
    ) -> Iterator[Batch]:
        """Open a batch that is committed once the block and all its writes finish without error.

        If ``supersedes`` is set, readers ignore what earlier batches wrote to the same tables.
        """
        marker = _CommitMarker(self.next_number, name, uuid.uuid4().hex, {}, supersedes)
        with background(self._spark) as submit:
            yield Batch(self._spark, self.root, marker, submit)
        self._publish(marker)

    def commit(self, name: str | None = None, /, **tables: Rows) -> None:
        """Write the tables as one batch, unless a batch with this name is already committed."""
        if name is None or not self.has_batch(name):
            with self.batch(name) as batch:
                batch.write(**tables)

    def append_once(self, keys: Sequence[str], **tables: DataFrame) -> None:
        """Append only rows with new keys to each table, so that reruns are idempotent."""
        self.commit(
            **{table: self.not_yet_in(table, df, keys) for table, df in tables.items()}
        )

    def compact(self, table: str, keys: Sequence[str] = ()) -> None:
        """Compact a table's many small batches into one. Pass ``keys`` for an upserted table.

        The old directories stay on disk, but can no longer be read by batch name.
        """
        df = self.current(table, keys) if keys else self.read(table)
        partition_spec = self._writers_of(table)[-1].filed.get(table)
        with self.batch(supersedes=True) as batch:
            if partition_spec:
                batch.file_by(partition_spec["key"], **{table: df})
            else:
                batch.write(**{table: df.hint("rebalance")})

    def tidy(self, **keys_by_table: Sequence[str]) -> None:
        """Run :meth:`compact` on each given upserted table that has reached ``MAX_VERSIONS``.

        Each compaction commits its own batch, so call this only while no other batch is open.
        """
        for table, keys in keys_by_table.items():
            if self.versions(table) >= MAX_VERSIONS:
                self.compact(table, keys)

    def index(self, table: str, keys: Sequence[str]) -> str:
        """Update the key index of an append-only table and return its name for :meth:`lookup`.

        The index is range-partitioned by the first key, which must be an id. Rows appended since
        the last call are indexed in a separate batch, so call this only while no batch is open.
        """
        index_name = "_".join([table, "by", *keys])
        last_indexed = max(
            (marker.number for marker in self._writers_of(index_name)), default=-1
        )
        new_markers = [
            marker for marker in self._writers_of(table) if marker.number > last_indexed
        ]
        if new_markers:
            index_df = (
                self._scan(table, new_markers).select(*keys).dropna(subset=keys[0])
            )
            with self.batch(supersedes=new_markers[0].supersedes) as batch:
                batch.file_by(keys[0], **{index_name: index_df})
        return index_name

    def versions(self, table: str) -> int:
        """Return the number of batches that a full scan of the table has to read."""
        return len(self._writers_of(table))

    def declare(self, **schemas: StructType) -> None:
        """Create empty tables, so that they can be read before their first rows arrive."""
        json_schemas = {table: schema.jsonValue() for table, schema in schemas.items()}
        self._publish(_CommitMarker(self.next_number, None, None, json_schemas))

    def has_batch(self, name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return any(marker.name == name for marker in self._markers)

    def has_table(self, table: str) -> bool:
        """Return whether any committed batch contains the table."""
        return any(table in marker.schemas for marker in self._markers)

    def location(self, table: str) -> str:
        """Return the directory of the table's latest batch."""
        return self._writers_of(table)[-1].path(self.root, table)

    def read(self, table: str, batch: str | None = None) -> DataFrame:
        """Read all batches of an append-only table, or only the latest one with the given name."""
        markers = [
            marker for marker in self._writers_of(table) if batch in (None, marker.name)
        ]
        return self._scan(table, markers[-1:] if batch else markers).drop("batch")

    def lookup(self, table: str, id_ranges: IdRanges) -> DataFrame:
        """Read an append-only, range-partitioned table, pruning partitions by ``id_ranges``.

        The result may also contain rows with other ids.
        """
        return self._scan(table, self._writers_of(table), id_ranges).drop("batch")

    def snapshot(self, table: str) -> DataFrame:
        """Read the latest version of a table that each batch writes in full."""
        return self._scan(table, self._writers_of(table)[-1:]).drop("batch")

    def current(
        self, table: str, keys: Sequence[str], id_ranges: IdRanges | None = None
    ) -> DataFrame:
        """Read an upserted table, returning the row from the latest batch for each key.

        If the table is range-partitioned by one of the keys, pass ``id_ranges`` to prune
        partitions. Rows with other ids may then be missing or stale.
        """
        markers = self._writers_of(table)
        versions_df = self._scan(table, markers, id_ranges)
        columns = [name for name in versions_df.columns if name != "batch"]
        if len(markers) == 1:
            return versions_df.select(*columns)
        values = struct(*[name for name in columns if name not in keys])
        latest_df = versions_df.groupBy(*keys).agg(
            max_by(values, "batch").alias("newest")
        )
        return latest_df.select(*keys, "newest.*").select(*columns)

    def not_yet_in(self, table: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return rows whose key is not in the table, via an anti join against its :meth:`index`."""
        if not self.has_table(table):
            return df
        stored_keys_df = self.lookup(
            self.index(table, keys), IdRanges.of(df, keys[0])
        ).distinct()
        return df.join(stored_keys_df, list(keys), "left_anti").select(*df.columns)

    def changes_to(
        self, table: str, df: DataFrame, keys: Sequence[str], update_condition: Column
    ) -> DataFrame:
        """Return the rows to upsert: those with a new key or matching ``update_condition``.

        The condition can reference the incoming columns, and the existing row as ``stored``. If the
        table is range-partitioned by one of the keys, only the id ranges of ``df`` are read.
        """
        if not self.has_table(table):
            return df
        partition_spec = self._writers_of(table)[-1].filed.get(table)
        id_ranges = None
        if partition_spec and partition_spec["key"] in keys:
            df = staged(df)
            id_ranges = IdRanges.of(df, partition_spec["key"])
        stored_df = self.current(table, keys, id_ranges).select(
            *keys, struct("*").alias("stored")
        )
        joined_df = df.join(stored_df, list(keys), "left")
        return joined_df.where(col("stored").isNull() | update_condition).select(
            *df.columns
        )

    @property
    def _next_marker(self) -> str:
        return f"{self.next_number:010d}.json"

    def _publish(self, marker: _CommitMarker) -> None:
        self._marker_folder.publish(self._next_marker, json.dumps(asdict(marker)))
        self._markers.append(marker)

    def _writers_of(self, table: str) -> list[_CommitMarker]:
        markers = [marker for marker in self._markers if table in marker.schemas]
        base_batch = max(
            (marker.number for marker in markers if marker.supersedes), default=0
        )
        return [marker for marker in markers if marker.number >= base_batch]

    def _scan(
        self,
        table: str,
        markers: list[_CommitMarker],
        id_ranges: IdRanges | None = None,
    ) -> DataFrame:
        if not markers:
            raise LookupError(f"no such table or batch in {self.root}: {table}")
        schema = StructType.fromJson(markers[-1].schemas[table]).add("batch", "long")

        def read_paths(paths: list[str]) -> DataFrame:
            reader = self._spark.read.schema(
                StructType([*schema]).add("attempt", "string")
            )
            if paths:
                reader = reader.option("basePath", f"{self.root}/{table}")
            return reader.parquet(*paths).drop("attempt", FIRST, LAST)

        flat_paths, range_paths = [], []
        for marker in markers:
            if table in marker.filed:
                range_paths += marker.folders(self.root, table, id_ranges)
            elif marker.attempt:
                flat_paths.append(marker.path(self.root, table))
        return (
            read_paths(flat_paths).union(read_paths(range_paths))
            if flat_paths and range_paths
            else read_paths(flat_paths or range_paths)
        )
