"""Test helpers for building small input tables and comparing results."""

import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareledger.sources.schemas import SCHEMAS


@cache
def arrow_schema(table):
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def write_rows(path, table, rows):
    """Write dict rows to Parquet, casting numbers to decimals and ISO strings to dates or timestamps."""
    schema = arrow_schema(table)
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    typed_rows = [_to_arrow_value(row, pa.struct(schema)) for row in rows]
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def write_tables(data_dir, **rows_by_table):
    assert set(rows_by_table) <= set(SCHEMAS)
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if not path.is_dir():
            write_rows(path, table, rows_by_table.get(table, []))
    return str(data_dir)


def _to_arrow_value(value, data_type):
    if value is None:
        return None
    if pa.types.is_struct(data_type):
        return {
            name: _to_arrow_value(field, data_type.field(name).type)
            for name, field in value.items()
        }
    if pa.types.is_list(data_type):
        return [_to_arrow_value(element, data_type.value_type) for element in value]
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    if pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return value


def run_sql(data_dir, sql, **views):
    """Run DuckDB SQL over the input tables in ``data_dir`` and the Arrow tables in ``views``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS FROM '{files}'")
        for name, arrow_table in views.items():
            connection.register(name, arrow_table)
        return connection.sql(sql).to_arrow_table()


def to_normalized_tuples(table):
    """Return an Arrow table's rows as tuples, rounding floats so they match across engines."""
    columns = [
        [
            round(value, 9) if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return list(zip(*columns))


def assert_same_rows(actual, expected):
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = Counter(to_normalized_tuples(actual))
    expected_rows = Counter(to_normalized_tuples(expected))
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


def assert_dataframe_rows(df, expected):
    actual_rows = Counter(to_normalized_tuples(df.toArrow()))
    expected_rows = Counter(expected)
    assert expected_rows
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def values(df, *columns):
    """Collect columns (all by default) as sorted tuples, with decimals as floats for simple literals."""
    rows = df.select(*columns or df.columns).collect()
    tuples = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def measured(spark):
    """Yield the block's Spark metrics: ``jobs``, ``rows_read`` and ``bytes_read``, set on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    started_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = [status_store.lastStageAttempt(stage_id) for stage_id in started_stage_ids]
    metrics.jobs = len(jobs)
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.bytes_read = sum(stage.inputBytes() for stage in stages)


def uncommit_last_batch(out_dir):
    """Delete the last checkpoint commit to simulate a crash just after the batch was written."""
    (commits_dir,) = Path(out_dir).glob("_checkpoints/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
