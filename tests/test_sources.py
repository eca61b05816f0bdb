from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, raise_error

from fareledger.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS
from fareledger.sources.scratch import get_checkpoint_dir, staged
from fareledger.sources.store import Store
from fareledger.sources.tables import Tables, table_path
from tests.support import values


def create_key_value_df(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, rows))} AS rows(key, value)"
    )


def test_declared_schemas_match_parquet_files(spark, small_data):
    tables = Tables(spark, small_data)
    for name in SCHEMAS:
        stored_df = spark.read.parquet(table_path(small_data, name))
        optional_columns = OPTIONAL_COLUMNS.get(name, {}).items()
        assert getattr(tables, name).dtypes == [*stored_df.dtypes, *optional_columns]


def test_table_can_be_overridden_with_dataframe(spark, small_data):
    queue = spark.range(1)
    assert Tables(spark, small_data).replace(billing_queue=queue).billing_queue is queue
    with pytest.raises(ValueError, match="not input tables"):
        Tables(spark, small_data, queue=queue)


def test_missing_optional_column_defaults_to_null(spark, small_data):
    for overrides in ({}, {"tickets": spark.range(1)}):
        tickets = Tables(spark, small_data, **overrides).tickets
        assert values(tickets.select("prepurchase_id").distinct()) == [(None,)]


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark) in file
        for file in staged(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_gets_default_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    ] == checkpoint_dirs


def test_table_supports_history_snapshot_and_upsert_reads(spark, out_dir):
    Store(spark, out_dir).commit(
        "first", things=create_key_value_df(spark, (1, "a"), (2, "b"))
    )
    Store(spark, out_dir).commit("second", things=create_key_value_df(spark, (2, "c")))

    store = Store(spark, out_dir)
    assert values(store.read("things")) == [(1, "a"), (2, "b"), (2, "c")]
    assert values(store.read("things", "first")) == [(1, "a"), (2, "b")]
    assert values(store.snapshot("things")) == [(2, "c")]
    assert values(store.current("things", ["key"])) == [(1, "a"), (2, "c")]
    source_df = create_key_value_df(spark, (1, "b"), (2, "b"), (3, "b"))
    update_condition = expr("value > stored.value")
    assert values(store.changes_to("things", source_df, ["key"], update_condition)) == [
        (1, "b"),
        (3, "b"),
    ]


def test_named_batch_commit_is_idempotent(spark, out_dir):
    for value in "ab":
        Store(spark, out_dir).commit(
            "batch", things=create_key_value_df(spark, (1, value))
        )
    assert values(Store(spark, out_dir).read("things")) == [(1, "a")]


def test_partially_failed_batch_is_not_visible(spark, out_dir):
    valid_df = create_key_value_df(spark, (1, "a"))
    failing_df = spark.range(1).where(raise_error("lost").isNull())
    with pytest.raises(Exception, match="lost"):
        Store(spark, out_dir).commit("batch", things=valid_df, others=failing_df)

    store = Store(spark, out_dir)
    assert not store.has_table("things") and not store.has_batch("batch")
    store.commit("batch", things=valid_df)
    assert values(store.read("things")) == [(1, "a")]


def test_stale_writer_cannot_commit(spark, out_dir):
    slow_writer = Store(spark, out_dir)
    fast_writer = Store(spark, out_dir)
    fast_writer.commit(things=create_key_value_df(spark, (1, "fast")))
    with pytest.raises(FileExistsError):
        slow_writer.commit(things=create_key_value_df(spark, (1, "slow")))
    assert values(Store(spark, out_dir).read("things")) == [(1, "fast")]


def test_compaction_preserves_latest_rows_and_batch_names(spark, out_dir):
    store = Store(spark, out_dir)
    for batch_no in range(3):
        store.commit(
            f"batch {batch_no}",
            things=create_key_value_df(spark, (batch_no, "a"), (9, str(batch_no))),
        )
    store.compact("things", ["key"])

    reopened = Store(spark, out_dir)
    assert values(reopened.read("things")) == [(0, "a"), (1, "a"), (2, "a"), (9, "2")]
    assert len(reopened.read("things").inputFiles()) == 1
    assert reopened.has_batch("batch 0")


def test_declared_table_reads_as_empty(spark, out_dir):
    store = Store(spark, out_dir)
    store.declare(things=create_key_value_df(spark, (1, "a")).schema)
    assert values(store.current("things", ["key"])) == []
