"""Jobs on a few bookings read only those bookings' files, regardless of history size."""

import random
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit

from fareledger.catalog import jobs, sql_statements
from fareledger.config import DEFAULT_CONFIG
from fareledger.plans.intake.filing import file_by_booking
from fareledger.plans.invoicing.aftermath import quote_status_merge
from fareledger.plans.invoicing.increments import bill_arrivals
from fareledger.sources import ranges
from fareledger.sources.ranges import RANGE_BITS_SETTING, IdBounds, IdRanges
from fareledger.sources.store import MAX_VERSIONS, Store
from fareledger.sources.tables import BOOKING_TABLES, Tables
from tests.examples import (
    booking,
    make_draft,
    master,
    queued,
    make_billable_tables,
    service,
)
from tests.support import assert_same_rows, measured, run_sql, values, write_rows


@pytest.fixture(scope="module")
def narrow(spark):
    """Return a session with 16 ids per range partition."""
    session = spark.newSession()
    session.conf.set(RANGE_BITS_SETTING, "4")
    return session


@pytest.fixture
def opened(monkeypatch):
    """Record the number of input files in the latest lookup of each stored table."""
    file_counts, original_lookup = {}, Store.lookup

    def lookup_spy(store, table, id_ranges):
        file_counts[table] = len(original_lookup(store, table, id_ranges).inputFiles())
        return original_lookup(store, table, id_ranges)

    monkeypatch.setattr(Store, "lookup", lookup_spy)
    return file_counts


def ids(spark, *id_values):
    return spark.sql(
        f"SELECT explode(array({', '.join(f'{n}L' for n in id_values)})) AS id"
    )


def write_range_partitioned_copy(spark, data_dir, target_dir):
    file_by_booking(spark, data_dir, str(target_dir))
    for table in Path(data_dir).glob("*.parquet"):
        if table.stem not in BOOKING_TABLES:
            shutil.copy(table, target_dir)
    return str(target_dir)


def test_lookup_of_old_and_new_id_reads_two_files(narrow, out_dir):
    store = Store(narrow, out_dir)
    for start_id in range(0, 400, 100):
        with store.batch() as batch:
            batch.file_by("id", seen=narrow.range(start_id, start_id + 100))
    id_ranges = IdRanges.of(ids(narrow, 3, 399), "id")
    for _ in ("as written", "compacted"):
        result_df = Store(narrow, out_dir).lookup("seen", id_ranges)
        assert len(result_df.inputFiles()) == 2
        assert values(result_df) == [(n,) for n in (*range(16), *range(384, 400))]
        store.compact("seen")
    assert store.lookup("seen", IdRanges.of(ids(narrow, 400), "id")).inputFiles() == []


def test_sparse_and_extreme_ids_use_few_partitions_and_are_all_found(
    narrow, out_dir, monkeypatch
):
    monkeypatch.setattr(ranges, "_MAX_RANGES", 300)
    rng = random.Random(1)
    id_values = sorted(
        [-(2**63), -1, 0, 2**63 - 1, *[rng.getrandbits(62) for _ in range(400)]]
    )
    ids_df = ids(narrow, *id_values)
    store = Store(narrow, out_dir)
    store.commit(seen=ids(narrow, 5))
    for batch_df in (ids_df, ids_df.limit(0)):
        with store.batch() as batch:
            batch.file_by("id", seen=batch_df)
    assert len(store.read("seen").inputFiles()) <= 65

    id_ranges = IdRanges.of(ids(narrow, *id_values[::2], 2**63 - 1), "id")
    for result_df in (
        store.lookup("seen", id_ranges),
        ranges.filter_by_ranges(store.read("seen"), "id", id_ranges),
    ):
        assert {n for (n,) in values(result_df)} >= {*id_values[::2], 2**63 - 1}


@pytest.mark.parametrize("name", ["pending_items", "air_items", "segment_feed"])
def test_small_queue_reads_only_matching_partitions(narrow, tables, tmp_path, name):
    data_dir = tables(
        **make_billable_tables(
            *range(160),
            billing_queue=[queued(2), queued(150), queued(151)],
            booked_services=[service(n, n) for n in range(160)],
            master_data=[master("GDS", "1", enabled=True)],
        )
    )
    partitioned_dir = write_range_partitioned_copy(narrow, data_dir, tmp_path / "filed")
    files = list(Path(partitioned_dir).glob("*/first_id=*/*/*.parquet"))
    pruned_files = [
        file for file in files if file.parts[-3] not in ("first_id=0", "first_id=144")
    ]
    assert (len(files), len(pruned_files)) == (40, 32)
    for file in pruned_files:
        file.write_text(
            "made unreadable for the test, so that opening it fails the job"
        )
    result = jobs()[name](narrow, partitioned_dir).toArrow()
    assert_same_rows(result, run_sql(data_dir, sql_statements()[name]))


def test_range_filters_are_pushed_down_to_large_unpartitioned_table(
    narrow, tables, monkeypatch
):
    monkeypatch.setattr(ranges, "MIN_SKIPPING_BYTES", 0)
    inputs = Tables(narrow, tables(**make_billable_tables(*range(99))))
    tickets = inputs.for_bookings(ids(narrow, 3, 5, 90).toDF("booking_id")).tickets
    assert values(tickets, "booking_id") == [(3,), (4,), (5,), (90,)]
    assert (
        "Or(And(GreaterThanOrEqual(booking_id,3)"
        in tickets._jdf.queryExecution().toString()
    )


def test_bytes_read_per_batch_stay_flat_over_twenty_batches(
    narrow, tables, tmp_path, out_dir
):
    partitioned_dir = write_range_partitioned_copy(
        narrow, tables(**make_billable_tables(*range(320))), tmp_path / "filed"
    )
    store, bytes_read = Store(narrow, out_dir), []
    for cycle in range(20):
        # Booking 0 is billed in the first batch and requeued in every later batch.
        queue_rows = map(queued, (0, *range(16 * cycle, 16 * cycle + 16)))
        write_rows(
            f"{partitioned_dir}/billing_queue.parquet", "billing_queue", queue_rows
        )
        inputs = Tables(narrow, partitioned_dir)
        with measured(narrow) as metrics:
            bill_arrivals(inputs.billing_queue, inputs, store, cycle, DEFAULT_CONFIG)
        bytes_read.append(metrics.bytes_read)
    assert 0 < max(bytes_read[-5:]) <= 1.05 * max(bytes_read[1:6])
    ledger = values(store.read("ledger"), "booking_id", "invoice_number")
    assert ledger == [(n, 101 + n) for n in range(320)]


def test_dense_ids_are_partitioned_in_one_pass(narrow, out_dir, opened):
    store = Store(narrow, out_dir)
    with measured(narrow) as metrics, store.batch() as batch:
        batch.file_by("id", IdBounds(-10, 100, 4), seen=ids(narrow, -3, 5, 70, 71))
    assert metrics.jobs == 2
    assert values(store.lookup("seen", IdRanges.of(ids(narrow, 40, 70), "id"))) == [
        (70,),
        (71,),
    ]
    assert opened == {"seen": 1} and store.read("seen").count() == 4


@pytest.mark.parametrize("extent", [IdBounds(0, 0, 0), IdBounds(0, 2**60, 3)])
@pytest.mark.parametrize("numbers", [[], [0, 17, 2**60]])
def test_id_bounds_hint_does_not_change_written_rows(narrow, out_dir, extent, numbers):
    store = Store(narrow, out_dir)
    ids_df = ids(narrow, -1, *numbers).where("id >= 0")
    with store.batch() as batch:
        batch.file_by("id", extent, seen=ids_df)
    assert values(store.lookup("seen", IdRanges.of(ids_df, "id"))) == [
        (n,) for n in numbers
    ]


def test_upsert_reads_only_matching_partitions(narrow, tables, out_dir):
    quoted_bookings = [
        booking(n, quotation={"code": f"Q{n}", "state": 1}) for n in range(160)
    ]
    quote_status_merge(narrow, tables(bookings=quoted_bookings), out_dir)
    files = Path(out_dir).glob("quotes/**/*.parquet")
    pruned_files = [
        file for file in files if file.parent.name not in ("last_id=15", "last_id=159")
    ]
    for file in pruned_files:
        file.write_text(
            "made unreadable for the test, so that opening it fails the job"
        )

    updates = {
        "booked_services": [service(1, 3, used=True)],
        "bookings": [quoted_bookings[3], quoted_bookings[150]],
    }
    quote_status_merge(
        narrow, tables(**updates, invoice_requests=[make_draft(quotes="Q3")]), out_dir
    )
    changed_df = Store(narrow, out_dir).snapshot("quotes")
    assert (len(pruned_files), values(changed_df, "quote", "state")) == (8, [("Q3", 3)])


def test_upsert_matches_rows_written_before_table_was_partitioned(narrow, out_dir):
    def make_prices_df(price, *id_values):
        return ids(narrow, *id_values).withColumn("price", lit(price))

    store = Store(narrow, out_dir)
    store.commit(prices=make_prices_df(1, 5, 40, 90))
    with store.batch() as batch:
        batch.file_by("id", prices=make_prices_df(2, 40, 300))
    changes = store.changes_to(
        "prices", make_prices_df(1, 5, 40, 7), ["id"], expr("stored.price > 1")
    )
    assert values(changes, "id") == [(7,), (40,)]


def test_auto_compaction_caps_versions_and_keeps_latest_rows(narrow, out_dir):
    store, version_counts = Store(narrow, out_dir), []
    for batch in range(20):
        store.tidy(balances=["account"], never_written=["key"])
        store.commit(
            balances=narrow.sql(
                f"SELECT 'C{batch % 12}' AS account, {batch} AS balance"
            )
        )
        version_counts.append(store.versions("balances"))
    balances = Store(narrow, out_dir).current("balances", ["account"])
    assert max(version_counts) == MAX_VERSIONS
    assert values(balances, "balance") == [(balance,) for balance in range(8, 20)]


def test_id_intervals_are_split_at_range_boundaries(narrow):
    intervals_df = narrow.sql("VALUES (-2L, 1L), (30L, 50L), (99L, 99L), (NULL, NULL)")
    id_ranges = IdRanges.between(intervals_df, col("col1"), col("col2"))
    assert id_ranges.spans == [(-2, -1), (0, 1), (30, 31), (32, 47), (48, 50), (99, 99)]


def test_index_reads_each_batch_once_and_prunes_files_by_key(narrow, out_dir, opened):
    for start_id in range(0, 300, 100):
        Store(narrow, out_dir).append_once(
            ["id"], seen=narrow.range(start_id - 10, start_id + 100)
        )
    indexed_batches = sorted(Path(out_dir).glob("seen/batch=*"))[:-1]
    for file in [
        file for batch in indexed_batches for file in batch.glob("*/*.parquet")
    ]:
        file.write_text(
            "made unreadable for the test, so that opening it fails the job"
        )
    new_df = Store(narrow, out_dir).not_yet_in("seen", ids(narrow, 3, 299, 300), ["id"])
    assert (len(indexed_batches), values(new_df), opened) == (
        2,
        [(300,)],
        {"seen_by_id": 2},
    )


def test_index_skips_null_ids_and_stays_consistent_after_compaction(narrow, out_dir):
    store = Store(narrow, out_dir)
    store.declare(seen=narrow.range(0).schema)
    store.append_once(["id"], seen=narrow.sql("VALUES (1L), (40L), (NULL)").toDF("id"))
    store.append_once(["id"], seen=ids(narrow, 40, 41))
    store.compact("seen")
    assert values(store.read(store.index("seen", ["id"]))) == [(1,), (40,), (41,)]
    next_batch_number = store.next_number
    assert (
        store.versions(store.index("seen", ["id"])) == 1
        and store.next_number == next_batch_number
    )
