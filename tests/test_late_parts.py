"""Late-arriving booking data: items are billed exactly once, despite reordering and restarts."""

from itertools import permutations

import pytest

from fareledger.catalog import sql_statements
from fareledger.sources.store import Store
from fareledger.streaming.late_parts import late_parts_stream, start_late_parts
from tests.examples import (
    booking,
    master,
    office,
    queued,
    make_segment,
    service,
    ticket,
)
from tests.support import assert_same_rows, uncommit_last_batch, run_sql, values

ROW_FACTORIES = {
    "billing_queue": queued,
    "bookings": booking,
    "tickets": lambda n: ticket(n, n),
    "booked_services": lambda n: service(n, n),
    "flight_segments": lambda n: make_segment(n, n),
}
NUMBERING_GAPS_SQL = """SELECT office FROM invoices JOIN offices USING (office) GROUP BY office, last_number
    HAVING list(invoice_number - last_number ORDER BY invoice_number) <> range(1, count(*) + 1)"""


@pytest.fixture
def data_dir(tables, deliver):
    for table in ROW_FACTORIES:
        deliver(table)
    return tables(offices=[office()], master_data=[master("GDS", "1", enabled=True)])


@pytest.mark.parametrize(
    "setup", [("spark", "medium_data"), ("crowded", "awkward_data")], ids=str
)
def test_stream_result_matches_batch_billing(request, setup, out_dir):
    session, input_dir = map(request.getfixturevalue, setup)
    result = late_parts_stream(session, input_dir, out_dir=out_dir).toArrow()
    expected = run_sql(input_dir, sql_statements()["item_outcomes"])
    assert_same_rows(result.drop_columns("invoice_number"), expected)

    store = Store(session, out_dir)
    invoices = store.read("invoices").toArrow()
    assert run_sql(input_dir, NUMBERING_GAPS_SQL, invoices=invoices).num_rows == 0
    assert set(invoices["cycle"].to_pylist()) == {1, 2, 3}
    assert store.read("log").count() == invoices.num_rows
    mismatch_sql = """SELECT office, invoice_number, booking_id, kind, count(*), sum(total)
        FROM result WHERE status = 'issued' GROUP BY ALL
        EXCEPT SELECT office, invoice_number, booking_id, kind, item_count, total FROM invoices"""
    assert (
        run_sql(input_dir, mismatch_sql, result=result, invoices=invoices).num_rows == 0
    )


def test_item_is_billed_when_last_required_record_arrives_in_any_order(
    spark, data_dir, deliver, out_dir
):
    arrival_orders = list(permutations(ROW_FACTORIES))
    for step in range(len(ROW_FACTORIES)):
        for table, make_row in ROW_FACTORIES.items():
            deliver(
                table,
                *[
                    make_row(n)
                    for n, order in enumerate(arrival_orders)
                    if order[step] == table
                ],
            )
        late_parts_stream(spark, data_dir, out_dir=out_dir)
        uncommit_last_batch(out_dir)

    store = Store(spark, out_dir)
    billed_items = values(store.read("invoice_items"), "kind", "item_id", "cycle")
    last_cycle = max(cycle for *_, cycle in billed_items)
    required_tables = {
        "air": ("tickets", "flight_segments"),
        "service": ("booked_services",),
    }
    assert billed_items == [
        (
            kind,
            n,
            last_cycle
            - min(map(order[::-1].index, ("billing_queue", "bookings", *item_tables))),
        )
        for kind, item_tables in required_tables.items()
        for n, order in enumerate(arrival_orders)
    ]
    assert values(store.read("invoices"), "invoice_number") == [
        (n,) for n in range(101, 341)
    ]


def test_handles_late_items_corrections_and_failed_batch(
    spark, data_dir, deliver, out_dir, monkeypatch
):
    deliver("billing_queue", *map(queued, (1, 1, 2, 3, 4, 5)))
    deliver(
        "bookings",
        booking(1),
        booking(2, seller=""),
        booking(3, branch="?"),
        booking(4),
    )
    deliver("flight_segments", *[make_segment(n, n) for n in (1, 2, 3, 4)])
    deliver("tickets", ticket(10), *[ticket(n, n, voided=n == 4) for n in (1, 2, 3, 4)])
    query = start_late_parts(spark, data_dir, out_dir, poll_seconds=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    deliver("billing_queue", queued(1), queued(3))
    deliver("bookings", booking(2))
    deliver("tickets", ticket(1), ticket(11, fare=7))
    with monkeypatch.context() as patcher, pytest.raises(Exception, match="division"):
        patcher.setattr(Store, "_publish", lambda *_: 1 / 0)
        late_parts_stream(spark, data_dir, out_dir=out_dir)
    result = late_parts_stream(spark, data_dir, out_dir=out_dir)

    assert values(result, "kind", "item_id", "total", "status", "invoice_number") == [
        ("air", 1, 100, "issued", 101),
        ("air", 2, 100, "issued", 103),
        ("air", 3, 100, "office", None),
        ("air", 10, 100, "issued", 101),
        ("air", 11, 7, "issued", 102),
        ("booking", 4, 0, "waiting", None),
        ("booking", 5, 0, "no_booking", None),
    ]
    log_rows = values(Store(spark, out_dir).read("log"), "booking_id", "error")
    assert log_rows == [(1, False), (1, False), (2, False), (2, True), (3, True)]


def test_empty_input_directories_return_empty_result(spark, tables, tmp_path):
    for table in ROW_FACTORIES:
        (tmp_path / "input" / f"{table}.parquet").mkdir(parents=True)
    assert late_parts_stream(spark, tables()).count() == 0
