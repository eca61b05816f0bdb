"""Query plans for large tables avoid broadcasts, range partitioning and redundant writes."""

import pytest
from pyspark.sql.functions import array_join, col

from fareledger.config import DEFAULT_CONFIG
from fareledger.operators import list_pricing
from fareledger.operators.charges import exclude_items_with_supplied
from fareledger.operators.fee_charges import with_schedule_entries
from fareledger.operators.items import pending_tickets, ticket_items
from fareledger.operators.scale import joins
from fareledger.operators.trips import join_ticket_segments
from fareledger.plans.pricing import priced
from fareledger.sources.scratch import staged
from fareledger.sources.sizes import source_bytes
from fareledger.sources.tables import Tables
from tests.examples import entry, master
from tests.support import values


@pytest.fixture
def plan(capsys):
    def get_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Treat every table as too large to broadcast, even if Spark's size estimate allows it."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


@pytest.fixture
def written(monkeypatch):
    """Record the columns of each DataFrame staged by list pricing."""
    staged_columns = []

    def staged_spy(df):
        staged_columns.append(df.columns)
        return staged(df)

    monkeypatch.setattr(list_pricing, "staged", staged_spy)
    return staged_columns


def test_keys_over_row_limit_are_not_broadcast_despite_small_files(spark, plan):
    row_count = joins.MAX_BROADCAST_ROWS + 1
    rejected = staged(
        spark.range(row_count).select(col("id").cast("string").alias("invoice_id"))
    )
    lines = spark.range(row_count + 5).select(
        col("id").cast("string").alias("invoice_id")
    )
    issued = lines.join(
        joins.broadcast_if_few_rows(rejected, row_count), "invoice_id", "left_anti"
    )
    assert "Broadcast" not in plan(issued)
    assert issued.count() == 5


def test_item_keys_of_large_charges_table_are_not_broadcast(
    spark, small_data, plan, nothing_is_small
):
    tables = Tables(spark, small_data)
    filtered_items = exclude_items_with_supplied(
        ticket_items(tables.tickets), tables.booking_charges
    )
    assert "Broadcast" not in plan(filtered_items)


def test_priced_payments_are_not_staged_before_balancing(spark, small_data, written):
    priced.priced_payments(spark, small_data)
    assert written
    assert [columns for columns in written if "pay_no" in columns] == []


def test_schedule_join_scans_lines_once(spark, tables, plan):
    data_dir = tables(
        client_accounts=[{"client": "A", "discounts": [{"code": "D1", "amount": 9}]}],
        master_data=[
            master("CONCEPT", code, schedule=[entry(code, "C")])
            for code in ("B", "A/B")
        ],
    )
    lines = spark.range(4).selectExpr(
        "id",
        "array('B', 'A/B', 'B', null)[id] as concept",
        "array('A', null, '', 'A')[id] as account",
        "1 as scope",
    )
    joined_df = with_schedule_entries(lines, Tables(spark, data_dir), DEFAULT_CONFIG)
    assert plan(joined_df).count("Range (") == 1
    codes = joined_df.select("id", array_join("scheduled.code", ","))
    assert sorted(map(tuple, codes.collect())) == [
        (0, "B,D1"),
        (1, "A/B"),
        (2, "B"),
        (3, ""),
    ]


def test_priced_items_and_fees_are_each_staged_once(spark, small_data, written):
    priced.priced_lines(spark, small_data)
    assert ["origin" in columns for columns in written] == [False, True]


def test_large_tables_are_never_broadcast(spark, small_data, plan, nothing_is_small):
    session = spark.newSession()
    ticket_bytes = source_bytes(Tables(spark, small_data).tickets)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", ticket_bytes // 4)
    tables = Tables(session, small_data)
    tickets = pending_tickets(tables, DEFAULT_CONFIG).select("ticket_id", "booking_id")
    plan_text = plan(join_ticket_segments(tickets, tables.flight_segments))
    assert "Broadcast" not in plan_text
