"""Test that joins stay balanced when one client or booking key holds a third of the rows."""

import pytest
from pyspark.sql.functions import count, count_if, expr, spark_partition_id

from fareledger.operators.accounts import with_account, with_matched_account
from fareledger.operators.items import with_booking
from fareledger.sources.scratch import staged
from tests.support import values

ROWS, TASKS = 240_000, 16


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with default skew settings and auto-broadcast off, to mimic large lookups."""
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "256m"
    )
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    return session


@pytest.fixture(scope="module")
def accounts(large):
    return staged(
        large.range(9000).selectExpr("concat('C', id) as client", "id as terms")
    )


def assert_balanced_and_correct(joined_df, mismatch_expr):
    """Assert partitions are under twice the even size with no mismatches; return the row count."""
    flagged_df = joined_df.select(
        spark_partition_id().alias("task"), expr(mismatch_expr).alias("wrong")
    )
    partition_stats = values(
        flagged_df.groupBy("task").agg(count("*"), count_if("wrong"))
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 2 * ROWS / TASKS
    assert sum(mismatch_count for *_, mismatch_count in partition_stats) == 0
    return sum(row_count for _, row_count, _ in partition_stats)


def test_account_match_balances_hot_and_blank_client_keys(large, accounts):
    bookings_df = large.range(ROWS).selectExpr(
        "id as booking_id",
        "case id % 3 when 0 then ' c7' when 1 then '' else concat('C', id % 10000) end as client",
        "if(id % 30 = 1, 'c8', null) as client_tax_id",
    )
    expected = """case when booking_id % 3 = 0 then 7 when booking_id % 30 = 1 then 8
        when booking_id % 3 = 2 and booking_id % 10000 < 9000 then booking_id % 10000 end"""
    matched_df = with_matched_account(staged(bookings_df), accounts)
    assert assert_balanced_and_correct(matched_df, f"not terms <=> {expected}") == ROWS


def test_account_join_balances_null_client_keys(large, accounts):
    drafts_df = large.range(ROWS).selectExpr(
        "id as request_id", "if(id % 3 = 0, null, concat('C', id % 9000)) as client"
    )
    joined_df = with_account(staged(drafts_df), accounts)
    assert (
        assert_balanced_and_correct(joined_df, "not concat('C', terms) <=> client")
        == ROWS
    )


@pytest.mark.parametrize(("how", "rows"), [("inner", 160_000), ("left", ROWS)])
def test_join_to_aggregate_balances_hot_booking_key(large, how, rows):
    tickets_df = large.range(ROWS).selectExpr(
        "id as ticket_id", "if(id % 3 = 0, 0, id) as booking_id"
    )
    tickets_df = staged(tickets_df)
    bookings_df = tickets_df.where("booking_id % 3 < 2").groupBy("booking_id").count()
    mismatch_expr = (
        "not count <=> case booking_id % 3 when 0 then 80000 when 1 then 1 end"
    )
    assert (
        assert_balanced_and_correct(
            with_booking(tickets_df, bookings_df, how), mismatch_expr
        )
        == rows
    )
