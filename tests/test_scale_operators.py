"""Check skew-handling operators against plain Python on the default and large-group code paths."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, least, lit

from fareledger.catalog import jobs, sql_statements
from fareledger.operators.scale import graphs, joins
from fareledger.operators.scale.intervals import overlaps
from fareledger.operators.scale.ordering import (
    MAX_GROUP_SETTING,
    SLICE,
    has_large_group,
    range_partition_and_sort,
    with_previous,
    with_rank,
    with_running_totals,
)
from fareledger.sources.tables import Tables
from tests.support import assert_same_rows, run_sql, values

NO_BROADCASTS = [(joins, "MAX_BROADCAST_BYTES"), (joins, "MAX_BROADCAST_ROWS")]
ALWAYS_PREFILTER = [(joins, "MIN_PREFILTERED_BYTES"), (joins, "MIN_PREFILTERED_RATIO")]
DRAWS_SCHEMA = """account string, turn int, credit decimal(19,4), credit_room decimal(29,4),
    contract string, total decimal(19,4), budget decimal(19,4)"""


@pytest.fixture(scope="module")
def many_slices(spark):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_SETTING, "1")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "many_slices"])
def session(request):
    return request.getfixturevalue(request.param)


def get_query_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_large_group_is_detected_only_for_skewed_key(spark):
    df = spark.range(150_000).select(
        (col("id") % 1000).alias("even"), least("id", lit(100_000)).alias("skewed")
    )
    assert not has_large_group(df, ["even"])
    assert has_large_group(df, ["skewed"])


def test_partitions_stay_balanced_when_hot_key_has_tied_timestamps(many_slices):
    df = many_slices.range(12_000).withColumns({"key": lit("hot"), "at": lit(0)})
    partition_sizes = (
        range_partition_and_sort(df, ["key"], ["at", "id"])
        .groupBy(SLICE)
        .count()
        .collect()
    )
    assert len(partition_sizes) == 12
    assert max(row["count"] for row in partition_sizes) < 2_000


def test_rank_running_totals_and_lag_match_reference(session):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, None, "a", "z"]
    rows = [(rng.choice(keys), n * 3, rng.randint(-5, 9)) for n in range(400)]
    df = session.createDataFrame(
        rng.sample(rows, len(rows)), "key string, at int, amount int"
    )

    sums = Counter()
    counts = Counter()
    last_seen = {}
    expected = []
    expected_lag = []
    for key, timestamp, amount in rows:
        sums[key] += amount
        counts[key] += 1
        expected.append((timestamp, counts[key], sums[key]))
        expected_lag.append((timestamp, last_seen.get(key)))
        last_seen[key] = timestamp

    totals_df = with_running_totals(
        df, ["key"], ["at"], rank=lit(1), so_far=col("amount")
    )
    assert values(totals_df, "at", "rank", "so_far") == expected
    ranked_df = with_rank(df, ["key"], ["at"], "rank")
    assert values(ranked_df, "at", "rank") == [row[:2] for row in expected]
    assert (
        values(with_previous(df, ["key"], "at", "before"), "at", "before")
        == expected_lag
    )


def apply_draws_sequentially(draws):
    used_amounts, outcomes = defaultdict(Decimal), []
    for (
        account,
        sequence_no,
        credit,
        available_credit,
        contract,
        total,
        budget,
    ) in draws:
        if (
            available_credit is not None
            and used_amounts[account] + credit > available_credit
        ):
            status = "credit"
        elif contract and budget is None:
            status = "unknown"
        elif contract and used_amounts[account, contract] + total > budget:
            status = "budget"
        else:
            status = "accepted"
            used_amounts[account] += credit
            used_amounts[account, contract] += total
        outcomes.append(
            (
                sequence_no,
                status,
                used_amounts[account],
                contract and used_amounts[account, contract],
            )
        )
    return outcomes


def make_random_draws(available_credit, refund_rate, count=1500):
    rng = random.Random(2)
    budgets = {
        None: None,
        "K1": available_credit and available_credit / 3,
        "K2": Decimal(10**9),
        "K9": None,
    }

    def random_amount():
        return Decimal(rng.randint(1, 99) * (-1 if rng.random() < refund_rate else 1))

    draws = []
    for sequence_no in range(count):
        account = rng.choice(["hot"] * 8 + ["a", "z"])
        contract = rng.choice(list(budgets))
        draws.append(
            (
                account,
                sequence_no,
                random_amount(),
                available_credit,
                contract,
                random_amount(),
                budgets[contract],
            )
        )
    return draws


def test_connected_components_of_path_star_and_ring_graphs(session, monkeypatch):
    monkeypatch.setattr(graphs, "_LINKS_PER_MERGE", 20)
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    star = list(range(200, 300))
    ring = [301, 300, 302]
    edges = [
        *zip(path, path[1:]),
        *[(250, n) for n in star],
        *zip(ring, ring[1:] + ring[:1]),
    ]
    edges_df = session.createDataFrame(
        [*edges, (400, 400), (401, None)], "a long, b long"
    )
    expected = sorted(
        (node, min(component)) for component in (path, star, ring) for node in component
    )
    assert values(graphs.connected_components(edges_df)) == expected


def test_find_roots_resolves_chains_and_flags_cycles(spark):
    chain = [(n, n - 1, Decimal(2)) for n in range(1, 71)]
    cycles = [
        (100, 100, None),
        (101, 102, None),
        (102, 101, None),
        (103, 101, Decimal(1)),
    ]
    edges_df = spark.createDataFrame(
        chain + cycles, "node long, parent long, weight decimal(19,4)"
    )
    expected_rooted = [(n, 0, n, 2 * n, False) for n in range(1, 71)]
    expected_cyclic = [(n, None, None, None, True) for n in range(100, 104)]
    assert values(graphs.find_roots(edges_df)) == expected_rooted + expected_cyclic


def test_overlaps_match_brute_force_comparison(session):
    rng = random.Random(4)
    intervals = []
    for interval_id in rng.sample(range(1000), 300):
        start = rng.randrange(400)
        end = start + rng.choice([1, 1, 2, 3, 5, 8, 60])
        intervals.append(
            (rng.choice(["hot", "hot", "hot", "a", "b"]), interval_id, start, end)
        )

    expected = []
    for owner, interval_id, start, end in intervals:
        overlapping_ids = [
            n for o, n, s, e in intervals if o == owner and s < end and start < e
        ]
        overlapping_ids.remove(interval_id)
        if overlapping_ids:
            expected.append(
                (owner, interval_id, len(overlapping_ids), min(overlapping_ids))
            )

    df = session.createDataFrame(intervals, "owner string, id long, start int, end int")
    assert values(overlaps(df)) == sorted(expected)


def test_skew_join_splits_hot_key_when_joining_to_aggregate(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(20_000).withColumn("key", least("id", lit(2_000)))
    joined_df = joins.join_many_to_one(
        skewed_df, skewed_df.groupBy("key").count(), "key"
    )
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_lookup_table_is_broadcast_only_within_size_limit(
    crowded, small_data, capsys, monkeypatch
):
    tables = Tables(crowded, small_data)

    def get_join_plan():
        offices = joins.broadcast_if_small(
            tables.offices.select(col("office").alias("branch"))
        )
        return get_query_plan(tables.billing_queue.join(offices, "branch"), capsys)

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    assert "BroadcastHashJoin" not in get_join_plan()


@pytest.mark.parametrize(
    ("name", "zeroed"),
    [
        ("invoice_per_ticket", NO_BROADCASTS),
        ("ticket_rule_match", NO_BROADCASTS),
        ("booking_quarantine", NO_BROADCASTS),
        ("booking_variables", NO_BROADCASTS),
        ("ticket_lines", ALWAYS_PREFILTER),
        ("item_charges", ALWAYS_PREFILTER),
        ("invoice_totals", ALWAYS_PREFILTER),
    ],
)
def test_size_thresholds_do_not_change_results(
    crowded, awkward_data, monkeypatch, name, zeroed
):
    for module, threshold_name in zeroed:
        monkeypatch.setattr(module, threshold_name, 0)
    result = jobs()[name](crowded, awkward_data).toArrow()
    assert_same_rows(result, run_sql(awkward_data, sql_statements()[name]))
