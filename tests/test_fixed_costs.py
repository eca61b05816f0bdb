"""Test the fixed overhead a job incurs even on tiny inputs: broadcasts, shuffles and Spark jobs."""

import pytest

from fareledger.operators.codes import with_master_fields
from fareledger.operators.scale import joins
from fareledger.sources.tables import Tables
from tests.examples import master
from tests.support import measured, values


@pytest.mark.parametrize("small", [True, False])
def test_lookups_match_by_kind_and_reuse_broadcast(spark, tables, monkeypatch, small):
    if not small:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    master_rows = [
        master("CARD", "KA", name="a card", lodge=True),
        master("METHOD", "KA", name="a method"),
        master("METHOD", "", name="unnamed"),
        master("CARDK", "B", name="spelled like the card KB"),
    ]
    master_df = Tables(spark, tables(master_data=master_rows)).master_data
    df = spark.sql("VALUES ('KA'), ('KB'), (''), (NULL) AS rows(code)")
    df = with_master_fields(df, "code", master_df, "CARD", card="name", lodge="lodge")
    df = with_master_fields(df, "code", master_df, "METHOD", method="name")
    with measured(spark) as metrics:
        assert values(df) == [
            (None, None, None, None),
            ("", None, None, "unnamed"),
            ("KA", "a card", True, "a method"),
            ("KB", None, None, None),
        ]
    assert (metrics.jobs == 2) == small


def test_only_tiny_input_is_grouped_without_a_shuffle(spark, small_data, monkeypatch):
    def count_spark_jobs():
        with measured(spark) as metrics:
            joins.coalesce_if_tiny(
                Tables(spark, small_data).billing_queue
            ).distinct().collect()
        return metrics.jobs

    assert count_spark_jobs() == 1
    monkeypatch.setattr(joins, "MAX_UNSHUFFLED_BYTES", 100)
    assert count_spark_jobs() == 2
