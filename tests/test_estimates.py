"""Test model predictions against held-out data and approximate aggregates against exact values."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import count

from fareledger.plans.reporting import estimates, travel
from fareledger.sources.scratch import stage_with_metrics
from tests.awkward import generate_edge_case_tables
from tests.examples import booking, office, service, ticket
from tests.support import run_sql, to_normalized_tuples, values, write_tables

DATA_FIXTURES = ["medium_data", "awkward_data"]


def measure(data_dir, result_df, sql):
    (row,) = to_normalized_tuples(run_sql(data_dir, sql, result=result_df.toArrow()))
    print(row)
    return row


def test_void_risk_ranks_holdout_tickets_and_is_calibrated(spark, medium_data):
    auc, bias = measure(
        medium_data,
        estimates.void_risk_model(spark, medium_data),
        """WITH scored AS (FROM result JOIN tickets USING (ticket_id) WHERE voided IS NOT NULL)
        SELECT avg((sign(a.risk - b.risk) + 1) / 2), (SELECT avg(risk - voided::INT) FROM scored)
        FROM scored a, scored b WHERE a.voided AND NOT b.voided""",
    )
    assert auc >= 0.68
    assert abs(bias) <= 0.03


def test_void_risk_has_no_label_leakage(spark, awkward_data, tmp_path):
    rows_by_table = generate_edge_case_tables(seed=7)
    holdout_ids = {
        b["booking_id"]
        for b in rows_by_table["bookings"]
        if (b["booked_at"] or "") >= "2025-04"
    }
    holdout_tickets = [
        row for row in rows_by_table["tickets"] if row["booking_id"] in holdout_ids
    ]
    for row in holdout_tickets:
        row["voided"] = not row["voided"]

    risks = dict(values(estimates.void_risk_model(spark, awkward_data)))
    assert set(risks) == {row["ticket_id"] for row in holdout_tickets}
    assert all(0 <= risk <= 1 for risk in risks.values())
    flipped_df = estimates.void_risk_model(
        spark, write_tables(tmp_path, **rows_by_table)
    )
    assert dict(values(flipped_df)) == risks


def test_void_risk_scores_after_session_observes_metric(spark, tables):
    data_dir = tables(
        bookings=[booking(1, booked_at="2025-01-01"), booking(2)],
        tickets=[ticket(1, voided=True), ticket(2), ticket(3), ticket(4), ticket(5, 2)],
    )
    stage_with_metrics(spark.range(1), seen=count("*"))
    risks = values(estimates.void_risk_model(spark, data_dir))
    assert risks == [(5, pytest.approx(0.25, abs=0.01))]


def test_fare_estimates_are_accurate_on_holdout_tickets(spark, medium_data):
    median_log_error, misflagged_count = measure(
        medium_data,
        estimates.fare_estimate_model(spark, medium_data),
        """SELECT median(abs(ln(expected_fare / fare))),
            count(*) FILTER (suspicious = (fare / expected_fare BETWEEN 1 / 3 AND 3))
        FROM result""",
    )
    assert median_log_error <= 0.25
    assert misflagged_count == 0


def test_concept_model_classifies_holdout_descriptions(spark, medium_data):
    (accuracy,) = measure(
        medium_data,
        estimates.service_concept_model(spark, medium_data),
        """SELECT avg((proposed = concept)::INT) FROM result JOIN booked_services USING (service_id)
        WHERE concept IN (SELECT code FROM master_data WHERE kind = 'CONCEPT')""",
    )
    assert accuracy >= 0.85


def test_edge_case_rows_get_valid_predictions(spark, awkward_data):
    fares = values(estimates.fare_estimate_model(spark, awkward_data), "expected_fare")
    assert fares and all(0 < fare < math.inf for (fare,) in fares)
    predictions = values(estimates.service_concept_model(spark, awkward_data))
    assert predictions and all(
        concept and 0 <= confidence <= 1 for _, concept, confidence in predictions
    )


@pytest.mark.parametrize(
    "first_booked", ["2025-05-01", "2025-01-01"], ids=["none", "one"]
)
def test_models_handle_empty_or_single_row_training_set(spark, tables, first_booked):
    data_dir = tables(
        bookings=[booking(1, booked_at=first_booked), booking(2)],
        tickets=[ticket(1, 1), ticket(2, 2)],
        booked_services=[
            service(1, 1, description="!"),
            service(2, 2, description="Straße"),
        ],
        master_data=[{"kind": "CONCEPT", "code": "HTL"}],
    )
    assert 0 < values(estimates.void_risk_model(spark, data_dir))[-1][1] < 1
    assert 0 < values(estimates.fare_estimate_model(spark, data_dir))[-1][2] < math.inf
    expected = (2, "HTL", 1) if first_booked < "2025-04" else (2, None, None)
    assert values(estimates.service_concept_model(spark, data_dir))[-1] == expected


def test_forecast_beats_daily_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    error_ratio, mismatch_count = measure(
        data_dir,
        estimates.booking_volume_forecast(spark, data_dir),
        """WITH compared AS (
            SELECT r.*, count(*) FILTER (booked_at::DATE = r.day) AS counted,
                count(*) FILTER (booked_at < '2025-06-01') / 335 AS mean
            FROM result r LEFT JOIN bookings USING (branch) GROUP BY ALL
        )
        SELECT sum(abs(forecast - actual)) / sum(abs(mean - actual)), count_if(counted <> actual)
        FROM compared""",
    )
    assert error_ratio <= 0.75
    assert mismatch_count == 0


def test_forecast_follows_weekly_seasonality_and_ignores_target_month(spark, tables):
    days = ["2025-05-19", "2025-05-26", "2025-06-03", None]
    data_dir = tables(
        offices=[office(), office("B01"), office("I01", parent="OFP")],
        bookings=[booking(n, booked_at=day) for n, day in enumerate(days)],
    )
    rows = estimates.booking_volume_forecast(spark, data_dir).collect()
    assert len(rows) == 2 * 30
    for row in rows:
        assert row.forecast == (row.branch == "OFP" and row.day.weekday() == 0)
        assert row.actual == (row.branch == "OFP" and row.day.day == 3)


def test_forecast_uses_bookings_older_than_a_year(spark, tables):
    data_dir = tables(
        offices=[office()],
        bookings=[
            booking(n, booked_at=day)
            for n, day in enumerate(["2023-05-02", "2025-05-26"])
        ],
    )
    rows = estimates.booking_volume_forecast(spark, data_dir).collect()
    assert {row.day.weekday() for row in rows if row.forecast > 0} == {0, 1}


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_fare_quantiles_are_actual_fares_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    fares_sql = """SELECT upper(trim(airline)), currency, b.scope, list(fare ORDER BY fare)
        FROM tickets JOIN bookings b USING (booking_id)
        WHERE NOT voided AND fare > 0 GROUP BY ALL"""
    fares_by_group = {
        row[:3]: row[3] for row in to_normalized_tuples(run_sql(data_dir, fares_sql))
    }

    rows = travel.fare_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.ticket_count for row in rows} == {
        k: len(f) for k, f in fares_by_group.items()
    }
    for row in rows:
        fares, tolerance = fares_by_group[row[:3]], 0.01 * row.ticket_count + 1
        for name, quantile in travel.QUANTILES.items():
            ranks = range(
                bisect_left(fares, row[name]) + 1, bisect_right(fares, row[name]) + 1
            )
            assert any(abs(rank - quantile * len(fares)) <= tolerance for rank in ranks)


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_distinct_travellers_approximates_exact_count(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_sql = """SELECT branch, period, count(*), count(DISTINCT traveller) FROM (
            SELECT if(trim(branch) <> '', branch, 'OFP') AS branch,
                unnest([strftime(booked_at, '%Y-%m'), 'all']) AS period,
                [coalesce(upper(trim(n)), '') FOR n IN [client, last_name, first_name]] AS traveller
            FROM tickets JOIN bookings USING (booking_id) WHERE NOT voided AND booked_at IS NOT NULL
        ) GROUP BY ALL"""
    expected = sorted(to_normalized_tuples(run_sql(data_dir, exact_sql)))

    rows = values(travel.distinct_travellers(spark, data_dir))
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    for (*_, approx_count), (*_, exact_count) in zip(rows, expected):
        assert abs(approx_count - exact_count) <= max(3, 0.05 * exact_count)
