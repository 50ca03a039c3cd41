"""Validate the models against holdout data, simple baselines and brute-force solutions."""

from __future__ import annotations

import itertools
import math
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from carelens.jobs import discover_jobs
from carelens.models.demand import forecast_network_demand, weekly_demand_forecast
from carelens.models.odds import no_show_odds_ratios
from carelens.models.overbooking import (
    MinuteCosts,
    overbooking_plan,
    recommend_overbooking,
)
from carelens.models.risk import (
    UPCOMING_RISKS,
    no_show_risk_model,
    build_risk_features,
    score_risk,
    upcoming_no_show_forecast,
)
from carelens.models.segments import patient_attendance_segments
from carelens.models.waits import wait_days_model
from carelens.sources.extract import read_inputs
from carelens.warehouse.layout import Warehouse
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    make_appointment,
    assert_same_rows,
    run_sql,
    sorted_rows,
    write_extract,
)

MODEL_JOBS = {
    name: job for name, job in discover_jobs().items() if ".models." in job.__module__
}


def query_visits(source_dir: str, statement: str) -> pa.Table:
    return run_sql(source_dir, f"WITH $loaded, $visits {statement}")


def mean_absolute_error(error_expr: str, table: pa.Table) -> float:
    return table.to_pandas().eval(error_expr).abs().mean(skipna=False)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_models_return_no_rows_for_empty_input(spark, empty_extract, name):
    assert MODEL_JOBS[name](spark, empty_extract).isEmpty()


def test_risk_model_beats_wait_days_baseline_and_is_calibrated(
    spark, network_extract, tmp_path
):
    scored = no_show_risk_model(spark, network_extract, str(tmp_path)).toArrow()
    holdout = query_visits(
        network_extract,
        """SELECT appointment_id, outcome = 'noshow' AS is_no_show, wait_days FROM known_visits
        WHERE outcome IN ('noshow', 'completed') AND appointment_date >= '2025-12-01'""",
    )
    assert_same_rows(scored.drop(["risk"]), holdout.drop(["wait_days"]))
    eval_pdf = scored.to_pandas().merge(holdout.to_pandas())
    assert eval_pdf.risk.between(0, 1).all()
    assert (
        roc_auc(eval_pdf.risk, eval_pdf.is_no_show)
        > roc_auc(eval_pdf.wait_days, eval_pdf.is_no_show) + 0.02
    )
    assert eval_pdf.risk.mean() == pytest.approx(eval_pdf.is_no_show.mean(), abs=0.02)

    saved_model = Warehouse(spark, str(tmp_path)).model("holdout_risk")
    holdout_filter = "appointment_date >= '2025-12-01' AND (is_no_show OR is_completed)"
    features_df = build_risk_features(
        read_inputs(spark, network_extract), holdout_filter
    )
    assert_same_rows(
        score_risk(saved_model, features_df).select(*scored.column_names), scored
    )


def test_risk_model_does_not_leak_holdout_labels(spark, odd_extract, tmp_path):
    tables = generate_edge_case_tables()
    opposite_status = {"NoShow": "Completed", "Completed": "NoShow"}
    tables["appointments"] = [dict(row) for row in tables["appointments"]]
    for row in tables["appointments"]:
        if row["appointment_date"] >= date(2025, 12, 1):
            row["status"] = opposite_status.get(row["status"], row["status"])
    risks, flipped_risks = (
        dict(
            sorted_rows(no_show_risk_model(spark, source_dir), "appointment_id", "risk")
        )
        for source_dir in (odd_extract, write_extract(tmp_path, **tables))
    )
    assert len(risks) > 100
    assert flipped_risks == pytest.approx(risks)


def test_single_class_training_data_gives_low_risk_and_no_odds_ratios(spark, tmp_path):
    visits = [
        make_appointment(1),
        make_appointment(2, appointment_date=date(2026, 1, 5)),
    ]
    source_dir = write_extract(tmp_path, appointments=visits)
    assert 0 < no_show_risk_model(spark, source_dir).first().risk < 0.1
    assert no_show_odds_ratios(spark, source_dir).isEmpty()


def test_no_show_forecast_is_close_to_wait_band_baseline(
    spark, network_extract, tmp_path
):
    forecast = upcoming_no_show_forecast(
        spark, network_extract, str(tmp_path)
    ).toArrow()
    baseline = query_visits(
        network_extract,
        """SELECT clinic_id, appointment_date, count(*) AS booked_count, sum(rate) AS expected_no_shows FROM (
            SELECT *, avg((outcome = 'noshow')::INT)
                FILTER (outcome IN ('noshow', 'completed') AND appointment_date <= '2026-02-24')
                OVER (PARTITION BY wait_days > 0, wait_days > 7, wait_days > 30) AS rate
            FROM known_visits
        )
        WHERE appointment_date BETWEEN '2026-02-25' AND '2026-03-26' AND outcome NOT IN ('canceled', 'rescheduled')
        GROUP BY ALL""",
    )
    assert_same_rows(
        forecast.drop(["expected_no_shows"]), baseline.drop(["expected_no_shows"])
    )
    total, baseline_total = (
        sum(table["expected_no_shows"].to_pylist()) for table in (forecast, baseline)
    )
    assert total == pytest.approx(baseline_total, rel=0.25)
    stored_df = (
        Warehouse(spark, str(tmp_path)).model("upcoming_risk").read(UPCOMING_RISKS)
    )
    assert stored_df.where("risk BETWEEN 0 AND 1").count() == sum(
        forecast["booked_count"].to_pylist()
    )


@pytest.mark.parametrize("extract", ["network_extract", "odd_extract"])
def test_odds_ratios_match_l2_penalised_logistic_regression(spark, request, extract):
    source_dir = request.getfixturevalue(extract)
    training_pdf = query_visits(
        source_dir,
        """SELECT outcome = 'noshow' AS outcome, 1 AS intercept, ln(1 + greatest(wait_days, 0)) AS log_wait,
            start_time < '10' AS early, start_time >= '16' AS late, day_name = 'Monday' AS monday,
            day_name = 'Friday' AS friday, day_name LIKE 'S%' AS weekend
        FROM current_visits WHERE current_visits.outcome IN ('noshow', 'completed')""",
    ).to_pandas()
    labels = training_pdf.pop("outcome").to_numpy(float)
    design = training_pdf.to_numpy(float)
    penalty = np.diag([0.0] + [1.0] * 6)
    coefficients = np.zeros(7)
    for _ in range(30):
        fitted = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T @ (design * (fitted * (1 - fitted))[:, None]) + penalty
        coefficients -= np.linalg.solve(
            hessian, design.T @ (fitted - labels) + penalty @ coefficients
        )
    ratios = sorted(zip(training_pdf, np.exp(coefficients), strict=True))
    expected = [
        (term, pytest.approx(ratio, rel=1e-11), len(training_pdf))
        for term, ratio in ratios
    ]
    assert sorted_rows(no_show_odds_ratios(spark, source_dir)) == expected


def test_demand_forecast_beats_clinic_yearly_mean_baseline(spark, network_extract):
    forecast = weekly_demand_forecast(spark, network_extract).toArrow()
    baseline = query_visits(
        network_extract,
        """SELECT clinic_id, week_start,
            count(*) FILTER (appointment_date - week_start BETWEEN 0 AND 6) AS actual_count,
            count(*) FILTER (DATE '2026-01-12' - appointment_date BETWEEN 1 AND 364) / 52 AS forecast_count
        FROM (SELECT *, DATE '2026-01-12' + 7 * unnest(range(6))::INT AS week_start FROM kpi_visits)
        GROUP BY ALL HAVING min(appointment_date) < '2026-01-12'""",
    )
    assert_same_rows(
        forecast.drop(["forecast_count"]), baseline.drop(["forecast_count"])
    )
    error_expr = "actual_count - forecast_count"
    assert mean_absolute_error(error_expr, forecast) < mean_absolute_error(
        error_expr, baseline
    )


def test_demand_forecast_does_not_leak_holdout_weeks(spark, odd_extract, tmp_path):
    tables = generate_edge_case_tables()
    tables["appointments"] += [
        make_appointment(10_000 + i, appointment_date=date(2026, 1, 12))
        for i in range(50)
    ]
    perturbed_df = weekly_demand_forecast(spark, write_extract(tmp_path, **tables))
    assert_same_rows(
        perturbed_df.drop("actual_count"),
        weekly_demand_forecast(spark, odd_extract).drop("actual_count"),
    )


def test_network_forecast_applies_seasonality_only_with_a_year_of_history():
    assert forecast_network_demand([10, 20], 2) == [15, 15]
    winter_peak = [100] * 13 + [200] * 10 + [100] * 42
    assert all(170 < volume < 200 for volume in forecast_network_demand(winter_peak, 3))


def test_wait_model_is_no_worse_than_appointment_type_median(spark, network_extract):
    predicted = wait_days_model(spark, network_extract).toArrow()
    baseline = query_visits(
        network_extract,
        """SELECT appointment_id, wait_days,
            median(wait_days) FILTER (booked_date < '2025-12-01') OVER (PARTITION BY appt_type_id) AS predicted_days
        FROM known_visits WHERE wait_days >= 0 QUALIFY booked_date >= '2025-12-01'""",
    )
    assert_same_rows(
        predicted.drop(["predicted_days"]), baseline.drop(["predicted_days"])
    )
    error_expr = "wait_days - predicted_days"
    assert mean_absolute_error(error_expr, predicted) <= mean_absolute_error(
        error_expr, baseline
    )
    assert min(predicted["predicted_days"].to_pylist()) >= 0


def test_segments_are_compact_and_assign_patients_to_nearest_centroid(
    spark, network_extract
):
    segmented = patient_attendance_segments(spark, network_extract).toArrow()
    profiles = query_visits(
        network_extract,
        """SELECT patient_id, count(*) AS appt_count, count_if(outcome = 'noshow') / count(*) AS no_show_share,
            count_if(outcome IN ('canceled', 'rescheduled')) / count(*) AS called_off_share
        FROM current_visits WHERE outcome IN ('completed', 'noshow', 'canceled', 'rescheduled')
        GROUP BY ALL HAVING appt_count >= 5""",
    )
    assert_same_rows(segmented.drop(["segment_id"]), profiles)
    pdf = segmented.to_pandas()
    points = pdf[["no_show_share", "called_off_share"]].to_numpy()
    segments = pdf.segment_id.to_numpy()
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None, :] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    assert (
        distances[np.arange(len(points)), segments].sum()
        <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))


def make_daily_bookings_df(spark, risks: list[float]):
    slots = range(len(risks))
    table = pa.table(
        {
            "appointment_id": slots,
            "start_second": [32_400 + 1200 * slot for slot in slots],
            "risk": risks,
        }
    )
    constants = (
        "1L AS provider_id",
        "1L AS clinic_id",
        "DATE '2026-03-02' AS appointment_date",
        "20 AS duration_mins",
    )
    return spark.createDataFrame(table).selectExpr("*", *constants)


def brute_force_expected_cost(
    risks: list[float], overbooked_slots: list[int], costs: MinuteCosts
) -> float:
    """Compute the expected cost of a day of 20-minute slots by enumerating every attendance combination."""
    show_probs = [1 - risk for risk in risks] + [1 - sum(risks) / len(risks)] * len(
        overbooked_slots
    )
    total = 0.0
    for shows in itertools.product((False, True), repeat=len(show_probs)):
        excess = sum(shows) - len(risks)
        conflicts = sum(
            shows[slot] and extra
            for slot, extra in zip(overbooked_slots, shows[len(risks) :], strict=True)
        )
        cost = (
            costs.idle * max(-excess, 0)
            + costs.overtime * max(excess, 0)
            + costs.waiting * conflicts
        )
        total += (
            20
            * cost
            * math.prod(
                p if attended else 1 - p
                for p, attended in zip(show_probs, shows, strict=True)
            )
        )
    return total


def test_overbooking_selects_optimal_number_of_highest_risk_slots(spark):
    risks = [0.1, 0.6, 0.2, 0.3, 0.5, 0.15, 0.25, 0.05]
    costs = MinuteCosts()
    plan = (
        recommend_overbooking(make_daily_bookings_df(spark, risks), costs)
        .orderBy("overbook_rank")
        .collect()
    )
    exact_costs = [
        brute_force_expected_cost(risks, [1, 4, 3, 6][:count], costs)
        for count in range(5)
    ]
    riskiest_first = ["09:20:00", "10:20:00", "10:00:00", "11:00:00"]
    assert [row.start_time for row in plan] == riskiest_first[
        : exact_costs.index(min(exact_costs))
    ]
    assert sum(row.net_benefit for row in plan) == pytest.approx(
        exact_costs[0] - min(exact_costs), rel=0.1
    )


def test_low_risk_slots_are_not_overbooked(spark):
    assert recommend_overbooking(
        make_daily_bookings_df(spark, [0.0, 0.02, 0.03]), MinuteCosts()
    ).isEmpty()


@pytest.mark.parametrize("extract", ["network_extract", "odd_extract"])
def test_overbooking_plan_contains_only_upcoming_slots_of_active_providers(
    spark, request, extract
):
    source_dir = request.getfixturevalue(extract)
    slot_columns = ("provider_id", "appointment_date", "start_time")
    plan = overbooking_plan(spark, source_dir).toArrow()
    eligible_slots = query_visits(
        source_dir,
        "FROM kpi_visits SEMI JOIN slots USING (appointment_id) WHERE active_flag AND appointment_date > '2026-02-24'",
    )
    selected_slots = set(sorted_rows(plan, *slot_columns))
    assert 0 < len(selected_slots) == plan.num_rows
    assert selected_slots < set(sorted_rows(eligible_slots, *slot_columns))
    assert min(plan["net_benefit"].to_pylist()) > 0
