"""Test the physical plan properties that determine whether a report scales to a large cluster."""

from __future__ import annotations

import inspect
import re

import pytest

from carelens.analysis.attendance import (
    patient_attendance_history,
    reschedule_chains,
    return_after_missed_visit,
)
from carelens.analysis.providers import provider_ranking_in_specialty
from carelens.analysis.scheduling import freed_slot_refill, provider_double_bookings
from carelens.jobs import discover_jobs
from carelens.plans.calendar import DEFAULT_AS_OF
from carelens.plans.views import DETAIL_VIEW, KPI_VIEW, both_views
from carelens.sources.extract import read_inputs
from carelens.warehouse.mart import (
    appointment_detail,
    appointment_kpi,
    publish_mart_views,
)
from carelens.warehouse.views import read_published_view
from tests.support import (
    make_appointment,
    assert_same_rows,
    get_final_plan,
    patient,
    provider,
    settings,
    measure_shuffle_bytes,
    write_extract,
)

REPORT_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "target" not in inspect.signature(job).parameters
    and ".models." not in job.__module__
}


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_large_input_plans_avoid_cross_joins_broadcasts_and_python_udfs(
    spark, odd_extract, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            REPORT_JOBS[name](spark, odd_extract)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop|Broadcast", plan)
    assert not re.search(r"Window \[.*\n.*Sort .*\n.*SinglePartition", plan)


def test_kpi_view_has_two_shuffles_and_no_sort(spark, network_extract):
    plan = get_final_plan(appointment_kpi(spark, network_extract))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Sort" not in plan


@pytest.mark.parametrize(
    "job",
    [
        patient_attendance_history,
        return_after_missed_visit,
        reschedule_chains,
        provider_double_bookings,
        provider_ranking_in_specialty,
        freed_slot_refill,
    ],
)
def test_multi_branch_reports_scan_appointments_once(spark, network_extract, job):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[appointment_id",
                get_final_plan(job(spark, network_extract)),
            )
        )
        == 1
    )


def test_published_view_pushes_date_filter_down_to_fact_scan(
    spark, odd_extract, warehouse
):
    publish_mart_views(spark, odd_extract, warehouse.root, schema="filtered")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        for view in (KPI_VIEW, DETAIL_VIEW):
            filtered_df = read_published_view(warehouse.mart(), view).where(
                "appointment_date = '2025-03-01'"
            )
            assert "EqualTo(appointment_date,2025-03-01)" in get_final_plan(filtered_df)


def test_published_detail_view_distributes_hot_keys_across_partitions(
    spark, warehouse, tmp_path
):
    visits = [
        make_appointment(
            n, patient_id=n % 3 and n % 2000, provider_id=n % 3 and n % 500
        )
        for n in range(30_000)
    ]
    dimensions = {
        "patients": [patient(n) for n in range(2000)],
        "providers": [provider(n) for n in range(500)],
    }
    source_dir = write_extract(tmp_path / "source", appointments=visits, **dimensions)
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with settings(spark, shuffle_join_conf):
        publish_mart_views(spark, source_dir, warehouse.root, schema="hot")
        shuffles = measure_shuffle_bytes(
            read_published_view(warehouse.mart(), DETAIL_VIEW), holding="appointment_id"
        )
    assert len(shuffles) == 4
    assert all(
        max(partition_bytes) < sum(partition_bytes) / 8 for partition_bytes in shuffles
    )
    assert_same_rows(
        read_published_view(warehouse.mart(), DETAIL_VIEW),
        appointment_detail(spark, source_dir),
    )


def test_dashboard_views_share_one_materialised_join(spark, odd_extract):
    with both_views(read_inputs(spark, odd_extract), DEFAULT_AS_OF) as (
        kpi_df,
        detail_df,
    ):
        assert kpi_df.inputFiles() == detail_df.inputFiles()
        assert not re.search(
            "Join|max_by", get_final_plan(kpi_df) + get_final_plan(detail_df)
        )


def test_report_samples_for_hot_keys_at_most_once(spark, odd_extract, monkeypatch):
    df_class, sample_calls = type(spark.range(0)), []
    sample = df_class.sample
    monkeypatch.setattr(
        df_class,
        "sample",
        lambda *args, **kwargs: sample_calls.append(1) or sample(*args, **kwargs),
    )
    appointment_kpi(spark, odd_extract)
    assert not sample_calls
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        appointment_kpi(spark, odd_extract)
    assert len(sample_calls) == 1
