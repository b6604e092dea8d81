"""Compare every job that has reference SQL against it, using sample data, edge-case data and large-input plans."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from ridecast.catalog import JOBS
from ridecast.sources.scratch import materialize
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_matches_sql,
    recorded_plans,
    get_reference_sql,
    find_unscalable_operators,
)

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
# Streaming jobs have their own tests, which process the sample tables in several micro-batches.
BATCH_JOBS = [name for name in JOBS_WITH_SQL if ".plans." in JOBS[name].__module__]
# One representative job for each plan change that large inputs trigger.
SALTED_JOBS = [
    "trips_with_routes",
    "encoded_records",
    "prediction_intervals",
    "ab_error_boxplot",
    "ab_metrics_stream",
    "run_comparison",
    "early_stopping_replay",
    "stage_history",
    "version_registration",
    "running_latency_total",
    "health_windows",
    "alert_incidents",
    "release_watch_stream",
]


def plans_of_comparison(spark, job, data_dir):
    with recorded_plans() as plans:
        assert_matches_sql(spark, job, data_dir)
    return plans


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_data, tmp_path_factory):
    """Yield futures for the selected comparisons. They run concurrently because each leaves most cores idle."""
    data_dirs = {
        "sample": medium_data,
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
    }
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [(params["name"], params["rows"]) for params in selected_params]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, dataset): pool.submit(
            plans_of_comparison, spark, JOBS[name], data_dirs[dataset]
        )
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "rows"),
    [*product(BATCH_JOBS, ["sample"]), *product(JOBS_WITH_SQL, ["odd"])],
)
def test_job_matches_reference_sql_with_scalable_plans(comparisons, name, rows):
    assert find_unscalable_operators(comparisons[name, rows].result()) == []


def test_records_plan_of_materialized_dataframe(spark):
    with recorded_plans() as plans:
        materialize(spark.range(2).toDF("other").crossJoin(spark.range(2))).collect()
    assert find_unscalable_operators(plans) == ["BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", SALTED_JOBS)
def test_job_matches_reference_sql_with_salting(spark, small_data, as_if_large, name):
    assert_matches_sql(spark, JOBS[name], small_data)


@pytest.mark.parametrize(
    ("name", "read", "unread"),
    [
        ("request_counters", "worker_id", "features"),
        ("quality_gate", "EqualTo(kind,metric)", "text_value"),
        ("service_dates", "EqualTo(file_name,calendar.txt)", "delivered_at"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_data, capsys, name, read, unread
):
    JOBS[name](spark, small_data).explain("formatted")
    scan_lines = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(("PushedFilters", "ReadSchema"))
    ]
    assert read in "".join(scan_lines) and unread not in "".join(scan_lines)
