"""Tests for alert rules, incidents, rollback chains and serving health estimates."""

import random

import numpy as np
import pytest

from ridecast.operators import rollbacks
from ridecast.plans import monitoring
from ridecast.plans.serving_sql import REQUESTS_CTE
from ridecast.settings import DEFAULTS
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    at,
    make_event,
    append_rows,
    make_request,
    run_sql,
    make_snapshot,
    collect_sorted_tuples,
)


def test_rollback_rule(spark, data):
    cases = [
        ((0.03, 150.0, 500), ("ok", False)),
        ((0.05, 200.0, 500), ("ok", False)),
        ((0.06, 250.0, 100), ("error_rate", True)),
        ((NAN, 250.0, 500), ("latency", True)),
        ((0.06, 250.0, 99), ("error_rate", False)),
        ((0.06, 150.0, None), ("error_rate", False)),
        ((None, INF, 500), ("no_metrics", False)),
    ]
    for n, ((rate, p95, count), _) in enumerate(cases):
        append_rows(
            data,
            "telemetry",
            [make_snapshot(n, 0, rate, latency_p95=p95, request_count=count)],
        )
    checks = collect_sorted_tuples(
        monitoring.rollback_checks(spark, data),
        "snapshot_id",
        "reason",
        "should_rollback",
    )
    assert checks == [(n, *expected) for n, (_, expected) in enumerate(cases)]


def test_snapshot_is_stale_only_when_age_is_known_and_exceeds_one_hour(spark, data):
    snapshots = [
        make_snapshot(n, 60, measured_at=timestamp)
        for n, timestamp in enumerate([None, at(61), at(0), at(-1e-6)])
    ]
    snapshots += [
        make_snapshot(4, 0, NAN),
        make_snapshot(5, 0, None, latency_p95=None, request_count=None),
    ]
    verdicts = collect_sorted_tuples(
        monitoring.telemetry_validation(
            spark, append_rows(data, "telemetry", snapshots)
        ),
        "snapshot_id",
        "verdict",
    )
    assert [verdict for _, verdict in verdicts] == [
        "valid",
        "valid",
        "valid",
        "stale",
        "incomplete",
        "empty",
    ]


def test_invalid_snapshot_does_not_close_incident(spark, data):
    append_rows(
        data,
        "telemetry",
        [
            make_snapshot(n, n, rate)
            for n, rate in enumerate([0.2, NAN, 0.3, 0.0, 0.0, 0.1])
        ]
        * 2,
    )
    incidents_df = monitoring.alert_incidents(spark, data)
    actual = collect_sorted_tuples(
        incidents_df, "first_snapshot_id", "n_alerts", "recovered_at", "max_error_rate"
    )
    assert actual == [(0, 2, at(3), 0.3), (5, 1, None, 0.1)]


@pytest.mark.parametrize("alerts_per_pass", [3, rollbacks.ALERTS_PER_PASS])
def test_rollback_chain_respects_probation_and_stops_when_versions_are_exhausted(
    spark, data, monkeypatch, alerts_per_pass
):
    monkeypatch.setattr(rollbacks, "ALERTS_PER_PASS", alerts_per_pass)
    stages = {
        1: "Archived",
        2: "Production",
        3: "Staging",
        4: "Archived",
        5: "Production",
        6: "Archived",
    }
    append_rows(
        data,
        "registry_events",
        [make_event(version, version, stage, 0) for version, stage in stages.items()],
    )
    append_rows(
        data,
        "telemetry",
        [
            make_snapshot(n, minute, 0.5)
            for n, minute in enumerate([0, 1, 1, 30, 61, 62, 100, 500, 900])
        ],
    )
    chain = collect_sorted_tuples(
        monitoring.rollback_chain(spark, data),
        "rollback_no",
        "snapshot_id",
        "from_version",
        "to_version",
    )
    assert chain == [(1, 1, 5, 4), (2, 5, 4, 2), (3, 7, 2, 1)]


def test_window_percentiles_are_exact_for_edge_case_latencies(spark, data):
    rng = random.Random(2)
    latency_samplers = {
        "crowded": lambda: 200 + rng.random() / 1000,
        "scattered": lambda: rng.choice([-1, 0, 1, 1]) * 10 ** rng.uniform(-30, 30),
        "untimed": lambda: rng.choice([None, NAN, INF]),
    }
    model_names = list(latency_samplers) * 200
    requests = [
        make_request(
            n, 660 + n / 5, model_name=name, latency_ms=latency_samplers[name]()
        )
        for n, name in enumerate(model_names)
    ]
    assert_matches_sql(
        spark, monitoring.health_windows, append_rows(data, "api_requests", requests)
    )


def test_windows_use_configured_duration_and_slide(spark, data):
    append_rows(
        data,
        "api_requests",
        [
            make_request(n, minute, latency_ms=10.0 * n)
            for n, minute in enumerate([0, 9, 10, 25])
        ],
    )
    settings = DEFAULTS.changed(monitor={"window_minutes": 20, "check_minutes": 10})
    windows = collect_sorted_tuples(
        monitoring.health_windows(spark, data, settings),
        "window_start",
        "request_count",
        "latency_p95",
    )
    assert windows == [
        (at(-10), 2, 9.5),
        (at(0), 3, 19.0),
        (at(10), 2, 29.5),
        (at(20), 1, 30.0),
    ]


def test_version_health_estimates_are_within_tolerance(spark, medium_data):
    sql = f"WITH {REQUESTS_CTE} SELECT * REPLACE (coalesce(version, -1) AS version) FROM served"
    groups = run_sql(medium_data, sql).to_pandas().groupby(["model_name", "version"])
    estimates = monitoring.version_health_approx(spark, medium_data).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        requests_pdf = groups.get_group((row.model_name, row.model_version or -1))
        assert (row.n_requests, row.error_rate) == (
            len(requests_pdf),
            pytest.approx(requests_pdf.failed.mean()),
        )
        assert row.n_callers == pytest.approx(
            requests_pdf.caller_id.nunique(), rel=0.05, abs=2
        )
        finite_latencies = requests_pdf.latency_ms[np.isfinite(requests_pdf.latency_ms)]
        bounds = np.percentile(
            finite_latencies, [49, 51, 94, 96], method="inverted_cdf"
        )
        assert (
            bounds[0] <= row.latency_p50 <= bounds[1]
            and bounds[2] <= row.latency_p95 <= bounds[3]
        )
