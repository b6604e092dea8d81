"""Tests for streaming jobs with out-of-order input, multiple micro-batches and failures just before a commit."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ridecast.plans.experiments import ab_labelled_predictions
from ridecast.plans.serving_sql import REQUESTS_CTE
from ridecast.settings import DEFAULTS
from ridecast.sources import files
from ridecast.sources.scratch import get_shared_folder
from ridecast.sources.tables import read_table
from ridecast.stores.registry import Registry
from ridecast.streaming import (
    experiments,
    feedback,
    feeds,
    monitoring,
    registry,
    rollback,
    runs,
    serving,
)
from ridecast.streaming.runner import StreamRunner
from tests.support import (
    assert_tables_equal,
    at,
    make_constant_network,
    make_event,
    append_rows,
    make_request,
    run_sql,
    make_snapshot,
    get_reference_sql,
    collect_sorted_tuples,
    read_output_table,
)

ONE_FILE_PER_BATCH_SETTINGS = DEFAULTS.changed(stream={"files_per_batch": 1})


@pytest.fixture
def interrupted(spark, data, out, monkeypatch):
    """Return a function that fails a job between writing and committing its second batch, then restarts it."""
    original_run = StreamRunner.run

    def run_with_failure(runner, stream, handle_batch, **options):
        def handle_and_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped before the commit")

        original_run(runner, stream, handle_and_fail, **options)

    def run_with_restart(job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="before the commit"
        ):
            patch.setattr(StreamRunner, "run", run_with_failure)
            job(spark, data, out, ONE_FILE_PER_BATCH_SETTINGS)
        return job(spark, data, out, ONE_FILE_PER_BATCH_SETTINGS)

    return run_with_restart


@pytest.fixture
def scatter(small_data, data):
    """Return a function that copies sample tables to the data folder, randomly splitting each into three files."""

    def copy_tables(*table_names):
        for name in table_names:
            table = pq.read_table(f"{small_data}/{name}.parquet")
            for row_indices in np.array_split(
                np.random.default_rng(0).permutation(len(table)), 3
            ):
                append_rows(data, name, table.take(row_indices))

    return copy_tables


def count(data, sql):
    return len(run_sql(data, sql))


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (feedback.feedback_join_stream, ["run_predictions", "feedback"]),
        (experiments.ab_metrics_stream, ["run_predictions", "runs"]),
        (registry.registry_state_stream, ["registry_events"]),
        (monitoring.alert_notifications_stream, ["telemetry"]),
        (runs.run_progress_stream, ["run_logs", "runs"]),
    ],
)
def test_stream_output_matches_batch_result(data, scatter, interrupted, job, tables):
    scatter(*tables)
    assert_tables_equal(interrupted(job), run_sql(data, get_reference_sql(job)))


def test_feed_stream_updates_routes_and_is_noop_without_new_feeds(
    spark, data, out, scatter, interrupted
):
    scatter("feed_files", "routes")
    result_df = interrupted(feeds.feed_arrival_stream)
    assert_tables_equal(
        result_df, run_sql(data, get_reference_sql(feeds.feed_arrival_stream))
    )
    assert_tables_equal(read_table(spark, out, "routes"), result_df.drop("feed_id"))
    assert (
        feeds.feed_arrival_stream(spark, data, out).inputFiles()
        == result_df.inputFiles()
    )


def test_feedback_is_ingested_or_quarantined_exactly_once(
    spark, data, out, scatter, interrupted
):
    scatter("feedback", "feedback")
    assert_tables_equal(
        interrupted(feedback.feedback_ingest_stream),
        run_sql(data, get_reference_sql(feedback.feedback_ingest_stream)),
    )
    n_ingested, n_quarantined = (
        read_output_table(spark, out, name).count()
        for name in ("feedback_history", "feedback_quarantine")
    )
    assert n_quarantined > 0 and n_ingested + n_quarantined == count(
        data, "SELECT DISTINCT feedback_id FROM feedback"
    )


def test_each_request_gets_exactly_one_response(spark, data, out, scatter, interrupted):
    scatter("api_requests", "registry_events", "model_weights")
    responses_df = interrupted(serving.request_scoring_stream)
    assert_tables_equal(
        responses_df, run_sql(data, get_reference_sql(serving.request_scoring_stream))
    )
    rejected_df = read_output_table(spark, out, "rejected_requests").filter(
        "problem IS NOT NULL"
    )
    assert collect_sorted_tuples(
        rejected_df, "request_id", "status"
    ) == collect_sorted_tuples(
        responses_df.filter("status != 200"), "request_id", "status"
    )


def test_ab_serving_logs_runs_and_prediction_ids_for_feedback(
    spark, data, out, interrupted
):
    events = [
        make_event(1, 1, "Production", 0),
        make_event(2, 2, "Staging", 0),
        make_event(3, 1, "Production", 0, "untested"),
    ]
    append_rows(
        data, "registry_events", [*events, make_event(4, 2, "Staging", 0, "untested")]
    )
    append_rows(
        data,
        "model_weights",
        [make_constant_network(1, 10.0), make_constant_network(2, 20.0)],
    )
    # Caller 83 maps to the last control bucket, and caller 75 to the first treatment bucket.
    append_rows(
        data,
        "api_requests",
        [make_request(1, caller_id=83), make_request(2, caller_id=75), make_request(3)],
    )
    other_requests = [
        make_request(4, caller_id=75, model_name="untested"),
        make_request(5, features=None),
    ]
    append_rows(data, "api_requests", [make_request(2, caller_id=75), *other_requests])
    assert collect_sorted_tuples(interrupted(experiments.ab_test_serving)) == [
        (1, "m", "control", 1, 10.0, "request-1"),
        (2, "m", "treatment", 2, 20.0, "request-2"),
        (3, "m", None, 1, 10.0, "request-3"),
        (4, "untested", None, 1, None, None),
    ]
    labelled_df = ab_labelled_predictions(spark, f"{out}/tracking")
    assert collect_sorted_tuples(
        labelled_df, "prediction_id", "ab_group", "model_version", "actual"
    ) == [
        ("request-1", "control", "1", None),
        ("request-2", "treatment", "2", None),
    ]
    ab_disabled_df = experiments.ab_test_serving(
        spark, data, settings=DEFAULTS.changed(experiment={"enabled": False})
    )
    assert set(collect_sorted_tuples(ab_disabled_df, "ab_group", "model_version")) == {
        (None, 1)
    }


def test_late_request_updates_first_rate_limited_request(data, interrupted):
    burst_requests = [make_request(n, n / 200, caller_id=1) for n in range(105)]
    append_rows(
        data,
        "api_requests",
        burst_requests[2:]
        + [make_request(200 + n, 0, caller_id=2) for n in range(100)],
    )
    append_rows(
        data,
        "api_requests",
        burst_requests[:50]
        + [make_request(400 + n, 0) for n in range(150)]
        + [make_request(999, 1, caller_id=1)],
    )
    assert collect_sorted_tuples(interrupted(serving.rate_limit_stream)) == [
        (1, at(0), 105, 5, 100)
    ]


def test_streaming_window_metrics_match_exact_values_within_tolerance(
    spark, data, out, scatter, interrupted
):
    scatter("api_requests")
    windows = collect_sorted_tuples(interrupted(monitoring.health_windows_stream))
    stale_predicate = "logged_at > received_at + INTERVAL 1 HOUR"
    reference_sql = f"""
        WITH {REQUESTS_CTE},
        copies AS (
            SELECT *, time_bucket(INTERVAL 5 MINUTE, received_at) - to_minutes(unnest(range(0, 60, 5))) AS window_start
            FROM requests WHERE NOT ({stale_predicate}))
        SELECT model_name, window_start, count(*), count(*) FILTER (failed) / count(*),
               quantile_disc(latency_ms, 0.95) FILTER (isfinite(latency_ms))
        FROM copies GROUP BY 1, 2 ORDER BY 1, 2"""
    expected = [tuple(row.values()) for row in run_sql(data, reference_sql).to_pylist()]
    assert [row[:4] for row in windows] == [row[:4] for row in expected]
    assert [row[4] for row in windows] == [
        row[4] and pytest.approx(row[4], rel=0.01) for row in expected
    ]
    n_stale = count(
        data, f"SELECT DISTINCT request_id FROM api_requests WHERE {stale_predicate}"
    )
    assert read_output_table(spark, out, "stale_requests").count() == n_stale


def test_late_snapshot_retracts_notification_dated_days_later(data, interrupted):
    minutes_per_day = 24 * 60
    append_rows(
        data,
        "telemetry",
        [
            make_snapshot(1, 0),
            make_snapshot(3, 6 * minutes_per_day, 0.5),
            make_snapshot(4, 9 * minutes_per_day),
        ],
    )
    append_rows(
        data,
        "telemetry",
        [make_snapshot(2, 3 * minutes_per_day, 0.5), make_snapshot(1, 0)],
    )
    notifications_df = interrupted(monitoring.alert_notifications_stream)
    assert collect_sorted_tuples(notifications_df, "snapshot_id", "transition") == [
        (2, "raised"),
        (4, "cleared"),
    ]


@pytest.fixture
def three_versions(data):
    events = [
        make_event(1, 1, "Archived", -90),
        make_event(2, 2, "Archived", -90),
        make_event(3, 3, "Production", -90),
    ]
    return append_rows(
        data, "registry_events", [*events, make_event(4, 1, "Production", -90, "alone")]
    )


def test_monitor_rolls_back_and_notifies_once(
    spark, data, out, three_versions, interrupted
):
    append_rows(
        data,
        "telemetry",
        [
            make_snapshot(1, -90, 0.5),
            make_snapshot(2, 5, 0.5, model_name="unregistered"),
        ],
    )
    append_rows(
        data,
        "telemetry",
        [make_snapshot(3, 20, 0.5), make_snapshot(4, 5, 0.5, model_name="alone")],
    )
    append_rows(
        data,
        "telemetry",
        [make_snapshot(5, 10, latency_p95=900.0), make_snapshot(6, 999, 0.5)],
    )
    decisions_df = interrupted(rollback.monitor_and_rollback)
    assert_tables_equal(
        decisions_df, run_sql(data, get_reference_sql(rollback.monitor_and_rollback))
    )
    assert ("m", 5, at(10), "latency", 3, 2, True) in collect_sorted_tuples(
        decisions_df
    )

    new_events_df = Registry(spark, out).events().filter("event_id > 4")
    assert collect_sorted_tuples(new_events_df, "version", "stage") == [
        (2, "Production"),
        (3, "Archived"),
    ]
    assert collect_sorted_tuples(
        read_output_table(spark, out, "rollback_notifications"), "model_name", "reason"
    ) == [("m", "error_rate")]
    blocked_rollbacks = collect_sorted_tuples(
        read_output_table(spark, out, "impossible_rollbacks"), "model_name", "obstacle"
    )
    assert blocked_rollbacks == [
        ("alone", "no_previous_version"),
        ("unregistered", "no_production_version"),
    ]


@pytest.mark.parametrize(
    "job", [rollback.monitor_and_rollback, rollback.release_watch_stream]
)
def test_monitor_rolls_back_when_enabled_and_rearms_after_release(
    spark, data, out, three_versions, job
):
    def read_notifications():
        return collect_sorted_tuples(
            read_output_table(spark, out, "rollback_notifications"),
            "snapshot_id",
            "from_version",
            "to_version",
        )

    append_rows(data, "telemetry", [make_snapshot(1, 20, 0.5)])
    decisions_df = job(
        spark, data, out, DEFAULTS.changed(monitor={"auto_rollback": False})
    )
    assert collect_sorted_tuples(
        decisions_df.dropna(), "model_name", "rolled_back"
    ) == [("m", False)]
    assert Registry(spark, out).events().count() == 4

    rearm_settings = ONE_FILE_PER_BATCH_SETTINGS.changed(monitor={"rearm": True})
    for snapshot_id in (2, 3):
        append_rows(
            data, "telemetry", [make_snapshot(snapshot_id, 20 * snapshot_id, 0.5)]
        )
    assert collect_sorted_tuples(
        job(spark, data, out, rearm_settings).dropna(), "snapshot_id", "rolled_back"
    ) == [(1, True)]
    assert (
        read_notifications() == [(2, 3, 2)]
        and Registry(spark, out).events().count() == 6
    )

    append_rows(data, "registry_events", [make_event(5, 70, "Production", 100)])
    append_rows(
        data, "telemetry", [make_snapshot(4, 100, 0.5), make_snapshot(5, 105, 0.5)]
    )
    assert collect_sorted_tuples(
        job(spark, data, out, rearm_settings).dropna(), "snapshot_id", "rolled_back"
    ) == [(1, True), (5, True)]
    assert read_notifications() == [(2, 3, 2), (5, 70, 3)]


def test_stream_cleans_up_scratch_tables(spark, data, three_versions):
    def list_scratch_tables():
        return [
            name
            for name in files.list_names(spark, get_shared_folder(spark))
            if "scratch" in name
        ]

    tables_before = list_scratch_tables()
    decisions_df = rollback.monitor_and_rollback(
        spark, append_rows(data, "telemetry", [make_snapshot(1, 20, 0.5)])
    )
    assert list_scratch_tables() == tables_before and decisions_df.count() == 1


def test_polling_stream_stops_after_configured_duration(spark, data, out):
    append_rows(data, "registry_events", [])
    registry.registry_state_stream(
        spark, data, out, DEFAULTS.changed(stream={"poll_seconds": 1, "run_seconds": 1})
    )
    assert spark.streams.active == []


def test_serving_switches_version_when_health_check_alerts(
    spark, data, out, three_versions, interrupted
):
    append_rows(
        data,
        "model_weights",
        [make_constant_network(1, 10.0), make_constant_network(3, 30.0)],
    )
    # Ten requests per minute, all failing between minutes 5 and 10. Version 2 has no saved weights to restore.
    requests = [make_request(n, n / 10, failed=50 <= n < 100) for n in range(200)]
    for start, end in ((0, 70), (60, 130), (130, 200)):
        append_rows(data, "api_requests", requests[start:end])
    responses = collect_sorted_tuples(
        interrupted(rollback.serve_with_live_rollback),
        "request_id",
        "model_version",
        "prediction",
    )
    assert responses == [(n, 3, 30.0) if n < 100 else (n, 1, 10.0) for n in range(200)]
    notifications = collect_sorted_tuples(
        read_output_table(spark, out, "rollback_notifications"),
        "checked_at",
        "from_version",
        "to_version",
    )
    assert notifications == [(at(10), 3, 1)]


def test_serving_rolls_back_from_version_without_weights(spark, data, three_versions):
    append_rows(
        data,
        "model_weights",
        [make_constant_network(1, 10.0), make_constant_network(2, 20.0)],
    )
    append_rows(data, "api_requests", [make_request(n, n / 10) for n in range(1500)])
    responses_df = rollback.serve_with_live_rollback(spark, data)
    assert collect_sorted_tuples(
        responses_df.groupBy("status", "model_version").count()
    ) == [(200, 2, 1400), (500, None, 100)]


@pytest.mark.parametrize("cuts", [[], [450, 805]])
def test_serving_in_order_requests_is_independent_of_batch_boundaries(
    spark, data, three_versions, cuts
):
    append_rows(
        data,
        "model_weights",
        [make_constant_network(1, 10.0), make_constant_network(2, 20.0)],
    )
    # Neither a later registration nor a future-dated request should suppress the health checks.
    append_rows(
        data,
        "registry_events",
        [make_event(5, 4, "None", 5000), make_event(6, 4, "Staging", 30)],
    )
    requests = [make_request(9999, 600)] + [
        make_request(n, n / 10, failed=True) for n in range(1200)
    ]
    for start, end in zip([0, *cuts], [*cuts, None]):
        append_rows(data, "api_requests", requests[start:end])
    responses = collect_sorted_tuples(
        rollback.serve_with_live_rollback(
            spark, data, None, ONE_FILE_PER_BATCH_SETTINGS
        ),
        "request_id",
        "model_version",
    )
    # Version 3 has no weights and reaches 100 requests by minute 10. Version 2 is in its grace period until minute 70.
    assert responses[:-1] == [
        (n, None if n < 100 else 2 if n < 750 else 1) for n in range(1200)
    ]
    # The out-of-order request is served using the state at the end of its micro-batch.
    assert responses[-1] == (9999, 2 if cuts else 1)
