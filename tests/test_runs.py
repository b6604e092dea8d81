"""Tests for run tracking: logging runs, merging run logs and querying the results."""

import time
from pathlib import Path

import pytest

from ridecast.plans import runs
from ridecast.settings import DEFAULTS
from ridecast.sources.tables import read_table
from ridecast.stores.tracker import RunTracker
from ridecast.streaming.runs import run_progress_stream
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    at,
    make_event,
    append_rows,
    run,
    collect_sorted_tuples,
    read_output_table,
)


def log(data, *entries):
    """Append (run_id, kind, name, value, step) log entries one minute apart, plus a duplicate of the first."""
    rows = [
        dict(log_id=n, run_id=run_id, kind=kind, name=name, step=step, logged_at=at(n))
        | {"metric_value" if kind == "metric" else "text_value": value}
        for n, (run_id, kind, name, value, step) in enumerate(entries)
    ]
    return append_rows(data, "run_logs", [*rows, rows[0]])


def test_log_merge_preserves_params_overwrites_tags_and_keeps_first_terminal_status(
    spark, data, out
):
    append_rows(
        data,
        "runs",
        [
            run("a", status="RUNNING", params={"rate": "1"}, tags={"team": "x"}),
            run("b", run_name="kept"),
        ],
    )
    expected_params = [("epochs", "5"), ("rate", "1")]
    log(
        data,
        ("a", "metric", "loss", NAN, 1),
        ("a", "param", "rate", "2", None),
        ("a", "param", "epochs", "5", None),
        ("a", "param", "epochs", "6", None),
        ("a", "tag", "team", "y", None),
        ("a", "tag", "team", None, None),
        ("a", "end", None, "KILLED", None),
        ("a", "end", None, "FINISHED", None),
        ("b", "end", None, "FAILED", None),
        ("nobody", "metric", "loss", 1.0, 1),
    )
    for _ in range(2):
        assert collect_sorted_tuples(runs.run_log_merge(spark, data, out)) == [
            (
                "a",
                "run_19700101_000000",
                "KILLED",
                0,
                1709510760000,
                expected_params,
                [("team", "y")],
                1,
            ),
            ("b", "kept", "FINISHED", 0, None, [], [], 0),
        ]
    quarantined = collect_sorted_tuples(
        read_output_table(spark, out, "run_log_quarantine"), "log_id", "reason"
    )
    assert quarantined == [
        (1, "param_change"),
        (3, "param_change"),
        (5, "missing_value"),
        (9, "unknown_run"),
    ]
    assert collect_sorted_tuples(
        read_output_table(spark, out, "metric_history"), "log_id"
    ) == [(0,)]
    assert collect_sorted_tuples(
        read_table(spark, out, "runs"), "run_id", "status"
    ) == [("a", "KILLED"), ("b", "FINISHED")]


def test_quality_gate_skips_missing_metrics_and_fails_invalid_metrics(spark, data):
    append_rows(data, "runs", [run(name) for name in ("broken", "edge", "silent")])
    log(
        data,
        ("edge", "metric", "r2", 0.8, 2),
        ("edge", "metric", "r2", 0.1, None),
        ("edge", "metric", "MAE", 99.0, None),
        ("broken", "metric", "mae", 1.0, 0),
        ("broken", "metric", "mae", None, None),
    )
    assert collect_sorted_tuples(runs.quality_gate(spark, data)) == [
        ("broken", False, None, None, 1, False),
        ("edge", None, None, True, 1, True),
        ("silent", None, None, None, 0, False),
    ]
    custom_settings = DEFAULTS.changed(
        quality={"promotion": [{"metric": "MAE", "limit": 50}]}
    )
    assert ("edge", False, 1, False) in collect_sorted_tuples(
        runs.quality_gate(spark, data, custom_settings)
    )
    assert_matches_sql(spark, runs.latest_run_metrics, data)


def test_compares_selected_runs_on_arbitrary_metric(spark, data):
    append_rows(
        data, "runs", [run("a", params={"rate": "1"}), run("silent"), run("other")]
    )
    log(data, ("a", "metric", "val.loss", 2.0, 1), ("a", "metric", "val.loss", 9.0, 0))
    comparison_df = runs.metric_across_runs(spark, data, "val.loss", ["a", "silent"])
    assert collect_sorted_tuples(comparison_df, "run_id", "params", "value") == [
        ("a", [("rate", "1")], 2.0),
        ("silent", [], None),
    ]


def test_early_stopping_treats_ties_and_invalid_losses_as_no_improvement(spark, data):
    curves = {
        "stops": [9, 5, 5, NAN, 6, None, -INF, 1, 0],
        "goes_on": [9, 9, 9, 9, 9, 8],
        "never_starts": [NAN] * 5 + [1],
    }
    log(
        data,
        *[
            (name, "metric", "val_loss", loss, 10 * n)
            for name in curves
            for n, loss in enumerate(curves[name])
        ]
    )
    assert collect_sorted_tuples(runs.early_stopping_replay(spark, data)) == [
        ("goes_on", 6, None, 50, 8.0, 0),
        ("never_starts", 6, 40, None, None, 1),
        ("stops", 9, 60, 10, 5.0, 2),
    ]


def test_evaluation_experiments_get_unique_stable_ids(spark, data, out):
    names_by_id = {3: "a", 9: "a", 4: "b", 5: "b_evaluation"}
    append_rows(
        data,
        "runs",
        [
            run(str(n), experiment_id=n, experiment_name=name)
            for n, name in names_by_id.items()
        ],
    )
    first_result = collect_sorted_tuples(runs.experiment_create(spark, data, out))
    existing = [row for row in first_result if not row[2]]
    assert existing == [
        ("a", 3, False, 2),
        ("b", 4, False, 1),
        ("b_evaluation", 5, False, 1),
    ]

    append_rows(data, "runs", [run("new", experiment_id=1, experiment_name="0")])
    second_result = collect_sorted_tuples(runs.experiment_create(spark, data, out))
    new_ids = {
        name: experiment_id
        for name, experiment_id, created, _ in second_result
        if created
    }
    assert set(first_result) < set(second_result) and list(new_ids) == [
        "0_evaluation",
        "a_evaluation",
    ]
    assert len(set(new_ids.values())) == 2 and min(new_ids.values()) > 9


def test_tracker_records_failed_run_with_latest_metric(spark, out):
    tracker = RunTracker(spark, out)
    with pytest.raises(ValueError, match="already"), tracker.start_run(
        "trial"
    ) as active_run:
        active_run.log_metrics({"mae": 9.0})
        active_run.log_metrics({"mae": 4.0})
        active_run.log_params({"epochs": 3})
        active_run.log_params({"epochs": 4})
    (info,) = runs.run_info(spark, tracker.folder, [active_run.run_id]).collect()
    assert (info.status, info.params, info.metrics) == (
        "FAILED",
        [("epochs", "3")],
        [("mae", 4.0)],
    )
    assert (
        read_table(spark, tracker.folder, "runs").first().run_name.startswith("run_2")
    )


def test_run_status_and_losses_are_visible_while_running(spark, out):
    tracker = RunTracker(spark, out)
    with tracker.start_run("trial") as active_run:
        assert collect_sorted_tuples(
            read_table(spark, tracker.folder, "runs"), "status", "end_time"
        ) == [("RUNNING", None)]
        active_run.log_metrics({"loss": 4.0}, step=1)
        deadline = time.monotonic() + 60
        while (
            not list(Path(tracker.folder).glob("run_logs.parquet/*/_SUCCESS"))
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        assert collect_sorted_tuples(
            run_progress_stream(spark, tracker.folder), "status", "curve"
        ) == [("RUNNING", [(1, 4.0, None)])]
    assert collect_sorted_tuples(
        read_output_table(spark, tracker.folder, "runs"), "status"
    ) == [("FINISHED",)]


def test_runs_resolve_experiment_id_by_name(spark, data, out):
    names_by_id = {3: "a", 9: "b", 5: "b_evaluation", 4: "b_evaluation"}
    append_rows(
        data,
        "runs",
        [
            run(str(n), experiment_id=n, experiment_name=name)
            for n, name in names_by_id.items()
        ],
    )
    training_run_ids = ["3", "3", "9", "5", "unknown", None]
    events = [
        make_event(n, n, "Staging", 0, run_id=run_id)
        for n, run_id in enumerate(training_run_ids)
    ]
    append_rows(
        data,
        "registry_events",
        [
            *events,
            make_event(8, 8, "Staging", 0, run_id="3"),
            make_event(9, 8, "Archived", 0),
        ],
    )
    (experiment,) = runs.experiment_by_name(
        spark, data, out, "a_evaluation", "/artifacts/a"
    ).collect()

    started_runs = collect_sorted_tuples(runs.named_experiment_runs(spark, data, out))
    assert [row[1:6] for row in started_runs[:3]] == [
        (0, "3", "a_evaluation", experiment.experiment_id, True),
        (1, "3", "a_evaluation", experiment.experiment_id, True),
        (2, "9", "b_evaluation", 4, False),
    ]
    (last_run,) = started_runs[3:]
    assert last_run[3] == "b_evaluation_evaluation" and last_run[4] not in (
        *names_by_id,
        experiment.experiment_id,
    )
    assert (
        collect_sorted_tuples(runs.named_experiment_runs(spark, data, out))
        == started_runs
    )

    tracker = RunTracker(spark, out, data)
    with tracker.start_run("a_evaluation") as evaluation_run, tracker.start_run(
        "b"
    ) as other_run:
        finished_runs = [
            (evaluation_run.run_id, experiment.experiment_id, "FINISHED"),
            (other_run.run_id, 9, "FINISHED"),
        ]
    stored_runs = collect_sorted_tuples(
        read_table(spark, tracker.folder, "runs"), "run_id", "experiment_id", "status"
    )
    assert stored_runs == sorted(
        [(row[6], row[4], "RUNNING") for row in started_runs] + finished_runs
    )
