"""Tests for model registry updates and their idempotency."""

import pytest

from ridecast.plans import registry
from ridecast.stores.registry import Registry
from tests.support import (
    assert_matches_sql,
    at,
    make_constant_network,
    make_event,
    append_rows,
    collect_sorted_tuples,
    read_output_table,
)


@pytest.fixture
def history(data):
    stages = {2: "Archived", 9: "Archived", 10: "Production", 11: "Staging"}
    events = [
        make_event(version, version, stage, version)
        for version, stage in stages.items()
    ]
    events += [
        make_event(20, 1, "Production", 0, "alone"),
        make_event(21, 1, "None", 0, "idle"),
    ]
    return append_rows(data, "registry_events", events)


def test_rollback_is_idempotent_per_request_id(spark, history, out):
    for _ in range(2):
        transitions = collect_sorted_tuples(
            registry.rollback_transitions(spark, history, out, request_id="incident-1")
        )
        assert transitions == [
            ("m", 1, 10, "Production", "Archived"),
            ("m", 2, 9, "Archived", "Production"),
        ]
    assert Registry(spark, out).events().count() == 8
    rejected_rollbacks = collect_sorted_tuples(
        read_output_table(spark, out, "rollback_refusals"), "model_name", "obstacle"
    )
    assert rejected_rollbacks == [
        ("alone", "no_previous_version"),
        ("idle", "no_production_version"),
    ]
    assert ("m", 9, 2, 9, True) in collect_sorted_tuples(
        registry.previous_version(spark, out)
    )

    second_rollback_df = registry.rollback_transitions(
        spark, history, out, request_id="incident-2", model_name="m"
    )
    assert collect_sorted_tuples(second_rollback_df, "version", "to_stage") == [
        (2, "Production"),
        (9, "Archived"),
    ]


def test_sequential_model_rollbacks_pick_up_new_input_events(spark, history, out):
    assert collect_sorted_tuples(
        registry.rollback_transitions(spark, history, out, model_name="m"), "version"
    ) == [(9,), (10,)]
    append_rows(
        history,
        "registry_events",
        [make_event(22, 2, "Production", 5, "alone"), make_event(23, 33, "None", 5)],
    )
    transitions_df = registry.rollback_transitions(
        spark, [out, history], out, model_name="alone"
    )
    assert collect_sorted_tuples(
        transitions_df, "model_name", "version", "to_stage"
    ) == [("alone", 1, "Production"), ("alone", 2, "Archived")]
    assert Registry(spark, out, history).register("m", "trained").version == 34
    event_ids = collect_sorted_tuples(Registry(spark, out).events(), "event_id")
    assert len(event_ids) == len(set(event_ids)) == 13


def test_promotion_to_production_requires_loadable_version(spark, history, out):
    with pytest.raises(LookupError, match="has no saved network"):
        registry.stage_transition(spark, history, out, "m", 11, "Production")
    append_rows(history, "model_weights", [make_constant_network(11, 1.0)])
    assert collect_sorted_tuples(
        registry.stage_transition(spark, history, out, "m", 11, "Production"), "stage"
    ) == [("Production",)]


@pytest.mark.parametrize(
    "job", [registry.version_registration, registry.staging_promotion]
)
def test_rerun_adds_no_events(spark, small_data, out, job):
    n_added = job(spark, small_data, out).count()
    assert n_added > 0 and job(spark, small_data, out).count() == 0
    event_ids = collect_sorted_tuples(Registry(spark, out).events(), "event_id")
    assert (
        len(set(event_ids))
        == len(event_ids)
        == read_output_table(spark, small_data, "registry_events").count() + n_added
    )


def test_loading_untrained_version_raises_lookup_error(spark, history, out):
    with pytest.raises(LookupError, match="idle has no version in Production"):
        Registry(spark, out, history).load_model("idle")
    with pytest.raises(LookupError, match="version 10 of m wasn't trained into"):
        Registry(spark, out).load_model("m")


@pytest.mark.parametrize(
    ("version", "stage", "error"),
    [(12, "Production", LookupError), (11, "Live", ValueError)],
)
def test_unknown_version_or_stage_is_rejected(
    spark, history, out, version, stage, error
):
    with pytest.raises(error):
        registry.stage_transition(spark, history, out, "m", version, stage)
    assert Registry(spark, out).events().count() == 6


def test_stage_history_skips_zero_duration_and_repeated_stages(spark, data):
    transitions = [
        ("None", 0),
        ("Staging", 5),
        ("None", 5),
        ("Staging", 7),
        ("Production", 7),
        ("Production", 9),
    ]
    append_rows(
        data,
        "registry_events",
        [
            make_event(n, 1, stage, minute)
            for n, (stage, minute) in enumerate(transitions)
        ],
    )
    assert collect_sorted_tuples(
        assert_matches_sql(spark, registry.stage_history, data)
    ) == [
        ("m", 1, at(0), at(7), "None", False),
        ("m", 1, at(7), None, "Production", True),
    ]
