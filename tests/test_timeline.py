"""Tests that the point-in-time production version for each request matches a replay of the registry events."""

import random

import pytest

from ridecast.operators import timeline
from ridecast.sources.tables import read_tables
from tests.support import make_event, append_rows, make_request, collect_sorted_tuples

VERSIONS = [1, 2, 7, 8, 9, 63, 64, 2**40, 2**40 + 1]
STAGES = ["Production", "Archived", "Staging"]


def reference_production_version(events, request):
    stage_by_version = {}
    for event in sorted(
        events, key=lambda event: (event["changed_at"], event["event_id"])
    ):
        if (
            event["model_name"] == request["model_name"]
            and event["changed_at"] <= request["received_at"]
        ):
            stage_by_version[event["version"]] = event["stage"]
    return max(
        (
            version
            for version, stage in stage_by_version.items()
            if stage == "Production"
        ),
        default=None,
    )


@pytest.fixture
def assert_matches_replay(spark, data):
    rng = random.Random(1)
    events = [
        make_event(
            n,
            rng.choice(VERSIONS),
            rng.choice(STAGES),
            rng.randrange(40),
            rng.choice("ab"),
        )
        for n in range(150)
    ]
    requests = [
        make_request(n, rng.randrange(-2, 84) / 2, model_name=rng.choice("abc"))
        for n in range(300)
    ]
    append_rows(data, "registry_events", events)
    append_rows(data, "api_requests", requests)

    def assert_versions_match():
        requests_df, events_df = read_tables(
            spark, data, "api_requests", "registry_events"
        )
        actual = collect_sorted_tuples(
            timeline.with_live_version(requests_df, "received_at", events_df),
            "request_id",
            "version",
        )
        assert actual == [
            (request["request_id"], reference_production_version(events, request))
            for request in requests
        ]

    return assert_versions_match


def test_short_history_is_broadcast(assert_matches_replay):
    assert_matches_replay()


def test_long_history_with_few_version_changes_is_broadcast(
    assert_matches_replay, monkeypatch
):
    monkeypatch.setattr(timeline, "MAX_BROADCAST_EVENTS", 100)
    monkeypatch.delattr(timeline, "_merge_by_time")
    assert_matches_replay()


def test_long_history_is_partitioned_and_merged_by_time(
    assert_matches_replay, as_if_large, monkeypatch
):
    monkeypatch.setattr(timeline, "MAX_BROADCAST_EVENTS", 0)
    assert_matches_replay()
