"""Tests for successive live rollbacks using the query plans for short and long event histories."""

import pytest

from ridecast.operators import dated_rollbacks
from ridecast.sources.tables import create_local_dataframe, read_table
from tests.support import at, make_event, append_rows, collect_sorted_tuples

ALERTS_SCHEMA = "model_name string, checked_at timestamp_ntz, snapshot_id bigint, reason string, if_loadable boolean"


@pytest.mark.parametrize("events_per_task", [1000, 10])
def test_rollbacks_use_registry_state_as_of_alert_time(
    spark, data, monkeypatch, events_per_task
):
    monkeypatch.setattr(dated_rollbacks, "rows_per_task", lambda _: events_per_task)
    transitions = [
        (3, "Production", -90),
        (2, "Archived", 27),
        (1, "None", 0),
        *[(9, "Staging", n) for n in range(8)],
    ]
    # Leaving and re-entering Production at the same timestamp does not restart the probation period.
    transitions += [
        (3, "Archived", 15),
        (3, "Production", 15),
        (100, "Production", 200),
    ]
    transitions += [(1, "Archived", -90, "ended"), (2, "Production", -90, "ended")]
    append_rows(
        data,
        "registry_events",
        [make_event(n, *transition) for n, transition in enumerate(transitions)],
    )
    alerts = [
        dict(model_name=name, checked_at=at(n), if_loadable=True)
        for name in ("m", "ended")
        for n in range(300)
    ]
    alerts += [
        dict(model_name="m", checked_at=at(n), if_loadable=False)
        for n in (100, 260, 280)
    ]
    loadable_versions = [
        dict(model_name=name, version=version)
        for name in ("m", "ended")
        for version in (1, 2, 3, 9)
    ]
    rollbacks_df = dated_rollbacks.compute_live_rollbacks(
        create_local_dataframe(spark, alerts, ALERTS_SCHEMA),
        read_table(spark, data, "registry_events"),
        create_local_dataframe(
            spark, loadable_versions, "model_name string, version bigint"
        ),
        spark.sql(
            f"SELECT 'ended' AS model_name, TIMESTAMP_NTZ '{at(-90)}' AS released_at"
        ),
        probation_minutes=60,
    )
    # No rollback target exists before minute 27 or below version 2. Version 100 is not loadable.
    assert collect_sorted_tuples(
        rollbacks_df,
        "model_name",
        "checked_at",
        "released_at",
        "live.version",
        "previous.version",
    ) == [
        ("m", at(27), at(-90), 3, 2),
        ("m", at(280), at(200), 100, 3),
    ]
