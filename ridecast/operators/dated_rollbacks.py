"""Point-in-time rollback decisions, based on the registry state as of each alert.

Alerts and the ``live`` and ``previous`` structs are as defined in ``rollbacks``.
"""

from collections.abc import Iterator
from datetime import timedelta
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright
from pyspark.sql.pandas.types import from_arrow_schema

from ridecast.functions.times import minutes
from ridecast.operators.alerts import SNAPSHOT_ORDER
from ridecast.operators.registry import (
    ARCHIVED,
    EVENT_ORDER,
    PRODUCTION,
    VERSION_KEY,
    highest_version,
    filter_events_by_model,
    in_stage,
)
from ridecast.operators.rollbacks import build_rollback_steps
from ridecast.operators.timeline import RELEASE_KEY, measure_history_size, with_release
from ridecast.skew.groups import first_per_key, last_per_key
from ridecast.skew.sizing import rows_per_task
from ridecast.sources.scratch import materialize

# The rollback target search starts in the live version's block of 64 version numbers and widens 64x per step.
_SEARCH_BITS = 6
# Placeholder id for rollback events that aren't persisted yet. Sorts after all other events with the same timestamp.
_LAST_EVENT_ID = 2**63 - 1
# Tie-break order for records with the same timestamp.
_ENDED, _EVENT, _ALERT = range(3)
_VERSION = pa.struct(
    {"version": pa.int64(), "stage": pa.string(), "run_id": pa.string()}
)
_ROLLBACKS = pa.schema(
    {
        "model_name": pa.string(),
        "snapshot_id": pa.int64(),
        "checked_at": pa.timestamp("us"),
        "reason": pa.string(),
        "released_at": pa.timestamp("us"),
        "live": _VERSION,
        "previous": _VERSION,
    }
)


def first_alert_per_release(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Return the earliest alert strictly within each release, with ``live`` and ``previous`` as of that alert."""
    events = filter_events_by_model(events, alerts)
    release_alerts = with_release(alerts, "checked_at", events).where(
        "version IS NOT NULL AND checked_at > released_at"
    )
    first_alerts = materialize(
        first_per_key(release_alerts, RELEASE_KEY, SNAPSHOT_ORDER)
    )
    return _with_rollback_targets(
        first_alerts,
        events.withColumn("loads", lit(True)),
        measure_history_size(events).version_bits(),
    )


def compute_live_rollbacks(
    alerts: DataFrame,
    events: DataFrame,
    loadable_versions: DataFrame,
    ended_releases: DataFrame,
    probation_minutes: int,
) -> DataFrame:
    """Compute the rollbacks triggered by alerts from ``compute_candidate_alerts``.

    An alert triggers a rollback to the next lower loadable version if it applies to the version that was live at
    the time and that version is past its probation period. ``ended_releases`` were already rolled back and aren't
    re-evaluated. Each rollback changes the live version for later alerts.

    If each model's history fits in one task, that task replays it with the model's alerts (at most two per check).
    Otherwise the histories stay distributed, and rollbacks are resolved iteratively for all models.
    """
    loadable_versions = loadable_versions.withColumn("loads", lit(True))
    history_size = measure_history_size(events)
    if history_size.longest > rows_per_task(events.sparkSession):
        rollbacks = _resolve_rollbacks_iteratively(
            alerts,
            events,
            loadable_versions,
            ended_releases,
            probation_minutes,
            history_size.version_bits(),
        )
        return rollbacks.select(*_ROLLBACKS.names)
    timeline_dfs = [
        ended_releases.selectExpr(
            "model_name", "released_at AS moment", f"{_ENDED} AS kind"
        ),
        events.join(loadable_versions, VERSION_KEY, "left").selectExpr(
            "*", "changed_at AS moment", f"{_EVENT} AS kind"
        ),
        alerts.selectExpr("*", "checked_at AS moment", f"{_ALERT} AS kind"),
    ]

    def replay(table: pa.Table) -> pa.Table:
        sorted_rows = table.sort_by(
            [(name, "ascending") for name in ("moment", "kind", "event_id")]
        ).to_pylist()
        return pa.Table.from_pylist(
            list(
                _replay_model_events(sorted_rows, timedelta(minutes=probation_minutes))
            ),
            _ROLLBACKS,
        )

    timeline = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), timeline_dfs
    )
    return materialize(
        timeline.groupBy("model_name").applyInArrow(
            replay, from_arrow_schema(_ROLLBACKS, True)
        )
    )


def _replay_model_events(timeline: list[dict], probation: timedelta) -> Iterator[dict]:
    """Yield one model's rollbacks by replaying its events, alerts and ended releases, which must be sorted by time."""
    production_versions = {}
    restorable_versions = {}
    ended_releases = set()
    live_version = released_at = None

    def apply_event(event: dict) -> None:
        is_restorable = event["loads"] and event["stage"] in (PRODUCTION, ARCHIVED)
        for versions, is_member in (
            (production_versions, event["stage"] == PRODUCTION),
            (restorable_versions, is_restorable),
        ):
            versions.pop(event["version"], None)
            if is_member:
                versions[event["version"]] = event

    for (timestamp, kind), rows in groupby(timeline, itemgetter("moment", "kind")):
        if kind == _ENDED:
            ended_releases.add(timestamp)
        elif kind == _EVENT:
            for event in rows:
                apply_event(event)
        elif (
            live_version is not None
            and timestamp - released_at > probation
            and released_at not in ended_releases
        ):
            alert = next(
                (
                    row
                    for row in rows
                    if row["if_loadable"]
                    == bool(production_versions[live_version]["loads"])
                ),
                None,
            )
            target_version = max(
                (version for version in restorable_versions if version < live_version),
                default=None,
            )
            if alert and target_version is not None:
                yield dict(
                    alert,
                    released_at=released_at,
                    live=production_versions[live_version],
                    previous=restorable_versions[target_version],
                )
                apply_event(production_versions[live_version] | {"stage": ARCHIVED})
                apply_event(restorable_versions[target_version] | {"stage": PRODUCTION})
        if (max_version := max(production_versions, default=None)) != live_version:
            live_version, released_at = max_version, timestamp


def _resolve_rollbacks_iteratively(
    alerts: DataFrame,
    events: DataFrame,
    loadable_versions: DataFrame,
    ended_releases: DataFrame,
    probation_minutes: int,
    n_bits: int,
) -> DataFrame:
    """Resolve one alert per model in each iteration, until no remaining alert can trigger a rollback."""
    remaining_alerts, decision_dfs = alerts, []
    while True:
        eligible_alerts = (
            with_release(remaining_alerts, "checked_at", events)
            .where(col("checked_at") > col("released_at") + minutes(probation_minutes))
            .join(loadable_versions, VERSION_KEY, "left")
            .where("if_loadable = (loads IS NOT NULL)")
            .join(ended_releases, RELEASE_KEY, "left_anti")
        )
        first_alerts = materialize(
            first_per_key(
                eligible_alerts.drop("if_loadable", "loads"),
                ["model_name"],
                SNAPSHOT_ORDER,
            )
        )
        decisions = _with_rollback_targets(
            first_alerts, events.join(loadable_versions, VERSION_KEY, "left"), n_bits
        )
        decisions = decisions.join(
            _find_next_events(first_alerts, events), "model_name", "left"
        )
        if first_alerts.isEmpty():
            return reduce(DataFrame.union, decision_dfs, decisions.limit(0)).where(
                "previous IS NOT NULL"
            )
        decision_dfs.append(materialize(decisions))
        remaining_alerts = _filter_remaining_alerts(alerts, decision_dfs[-1])
        steps = build_rollback_steps(
            decision_dfs[-1],
            expr("checked_at AS changed_at"),
            lit(_LAST_EVENT_ID).alias("event_id"),
        )
        events = events.unionByName(steps.select(*events.columns))


def _find_next_events(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Given one alert per model, return as ``next_event`` the first later event time that could add a rollback target."""
    candidate_events = events.where(in_stage(PRODUCTION, ARCHIVED))
    later_events = candidate_events.join(
        alerts.select("model_name", "checked_at"), "model_name"
    ).where("changed_at > checked_at")
    return later_events.groupBy("model_name").agg(
        F.min("changed_at").alias("next_event")
    )


def _filter_remaining_alerts(alerts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the alerts that can still trigger a rollback after each model's decision, dropping models without one.

    If a decision found no rollback target, none can appear before the model's ``next_event``.
    """
    cutoffs = decisions.selectExpr(
        "model_name",
        "checked_at AS decided_at",
        "previous IS NOT NULL AS acted",
        "next_event",
    )
    later_alerts = alerts.join(cutoffs, "model_name").where(
        "checked_at > decided_at AND (acted OR checked_at >= next_event)"
    )
    return later_alerts.select(*alerts.columns)


def _with_rollback_targets(
    alerts: DataFrame, events: DataFrame, n_bits: int
) -> DataFrame:
    """Add the ``live`` and ``previous`` structs to each alert.

    Each alert must have the ``version`` that was live at the time, with at most one alert per model and timestamp.
    Only versions whose events have ``loads`` set can be restored. Alerts are joined to events of nearby version
    numbers first, and the search widens only if no target is found. ``n_bits`` is the events' ``version_bits``.
    """
    unresolved_df, resolved_dfs = alerts, []
    for shift in range(_SEARCH_BITS, n_bits, _SEARCH_BITS):
        targets = materialize(
            _with_rollback_targets_in_block(
                unresolved_df, events, shiftright("version", shift)
            )
        )
        resolved_dfs.append(targets.where("previous IS NOT NULL"))
        unresolved_df = targets.where("previous IS NULL").select(*alerts.columns)
    return reduce(
        DataFrame.union,
        resolved_dfs,
        _with_rollback_targets_in_block(unresolved_df, events, lit(0)),
    )


def _with_rollback_targets_in_block(
    alerts: DataFrame, events: DataFrame, block: Column
) -> DataFrame:
    alert_key = ["model_name", "checked_at"]
    is_live = col("version") == col("live_version")
    alert_blocks = alerts.select(
        *alert_key, block.alias("block"), col("version").alias("live_version")
    )
    prior_events = events.withColumn("block", block).join(
        alert_blocks, ["model_name", "block"]
    )
    prior_events = prior_events.where(
        "changed_at <= checked_at AND version <= live_version"
    )
    is_restorable = in_stage(PRODUCTION, ARCHIVED) & col("loads") & ~is_live
    targets = (
        last_per_key(prior_events, [*alert_key, "version"], EVENT_ORDER)
        .groupBy(*alert_key)
        .agg(
            highest_version(is_live, "stage", "run_id").alias("live"),
            highest_version(is_restorable, "stage", "run_id").alias("previous"),
        )
    )
    return alerts.join(targets, alert_key)
