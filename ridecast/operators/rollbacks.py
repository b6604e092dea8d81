"""Plan model rollbacks: target versions, stage transitions and triggering alerts.

Only a currently or previously served version (Production or Archived) can be restored.
``live`` and ``previous`` are structs of ``version``, ``stage`` and ``run_id``. Alerts have ``model_name``,
``checked_at``, ``snapshot_id`` and ``reason`` columns.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    col,
    collect_list,
    concat,
    element_at,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from ridecast.functions.columns import stack_rows
from ridecast.functions.times import minutes
from ridecast.operators.alerts import SNAPSHOT_ORDER
from ridecast.operators.registry import (
    ARCHIVED,
    PRODUCTION,
    current_versions,
    highest_version,
    in_stage,
)
from ridecast.skew.groups import first_per_key, top_per_key
from ridecast.skew.joins import join_lookup
from ridecast.skew.running import count_before, next_value, with_running
from ridecast.skew.sizing import materialize_if_large, materialize_lookup
from ridecast.sources.scratch import materialize

# Maximum alerts processed per model in one pass. Each pass resumes where the previous one ended.
ALERTS_PER_PASS = 1000


def get_rollback_targets(events: DataFrame) -> DataFrame:
    """Return one row per model with its ``live`` version, the ``previous`` one to restore, and ``last_changed_at``.

    ``released_at`` is when the live version was promoted to Production.
    ``second_highest`` is the second-highest restorable version. It is not a safe rollback target,
    because after one rollback it refers to the live version itself.
    """
    versions = materialize_if_large(current_versions(events))
    version = col("version")
    is_restorable = in_stage(PRODUCTION, ARCHIVED)
    max_versions = versions.groupBy("model_name").agg(
        highest_version(in_stage(PRODUCTION)).alias("live_version"),
        highest_version(is_restorable).alias("highest"),
    )
    return (
        join_lookup(versions, materialize_lookup(max_versions), ["model_name"])
        .groupBy("model_name")
        .agg(
            highest_version(in_stage(PRODUCTION), "stage", "run_id").alias("live"),
            highest_version(
                is_restorable & (version < col("live_version")), "stage", "run_id"
            ).alias("previous"),
            highest_version(is_restorable & (version < col("highest"))).alias(
                "second_highest"
            ),
            highest_version(in_stage(PRODUCTION), "changed_at")["changed_at"].alias(
                "released_at"
            ),
            F.max("changed_at").alias("last_changed_at"),
        )
    )


def with_version_numbers(rollbacks: DataFrame) -> DataFrame:
    """Add ``from_version`` and ``to_version``."""
    return rollbacks.withColumns(
        {"from_version": col("live.version"), "to_version": col("previous.version")}
    )


def build_rollback_steps(targets: DataFrame, *kept: Column | str) -> DataFrame:
    """Build two stage transitions per row with a ``previous`` version: archive ``live``, then restore ``previous``."""

    def build_transition(version_col: str, stage: str) -> dict[str, Column]:
        old = col(version_col)
        return {
            "version": old["version"],
            "from_stage": old["stage"],
            "stage": lit(stage),
            "run_id": old["run_id"],
        }

    steps = stack_rows(
        "step_no",
        {
            1: build_transition("live", ARCHIVED),
            2: build_transition("previous", PRODUCTION),
        },
    )
    return targets.filter("previous IS NOT NULL").select("model_name", *kept, steps)


def impossible_rollbacks(targets: DataFrame, *kept: str) -> DataFrame:
    """Return models with no live version or no previous version to restore, with the reason in ``obstacle``."""
    reason = when(isnull("live"), "no_production_version").otherwise(
        "no_previous_version"
    )
    return targets.filter("previous IS NULL").select(
        "model_name", *kept, reason.alias("obstacle")
    )


def find_first_triggers(alerts: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each model's earliest alert after its last registry event to its ``get_rollback_targets`` row."""
    targets = materialize_if_large(targets)
    recent_alerts = (
        join_lookup(
            alerts, targets.select("model_name", "last_changed_at"), ["model_name"]
        )
        .filter("last_changed_at IS NULL OR checked_at > last_changed_at")
        .drop("last_changed_at")
    )
    return first_per_key(recent_alerts, ["model_name"], SNAPSHOT_ORDER).join(
        targets, "model_name", "left"
    )


def get_candidate_rollbacks(events: DataFrame) -> DataFrame:
    """List each model's possible successive rollbacks, with ``live`` and ``previous`` as of each ``rollback_no``."""
    versions = materialize_if_large(
        current_versions(events).filter(in_stage(PRODUCTION, ARCHIVED))
    )
    live_versions = versions.groupBy("model_name").agg(
        highest_version(in_stage(PRODUCTION)).alias("live_version")
    )
    # Bitwise NOT reverses the sort order and, unlike negation, can't overflow.
    sort_key = bitwise_not("version")
    reachable = (
        join_lookup(
            versions, materialize_lookup(live_versions), ["model_name"], "inner"
        )
        .filter("version <= live_version")
        .select(
            "model_name",
            sort_key.alias("descending"),
            struct("version", "stage", "run_id").alias("live"),
        )
    )
    window_exprs = {"n_above": count_before(), "previous": next_value(col("live"))}
    return (
        with_running(reachable, ["model_name"], ["descending"], window_exprs)
        .filter("previous IS NOT NULL")
        .select(
            "model_name",
            (col("n_above") + 1).cast("int").alias("rollback_no"),
            "live",
            "previous",
        )
    )


def simulate_rollbacks(
    alerts: DataFrame,
    candidates: DataFrame,
    quiet_until: DataFrame,
    probation_minutes: int,
) -> DataFrame:
    """Return the rollbacks from ``get_candidate_rollbacks`` that would occur, each with its triggering alert.

    A model's first trigger is its earliest alert after ``quiet_until``. Each later trigger is the earliest
    alert after the restored version's probation period. Because each trigger depends on the previous one,
    alerts are processed iteratively in bounded batches, with all models in parallel. Every pass finds at
    least one trigger per active model; a model finishes when its alerts or versions are exhausted.
    """
    alerts = materialize_if_large(alerts)
    candidates = materialize(candidates)
    initial = candidates.groupBy("model_name").agg(
        lit(0).alias("n_taken"), F.max("rollback_no").alias("n_possible")
    )
    active = materialize_lookup(initial.join(quiet_until, "model_name"))
    passes = []
    while True:
        passes.append(
            materialize(_find_next_triggers(alerts, active, probation_minutes))
        )
        updates = {
            "n_taken": col("n_taken") + size("triggers"),
            "quiet_until": _probation_end(col("triggers"), probation_minutes),
        }
        active = (
            passes[-1]
            .withColumns(updates)
            .filter("has_more AND n_taken < n_possible")
            .select(*active.columns)
        )
        if active.isEmpty():
            break
    return (
        reduce(DataFrame.union, passes)
        .select("*", posexplode("triggers").alias("index", "alert"))
        .select(
            "model_name",
            (col("n_taken") + col("index") + 1).alias("rollback_no"),
            "alert.*",
        )
        .join(candidates, ["model_name", "rollback_no"])
    )


def _probation_end(triggers: Column, probation_minutes: int) -> Column:
    return element_at(triggers, -1)["checked_at"] + minutes(probation_minutes)


def _find_next_triggers(
    alerts: DataFrame, active_models: DataFrame, probation_minutes: int
) -> DataFrame:
    """Find the ``triggers`` in each model's next ``ALERTS_PER_PASS`` alerts. Set ``has_more`` if the batch is full."""

    def append_if_triggered(triggers: Column, alert: Column) -> Column:
        is_after_probation = alert["checked_at"] > _probation_end(
            triggers, probation_minutes
        )
        return when(is_after_probation, concat(triggers, array(alert))).otherwise(
            triggers
        )

    pending_alerts = join_lookup(alerts, active_models, ["model_name"], "inner").filter(
        "checked_at > quiet_until"
    )
    return (
        top_per_key(pending_alerts, ["model_name"], SNAPSHOT_ORDER, ALERTS_PER_PASS)
        .groupBy("model_name", "n_taken", "n_possible")
        .agg(
            sort_array(collect_list(struct(*SNAPSHOT_ORDER, "reason"))).alias("alerts")
        )
        .withColumn(
            "triggers",
            aggregate("alerts", F.slice("alerts", 1, 1), append_if_triggered),
        )
        .withColumn("has_more", size("alerts") == ALERTS_PER_PASS)
        .drop("alerts")
    )
