"""Query model registry history and derive new registry events.

An event affects only its own version, so a model can have any number of versions in a stage. A
model's *live* version is its highest version in Production.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from ridecast.functions.columns import first_matching_label, first_match
from ridecast.functions.times import from_epoch_millis
from ridecast.operators.gates import with_available_checks
from ridecast.operators.rides import CATEGORIES, MEASUREMENTS
from ridecast.operators.runs import (
    QUALITY_METRICS,
    pivot_latest_metrics,
    with_quality_metrics,
)
from ridecast.settings import Threshold
from ridecast.skew.groups import last_per_key
from ridecast.skew.joins import join_lookup, semi_join
from ridecast.skew.running import count_before, last_before, next_value, with_running
from ridecast.skew.sizing import materialize_if_large, materialize_lookup
from ridecast.sources.scratch import materialize

# A version's initial stage is the string "None", not null.
NO_STAGE, STAGING, PRODUCTION, ARCHIVED = STAGES = (
    "None",
    "Staging",
    "Production",
    "Archived",
)

VERSION_KEY = ["model_name", "version"]
EVENT_ORDER = ["changed_at", "event_id"]


def in_stage(*stages: str) -> Column:
    """Return a predicate that checks whether ``stage`` is one of the given stages."""
    return col("stage").isin(*stages)


def highest_version(condition: Column, *extra_cols: str) -> Column:
    """Aggregate to the highest version matching ``condition``, as a struct with ``extra_cols`` if any are given."""
    return F.max(
        when(
            condition, struct("version", *extra_cols) if extra_cols else col("version")
        )
    )


def filter_events_by_model(events: DataFrame, models: DataFrame) -> DataFrame:
    """Filter events to the given models. Served models are usually a small fraction of the registry."""
    return materialize(semi_join(events, models, ["model_name"]))


def current_versions(events: DataFrame) -> DataFrame:
    """Return the latest event for each model version."""
    return last_per_key(events, VERSION_KEY, EVENT_ORDER)


def summarize_versions(events: DataFrame) -> DataFrame:
    """Return each version's current stage, registration time and event count."""
    return (
        events.groupBy(*VERSION_KEY)
        .agg(
            max_by(struct("stage", "changed_at", "run_id"), struct(*EVENT_ORDER)).alias(
                "latest"
            ),
            F.min("changed_at").alias("registered_at"),
            count("*").alias("n_events"),
        )
        .select(*VERSION_KEY, "latest.*", "registered_at", "n_events")
    )


def model_states(versions: DataFrame) -> DataFrame:
    """Each model's highest version in Production, in Staging and overall, from its ``current_versions``."""
    return versions.groupBy("model_name").agg(
        highest_version(in_stage(PRODUCTION)).alias("production_version"),
        highest_version(in_stage(STAGING)).alias("staging_version"),
        F.max("version").alias("latest_version"),
        count("*").alias("n_versions"),
        count_if(in_stage(PRODUCTION)).alias("n_in_production"),
    )


def get_live_versions(events: DataFrame) -> DataFrame:
    """Return ``model_name``, ``version`` and ``run_id`` for each model that has a live version."""
    in_production = current_versions(events).filter(in_stage(PRODUCTION))
    return last_per_key(
        in_production.select(*VERSION_KEY, "run_id"), ["model_name"], ["version"]
    )


def build_stage_intervals(events: DataFrame) -> DataFrame:
    """Build each version's SCD Type 2 stage history, with half-open ``[valid_from, valid_to)`` intervals."""
    deduped = last_per_key(
        events.drop("run_id"), [*VERSION_KEY, "changed_at"], ["event_id"]
    )
    window_exprs = {"stage_before": last_before(col("stage"))}
    with_previous_stage = with_running(
        deduped, VERSION_KEY, ["changed_at"], window_exprs, sample_from=events
    )
    changes = with_previous_stage.filter("stage IS DISTINCT FROM stage_before").select(
        *VERSION_KEY, col("changed_at").alias("valid_from"), "stage"
    )
    intervals = with_running(
        changes,
        VERSION_KEY,
        ["valid_from"],
        {"valid_to": next_value(col("valid_from"))},
    )
    return intervals.select(
        *VERSION_KEY,
        "valid_from",
        "valid_to",
        "stage",
        isnull("valid_to").alias("is_current")
    )


def get_production_metadata(
    events: DataFrame, runs: DataFrame, logs: DataFrame
) -> DataFrame:
    """Return each model's serving metadata: health status, live version, feature names and training run details."""
    live = highest_version(in_stage(PRODUCTION), "run_id")
    models = materialize_if_large(
        current_versions(events)
        .groupBy("model_name")
        .agg(
            when(live.isNull(), "unhealthy").otherwise("healthy").alias("status"),
            live["version"].alias("model_version"),
            lit([*MEASUREMENTS, *CATEGORIES]).alias("features"),
            live["run_id"].alias("run_id"),
        )
    )
    run_end_times = runs.select(
        "run_id", from_epoch_millis(col("end_time")).alias("last_trained")
    )
    enriched = join_lookup(
        with_quality_metrics(models, logs),
        run_end_times,
        ["run_id"],
        sample_from=models,
    )
    return enriched.select(*models.columns, "last_trained", *QUALITY_METRICS)


def assign_new_versions(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Assign each model's next version numbers to its finished, unregistered training runs, ordered by start time."""
    finished = runs.filter(
        "status = 'FINISHED' AND tags['model_name'] IS NOT NULL AND tags['model_type'] IS NOT NULL"
    )
    finished = finished.select(
        col("tags")["model_name"].alias("model_name"), "start_time", "run_id"
    )
    unregistered = finished.join(
        events.select("run_id").distinct(), "run_id", "left_anti"
    )
    max_versions = events.groupBy("model_name").agg(F.max("version").alias("highest"))
    pending = join_lookup(
        unregistered,
        materialize_lookup(max_versions),
        ["model_name"],
        sample_from=finished,
    )
    return with_running(
        pending, ["model_name"], ["start_time", "run_id"], {"n_ahead": count_before()}
    ).select(
        "model_name",
        (coalesce("highest", lit(0)) + col("n_ahead") + 1).alias("version"),
        "run_id",
        lit(NO_STAGE).alias("stage"),
        isnull("highest").alias("new_model"),
    )


def find_promotable_versions(
    events: DataFrame, logs: DataFrame, thresholds: Sequence[Threshold]
) -> DataFrame:
    """Return versions with no stage whose training run passes the quality gate, along with the checked metrics."""
    metrics = [threshold.metric for threshold in thresholds]
    passing = (
        with_available_checks(pivot_latest_metrics(logs, metrics), thresholds)
        .filter("passed")
        .select("run_id", *metrics)
    )
    candidates = materialize_if_large(
        current_versions(events)
        .filter(in_stage(NO_STAGE))
        .select(*VERSION_KEY, "run_id")
    )
    return join_lookup(
        candidates, materialize_lookup(passing), ["run_id"], "inner"
    ).select(*candidates.columns, *metrics)


def resolve_loadable_versions(events: DataFrame, weights: DataFrame) -> DataFrame:
    """Resolve a version with saved weights for each model, trying the live version, the latest, then version 1."""
    conditions = {
        "production": in_stage(PRODUCTION),
        "latest": lit(True),
        "first": col("version") == 1,
    }
    is_loadable = {name: col(name)["is_saved"] for name in conditions}
    return (
        _with_saved_flag(current_versions(events.drop("run_id")), weights)
        .groupBy("model_name")
        .agg(
            *[
                highest_version(condition, "is_saved").alias(name)
                for name, condition in conditions.items()
            ]
        )
        .select(
            "model_name",
            first_matching_label(is_loadable).otherwise("none").alias("resolved_by"),
            first_match(
                (is_loadable[name], col(name)["version"]) for name in conditions
            ).alias("version"),
        )
    )


def find_staging_challengers(events: DataFrame, weights: DataFrame) -> DataFrame:
    """Pair each ``staging_version`` with its model's ``live_version``, where both have saved weights."""
    saved_model_events = semi_join(events.drop("run_id"), weights, ["model_name"])
    versions = materialize_if_large(
        _with_saved_flag(current_versions(saved_model_events), weights)
    )
    staged = versions.filter(in_stage(STAGING) & col("is_saved")).select(
        "model_name", "version"
    )
    live = versions.groupBy("model_name").agg(
        highest_version(in_stage(PRODUCTION), "is_saved").alias("live")
    )
    return join_lookup(
        staged,
        materialize_lookup(live.filter("live.is_saved")),
        ["model_name"],
        "inner",
    ).select(
        "model_name",
        col("version").alias("staging_version"),
        col("live.version").alias("live_version"),
    )


def _with_saved_flag(versions: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``is_saved``: true if the version has saved weights, otherwise null."""
    return versions.join(
        weights.select(*VERSION_KEY, lit(True).alias("is_saved")), VERSION_KEY, "left"
    )
