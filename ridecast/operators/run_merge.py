"""Merge logged tracker calls into stored runs.

Params are first-write-wins, tags are last-write-wins, and a run can only be ended once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_entries,
    struct,
    when,
)

from ridecast.functions.columns import first_matching_label
from ridecast.functions.times import epoch_millis
from ridecast.operators.runs import name_or_default
from ridecast.skew.joins import join_lookup
from ridecast.skew.sizing import materialize_lookup
from ridecast.sources.scratch import materialize


def _call_rejection_reason() -> Column:
    """Return a call's first row-level validation error, or null if it is well formed."""
    kind = col("kind")
    failure_conditions = {
        "unknown_kind": ~kind.isin("metric", "param", "tag", "end"),
        "missing_name": (kind != "end") & isnull("name"),
        "missing_value": (kind != "metric") & isnull("text_value"),
    }
    return first_matching_label(failure_conditions)


def validate_calls(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each call (null for valid calls), without deduplicating.

    Unknown run IDs are computed first. They are far fewer than known IDs, so the logs rarely need a shuffle.
    """
    unknown_ids = logs.select("run_id").distinct().join(runs, "run_id", "left_anti")
    flagged = join_lookup(
        logs,
        materialize(unknown_ids).withColumn("reason", lit("unknown_run")),
        ["run_id"],
    )
    return flagged.select(
        *logs.columns, coalesce("reason", _call_rejection_reason()).alias("reason")
    )


def extract_metric_points(calls: DataFrame) -> DataFrame:
    """Return the valid metric calls, deduplicated."""
    return (
        calls.filter("reason IS NULL AND kind = 'metric'")
        .drop("kind", "text_value", "reason")
        .distinct()
    )


def merge_run_logs(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Apply param, tag and end calls to the runs. Only a run that is still RUNNING can be ended."""
    should_end = (col("status") == "RUNNING") & isnotnull("end_call")
    updates = {
        "run_name": name_or_default(),
        "status": when(should_end, col("end_call.text_value")).otherwise(col("status")),
        "end_time": when(should_end, epoch_millis(col("end_call.logged_at"))).otherwise(
            col("end_time")
        ),
        "params": _merge_maps("params", on="logged_params"),
        "tags": _merge_maps("logged_tags", on="tags"),
    }
    return (
        runs.join(_aggregate_run_changes(logs), "run_id", "left")
        .withColumns(updates)
        .select(*runs.columns)
    )


def _aggregate_run_changes(logs: DataFrame) -> DataFrame:
    """Aggregate each run's calls into ``logged_params`` and ``logged_tags`` maps and its first ``end_call``.

    Calls are deduplicated by key before the maps are built, so neither map is larger than the merged result.
    """
    kind = col("kind")
    call = struct("logged_at", "log_id", "text_value")

    def collect_map(call_kind: str) -> Column:
        return map_from_entries(
            collect_list(when(kind == call_kind, struct("key", "call.text_value")))
        )

    return (
        logs.filter((kind != "metric") & _call_rejection_reason().isNull())
        .groupBy("run_id", kind, when(kind != "end", col("name")).alias("key"))
        .agg(when(kind == "tag", F.max(call)).otherwise(F.min(call)).alias("call"))
        .groupBy("run_id")
        .agg(
            collect_map("param").alias("logged_params"),
            collect_map("tag").alias("logged_tags"),
            F.max(when(kind == "end", col("call"))).alias("end_call"),
        )
    )


def _merge_maps(override_col: str, on: str) -> Column:
    """Merge two map columns, preferring ``override_col`` on key conflicts. Null maps are treated as empty."""
    overrides, base = (coalesce(name, create_map()) for name in (override_col, on))
    return map_concat(
        overrides, map_filter(base, lambda key, _: ~map_contains_key(overrides, key))
    )


def get_rejected_calls(calls: DataFrame, merged_runs: DataFrame) -> DataFrame:
    """Return deduplicated calls that are invalid or conflict with a param value in ``merged_runs``."""
    params = materialize_lookup(
        merged_runs.select("run_id", explode("params").alias("name", "kept_value"))
    )
    conflicts = (
        join_lookup(
            calls.filter("reason IS NULL AND kind = 'param'"),
            params,
            ["run_id", "name"],
            "inner",
        )
        .filter("text_value IS DISTINCT FROM kept_value")
        .withColumn("reason", lit("param_change"))
    )
    return (
        calls.filter("reason IS NOT NULL")
        .unionByName(conflicts.drop("kept_value"))
        .distinct()
    )


def with_point_counts(runs: DataFrame, points: DataFrame) -> DataFrame:
    """Add each run's metric point count as ``n_metric_points``."""
    counts = points.groupBy("run_id").agg(count("*").alias("n_metric_points"))
    return runs.join(counts, "run_id", "left").fillna(0, ["n_metric_points"])
