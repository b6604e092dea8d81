"""Derive run states and loss curves that can be merged regardless of tracker call order or batching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    min_by,
    sort_array,
    struct,
    when,
)

from ridecast.functions.numbers import finite_or_null

CALL_ORDER = ["logged_at", "log_id"]
POINT_KEY = ["run_id", "step", "name"]
POINTS_SCHEMA = "run_id string, step bigint, name string, value double, logged_at timestamp_ntz, log_id bigint"
STATES_SCHEMA = "run_id string, status string, last_logged_at timestamp_ntz, ended_by struct<logged_at:timestamp_ntz,log_id:bigint>"

_LOSSES = ("loss", "val_loss")


def derive_run_states(calls: DataFrame) -> DataFrame:
    """Derive one run state per call by applying it independently to the run's stored ``status``."""
    should_end = expr("status = 'RUNNING' AND kind = 'end' AND text_value IS NOT NULL")
    return calls.select(
        "run_id",
        when(should_end, col("text_value")).otherwise(col("status")).alias("status"),
        col("logged_at").alias("last_logged_at"),
        when(should_end, struct(*CALL_ORDER)).alias("ended_by"),
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Merge to one state per run, keeping the status of its first end call, if any, and its latest call timestamp."""
    return states.groupBy("run_id").agg(
        coalesce(min_by("status", "ended_by"), F.min("status")).alias("status"),
        F.max("last_logged_at").alias("last_logged_at"),
        F.min("ended_by").alias("ended_by"),
    )


def extract_loss_points(calls: DataFrame) -> DataFrame:
    """Extract logged losses. A missing ``step`` defaults to 0 and a non-finite ``value`` becomes null."""
    losses = calls.filter(
        (col("kind") == "metric") & col("name").isin(*_LOSSES)
    ).fillna(0, ["step"])
    return losses.select(
        *POINT_KEY, finite_or_null("metric_value").alias("value"), *CALL_ORDER
    )


def build_run_progress(
    runs: DataFrame, states: DataFrame, points: DataFrame
) -> DataFrame:
    """Return each run's current ``status``, training and validation loss ``curve`` by step, and ``last_logged_at``."""
    curves = (
        points.groupBy("run_id", "step")
        .agg(
            *[
                F.max(when(col("name") == name, col("value"))).alias(name)
                for name in _LOSSES
            ]
        )
        .groupBy("run_id")
        .agg(sort_array(collect_list(struct("step", *_LOSSES))).alias("curve"))
    )
    return (
        runs.withColumnRenamed("status", "stored_status")
        .join(states, "run_id", "left")
        .join(curves, "run_id", "left")
        .select(
            "run_id",
            coalesce("status", "stored_status").alias("status"),
            coalesce("curve", array()).alias("curve"),
            "last_logged_at",
        )
    )
