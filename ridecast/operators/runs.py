"""Query tracked runs and their metric histories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    isnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from ridecast.functions.columns import sorted_map_entries
from ridecast.functions.numbers import finite_or_null, is_finite
from ridecast.functions.times import format_compact_timestamp, from_epoch_millis
from ridecast.skew.groups import (
    first_per_key,
    last_per_key,
    top_per_key,
    with_surrogate_ids,
)
from ridecast.skew.joins import join_lookup
from ridecast.skew.running import count_before, min_before, sum_before, with_running
from ridecast.skew.sizing import materialize_if_large, materialize_lookup

QUALITY_METRICS = ("mae", "rmse", "r2")
EVALUATION_SUFFIX = "_evaluation"

# Sort order for the points in a metric's history.
_POINT_ORDER = ("step", "logged_at", "log_id")
_COMPARED_PARAMS = ("learning_rate", "epochs", "batch_size")


def name_or_default() -> Column:
    """Return the run name, defaulting to ``run_<start time>`` if it is null or empty."""
    default = concat(
        lit("run_"), format_compact_timestamp(from_epoch_millis(col("start_time")))
    )
    return when(col("run_name") != "", col("run_name")).otherwise(default)


def _extract_metric_points(logs: DataFrame) -> DataFrame:
    """Extract metric points with a non-null name. A missing ``step`` defaults to 0."""
    return (
        logs.filter("kind = 'metric' AND name IS NOT NULL")
        .drop("kind", "text_value")
        .fillna(0, ["step"])
    )


def get_latest_metric_points(logs: DataFrame) -> DataFrame:
    """Return the latest point and the point count per run and metric. A non-finite latest value becomes null."""
    point = struct(
        finite_or_null("metric_value").alias("metric_value"), "step", "logged_at"
    )
    return (
        _extract_metric_points(logs)
        .distinct()
        .groupBy("run_id", "name")
        .agg(
            max_by(point, struct(*_POINT_ORDER)).alias("latest"),
            count("*").alias("n_points"),
        )
        .select("run_id", "name", "latest.*", "n_points")
    )


def pivot_latest_metrics(logs: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pivot the latest value of each metric into a column, with one row per run that logged any of them.

    The column is null if the metric was never logged, and NaN if it was last logged without a value.
    """
    name = col("name")
    sort_key = struct(*_POINT_ORDER)
    value = coalesce("metric_value", lit(float("nan")))
    agg_exprs = [
        max_by(value, when(name == metric, sort_key)).alias(metric)
        for metric in metrics
    ]
    return (
        _extract_metric_points(logs)
        .filter(name.isin(*metrics))
        .groupBy("run_id")
        .agg(*agg_exprs)
    )


def with_quality_metrics(df: DataFrame, logs: DataFrame) -> DataFrame:
    """Add the latest ``mae``, ``rmse`` and ``r2`` of each row's run. Missing or non-finite values are null."""
    metrics = pivot_latest_metrics(logs, QUALITY_METRICS).withColumns(
        {name: finite_or_null(name) for name in QUALITY_METRICS}
    )
    return join_lookup(df, materialize_lookup(metrics), ["run_id"]).select(
        *df.columns, *QUALITY_METRICS
    )


def build_run_records(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each stored run with its params, tags and latest metrics as sorted arrays.

    Metric histories are reduced to one value per metric before being collected, so the intermediate
    array is no larger than the output array.
    """
    metrics = (
        _extract_metric_points(logs)
        .groupBy("run_id", col("name").alias("key"))
        .agg(
            max_by(finite_or_null("metric_value"), struct(*_POINT_ORDER)).alias("value")
        )
        .groupBy("run_id")
        .agg(sort_array(collect_list(struct("key", "value"))).alias("metrics"))
    )
    return runs.join(metrics, "run_id", "left").select(
        "run_id",
        "experiment_id",
        "status",
        "start_time",
        "end_time",
        sorted_map_entries("params"),
        sorted_map_entries("tags"),
        coalesce("metrics", array()).alias("metrics"),
    )


def get_metric_per_run(runs: DataFrame, logs: DataFrame, metric: str) -> DataFrame:
    """Return each run's params, tags and latest ``value`` of the metric (null if missing or non-finite)."""
    values = pivot_latest_metrics(logs, [metric]).toDF("run_id", "value")
    return runs.join(values, "run_id", "left").select(
        "run_id",
        "experiment_id",
        lit(metric).alias("metric"),
        finite_or_null("value").alias("value"),
        sorted_map_entries("params"),
        sorted_map_entries("tags"),
    )


def rank_registered_runs(
    events: DataFrame, runs: DataFrame, logs: DataFrame
) -> DataFrame:
    """Rank each model's registered runs by ``mae``, including their hyperparameters and quality metrics."""
    run_details = runs.select(
        "run_id",
        col("tags")["model_type"].alias("model_type"),
        *[col("params")[name].alias(name) for name in _COMPARED_PARAMS],
    )
    versions = events.select("model_name", "version", "run_id").distinct()
    registered = materialize_if_large(
        join_lookup(
            versions,
            with_quality_metrics(run_details, logs),
            ["run_id"],
            "inner",
            sample_from=events,
        )
    )
    tie_counts = (
        registered.filter("mae IS NOT NULL")
        .groupBy("model_name", "mae")
        .agg(count("*").alias("n_tied"))
    )
    ranks = with_running(
        tie_counts, ["model_name"], ["mae"], {"n_better": sum_before(col("n_tied"))}
    )
    mae_rank = (col("n_better") + 1).cast("int")
    return join_lookup(registered, ranks, ["model_name", "mae"]).select(
        "model_name",
        "version",
        *run_details.columns,
        *QUALITY_METRICS,
        mae_rank.alias("mae_rank"),
    )


def select_best_runs(runs: DataFrame, logs: DataFrame, top_n: int) -> DataFrame:
    """Select each experiment's ``top_n`` finished runs by lowest latest ``mae``, breaking ties by earliest start."""
    scored = pivot_latest_metrics(logs, ["mae"]).filter(is_finite("mae"))
    finished = runs.filter("status = 'FINISHED'").select(
        "run_id", "experiment_id", "start_time", "params"
    )
    candidates = materialize_if_large(finished.join(scored, "run_id"))
    candidate_counts = candidates.groupBy("experiment_id").agg(
        count("*").alias("n_candidates")
    )
    return (
        top_per_key(
            candidates, ["experiment_id"], ["mae", "start_time", "run_id"], top_n
        )
        .join(candidate_counts, "experiment_id")
        .select(
            "experiment_id",
            "place",
            "run_id",
            "mae",
            sorted_map_entries("params"),
            "n_candidates",
        )
    )


def simulate_early_stopping(logs: DataFrame, patience: int) -> DataFrame:
    """Simulate early stopping on each run's ``val_loss`` curve, returning the stop step and the best step before it.

    Consecutive steps that fail to improve on the same best loss form a streak. Training stops as soon
    as a streak reaches ``patience`` steps.
    """
    curve = materialize_if_large(_build_validation_curves(logs))
    window_exprs = {"n_before": count_before(), "best_before": min_before(col("point"))}
    non_improving = (
        with_running(curve, ["run_id"], ["step"], window_exprs, sample_from=curve)
        .filter("point IS NULL OR point.loss >= best_before.loss")
        .withColumn("streak", col("best_before.step"))
    )
    candidates = top_per_key(
        non_improving, ["run_id", "streak"], ["step"], patience
    ).filter(col("place") == patience)
    stop_steps = first_per_key(
        candidates.select("run_id", "step", "n_before", "best_before"),
        ["run_id"],
        ["step"],
    )
    best = when(isnull("step"), col("best_overall")).otherwise(col("best_before"))
    return (
        curve.groupBy("run_id")
        .agg(count("*").alias("n_steps"), F.min("point").alias("best_overall"))
        .join(stop_steps, "run_id", "left")
        .select(
            "run_id",
            "n_steps",
            col("step").alias("stop_step"),
            best["step"].alias("best_step"),
            best["loss"].alias("best_loss"),
            coalesce(col("n_steps") - col("n_before") - 1, lit(0)).alias(
                "n_after_stop"
            ),
        )
    )


def _build_validation_curves(logs: DataFrame) -> DataFrame:
    """Return the latest ``val_loss`` per run and step as a (loss, step) ``point`` struct, null if non-finite."""
    val_losses = logs.filter(
        "kind = 'metric' AND name = 'val_loss' AND step IS NOT NULL"
    ).select("run_id", "step", col("metric_value").alias("loss"), "logged_at", "log_id")
    return last_per_key(val_losses, ["run_id", "step"], ["logged_at", "log_id"]).select(
        "run_id", "step", when(is_finite("loss"), struct("loss", "step")).alias("point")
    )


def build_experiment_catalogue(
    runs: DataFrame, existing: DataFrame, requested: DataFrame, id_offset: int
) -> DataFrame:
    """Merge the runs' experiments with the ``existing`` catalogue and assign IDs to new ``requested`` names."""
    join_key = "experiment_name"
    in_use = runs.groupBy(join_key).agg(
        F.min("experiment_id").alias("experiment_id"),
        lit(False).alias("created"),
        count("*").alias("n_runs"),
    )
    with_location = in_use.join(
        existing.select(join_key, "artifact_location"), join_key, "left"
    )
    known = with_location.unionByName(existing.join(in_use, join_key, "left_anti"))
    missing = requested.select(join_key).distinct().join(known, join_key, "left_anti")
    (max_id,) = (
        runs.select("experiment_id")
        .union(existing.select("experiment_id"))
        .agg(F.max("experiment_id"))
        .first()
    )
    created = with_surrogate_ids(
        missing, "experiment_id", max(max_id or 0, id_offset), [join_key]
    )
    return known.unionByName(
        created.selectExpr("*", "true AS created", "0L AS n_runs"),
        allowMissingColumns=True,
    )


def evaluation_experiment_name() -> Column:
    """Return the name of the evaluation experiment that corresponds to each row's experiment."""
    return concat("experiment_name", lit(EVALUATION_SUFFIX)).alias("experiment_name")
