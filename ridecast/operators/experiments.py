"""A/B experiments: traffic splitting and error comparison between the control and treatment models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    least,
    percentile_approx,
    sqrt,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from ridecast.functions import metrics
from ridecast.functions.columns import first_matching_label, stack_rows
from ridecast.functions.draws import percent_bucket
from ridecast.functions.numbers import finite_or_null
from ridecast.functions.significance import (
    SampleStats,
    cohens_d,
    effect_size_label,
    pooled_t_statistic,
    two_sided_p_value,
)
from ridecast.operators.accuracy import chart_cell, measurable
from ridecast.settings import ExperimentSettings
from ridecast.skew.joins import join_lookup
from ridecast.skew.quantiles import PERCENTILE_ACCURACY, Percentile, exact_percentiles
from ridecast.skew.sizing import materialize_if_large, materialize_lookup

GROUP_NAMES = ("control", "treatment")
GROUP_KEY = ["experiment_id", "ab_group"]

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Maximum box plot whisker length, as a multiple of the interquartile range (IQR).
_WHISKER_IQR_MULTIPLIER = 1.5


def caller_group(settings: ExperimentSettings) -> Column:
    """Return the deterministic A/B group for a row's ``caller_id``, or null for an unidentified caller."""
    in_control = percent_bucket("caller_id", "ab") < settings.control_percent
    return first_matching_label({"control": in_control, "treatment": ~in_control})


def build_experiment_arms(
    model_states: DataFrame, loadable_versions: DataFrame
) -> DataFrame:
    """Return a control and a treatment row for each model whose Production and Staging versions are both loadable.

    Each row has ``model_name``, an ``experiment_name`` that includes both versions, ``ab_group`` and ``version``.
    """
    version_columns = dict(
        zip(GROUP_NAMES, ("production_version", "staging_version"), strict=True)
    )
    for column in version_columns.values():
        model_states = model_states.join(
            loadable_versions.withColumnRenamed("version", column),
            ["model_name", column],
            "left_semi",
        )
    experiment_name = format_string(
        "%s_v%d_against_v%d", "model_name", *version_columns.values()
    ).alias("experiment_name")
    arms = stack_rows(
        "ab_group",
        {group: {"version": col(column)} for group, column in version_columns.items()},
    )
    return model_states.select("model_name", experiment_name, arms)


def assign_caller_groups(
    requests: DataFrame, settings: ExperimentSettings
) -> DataFrame:
    """Assign each identified caller to a group based only on its id, with request counts per caller and group."""
    callers = (
        requests.filter("caller_id IS NOT NULL")
        .groupBy("caller_id")
        .agg(count_distinct("request_id").alias("n_requests"))
        .withColumn("ab_group", caller_group(settings))
    )
    group_totals = callers.groupBy("ab_group").agg(
        F.sum("n_requests").alias("group_requests")
    )
    return callers.join(broadcast(group_totals), "ab_group").select(
        "caller_id",
        "ab_group",
        "n_requests",
        "group_requests",
        _has_min_sample_size(col("group_requests"), settings),
    )


def _has_min_sample_size(sample_size: Column, settings: ExperimentSettings) -> Column:
    return (sample_size >= settings.min_sample_size).alias("enough_data")


def select_ab_runs(runs: DataFrame) -> DataFrame:
    """Return runs whose ``group`` tag is exactly control or treatment, adding the tag as ``ab_group``."""
    tags = col("tags")
    tag_columns = {"ab_group": tags["group"], "model_version": tags["model_version"]}
    return runs.withColumns(tag_columns).filter(col("ab_group").isin(*GROUP_NAMES))


def select_ab_predictions(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return all predictions of both groups with their run metadata and errors. Non-finite values become null."""
    value_columns = [
        finite_or_null(name).alias(name) for name in ("actual", "predicted")
    ]
    ab_runs = materialize_lookup(
        select_ab_runs(runs).select("run_id", *GROUP_KEY, "model_version")
    )
    return join_lookup(
        predictions.select("prediction_id", "run_id", *value_columns),
        ab_runs,
        ["run_id"],
        "inner",
    ).select(
        "prediction_id",
        *ab_runs.columns,
        "actual",
        "predicted",
        metrics.residual().alias("residual"),
        metrics.absolute_error().alias("abs_error"),
    )


def compute_ab_errors(
    predictions: DataFrame, runs: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the measurable predictions of both groups with their experiment, group and absolute ``error``.

    The result is the input to the comparison functions below.
    """
    ab_runs = materialize_lookup(select_ab_runs(runs).select("run_id", *GROUP_KEY))
    ab_predictions = join_lookup(
        measurable(predictions, "run_id", *extra_columns), ab_runs, ["run_id"], "inner"
    )
    return ab_predictions.withColumn("error", metrics.absolute_error())


def compute_group_metrics(errors: DataFrame, settings: ExperimentSettings) -> DataFrame:
    """Compute each group's regression metrics across its runs, and flag whether it meets the minimum sample size."""
    return errors.groupBy(*GROUP_KEY).agg(
        count("*").alias("n"),
        count_distinct("run_id").alias("n_runs"),
        metrics.mae(),
        metrics.rmse(),
        metrics.mape(),
        metrics.r2(score_constant=False),
        _has_min_sample_size(count("*"), settings),
    )


def compute_error_moments(errors: DataFrame) -> DataFrame:
    """Compute each group's ``n``, ``mae``, sum of ``squared_deviations`` from the MAE, and latest prediction time."""
    return errors.groupBy(*GROUP_KEY).agg(
        count("*").alias("n"),
        metrics.mae(),
        (var_pop("error") * count("*")).alias("squared_deviations"),
        F.max("predicted_at").alias("last_predicted_at"),
    )


def merge_moments(moments: DataFrame) -> DataFrame:
    """Merge partial ``compute_error_moments`` results, expecting only a few rows per group.

    Uses squared deviations rather than raw sums of squares to avoid catastrophic cancellation.
    """
    n = col("n")
    mae = col("mae")
    group_window = Window.partitionBy(*GROUP_KEY)
    return (
        moments.withColumn(
            "pooled", F.sum(n * mae).over(group_window) / F.sum(n).over(group_window)
        )
        .groupBy(*GROUP_KEY)
        .agg(
            F.sum(n).alias("n"),
            F.max("pooled").alias("mae"),
            F.sum(col("squared_deviations") + n * (mae - col("pooled")) ** 2).alias(
                "squared_deviations"
            ),
            F.max("last_predicted_at").alias("last_predicted_at"),
        )
    )


def group_statistics(moments: DataFrame, settings: ExperimentSettings) -> DataFrame:
    """Derive each group's t-test inputs from the output of ``compute_error_moments``."""
    n = col("n")
    squared_deviations = col("squared_deviations")
    return moments.select(
        *GROUP_KEY,
        n,
        "mae",
        sqrt(squared_deviations / n + col("mae") ** 2).alias("rmse"),
        try_divide(squared_deviations, n - 1).alias("error_variance"),
        "last_predicted_at",
        _has_min_sample_size(n, settings),
    )


def _error_for_group(group: str) -> Column:
    return when(col("ab_group") == group, col("error"))


def _group_moment_aggregates() -> list[Column]:
    """Build count, mean and variance aggregates for each group. Constant errors get a variance of exactly 0."""
    aggregates = []
    for group in GROUP_NAMES:
        error = _error_for_group(group)
        aggregates += [
            count(error).alias(f"{group}_n"),
            avg(error).alias(f"{group}_mae"),
            (var_samp(error) * metrics.has_multiple_values(error).cast("int")).alias(
                f"{group}_variance"
            ),
        ]
    return aggregates


def _with_significance_tests(
    moments: DataFrame, settings: ExperimentSettings
) -> DataFrame:
    """Add t-test results and Cohen's d. If the treatment has a lower error, t is positive and d is negative."""
    control, treatment = (
        SampleStats(col(f"{group}_n"), col(f"{group}_mae"), col(f"{group}_variance"))
        for group in GROUP_NAMES
    )
    return (
        moments.withColumns(
            {
                "t_statistic": pooled_t_statistic(control, treatment),
                "cohens_d": cohens_d(treatment, control),
            }
        )
        .withColumn(
            "p_value",
            two_sided_p_value(col("t_statistic"), control.n + treatment.n - 2),
        )
        .withColumn(
            "significant",
            (col("p_value") < settings.significance_level).eqNullSafe(True),
        )
    )


def comparisons(
    errors: DataFrame, runs: DataFrame, settings: ExperimentSettings
) -> DataFrame:
    """Compare control and treatment for every experiment with a run in either group, even if it has no predictions yet."""
    moments = errors.groupBy("experiment_id").agg(*_group_moment_aggregates())
    experiments = select_ab_runs(runs).select("experiment_id").distinct()
    all_moments = experiments.join(moments, "experiment_id", "left").fillna(
        0, ["control_n", "treatment_n"]
    )
    return _with_significance_tests(all_moments, settings).select(
        "experiment_id",
        "control_n",
        "treatment_n",
        "control_mae",
        "treatment_mae",
        metrics.improvement_pct("control_mae", "treatment_mae"),
        "t_statistic",
        "p_value",
        "cohens_d",
        "significant",
        effect_size_label(col("cohens_d")).alias("effect"),
        _has_min_sample_size(least("control_n", "treatment_n"), settings),
    )


def compare_groups_by_route(
    errors: DataFrame, settings: ExperimentSettings
) -> DataFrame:
    """Run the t-test on each route with at least two observations per group.

    P-values are not corrected for multiple comparisons.
    """
    moments = (
        errors.filter("route_id IS NOT NULL")
        .groupBy("experiment_id", "route_id")
        .agg(*_group_moment_aggregates())
        .filter("control_n >= 2 AND treatment_n >= 2")
    )
    return _with_significance_tests(moments, settings).select(
        "experiment_id",
        "route_id",
        "control_n",
        "treatment_n",
        "t_statistic",
        "p_value",
        "cohens_d",
        "significant",
    )


def compute_error_boxplots(errors: DataFrame) -> DataFrame:
    """Compute each group's exact error quartiles, whisker endpoints and outlier count."""
    error = col("error")
    q1 = col("q1")
    q3 = col("q3")
    quartiles = exact_percentiles(
        errors,
        GROUP_KEY,
        error,
        {name: Percentile(quantile) for name, quantile in _QUARTILES.items()},
    )
    max_whisker_length = _WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = error.between(q1 - max_whisker_length, q3 + max_whisker_length)
    return (
        join_lookup(
            errors.select(*GROUP_KEY, error), materialize_lookup(quartiles), GROUP_KEY
        )
        .groupBy(*quartiles.columns)
        .agg(
            F.min(when(is_inlier, error)).alias("whisker_low"),
            F.max(when(is_inlier, error)).alias("whisker_high"),
            count_if(~is_inlier).alias("n_outliers"),
        )
    )


def estimate_error_quartiles(errors: DataFrame) -> DataFrame:
    """Estimate each group's quartiles and 95th percentile with a mergeable sketch, in one pass and without sorting."""
    quantiles = _QUARTILES | {"p95": 0.95}
    estimates = percentile_approx(
        "error", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return errors.groupBy(*GROUP_KEY).agg(
        count("*").alias("n"),
        F.min("error").alias("min_error"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        F.max("error").alias("max_error"),
    )


def bin_predictions(errors: DataFrame) -> DataFrame:
    """Count each group's predictions in one-minute actual/predicted bins, adding the experiment's range of actuals."""
    bins = materialize_if_large(
        errors.groupBy(*GROUP_KEY, chart_cell("actual"), chart_cell("predicted")).agg(
            count("*").alias("n"),
            F.min("actual").alias("low"),
            F.max("actual").alias("high"),
        )
    )
    actual_ranges = bins.groupBy("experiment_id").agg(
        F.min("low").alias("min_actual"), F.max("high").alias("max_actual")
    )
    return join_lookup(
        bins.drop("low", "high"), materialize_lookup(actual_ranges), ["experiment_id"]
    )


def compute_cumulative_daily_metrics(
    errors: DataFrame, settings: ExperimentSettings
) -> DataFrame:
    """Compute cumulative sample sizes and MAE per experiment and day. The window runs over daily aggregates."""
    cumulative_window = Window.partitionBy("experiment_id").orderBy("as_of_date")
    daily_aggs = []
    cumulative_counts = []
    cumulative_maes = []
    for group in GROUP_NAMES:
        daily_aggs += [
            count(_error_for_group(group)).alias(f"{group}_count"),
            F.sum(_error_for_group(group)).alias(f"{group}_sum"),
        ]
        n = F.sum(f"{group}_count").over(cumulative_window)
        cumulative_counts.append(n.alias(f"{group}_n"))
        cumulative_maes.append(
            try_divide(F.sum(f"{group}_sum").over(cumulative_window), n).alias(
                f"{group}_mae"
            )
        )
    return (
        errors.groupBy(
            "experiment_id", col("predicted_at").cast("date").alias("as_of_date")
        )
        .agg(*daily_aggs)
        .select("experiment_id", "as_of_date", *cumulative_counts, *cumulative_maes)
        .select(
            "*",
            metrics.improvement_pct("control_mae", "treatment_mae"),
            _has_min_sample_size(least("control_n", "treatment_n"), settings),
        )
    )
