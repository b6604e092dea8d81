"""Tests for A/B statistics against reference values computed from row-level data."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridecast.plans import experiments, runs
from ridecast.plans.experiments_sql import GROUP_ERRORS_CTE
from tests.support import (
    NAN,
    assert_matches_sql,
    at,
    append_rows,
    run,
    run_sql,
    collect_sorted_tuples,
    read_output_table,
)


@pytest.fixture(scope="module")
def errors(medium_data):
    return run_sql(
        medium_data, f"WITH {GROUP_ERRORS_CTE} SELECT * FROM errors"
    ).to_pandas()


def reference_t_test(errors_pdf):
    """Return group sizes, t, the numerically integrated p-value and Cohen's d, or None if a group has under 2 rows."""
    control, treatment = (
        errors_pdf.error[errors_pdf.ab_group == group]
        for group in ("control", "treatment")
    )
    if min(len(control), len(treatment)) < 2:
        return None
    dof = len(errors_pdf) - 2
    mean_diff = control.mean() - treatment.mean()
    pooled_variance = (
        sum((len(group) - 1) * group.var() for group in (control, treatment)) / dof
    )
    t = mean_diff / math.sqrt(pooled_variance * (1 / len(control) + 1 / len(treatment)))
    angles = np.linspace(0, math.atan(abs(t) / math.sqrt(dof)), 20001)
    scale = (
        2
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )
    p = 1 - scale * np.trapezoid(np.cos(angles) ** (dof - 1), angles)
    return (
        len(control),
        len(treatment),
        t,
        p,
        -mean_diff / math.sqrt((control.var() + treatment.var()) / 2),
    )


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (experiments.ab_test_report, ["experiment_id"]),
        (experiments.ab_route_significance, ["experiment_id", "route_id"]),
    ],
)
def test_significance_matches_reference_t_test(spark, medium_data, errors, job, keys):
    expected = {
        key: stats
        for key, group_pdf in errors.groupby(keys)
        if (stats := reference_t_test(group_pdf))
    }
    results = job(spark, medium_data).where("t_statistic IS NOT NULL").collect()
    assert len(results) == len(expected)
    for row in results:
        actual = (
            row.control_n,
            row.treatment_n,
            row.t_statistic,
            row.p_value,
            row.cohens_d,
        )
        assert actual == pytest.approx(
            expected[tuple(row[key] for key in keys)], abs=1e-8
        )
        assert row.significant == (row.p_value < 0.05)


def test_estimated_quartiles_are_within_one_percentile(spark, medium_data, errors):
    groups = errors.groupby(["experiment_id", "ab_group"]).error
    estimates = experiments.ab_error_quartiles_approx(spark, medium_data).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = groups.get_group((row.experiment_id, row.ab_group))
        assert (row.n, row.min_error, row.max_error) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, percentile in {"q1": 25, "median": 50, "q3": 75, "p95": 95}.items():
            low, high = np.percentile(
                values, [percentile - 1, percentile + 1], method="inverted_cdf"
            )
            assert low <= row[name] <= high


@pytest.fixture
def thin_experiments(data):
    """Write four small experiments: a clear winner (1), zero variance (2), one row (3) and no valid predictions (4)."""
    errors = {
        (1, "control"): [5.0, 6.0, 7.0],
        (1, "treatment"): [1.0, 2.0, 3.0],
        (1, "Control"): [99.0],
        (2, "control"): [0.1] * 3,
        (2, "treatment"): [0.3] * 3,
        (3, "control"): [2.0],
        (4, "treatment"): [NAN],
    }
    append_rows(
        data,
        "runs",
        [
            run(f"{group}{n}", experiment_id=n, tags={"group": group})
            for n, group in errors
        ],
    )
    base_prediction = dict(predicted_at=at(), predicted=0.0)
    predictions = [
        dict(
            base_prediction,
            prediction_id=f"{group}{experiment_id}-{n}",
            run_id=f"{group}{experiment_id}",
            actual=error,
        )
        for (experiment_id, group), values in errors.items()
        for n, error in enumerate(values)
    ]
    return append_rows(data, "run_predictions", predictions)


def test_undefined_statistics_are_null(spark, thin_experiments):
    report_df = experiments.ab_test_report(spark, thin_experiments)
    assert collect_sorted_tuples(
        report_df,
        "experiment_id",
        "control_n",
        "treatment_n",
        "cohens_d",
        "significant",
        "effect",
    ) == [
        (1, 3, 3, -4.0, True, "large"),
        (2, 3, 3, None, False, None),
        (3, 1, 0, None, False, None),
        (4, 0, 0, None, False, None),
    ]
    assert_matches_sql(spark, experiments.ab_error_boxplot, thin_experiments)


def test_single_experiment_report_is_written_and_logged(spark, thin_experiments, out):
    experiments.ab_test_report(spark, thin_experiments, out, experiment_id=1)
    (report,) = spark.read.json(f"{out}/ab_test/report.json").collect()
    assert (report.groups.control.mae, report.groups.treatment.mape) == (6.0, 100.0)
    assert report.conclusions.significant and report.settings.min_sample_size == 1000
    medians = collect_sorted_tuples(
        read_output_table(spark, out, "ab_test/error_chart"), "ab_group", "median"
    )
    assert medians == [("control", 6), ("treatment", 2)]
    assert read_output_table(spark, out, "ab_test/prediction_chart").count() == 6
    (logged_run,) = runs.run_info(spark, f"{out}/tracking").collect()
    assert (
        logged_run.experiment_id == 1 and dict(logged_run.metrics)["cohens_d"] == -4.0
    )

    experiments.ab_test_report(spark, thin_experiments, out, experiment_id=2)
    with pytest.raises(LookupError, match="experiment 9"):
        experiments.ab_test_report(spark, thin_experiments, out, experiment_id=9)
    assert collect_sorted_tuples(
        spark.read.json(f"{out}/ab_test/report.json"), "experiment_id"
    ) == [(1,), (2,)]


def test_reads_predictions_from_per_run_directories(spark, thin_experiments, tmp_path):
    for prediction_id, run_dir in (
        ("a", "control1"),
        ("b", "run_id=treatment1"),
        ("c", "unknown"),
    ):
        (tmp_path / "by_run" / run_dir).mkdir(parents=True)
        table = pa.table(
            {"prediction_id": [prediction_id], "predicted": [1.0], "actual": [4.0]}
        )
        pq.write_table(table, tmp_path / "by_run" / run_dir / "predictions.parquet")
    labelled_df = experiments.ab_labelled_predictions(
        spark, thin_experiments, run_folders=str(tmp_path / "by_run")
    )
    assert collect_sorted_tuples(
        labelled_df, "prediction_id", "ab_group", "abs_error"
    ) == [("a", "control", 3), ("b", "treatment", 3)]
