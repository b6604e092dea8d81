"""Two-sample tests, computed from each group's count, mean and variance."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import java_method, least, lit, sqrt, try_divide, when

from ridecast.functions.columns import first_matching_label

# Cohen's conventional effect size labels, each with its exclusive upper bound.
_EFFECT_SIZE_THRESHOLDS = {"negligible": 0.2, "small": 0.5, "medium": 0.8}

# Above this the t distribution has converged, while its incomplete beta form starts to lose precision.
_MAX_DEGREES_OF_FREEDOM = 1e9
# Apache Commons Math ships with Spark, so p-values need no Python on the executors.
_BETA_CLASS = "org.apache.commons.math3.special.Beta"


class SampleStats(NamedTuple):
    """A group's size, mean and sample variance."""

    n: Column
    mean: Column
    variance: Column


def pooled_t_statistic(first: SampleStats, second: SampleStats) -> Column:
    """Compute Student's t for first minus second. Null if a group has under two values or pooled variance is zero."""
    pooled_var = try_divide(
        (first.n - 1) * first.variance + (second.n - 1) * second.variance,
        first.n + second.n - 2,
    )
    size_factor = try_divide(first.n + second.n, first.n.cast("double") * second.n)
    return try_divide(first.mean - second.mean, sqrt(pooled_var * size_factor))


def cohens_d(first: SampleStats, second: SampleStats) -> Column:
    """Compute Cohen's d for first minus second, using the unweighted average of the two variances."""
    return try_divide(
        first.mean - second.mean, sqrt((first.variance + second.variance) / 2)
    )


def two_sided_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Compute the two-sided p-value of a t statistic under the null hypothesis of equal means."""
    dof = least(degrees_of_freedom.cast("double"), lit(_MAX_DEGREES_OF_FREEDOM))
    half = lit(0.5)
    t_squared = t * t
    tail_prob = _incomplete_beta(try_divide(dof, dof + t_squared), dof / 2, half)
    # For t near zero the tail's beta argument would round to 1, so use the central probability instead.
    central_prob = _incomplete_beta(
        try_divide(t_squared, dof + t_squared), half, dof / 2
    )
    return when(t_squared < 1, 1 - central_prob).when(t.isNotNull(), tail_prob)


def _incomplete_beta(x: Column, a: Column, b: Column) -> Column:
    return java_method(lit(_BETA_CLASS), lit("regularizedBeta"), x, a, b).cast("double")


def effect_size_label(d: Column) -> Column:
    """Return the conventional effect size label for Cohen's d. Nulls propagate."""
    abs_d = F.abs(d)
    return first_matching_label(
        {label: abs_d < limit for label, limit in _EFFECT_SIZE_THRESHOLDS.items()}
        | {"large": abs_d.isNotNull()}
    )
