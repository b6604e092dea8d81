"""Quality gates for DataFrames with one column per metric. Each threshold adds a ``METRIC_ok`` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ridecast.functions.columns import all_of
from ridecast.functions.metrics import meets_threshold
from ridecast.settings import Threshold


def with_required_checks(df: DataFrame, thresholds: Sequence[Threshold]) -> DataFrame:
    """Check newly computed metrics. Null metrics fail, and ``passed`` requires every check to pass."""
    checks = {
        f"{threshold.metric}_ok": meets_threshold(threshold).eqNullSafe(True)
        for threshold in thresholds
    }
    return df.withColumns(checks | {"passed": all_of(checks.values())})


def with_available_checks(df: DataFrame, thresholds: Sequence[Threshold]) -> DataFrame:
    """Check logged metrics. Null metrics are skipped, and ``passed`` requires at least one check and no failures."""
    checks = {
        f"{threshold.metric}_ok": meets_threshold(threshold) for threshold in thresholds
    }
    n_checked = sum(
        (check.isNotNull().cast("int") for check in checks.values()), lit(0)
    )
    passed = (n_checked > 0) & all_of(
        ~check.eqNullSafe(False) for check in checks.values()
    )
    return df.withColumns(checks | {"n_checked": n_checked, "passed": passed})
