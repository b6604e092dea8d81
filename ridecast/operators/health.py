"""Request count, error rate and p95 latency per model over sliding windows.

Requests are never duplicated across overlapping windows. They are pre-aggregated into histograms by time
*slice* (the slide interval) and logarithmic latency *band*, and the windows are computed from those. A window's
histogram identifies the band that contains its percentile. This gives a close estimate, and the exact value
requires only the latencies in that band.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    window,
)

from ridecast.functions.numbers import finite_or_null, log_bucket
from ridecast.functions.times import minutes, period_start
from ridecast.operators.alerts import alert_reason
from ridecast.operators.requests import OK
from ridecast.settings import MonitorSettings
from ridecast.skew.joins import join_lookup
from ridecast.skew.quantiles import Percentile, rank_candidates
from ridecast.sources.scratch import materialize

SLICE_KEY = ["model_name", "slice_start"]
WINDOW_KEY = ["model_name", "window_start"]
HISTOGRAM_SCHEMA = "model_name string, slice_start timestamp_ntz, band int, n_requests bigint, n_failed bigint, slowest double"
SERVING_HISTOGRAM_SCHEMA = f"{HISTOGRAM_SCHEMA}, n_failed_without_model bigint"
HEALTH_SCHEMA = "model_name string, window_start timestamp_ntz, request_count bigint, error_rate double, latency_p95 double"

_LATENCY_PERCENTILE = 95
# Fine bands, used for estimates, are under 1% wide. Coarse bands only narrow the exact search, so they can be wider.
_FINE_BANDS, _COARSE_BANDS = 72, 16
# Sentinel band for requests without a valid latency.
_MISSING_LATENCY_BUCKET = -(2**30)
_WINDOWS_PER_BLOCK = 144
_LOCATION_SCHEMA = (
    "n bigint, low_band int, high_band int, n_smaller bigint, is_changed boolean"
)


def latency_histograms(requests: DataFrame, settings: MonitorSettings) -> DataFrame:
    """Count already deduplicated requests per model, slice and band. Results from different batches can be unioned."""
    return _aggregate_histograms(_assign_latency_bands(requests, settings, _FINE_BANDS))


def compute_updated_window_health(
    new_histograms: DataFrame, existing_histograms: DataFrame, settings: MonitorSettings
) -> DataFrame:
    """Compute health metrics for the windows affected by new histograms, given the surrounding existing histograms.

    Counts and error rates are exact. The percentile overestimates the exact value by less than 1%.
    """
    histograms = new_histograms.withColumn("is_new", lit(True)).unionByName(
        existing_histograms.withColumn("is_new", lit(False))
    )
    changed_windows = _aggregate_sliding_windows(histograms, settings).filter(
        "is_changed"
    )
    return changed_windows.select(
        *WINDOW_KEY, "request_count", "error_rate", "latency_p95"
    )


def build_serving_histograms(
    requests: DataFrame, settings: MonitorSettings
) -> DataFrame:
    """Build ``latency_histograms`` for validated requests, also counting those that would fail if no model were available."""
    n_failed_without_model = count_if(col("failed") | (col("status") == OK)).alias(
        "n_failed_without_model"
    )
    return _aggregate_histograms(
        _assign_latency_bands(requests, settings, _FINE_BANDS, "status"),
        n_failed_without_model,
    )


def compute_candidate_alerts(
    new_histograms: DataFrame, existing_histograms: DataFrame, settings: MonitorSettings
) -> DataFrame:
    """Compute alerts for the window that ends at the start of each new slice.

    The serving model version isn't known yet, so each check is evaluated twice: ``if_loadable`` indicates whether the
    alert applies to a loadable or an unloadable version. These checks have no snapshot, so ``snapshot_id`` is null.
    """
    histograms = new_histograms.unionByName(existing_histograms).withColumn(
        "is_new", lit(True)
    )
    scenarios = {
        True: histograms,
        False: histograms.withColumn("n_failed", col("n_failed_without_model")),
    }
    windows = [
        _aggregate_sliding_windows(df, settings).withColumn(
            "if_loadable", lit(is_loadable)
        )
        for is_loadable, df in scenarios.items()
    ]
    alert_columns = {
        "checked_at": col("window_start") + minutes(settings.window_minutes),
        "snapshot_id": lit(None).cast("bigint"),
        "reason": alert_reason(settings),
    }
    alerts = (
        windows[0]
        .union(windows[1])
        .withColumns(alert_columns)
        .filter("reason IS NOT NULL")
    )
    due_checks = new_histograms.select(
        "model_name", col("slice_start").alias("checked_at")
    ).distinct()
    return alerts.join(due_checks, due_checks.columns).select(
        "model_name", *alert_columns, "if_loadable"
    )


def compute_exact_window_health(
    requests: DataFrame, settings: MonitorSettings
) -> DataFrame:
    """Compute health metrics for every window, with the exact interpolated percentile and an ``alert`` flag."""
    banded = _assign_latency_bands(requests, settings, _COARSE_BANDS)
    windows = materialize(
        _aggregate_sliding_windows(
            _aggregate_histograms(banded.distinct()).withColumn("is_new", lit(True)),
            settings,
        )
    )
    exact_p95 = (
        rank_candidates(
            _count_latencies_near_percentile(banded, windows, settings), WINDOW_KEY
        )
        .groupBy(*WINDOW_KEY)
        .agg(
            Percentile(_LATENCY_PERCENTILE / 100)
            .of_ranked_values()
            .alias("latency_p95")
        )
    )
    return (
        windows.select(*WINDOW_KEY, "request_count", "error_rate")
        .join(exact_p95, WINDOW_KEY, "left")
        .withColumn("alert", alert_reason(settings).isNotNull())
    )


def _count_latencies_near_percentile(
    banded: DataFrame, windows: DataFrame, settings: MonitorSettings
) -> DataFrame:
    """Count requests per distinct latency in each window's low and high bands.

    Counts are pre-aggregated per slice before the join to windows, because timeouts give many requests the same latency.
    """
    join_keys = [*SLICE_KEY, "band"]
    start = col("window_start")
    step = minutes(settings.check_minutes)
    candidate_bands = materialize(
        windows.filter("n > 0")
        .withColumn("band", explode(array_distinct(array("low_band", "high_band"))))
        .withColumn(
            "slice_start",
            explode(
                sequence(start, start + minutes(settings.window_minutes) - step, step)
            ),
        )
        .select(*join_keys, "window_start", "n", "n_smaller")
    )
    slice_counts = (
        join_lookup(banded.drop("failed"), candidate_bands, join_keys, "left_semi")
        .groupBy(*join_keys, "value")
        .agg(count_distinct("request_id").alias("weight"))
    )
    return (
        join_lookup(
            slice_counts, candidate_bands, join_keys, "inner", sample_from=banded
        )
        .groupBy(*WINDOW_KEY, "n", "n_smaller", "value")
        .agg(F.sum("weight").alias("weight"))
    )


def _assign_latency_bands(
    requests: DataFrame,
    settings: MonitorSettings,
    bands_per_doubling: int,
    *extra_columns: str,
) -> DataFrame:
    return requests.select(
        *extra_columns,
        "request_id",
        "model_name",
        period_start("received_at", settings.check_minutes).alias("slice_start"),
        "failed",
        finite_or_null("latency_ms").alias("value"),
    ).withColumn(
        "band",
        coalesce(
            log_bucket(col("value"), bands_per_doubling), lit(_MISSING_LATENCY_BUCKET)
        ),
    )


def _aggregate_histograms(banded: DataFrame, *extra_aggs: Column) -> DataFrame:
    count_aggs = count("*").alias("n_requests"), count_if("failed").alias("n_failed")
    return banded.groupBy(*SLICE_KEY, "band").agg(
        *count_aggs, F.max("value").alias("slowest"), *extra_aggs
    )


def _aggregate_sliding_windows(
    histograms: DataFrame, settings: MonitorSettings
) -> DataFrame:
    """Estimate each window's health metrics and locate the bands that contain its exact percentile.

    Of the ``n`` requests with a valid latency, the two that bracket the percentile are in ``low_band`` and ``high_band``,
    and ``n_smaller`` are in lower bands. ``is_changed`` is true if any of the window's histogram rows has ``is_new`` set.

    Each task processes one block of consecutive windows for one model at a time. Block size is bounded by
    the number of slices and bands, regardless of request volume.
    """
    step_minutes = settings.check_minutes
    slices_per_window = settings.window_minutes // settings.check_minutes
    block_minutes = _WINDOWS_PER_BLOCK * step_minutes
    covered_minutes = (_WINDOWS_PER_BLOCK + slices_per_window - 1) * step_minutes
    block_window = window(
        "slice_start", f"{covered_minutes} minutes", f"{block_minutes} minutes"
    )

    def aggregate_block(block: pa.Table) -> pa.Table:
        return _compute_block_windows(block, step_minutes, slices_per_window)

    return (
        histograms.withColumn("block_start", block_window["start"])
        .groupBy("model_name", "block_start")
        .applyInArrow(aggregate_block, f"{HEALTH_SCHEMA}, {_LOCATION_SCHEMA}")
    )


def _compute_block_windows(
    block: pa.Table, step_minutes: int, slices_per_window: int
) -> pa.Table:
    """Compute the sliding window metrics of one block from a slice-by-band grid."""
    step = np.timedelta64(step_minutes, "m")
    block_start = block["block_start"].to_numpy()[0]
    bands, band_index = np.unique(block["band"].to_numpy(), return_inverse=True)
    grid_index = (block["slice_start"].to_numpy() - block_start) // step, band_index

    def rolling_aggregate(
        column: str, reducer: np.ufunc = np.add, fill_value: float = 0
    ) -> np.ndarray:
        grid = np.full(
            (_WINDOWS_PER_BLOCK + slices_per_window - 1, len(bands)), fill_value
        )
        reducer.at(grid, grid_index, block[column].to_numpy().astype(grid.dtype))
        return reducer.reduce(
            [
                grid[offset : offset + _WINDOWS_PER_BLOCK]
                for offset in range(slices_per_window)
            ]
        )

    band_counts = rolling_aggregate("n_requests")
    latency_counts = band_counts * (bands != _MISSING_LATENCY_BUCKET)
    cumulative_counts = latency_counts.cumsum(axis=1)
    request_count = band_counts.sum(axis=1)
    n = cumulative_counts[:, -1]
    window_index = np.arange(_WINDOWS_PER_BLOCK)

    def find_band_index(rank: np.ndarray) -> np.ndarray:
        return (cumulative_counts > rank[:, None]).argmax(axis=1)

    fractional_rank = (n - 1) * (_LATENCY_PERCENTILE / 100)
    low_index = find_band_index(np.floor(fractional_rank))
    high_index = find_band_index(np.ceil(fractional_rank))
    estimated_p95 = rolling_aggregate("slowest", np.fmax, np.nan)[
        window_index, find_band_index((_LATENCY_PERCENTILE * n - 1) // 100)
    ]
    output_columns = {
        "model_name": pa.repeat(block["model_name"][0], _WINDOWS_PER_BLOCK),
        "window_start": block_start + window_index * step,
        "request_count": request_count,
        "error_rate": rolling_aggregate("n_failed").sum(axis=1)
        / np.maximum(request_count, 1),
        "latency_p95": pa.array(estimated_p95, mask=n == 0),
        "n": n,
        "low_band": bands[low_index],
        "high_band": bands[high_index],
        "n_smaller": (cumulative_counts - latency_counts)[window_index, low_index],
        "is_changed": rolling_aggregate("is_new").any(axis=1),
    }
    return pa.table(output_columns).filter(request_count > 0)
