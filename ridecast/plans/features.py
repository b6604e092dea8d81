"""Training data jobs: validate, encode, split and scale observed rides. Duplicate rides are counted once."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ridecast.operators import rides, splits
from ridecast.operators.demo import encode_demo_trips
from ridecast.operators.encoding import fit_ordinal_encoding
from ridecast.operators.rides import CATEGORIES, MEASUREMENTS
from ridecast.operators.scaling import fit_scaler
from ridecast.plans.inputs import read_trips_and_routes
from ridecast.session import run_concurrently
from ridecast.settings import DEFAULTS, Settings
from ridecast.sources.scratch import materialize, resolve_output_folder
from ridecast.sources.tables import (
    DataDir,
    check_schema,
    create_local_dataframe,
    read_table,
    read_tables,
    write_report,
    write_table,
)
from ridecast.stores.training_sets import TrainingSetStore

log = logging.getLogger(__name__)

_COUNTS_SCHEMA = "n_read bigint, n_repeats bigint, n_rejected bigint, n_written bigint"


def record_validation_report(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Count the rides that fail each of nine data quality checks for duplicates and missing or invalid values.

    A ride can fail several checks, and missing values don't fail range checks. Returns one row per check
    and writes the result to ``record_validation``.
    """
    report = rides.build_validation_report(
        *read_tables(spark, data_dir, "trip_records", "routes")
    )
    return write_table(
        report, resolve_output_folder(spark, output_dir), "record_validation"
    )


def clipped_trip_features(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Clip each ride's distance, passenger count and duration to their valid ranges, and derive its speed.

    Missing values are not imputed. ``n_clipped`` is the number of values clipped per ride.
    """
    return rides.clip_measurements(read_table(spark, data_dir, "trip_records"))


def category_codes(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Fit an ordinal encoding of the rides' routes, stops and directions, assigning codes in sorted order.

    Missing values are encoded as -1. The mapping is written to ``category_codes`` and can be applied to
    other data with ``operators.encoding.apply_encodings``.
    """
    records = (
        read_table(spark, data_dir, "trip_records")
        .select("record_id", *CATEGORIES)
        .distinct()
    )
    return write_table(
        fit_ordinal_encoding(records, CATEGORIES),
        resolve_output_folder(spark, output_dir),
        "category_codes",
    )


def encoded_records(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build numeric features for each ride: encoded route, stop and direction, measurements, weekday and hour.

    Uses the same encoding as ``category_codes``. No ride is dropped; non-finite values become null.
    """
    records = read_table(spark, data_dir, "trip_records")
    return rides.build_numeric_features(
        records,
        materialize(fit_ordinal_encoding(records, CATEGORIES).drop("n_records")),
    )


def stable_split(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each ride to train, val or test by a hash of its id.

    All training and evaluation jobs use this split. Adding rides never changes existing assignments, so test
    rides never leak into training.
    """
    record_ids = (
        read_table(spark, data_dir, "trip_records").select("record_id").distinct()
    )
    return splits.with_stable_split(record_ids, "record_id", settings.split)


def exact_size_split(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Randomly assign rides to train, val and test sets whose row counts match the configured fractions exactly.

    The split is deterministic for a given set of ids, but unlike ``stable_split``, adding rides can reassign others.
    """
    record_ids = (
        read_table(spark, data_dir, "trip_records").select("record_id").distinct()
    )
    return splits.with_exact_split(record_ids, "record_id", settings.split)


def split_overlap_check(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    evaluation_seed: int = 123,
) -> DataFrame:
    """Measure the overlap between the training data and a test set sampled with a different seed.

    Returns one row per split. ``leaks`` is true for train or val if any of its rides are in the evaluation set.
    """
    records = read_table(spark, data_dir, "trip_records")
    return splits.compute_split_overlap(
        records, "record_id", settings.split, evaluation_seed
    )


def scaler_fit(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the scaler on the finite values of each of the three measurements independently, excluding the test set.

    Returns one row per measurement and writes the result to ``scaler`` for ``operators.scaling.standardize``.
    """
    records = (
        read_table(spark, data_dir, "trip_records")
        .select("record_id", *MEASUREMENTS)
        .distinct()
    )
    train_val_records = splits.with_stable_split(
        records, "record_id", settings.split
    ).filter("split != 'test'")
    return write_table(
        fit_scaler(train_val_records, MEASUREMENTS),
        resolve_output_folder(spark, output_dir),
        "scaler",
    )


def target_leakage_check(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag features and feature ratios whose correlation with travel time suggests target leakage.

    Returns each candidate's correlation with the label, over the rides with positive distance, speed and time.
    """
    valid_rides = rides.get_valid_rides(
        read_table(spark, data_dir, "trip_records"), settings.split
    )
    return rides.detect_target_leakage(valid_rides, settings.quality.leak_correlation)


def training_set_prepare(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build standardised train, val and test sets from the valid rides and their route types.

    Writes to ``training_set``: the ``rides`` by split, the ``scaler`` and ``route_type_codes`` needed for
    scoring, a ``quarantine`` of rejected rides, and the row ``counts``. Test rides are excluded when fitting
    the scaler. A rerun overwrites all outputs. Returns the prepared rides.
    """
    check_schema(spark, data_dir, "trip_records")
    store = TrainingSetStore(spark, resolve_output_folder(spark, output_dir))
    records, routes = read_tables(spark, data_dir, "trip_records", "routes")
    prepared_rides, n_rejected, n_read = run_concurrently(
        spark,
        lambda: store.write(
            rides.get_rides_with_route_type(records, routes, settings.split)
        ),
        lambda: write_table(
            rides.get_rejected_rides(records), store.folder, "quarantine"
        ).count(),
        records.count,
    )
    counts = {
        "n_read": n_read,
        "n_rejected": n_rejected,
        "n_written": prepared_rides.count(),
    }
    counts["n_repeats"] = n_read - n_rejected - counts["n_written"]
    log.info("prepared the training set: %s", counts)
    write_report(
        create_local_dataframe(spark, [counts], _COUNTS_SCHEMA), store.folder, "counts"
    )
    return prepared_rides


def demo_trip_dataset(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a demo dataset of scheduled trips with encoded route types and reproducible random measurements.

    The random values depend only on the seed and the trip id. The data folder may contain plain schedule files.
    """
    return encode_demo_trips(
        *read_trips_and_routes(spark, data_dir), settings.training.seed
    )
