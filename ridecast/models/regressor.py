"""A regression model over named columns that bundles the feature list, categorical encodings, scaler and network."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, pmod, when, xxhash64

from ridecast.functions.numbers import clip, is_finite
from ridecast.models.fitting import FitResult, EpochCallback, fit_network
from ridecast.models.network import Network
from ridecast.models.scoring import network_output
from ridecast.operators.encoding import (
    N_FOLDS,
    MISSING_CODE,
    fit_target_encoding,
    fit_ordinal_encoding,
    apply_encodings,
)
from ridecast.settings import TrainingSettings
from ridecast.skew.sizing import is_small
from ridecast.sources.schemas import NETWORK_SCHEMA
from ridecast.sources.scratch import materialize
from ridecast.sources.tables import (
    create_local_dataframe,
    read_parquet,
    table_path,
    write_table,
)

log = logging.getLogger(__name__)

_MODEL_SCHEMA = f"numbers array<string>, categories array<string>, unknown_code double, {NETWORK_SCHEMA}"
_ENCODINGS_SCHEMA = "feature string, category string, code double"
# Inputs are clipped to this magnitude so that a finite input cannot overflow the prediction.
_MAX_INPUT_MAGNITUDE = 1e100


@dataclass(frozen=True)
class FeatureSpec:
    """The label and feature columns to train on; ``key`` identifies a row.

    Categorical features are ordinal-encoded by default. With ``target_encoded``, they are target-encoded on the
    residuals of a numeric-only model, which suits ids with no meaningful order. Set ``standardized`` if the
    numeric features are already standardised, so they aren't scaled again.
    """

    key: str
    label: str
    numbers: tuple[str, ...]
    categories: tuple[str, ...] = ()
    target_encoded: bool = False
    standardized: bool = False

    def limited_to(self, columns: Sequence[str]) -> Self:
        """Return a copy with only the features in ``columns``. Raises ValueError if no numeric feature remains."""
        if missing_cols := [
            name for name in (*self.numbers, *self.categories) if name not in columns
        ]:
            log.warning("training without the absent features %s", missing_cols)
        numeric_cols = tuple(name for name in self.numbers if name in columns)
        if not numeric_cols:
            raise ValueError(f"the input has none of the features {self.numbers}")
        return replace(
            self,
            numbers=numeric_cols,
            categories=tuple(name for name in self.categories if name in columns),
        )


@dataclass(frozen=True)
class Regressor:
    """A fitted model. The network takes the numeric features followed by the encoded categorical features."""

    network: Network
    numbers: tuple[str, ...]
    categories: tuple[str, ...] = ()
    encodings: DataFrame | None = None
    unknown_code: float = MISSING_CODE

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column, which is null where any numeric feature isn't finite."""
        code_cols = _code_column_names(self.categories)
        encoded_df = apply_encodings(df, self.encodings, code_cols, self.unknown_code)
        clipped_cols = [
            clip(col(name), -_MAX_INPUT_MAGNITUDE, _MAX_INPUT_MAGNITUDE)
            for name in self.numbers
        ]
        predicted = network_output(self.network, [*clipped_cols, *code_cols.values()])
        return encoded_df.select(
            *df.columns, when(is_finite(*self.numbers), predicted).alias("predicted")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet tables. The network is written last, so an incomplete model fails to load."""
        if self.categories:
            write_table(
                self.encodings.select(
                    "feature", "category", col("code").cast("double")
                ),
                path,
                "encodings",
            )
        metadata = {
            "numbers": self.numbers,
            "categories": self.categories,
            "unknown_code": self.unknown_code,
        }
        write_table(
            create_local_dataframe(
                spark, [metadata | self.network.to_row()], _MODEL_SCHEMA
            ),
            path,
            "network",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        (row,) = read_parquet(
            spark, [table_path(path, "network")], _MODEL_SCHEMA
        ).collect()
        encodings = read_parquet(
            spark,
            [table_path(path, "encodings")] if row.categories else [],
            _ENCODINGS_SCHEMA,
        )
        return cls(
            Network.from_row(row),
            tuple(row.numbers),
            tuple(row.categories),
            encodings,
            row.unknown_code,
        )


def fit_regressor(
    df: DataFrame,
    spec: FeatureSpec,
    settings: TrainingSettings,
    on_epoch: EpochCallback | None = None,
) -> tuple[Regressor, FitResult]:
    """Fit the encodings, scaler and network.

    ``df`` must have a ``split`` column and is scanned several times. Test rows are excluded.
    """
    spec = spec.limited_to(df.columns)
    fit_df = df.filter("split != 'test'")
    code_cols = _code_column_names(spec.categories)
    encodings, unknown_code = None, MISSING_CODE
    if spec.categories and spec.target_encoded:
        (fit_df, encodings), unknown_code = _target_encode(fit_df, spec, settings), 0
    elif spec.categories:
        encodings = materialize(fit_ordinal_encoding(fit_df, spec.categories))
        fit_df = apply_encodings(fit_df, encodings, code_cols)
    if len(spec.categories) > 1 or (spec.categories and not is_small(encodings)):
        # Fitting the scaler and the network each scan the data, so materialize it to avoid recomputing the joins.
        fit_df = materialize(fit_df.drop(*spec.categories))
    scaler_splits = () if spec.standardized else ("train", "val")
    result = fit_network(
        fit_df,
        spec.key,
        [*spec.numbers, *code_cols.values()],
        spec.label,
        settings,
        scaler_splits,
        on_epoch,
    )
    return (
        Regressor(
            result.network, spec.numbers, spec.categories, encodings, unknown_code
        ),
        result,
    )


def _target_encode(
    df: DataFrame, spec: FeatureSpec, settings: TrainingSettings
) -> tuple[DataFrame, DataFrame]:
    """Target-encode the categorical features on the residuals of a numeric-only model.

    Returns the encoded rows and the encodings. Training rows get out-of-fold codes.
    """
    baseline = fit_network(
        df, spec.key, spec.numbers, spec.label, replace(settings, method="one_pass")
    ).network
    folds_df = df.withColumn(
        "fold", pmod(xxhash64(lit("fold"), spec.key), N_FOLDS).cast("int")
    )
    is_train = col("split") == "train"
    residuals = folds_df.filter(is_train).withColumn(
        "residual", col(spec.label) - network_output(baseline, spec.numbers)
    )
    encodings = materialize(fit_target_encoding(residuals, spec.categories))
    code = when(is_train, get("code_without_fold", "fold")).otherwise(col("code"))
    return apply_encodings(
        folds_df, encodings, _code_column_names(spec.categories), 0, code
    ), encodings.drop("code_without_fold")


def _code_column_names(categorical_cols: Sequence[str]) -> dict[str, str]:
    return {name: f"{name}_code" for name in categorical_cols}
