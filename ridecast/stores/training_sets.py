"""Storage for the preprocessed train, val and test splits, with the fitted encoding and scaler for new rides."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ridecast.models.regressor import Regressor
from ridecast.operators.encoding import fit_ordinal_encoding, apply_encodings
from ridecast.operators.rides import LABEL
from ridecast.operators.scaling import fit_scaler, standardize
from ridecast.operators.splits import SPLITS
from ridecast.sources import files
from ridecast.sources.scratch import materialize
from ridecast.sources.tables import table_path, write_table

_NUMERIC_FEATURES = ("distance", "passenger_count", "speed")
_FEATURES = (*_NUMERIC_FEATURES, "route_type")
SCALED_FEATURES = tuple(f"{name}_z" for name in _FEATURES)
_COLUMN_TYPES = {
    "record_id": "bigint",
    **dict.fromkeys((*SCALED_FEATURES, LABEL), "double"),
    "split": "string",
}


class TrainingSetStore:
    """Store for the ``rides``, ``scaler`` and ``route_type_codes`` tables under ``training_set``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.folder = files.child(output_dir, "training_set")
        self._spark = spark
        self._sets = {
            split: files.child(table_path(self.folder, "rides"), f"split={split}")
            for split in SPLITS
        }

    def write(self, rides: DataFrame) -> DataFrame:
        """Encode and scale rides with ``route_type`` and ``split`` columns, overwriting the stored splits."""
        rides = materialize(rides)
        codes = write_table(
            fit_ordinal_encoding(rides, ["route_type"]), self.folder, "route_type_codes"
        )
        encoded_df = apply_encodings(rides, codes, {"route_type": "type_code"}).drop(
            "route_type"
        )
        encoded_df = encoded_df.withColumnRenamed("type_code", "route_type")
        scaler = write_table(
            fit_scaler(encoded_df.filter("split != 'test'"), _FEATURES),
            self.folder,
            "scaler",
        )
        scaled_df = standardize(encoded_df, scaler).select(
            "record_id", "split", *SCALED_FEATURES, LABEL
        )
        written_df = write_table(scaled_df, self.folder, "rides", "split")
        # Create every partition folder so an empty split can be distinguished from a missing one.
        for folder in self._sets.values():
            files.make_folder(self._spark, folder)
        return written_df

    def read(self) -> DataFrame:
        """Read all three splits with their ``split`` column. Raise if a split is missing or lacks a required column."""
        for split, folder in self._sets.items():
            if not files.exists(self._spark, folder):
                raise FileNotFoundError(
                    f"the {split} set is missing from {self.folder}"
                )
            if files.list_names(self._spark, folder, "*.parquet"):
                if missing_cols := sorted(
                    set(_COLUMN_TYPES)
                    - {"split", *self._spark.read.parquet(folder).columns}
                ):
                    raise ValueError(
                        f"the {split} set in {self.folder} lacks {missing_cols}"
                    )
        schema = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMN_TYPES.items())
        return self._spark.read.schema(schema).parquet(table_path(self.folder, "rides"))

    def for_raw_rides(self, model: Regressor) -> Regressor:
        """Attach the fitted encoding and scaler to a model trained on ``SCALED_FEATURES`` so it can score raw rides."""
        stats = {
            row.feature: row
            for row in self._spark.read.parquet(
                table_path(self.folder, "scaler")
            ).collect()
        }
        mean, scale = (
            np.array([stats[name][stat] or 0.0 for name in _FEATURES])
            for stat in ("mean", "scale")
        )
        codes = self._spark.read.parquet(table_path(self.folder, "route_type_codes"))
        return Regressor(
            model.network._replace(scaler_mean=mean, scaler_std=scale),
            _NUMERIC_FEATURES,
            ("route_type",),
            codes,
        )
