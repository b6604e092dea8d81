"""Models available to scoring jobs: networks in ``model_weights`` and models saved by training jobs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridecast.models.regressor import Regressor
from ridecast.models.scoring import Scorer
from ridecast.operators.registry import VERSION_KEY
from ridecast.operators.rides import NETWORK_INPUTS
from ridecast.operators.routes import with_route
from ridecast.sources.scratch import materialize
from ridecast.sources.tables import DataDir, create_local_dataframe, read_optional_table
from ridecast.stores.registry import find_saved_models

# Features available from a request or ride at scoring time.
_KNOWN_FEATURES = {*NETWORK_INPUTS, "route_id", "route_type"}


class ModelScorer:
    """Scores each row with the model identified by its ``model_name`` and ``version``, regardless of storage format.

    ``events`` holds registry events for the versions that may be requested. A version missing from ``model_weights``
    is loaded from ``models`` in a data folder, if its run saved a model there. Rows must include ``route_id`` and the
    ``NETWORK_INPUTS``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: DataDir, events: DataFrame
    ) -> None:
        weights = read_optional_table(spark, data_dir, "model_weights")
        self._networks = Scorer(weights)
        self._trained = _load_trained_models(
            spark, data_dir, events.join(weights, VERSION_KEY, "left_anti")
        )
        self._routes = (
            read_optional_table(spark, data_dir, "routes") if self._trained else None
        )
        self.versions = weights.select(*VERSION_KEY)
        if self._trained:
            trained_versions = [
                dict(zip(VERSION_KEY, key, strict=True)) for key in self._trained
            ]
            self.versions = self.versions.union(
                create_local_dataframe(spark, trained_versions, self.versions.schema)
            )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, which is null if the version isn't in ``versions`` or an input isn't finite."""
        if not self._trained:
            return self._networks.score(df)
        remaining_df, scored_dfs = materialize(df), []
        for (name, version), model in self._trained.items():
            matches_version = (col("model_name") == name) & col("version").eqNullSafe(
                version
            )
            predictions = model.predict(
                with_route(
                    remaining_df.filter(matches_version), self._routes, "route_type"
                )
            )
            scored_dfs.append(
                predictions.select(*df.columns, col("predicted").alias("prediction"))
            )
            remaining_df = remaining_df.filter(~matches_version)
        return reduce(DataFrame.union, scored_dfs, self._networks.score(remaining_df))


def _load_trained_models(
    spark: SparkSession, data_dir: DataDir, events: DataFrame
) -> dict[tuple[str, int], Regressor]:
    """Load the models saved by the events' runs. Only versions with a saved model are collected to the driver."""
    folders = find_saved_models(spark, data_dir)
    if not folders:
        return {}
    versions = (
        events.filter(col("run_id").isin(*folders))
        .select(*VERSION_KEY, "run_id")
        .distinct()
        .collect()
    )
    models = {
        (name, version): Regressor.load(spark, folders[run_id])
        for name, version, run_id in sorted(versions)
    }
    return {
        key: model
        for key, model in models.items()
        if _KNOWN_FEATURES >= {*model.numbers, *model.categories}
    }
