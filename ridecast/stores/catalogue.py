"""Experiment catalogue that maps each experiment name to one id, shared by all jobs using an output folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from ridecast.operators.runs import build_experiment_catalogue
from ridecast.sources.incremental import GENERATED_ID_OFFSET, SnapshotTable
from ridecast.sources.tables import DataDir, create_local_dataframe, read_optional_table

_SCHEMA = "experiment_name string, experiment_id bigint, created boolean, n_runs bigint, artifact_location string"


class ExperimentCatalogue:
    """An output folder's ``experiments`` table. A name found in the input runs uses its lowest id from those runs."""

    def __init__(
        self, spark: SparkSession, output_dir: str, data_dir: DataDir | None = None
    ) -> None:
        self._spark = spark
        self._table = SnapshotTable(spark, output_dir, "experiments", _SCHEMA)
        self._runs = read_optional_table(spark, data_dir, "runs")

    def including(self, names: DataFrame) -> DataFrame:
        """Merge in experiments from the input runs, create any missing from ``names``, and return the catalogue."""
        return self._table.replace(
            build_experiment_catalogue(
                self._runs, self._table.read(), names, GENERATED_ID_OFFSET
            )
        )

    def id_of(self, name: str, artifact_location: str | None = None) -> int:
        """Return the named experiment's id, creating the experiment with ``artifact_location`` if it doesn't exist."""
        catalogue_df = self._table.read()
        columns = ["experiment_name", "experiment_id"]
        ids_df = self._runs.selectExpr(*columns, "true AS is_run").union(
            catalogue_df.selectExpr(*columns, "false")
        )
        matches_name = col("experiment_name") == name
        is_run = col("is_run")
        id_col = col("experiment_id")
        id_from_runs, catalogue_id, n_runs, max_id = ids_df.agg(
            F.min(when(matches_name & is_run, id_col)),
            F.min(when(matches_name & ~is_run, id_col)),
            count_if(matches_name & is_run),
            greatest(F.max(id_col), lit(GENERATED_ID_OFFSET)),
        ).first()
        experiment_id = next(
            id_ for id_ in (id_from_runs, catalogue_id, max_id + 1) if id_ is not None
        )
        if experiment_id != catalogue_id:
            row = dict(
                zip(
                    self._table.schema.names,
                    (name, experiment_id, not n_runs, n_runs, artifact_location),
                )
            )
            self._table.replace(
                catalogue_df.filter(~matches_name).union(
                    create_local_dataframe(self._spark, [row], _SCHEMA)
                )
            )
        return experiment_id
