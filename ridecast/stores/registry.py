"""Writable model registry, backed by an append-only replica of ``registry_events`` in an output folder."""

from datetime import datetime
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit

from ridecast.functions.times import timestamp_literal, utc_now
from ridecast.models.network import Network
from ridecast.models.regressor import Regressor
from ridecast.operators.registry import (
    ARCHIVED,
    NO_STAGE,
    PRODUCTION,
    STAGES,
    VERSION_KEY,
    current_versions,
    highest_version,
    in_stage,
    get_live_versions,
)
from ridecast.operators.rides import NETWORK_INPUTS
from ridecast.skew.groups import with_surrogate_ids
from ridecast.sources import files
from ridecast.sources.incremental import GENERATED_ID_OFFSET, IncrementalReplica
from ridecast.sources.tables import (
    DataDir,
    list_data_folders,
    create_local_dataframe,
    read_optional_table,
)


def get_model_folder(output_dir: str, run_id: str) -> str:
    """Return the folder for a run's saved model."""
    return files.child(output_dir, "models", run_id)


def find_saved_models(spark: SparkSession, folders: DataDir) -> dict[str, str]:
    """Map run ids to model folders for all models saved under the given folders."""
    return {
        run_id: get_model_folder(folder, run_id)
        for folder in list_data_folders(folders)
        for run_id in files.list_subfolders_containing(
            spark, files.child(folder, "models"), "network.parquet"
        )
    }


class Registry:
    """An output folder's model registry, combining any events from the data folder with those written by jobs.

    Each change is identified by a request id. Requests are atomic and idempotent: their events are
    committed together, and repeating a request adds nothing.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, data_dir: DataDir | None = None
    ) -> None:
        self._spark = spark
        self._folder = output_dir
        self._model_folders = [output_dir, *list_data_folders(data_dir)]
        key_columns = ["event_id", *VERSION_KEY, "changed_at"]
        self._table = IncrementalReplica(
            spark, output_dir, "registry_events", data_dir, key_columns
        )

    def refresh(self) -> None:
        """Ingest events added to the data folder since this registry was opened."""
        self._table.refresh()

    def requests(self) -> list[str]:
        """Return the ids of all committed requests."""
        return self._table.entries()

    def new_request(self, prefix: str) -> str:
        """Return an unused request id."""
        return f"{prefix}-{len(self.requests())}"

    def events(self, excluding: str = "") -> DataFrame:
        """Return the event history, omitting requests whose ids match the ``excluding`` glob pattern."""
        return self._table.read(
            [
                request_id
                for request_id in self.requests()
                if not fnmatchcase(request_id, excluding)
            ]
        )

    def events_of(self, request_id: str) -> DataFrame:
        """Return a request's events, or an empty DataFrame if it hasn't been committed."""
        return self._table.read([request_id] if request_id in self.requests() else [])

    def record(self, request_id: str, changes: DataFrame) -> DataFrame:
        """Append and return one event per row of ``model_name``, ``version``, ``stage`` and ``run_id``.

        New events are ordered after all existing ones unless ``changes`` has a ``changed_at`` column. Extra
        columns are also returned, even for a repeated request.
        """
        last_id, last_time = (
            self.events().agg(_event_id_offset(), F.max("changed_at")).first()
        )
        if "changed_at" not in changes.columns:
            changes = changes.withColumn(
                "changed_at", timestamp_literal(_get_monotonic_timestamp(last_time))
            )
        events = with_surrogate_ids(
            changes, "event_id", last_id, [*VERSION_KEY, "changed_at"]
        )
        return self._table.append(request_id, events)

    def register(
        self, model_name: str, run_id: str, request_id: str | None = None
    ) -> Row:
        """Register a run's model as the next version and return the registration event."""
        return self._record_one(
            request_id or f"register-{run_id}", model_name, None, NO_STAGE, run_id
        ).first()

    def transition(
        self, request_id: str, model_name: str, version: int, stage: str
    ) -> DataFrame:
        """Transition a registered version to a stage and return the event. Other versions are unaffected.

        Promotion to Production fails if the version can't be loaded for scoring.
        """
        if stage not in STAGES:
            raise ValueError(f"stage must be one of {STAGES}, not {stage!r}")
        event = self.find(model_name, version=version)
        if stage == PRODUCTION:
            self.model_of(event)
        return self._record_one(request_id, model_name, version, stage, event.run_id)

    def release(self, request_id: str, event: Row) -> DataFrame:
        """Put an event's version in Production and archive the live one, together. It must load for scoring."""
        self.model_of(event)
        live_df = get_live_versions(
            self.events().filter(col("model_name") == event.model_name)
        )
        archived_df = live_df.filter(col("version") != event.version).withColumn(
            "stage", lit(ARCHIVED)
        )
        promoted_df = create_local_dataframe(
            self._spark, [event.asDict() | {"stage": PRODUCTION}], archived_df.schema
        )
        return self.record(request_id, archived_df.union(promoted_df))

    def find(
        self, model_name: str, stage: str | None = None, version: int | None = None
    ) -> Row:
        """Return the latest event for ``version``, defaulting to the highest version (within ``stage``, if given)."""
        versions = current_versions(
            self.events().filter(col("model_name") == model_name)
        )
        if version is not None:
            versions = versions.filter(col("version") == version)
            description = f"version {version}"
        elif stage is not None:
            versions = versions.filter(in_stage(stage))
            description = f"version in {stage}"
        else:
            description = "version"
        event = versions.orderBy(desc("version")).first()
        if event is None:
            raise LookupError(f"{model_name} has no {description}")
        return event

    def load_model(
        self,
        model_name: str,
        stage: str | None = PRODUCTION,
        version: int | None = None,
    ) -> Regressor:
        """Load the model version resolved by ``find``."""
        return self.model_of(self.find(model_name, stage, version))

    def model_of(self, event: Row) -> Regressor:
        """Load the model saved by an event's run, falling back to the version's network in ``model_weights``."""
        if folder := find_saved_models(self._spark, self._model_folders).get(
            event.run_id
        ):
            return Regressor.load(self._spark, folder)
        matches_version = (col("model_name") == event.model_name) & (
            col("version") == event.version
        )
        for folder in self._model_folders:
            if (
                weights_row := read_optional_table(self._spark, folder, "model_weights")
                .filter(matches_version)
                .first()
            ):
                return Regressor(Network.from_row(weights_row), NETWORK_INPUTS)
        raise LookupError(
            f"version {event.version} of {event.model_name} wasn't trained into {self._folder} and has no saved network"
        )

    def _record_one(
        self,
        request_id: str,
        model_name: str,
        version: int | None,
        stage: str,
        run_id: str,
    ) -> DataFrame:
        """Append a single event, using the model's next version number if ``version`` is None."""
        max_version = highest_version(col("model_name") == model_name)
        last_id, last_time, last_version = (
            self.events()
            .agg(_event_id_offset(), F.max("changed_at"), max_version)
            .first()
        )
        event = {
            "event_id": last_id + 1,
            "model_name": model_name,
            "version": (last_version or 0) + 1 if version is None else version,
            "stage": stage,
            "changed_at": _get_monotonic_timestamp(last_time),
            "run_id": run_id,
        }
        return self._table.append(
            request_id, create_local_dataframe(self._spark, [event], self._table.schema)
        )


def _event_id_offset() -> Column:
    """Return an aggregate expression for the offset of new event ids, avoiding collisions with future input events."""
    return greatest(F.max("event_id"), lit(GENERATED_ID_OFFSET))


def _get_monotonic_timestamp(last_time: datetime | None) -> datetime:
    """Return the current UTC time, or the last event's timestamp if the clock is behind it."""
    return max(utc_now(), last_time or datetime.min)
