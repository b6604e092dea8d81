"""Run tracking. The tracker writes ``runs`` and ``run_logs`` with the same schemas as the input tables.

The ``tracking`` subfolder of a job's output folder can therefore serve as a data folder for jobs that process runs.
"""

import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    lit,
    map_from_arrays,
    md5,
    posexplode,
    shiftrightunsigned,
    to_json,
    xxhash64,
)

from ridecast.functions.columns import struct_of
from ridecast.functions.times import timestamp_literal, utc_now
from ridecast.operators.runs import name_or_default
from ridecast.session import run_concurrently
from ridecast.sources import files
from ridecast.sources.incremental import AppendOnlyTable
from ridecast.sources.schemas import SCHEMAS
from ridecast.sources.tables import DataDir, create_local_dataframe
from ridecast.stores.catalogue import ExperimentCatalogue

RUNNING, FINISHED, FAILED = "RUNNING", "FINISHED", "FAILED"


def _now_millis() -> int:
    return time.time_ns() // 1_000_000


@dataclass
class Run:
    """A run's state and its log records (``calls``). The ``on_log`` callback is invoked after each logging call."""

    experiment_name: str
    experiment_id: int
    run_name: str | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    start_time: int = field(default_factory=_now_millis)
    params: dict[str, str] = field(default_factory=dict)
    tags: dict[str, str] = field(default_factory=dict)
    calls: list[dict[str, Any]] = field(default_factory=list)
    on_log: Callable[[], None] = lambda: None

    def log_params(self, params: Mapping[str, Any]) -> None:
        """Log parameters as strings. Parameters are immutable once set."""
        for name, value in params.items():
            if self.params.setdefault(name, str(value)) != str(value):
                raise ValueError(f"parameter {name} is already {self.params[name]!r}")
        self._log(
            "param",
            [
                {"name": name, "text_value": str(value)}
                for name, value in params.items()
            ],
        )

    def log_metrics(
        self, metrics: Mapping[str, float | None], step: int | None = None
    ) -> None:
        """Append a value to each metric's history."""
        self._log(
            "metric",
            [
                {"name": name, "metric_value": value, "step": step}
                for name, value in metrics.items()
            ],
        )

    def set_tags(self, tags: Mapping[str, Any]) -> None:
        """Set tags, overwriting existing values."""
        self.tags |= {name: str(value) for name, value in tags.items()}
        self._log(
            "tag",
            [{"name": name, "text_value": str(value)} for name, value in tags.items()],
        )

    def _log(self, kind: str, records: list[dict[str, Any]]) -> None:
        metadata = {"run_id": self.run_id, "kind": kind, "logged_at": utc_now()}
        self.calls += [
            record | metadata | {"log_id": log_id}
            for log_id, record in enumerate(records, len(self.calls))
        ]
        self.on_log()


class RunTracker:
    """Logs runs under ``tracking`` in an output folder, using experiment ids from that folder's ``catalogue``."""

    def __init__(
        self, spark: SparkSession, output_dir: str, data_dir: DataDir | None = None
    ) -> None:
        self.output_dir = output_dir
        self.folder = files.child(output_dir, "tracking")
        self.catalogue = ExperimentCatalogue(spark, output_dir, data_dir)
        self._id_of = cache(self.catalogue.id_of)
        self._spark = spark
        self._runs = AppendOnlyTable(spark, self.folder, "runs", SCHEMAS["runs"])
        self._logs = AppendOnlyTable(
            spark, self.folder, "run_logs", SCHEMAS["run_logs"]
        )

    @contextmanager
    def start_run(
        self, experiment_name: str, run_name: str | None = None
    ) -> Iterator[Run]:
        """Start a run, stored as RUNNING immediately and as FINISHED on exit, or FAILED if the block raises.

        A background thread flushes log records as they arrive, so the run and its metric history survive a killed
        job and training doesn't block on writes. Records logged during a flush are batched into the next one.
        """
        run, n_written = Run(experiment_name, self._id_of(experiment_name), run_name), 0

        @inheritable_thread_target(self._spark)
        def flush_logs() -> None:
            nonlocal n_written
            if records := run.calls[n_written:]:
                self._write_calls(
                    f"{run.run_id}-{n_written}",
                    create_local_dataframe(self._spark, records, self._logs.schema),
                )
                n_written += len(records)

        self._runs.draft(run.run_id, self._as_row(run, RUNNING))
        with ThreadPoolExecutor(1) as pool:
            run.on_log, status = lambda: pool.submit(flush_logs), FAILED
            try:
                yield run
                status = FINISHED
            finally:
                # The final flush retries records from any failed writes, and raises if it also fails.
                final_flush = pool.submit(flush_logs)
                self._runs.append(run.run_id, self._as_row(run, status))
                final_flush.result()

    def log_each(
        self,
        df: DataFrame,
        run_name: str,
        tags: Mapping[str, str],
        metrics: Sequence[str],
    ) -> None:
        """Bulk-log one FINISHED run per row.

        ``df`` must contain ``experiment_name``, ``experiment_id`` and the metric columns. ``tags`` maps tag names
        to the columns that together uniquely identify a row.
        """
        entry_id = uuid.uuid4().hex
        runs = df.withColumns(_build_run_columns(run_name, tags, entry_id, FINISHED))
        points = [
            struct_of(name=lit(name), metric_value=col(name).cast("double"))
            for name in metrics
        ]
        logs = runs.select(
            "run_id", posexplode(array(*points)).alias("log_id", "point")
        ).select("*", "point.*")
        logs = logs.withColumns(
            {"kind": lit("metric"), "logged_at": timestamp_literal(utc_now())}
        )
        run_concurrently(
            self._spark,
            lambda: self._runs.append(entry_id, runs.to(self._runs.schema)),
            lambda: self._write_calls(entry_id, logs),
        )

    def open_each(
        self, df: DataFrame, run_name: str, tags: Mapping[str, str]
    ) -> DataFrame:
        """Create a RUNNING run for each row without a run of this name, and return all rows with their ``run_id``.

        See ``log_each`` for the requirements on ``df`` and ``tags``.
        """
        runs = df.withColumns(_build_run_columns(run_name, tags, run_name, RUNNING))
        self._runs.append_unseen(runs, ["run_id"])
        return runs.select(*df.columns, "run_id", "status")

    def _as_row(self, run: Run, status: str) -> DataFrame:
        row = vars(run) | {"status": status, "end_time": _get_end_time(status)}
        return create_local_dataframe(self._spark, [row], self._runs.schema).withColumn(
            "run_name", name_or_default()
        )

    def _write_calls(self, entry_id: str, logs: DataFrame) -> None:
        """Append log records, offsetting each per-run ``log_id`` by a run id hash. Order within a run is preserved."""
        log_id = shiftrightunsigned(xxhash64("run_id"), 2) + col("log_id")
        self._logs.append(
            entry_id, logs.withColumn("log_id", log_id).to(self._logs.schema)
        )


def _get_end_time(status: str) -> int | None:
    return None if status == RUNNING else _now_millis()


def _build_run_columns(
    run_name: str, tags: Mapping[str, str], id_namespace: str, status: str
) -> dict[str, Column]:
    """Build the columns for one run per row. The run id is a hash of ``id_namespace`` and the row's tag values."""
    tag_values = array(*[col(column).cast("string") for column in tags.values()])
    return {
        "run_id": md5(concat(lit(id_namespace), to_json(tag_values))),
        "run_name": lit(run_name),
        "status": lit(status),
        "start_time": lit(_now_millis()),
        "end_time": lit(_get_end_time(status)).cast("bigint"),
        "params": create_map().cast("map<string,string>"),
        "tags": map_from_arrays(lit(list(tags)), tag_values),
    }
