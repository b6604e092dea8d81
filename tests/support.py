"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import datetime, timedelta
from functools import partial
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ridecast.sources.schemas import SCHEMAS

START = datetime(2024, 3, 4)
NAN, INF = float("nan"), float("inf")
# Physical operators that compare all pairs of rows or call Python row by row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

_plans: ContextVar[list[str] | None] = ContextVar("plans", default=None)


def at(minutes: float = 0) -> datetime:
    """Return the timestamp ``minutes`` after ``START``, which is 00:00 on a Monday."""
    return START + timedelta(minutes=minutes)


def append_rows(data_dir: Path, table_name: str, rows: list[dict] | pa.Table) -> str:
    """Append rows to a table in ``data_dir`` as a new Parquet file. Omitted columns are null."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        )
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return pa.table(connection.sql(sql))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def assert_tables_equal(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing for floating-point error."""
    tables = [
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    ]
    actual_items, expected_items = (
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in tables
    )
    assert actual_items == expected_items
    actual_items, expected_items = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in tables
    )
    assert len(actual_items) == len(expected_items)
    assert [pair for pair in zip(actual_items, expected_items) if not _close(*pair)][
        :3
    ] == []


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"array<{_type_name(data_type.value_type)}>"
    if pa.types.is_struct(data_type):
        return f"struct<{','.join(f'{field.name}:{_type_name(field.type)}' for field in data_type)}>"
    return str(data_type)


def _sort_key(row: tuple) -> list:
    """Build a sort key that compares non-float values first, so floating-point error can't reorder rows."""
    exact_values = [
        repr(value) if isinstance(value, list) else value
        for value in row
        if not isinstance(value, float)
    ]
    float_values = [
        -INF if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return [
        (type(value).__name__, value) if value is not None else ("", 0)
        for value in exact_values + float_values
    ]


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        return _close(list(actual.values()), list(expected.values()))
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_close, actual, expected))
    return actual == expected


def get_reference_sql(job) -> str | None:
    """Return the job's reference SQL from its sibling ``_sql`` module, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def assert_matches_sql(spark, job, data_dir: str) -> DataFrame:
    """Run a job with default arguments, assert that it matches its reference SQL, and return the result."""
    result_df = job(spark, data_dir)
    assert_tables_equal(result_df, run_sql(data_dir, get_reference_sql(job)))
    return result_df


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plans of writes and collects in the block, including micro-batches of streams it starts."""
    token = _plans.set([])
    yield _plans.get()
    _plans.reset(token)


def patch_actions_to_record_plans(
    monkeypatch: pytest.MonkeyPatch, df_class: type
) -> None:
    """Patch DataFrame actions so that ``recorded_plans`` captures their physical plans."""

    def patch_action(target_class, method_name, get_df):
        action = getattr(target_class, method_name)

        def wrapper(self, *args, **kwargs):
            if (plans := _plans.get()) is not None:
                plans.append(get_df(self)._jdf.queryExecution().sparkPlan().toString())
            return action(self, *args, **kwargs)

        monkeypatch.setattr(target_class, method_name, wrapper)

    def foreach_batch_with_context(
        writer, handle_batch, original=DataStreamWriter.foreachBatch
    ):
        return original(writer, partial(copy_context().run, handle_batch))

    for method_name in ("parquet", "json", "text", "save"):
        patch_action(DataFrameWriter, method_name, lambda writer: writer._df)
    for method_name in ("collect", "toArrow"):
        patch_action(df_class, method_name, lambda df: df)
    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_context)


def find_unscalable_operators(plans: list[str]) -> list[str]:
    """Return the ``UNSCALABLE_OPERATORS`` that appear in any plan. ``plans`` must not be empty."""
    assert plans
    return [operator for operator in UNSCALABLE_OPERATORS if operator in "".join(plans)]


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Count the rows output by scan operators. The DataFrame must already be collected and have no shuffles."""
    scans = collected_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )


def read_output_table(spark, output_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``output_dir`` as plain Parquet."""
    return spark.read.parquet(f"{output_dir}/{table_name}.parquet")


def make_event(
    event_id: int,
    version: int,
    stage: str,
    minute: float,
    model_name: str = "m",
    run_id=None,
) -> dict:
    """Build a ``registry_events`` row."""
    stage_change = dict(
        model_name=model_name, version=version, stage=stage, run_id=run_id
    )
    return dict(event_id=event_id, changed_at=at(minute)) | stage_change


def run(run_id: str, **overrides) -> dict:
    """Build a ``runs`` row."""
    return (
        dict(
            run_id=run_id,
            experiment_id=1,
            experiment_name="e",
            status="FINISHED",
            start_time=0,
        )
        | overrides
    )


def make_request(request_id: int, minute: float = 0, **overrides) -> dict:
    """Build an ``api_requests`` row with valid defaults."""
    features = {
        "distance": "10",
        "speed": "30",
        "passenger_count": "5",
        "day_of_week": "1",
    }
    body = dict(
        route_id="r",
        stop_id="s",
        request_time="2024-03-04T08:00:00Z",
        features=features,
    )
    log_fields = dict(
        received_at=at(minute),
        logged_at=at(minute),
        model_name="m",
        worker_id=1,
        latency_ms=20.0,
        failed=False,
    )
    return dict(request_id=request_id) | body | log_fields | overrides


def make_snapshot(
    snapshot_id: int, minute: float, error_rate: float | None = 0.0, **overrides
) -> dict:
    """Build a ``telemetry`` row with healthy metrics by default."""
    metrics = dict(error_rate=error_rate, latency_p95=150.0, request_count=500)
    return (
        dict(
            snapshot_id=snapshot_id,
            instance_id=1,
            model_name="m",
            checked_at=at(minute),
        )
        | metrics
        | overrides
    )


def make_constant_network(version: int, output: float, model_name: str = "m") -> dict:
    """Build a ``model_weights`` row for a network that returns the same output for any input."""
    shapes = ((4, 64), (64, 32), (32, 1))
    layers = [
        {"weights": [[0.0] * n_outputs] * n_inputs, "bias": [output] * n_outputs}
        for n_inputs, n_outputs in shapes
    ]
    return dict(model_name=model_name, version=version, layers=layers)
