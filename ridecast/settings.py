"""Job configuration: all limits, thresholds and seeds, with their default values."""

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from typing import Any, Self


@dataclass(frozen=True)
class Threshold:
    """An inclusive pass/fail threshold for a metric."""

    metric: str
    limit: float
    higher_is_better: bool = False


@dataclass(frozen=True)
class SplitSettings:
    """Train/val/test split settings. ``val_percent`` applies to the rides left after the test set is held out."""

    seed: int = 42
    test_percent: int = 20
    val_percent: int = 20

    def __post_init__(self) -> None:
        if not (0 <= self.test_percent <= 100 and 0 <= self.val_percent <= 100):
            raise ValueError("test_percent and val_percent must lie between 0 and 100")


@dataclass(frozen=True)
class TrainingSettings:
    """Model name, experiment name and training hyperparameters.

    ``method`` is ``"one_pass"``, which scans the rides once, or ``"gradient"``, which scans them once
    per epoch. Only the latter uses ``hidden_units``, ``learning_rate`` and ``batch_size``. It partitions the
    rides into at least ``min_shards`` shards of up to roughly ``rows_per_shard`` rows and averages their weights.
    """

    model_name: str = "eta_core"
    experiment_name: str = "travel_time"
    method: str = "one_pass"
    epochs: int = 50
    patience: int = 5
    hidden_units: tuple[int, ...] = (64, 32)
    learning_rate: float = 0.001
    batch_size: int = 32
    min_shards: int = 8
    rows_per_shard: int = 100_000
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(
                self.epochs,
                self.patience,
                self.batch_size,
                self.min_shards,
                self.rows_per_shard,
            )
            < 1
        ):
            raise ValueError(
                "epochs, patience, batch_size, min_shards and rows_per_shard must be at least 1"
            )
        if self.method not in ("one_pass", "gradient"):
            raise ValueError(
                f"method must be 'one_pass' or 'gradient', not {self.method!r}"
            )


@dataclass(frozen=True)
class QualitySettings:
    """Quality gates: ``promotion`` is required to promote a version; ``evaluation`` is the minimum to use one."""

    promotion: tuple[Threshold, ...] = (
        Threshold("mae", 5.0),
        Threshold("rmse", 7.0),
        Threshold("r2", 0.8, higher_is_better=True),
    )
    evaluation: tuple[Threshold, ...] = (
        Threshold("mae", 10.0),
        Threshold("rmse", 15.0),
        Threshold("r2", 0.3, higher_is_better=True),
    )
    leak_correlation: float = 0.99


@dataclass(frozen=True)
class ExperimentSettings:
    """A/B test traffic allocation and statistical significance settings."""

    enabled: bool = True
    control_percent: int = 50
    min_sample_size: int = 1000
    significance_level: float = 0.05


@dataclass(frozen=True)
class ServiceSettings:
    """Confidence level, rate limit and service level objectives (SLOs) for the prediction service."""

    confidence: float = 0.95
    requests_per_minute: int = 100
    target_error_rate: float = 0.01
    target_latency_ms: float = 100.0
    target_latency_percent: int = 95


@dataclass(frozen=True)
class MonitorSettings:
    """Health check thresholds and rollback behavior for serving."""

    max_error_rate: float = 0.05
    max_latency_ms: float = 200.0
    min_requests: int = 100
    window_minutes: int = 60
    check_minutes: int = 5
    stale_minutes: int = 60
    probation_minutes: int = 60
    auto_rollback: bool = True
    rearm: bool = False

    def __post_init__(self) -> None:
        if self.check_minutes < 1 or self.window_minutes % self.check_minutes:
            raise ValueError("window_minutes must be a multiple of check_minutes")


@dataclass(frozen=True)
class StreamSettings:
    """Micro-batch size and trigger settings for streaming jobs.

    Without ``poll_seconds``, the stream processes the available files and stops. With it, the stream polls for
    new files until ``run_seconds`` have elapsed or it is interrupted.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None
    run_seconds: int | None = None


@dataclass(frozen=True)
class Settings:
    """Top-level configuration passed to the jobs, grouped by section."""

    split: SplitSettings = SplitSettings()
    training: TrainingSettings = TrainingSettings()
    quality: QualitySettings = QualitySettings()
    experiment: ExperimentSettings = ExperimentSettings()
    service: ServiceSettings = ServiceSettings()
    monitor: MonitorSettings = MonitorSettings()
    stream: StreamSettings = StreamSettings()

    def changed(self, **overrides: Mapping[str, Any]) -> Self:
        """Return a copy with overrides applied, e.g. ``changed(monitor={"auto_rollback": False})``."""
        _validate_setting_names(self, overrides)
        updated_sections = {}
        for name, values in overrides.items():
            section = getattr(self, name)
            _validate_setting_names(section, values)
            coerced = {
                key: _coerce_setting_value(
                    f"{name}.{key}", value, getattr(section, key)
                )
                for key, value in values.items()
            }
            updated_sections[name] = replace(section, **coerced)
        return replace(self, **updated_sections)


def _validate_setting_names(section: Any, overrides: Mapping[str, Any]) -> None:
    valid_names = [field.name for field in fields(section)]
    if unknown_names := sorted(set(overrides) - set(valid_names)):
        raise ValueError(
            f"unknown settings {unknown_names}; {type(section).__name__} has {valid_names}"
        )


def _coerce_setting_value(name: str, value: Any, current_value: Any) -> Any:
    """Reject string/non-string type mismatches. Convert lists to tuples, and mappings within them to thresholds."""
    if isinstance(value, str) != isinstance(current_value, str):
        raise ValueError(f"{name} needs a value like {current_value!r}, not {value!r}")
    if isinstance(value, list):
        return tuple(
            Threshold(**item) if isinstance(item, Mapping) else item for item in value
        )
    return value


DEFAULTS = Settings()
