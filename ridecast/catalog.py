"""Job registry, keyed by name. Every public function defined in the modules below is a job."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    "plans.feeds",
    "plans.features",
    "plans.training",
    "plans.retraining",
    "plans.release",
    "plans.evaluation",
    "plans.feedback",
    "plans.experiments",
    "plans.runs",
    "plans.registry",
    "plans.serving",
    "plans.monitoring",
    "streaming.feeds",
    "streaming.feedback",
    "streaming.experiments",
    "streaming.runs",
    "streaming.registry",
    "streaming.serving",
    "streaming.monitoring",
    "streaming.rollback",
)


def _discover_jobs(module_name: str) -> list[Job]:
    functions = filter(inspect.isfunction, vars(import_module(module_name)).values())
    return [
        job
        for job in functions
        if job.__module__ == module_name and not job.__name__.startswith("_")
    ]


JOBS: dict[str, Job] = {
    job.__name__: job
    for module in _JOB_MODULES
    for job in _discover_jobs(f"ridecast.{module}")
}
