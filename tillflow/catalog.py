"""Registry of the jobs exposed by the CLI, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

_PLAN_MODULES = """abuse backfills behaviour buyers dashboard devices dictionary estimates feed_health
    orders sales search"""
_MODEL_MODULES = "abuse forecast recommendations returns segments"
_STREAMING_MODULES = "devices end_to_end events ingest orders replicas sales"


def _discover_jobs(
    package: str, modules: str, second_parameter: str
) -> dict[str, Callable]:
    """Find public functions in `modules` whose signature starts with `spark, <second_parameter>`."""
    jobs = {}
    for module in (
        import_module(f"tillflow.{package}.{name}") for name in modules.split()
    ):
        for name, job in inspect.getmembers(module, inspect.isfunction):
            signature_matches = list(inspect.signature(job).parameters)[:2] == [
                "spark",
                second_parameter,
            ]
            if (
                signature_matches
                and job.__module__ == module.__name__
                and not name.startswith("_")
            ):
                jobs[name.removeprefix("start_")] = job
    return jobs


BATCH_JOBS = _discover_jobs("plans", _PLAN_MODULES, "data_dir") | _discover_jobs(
    "models", _MODEL_MODULES, "data_dir"
)
STREAM_JOBS = _discover_jobs("streaming", _STREAMING_MODULES, "config")
REPLAYS = _discover_jobs("streaming", _STREAMING_MODULES, "data_dir")
