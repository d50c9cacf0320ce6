"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lendmill.plans import (
    cleaning,
    evaluation,
    exploration,
    features,
    loading,
    monitoring,
    profiling,
    reporting,
    scoring,
    streams,
    training,
)

_MODULES = (
    profiling,
    cleaning,
    exploration,
    features,
    training,
    evaluation,
    loading,
    scoring,
    reporting,
    monitoring,
    streams,
)


def _is_job(candidate: object) -> bool:
    if not inspect.isfunction(candidate) or candidate.__name__.startswith("_"):
        return False
    signature = inspect.signature(candidate)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Map names to the job modules' public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if _is_job(function) and function.__module__ == module.__name__
    }
