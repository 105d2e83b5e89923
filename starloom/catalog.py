"""Registry of named queries. Each takes a session and a source path and returns a DataFrame."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from inspect import signature
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "layers",
    "quality",
    "incremental",
    "marts",
    "models",
    "streaming",
)


def get_named_queries() -> dict[str, Query]:
    """Return all queries exported by the packages, keyed by name."""
    modules = [import_module(f"starloom.{package}.queries") for package in _PACKAGES]
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }


def parse_parameters(query: Query, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse `name=value` strings into keyword arguments using the type annotations of `query`."""
    optional_params = list(signature(query).parameters.values())[2:]
    param_types = {
        parameter.name: parameter.annotation for parameter in optional_params
    }
    kwargs = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in param_types:
            raise ValueError(
                f"{query.__name__} has the parameters {list(param_types)}, not {name!r}"
            )
        kwargs[name] = _parse_value(raw_value, param_types[name])
    return kwargs


def _parse_value(raw_value: str, param_type: Any) -> Any:
    if get_origin(param_type) is Sequence:
        return [
            _parse_value(item, *get_args(param_type)) for item in raw_value.split(",")
        ]
    return (
        param_type.fromisoformat(raw_value)
        if param_type in (date, datetime)
        else param_type(raw_value)
    )
