"""Generate command-line options from a function's signature, so the two stay in sync."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime, timezone
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

_INJECTED_PARAMETERS = ("spark", "report")


def _parse_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


# DataFrame arguments are passed as paths to Parquet tables.
_TYPE_PARSERS = {date: date.fromisoformat, datetime: _parse_datetime, DataFrame: str}


def _iter_parameters(function: Callable) -> Iterator[tuple[str, Any, Any]]:
    """Yield the name, type and default of each non-injected parameter, unwrapping `X | None`."""
    hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if name not in _INJECTED_PARAMETERS:
            hint = hints[name]
            param_type = get_args(hint)[0] if isinstance(hint, UnionType) else hint
            yield name, param_type, parameter.default


def add_options(parser: ArgumentParser, function: Callable) -> None:
    """Add an option to `parser` for each parameter, expanding dataclasses into their fields."""
    for name, param_type, default in _iter_parameters(function):
        if is_dataclass(param_type):
            add_options(parser, param_type)
            continue
        if param_type is bool:
            option_kwargs = {"action": "store_true"}
        elif get_origin(param_type) is Sequence:
            option_kwargs = {"nargs": "*", "type": get_args(param_type)[0]}
        else:
            option_kwargs = {"type": _TYPE_PARSERS.get(param_type, param_type)}
        if default is inspect.Parameter.empty:
            option_kwargs["required"] = True
        else:
            option_kwargs |= {"default": default, "help": "default: %(default)s"}
        parser.add_argument(f"--{name.replace('_', '-')}", **option_kwargs)


def build_kwargs(
    function: Callable, options: Namespace, spark: SparkSession
) -> dict[str, Any]:
    """Build the function's keyword arguments from the options declared by `add_options`."""
    kwargs = {}
    for name, param_type, _ in _iter_parameters(function):
        if is_dataclass(param_type):
            kwargs[name] = param_type(**build_kwargs(param_type, options, spark))
        elif param_type is DataFrame and getattr(options, name):
            kwargs[name] = spark.read.parquet(getattr(options, name))
        else:
            kwargs[name] = getattr(options, name)
    return kwargs
