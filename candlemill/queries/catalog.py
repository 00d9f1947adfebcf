"""Look up and run the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.queries import (
    feeds,
    fundamentals,
    loads,
    market,
    models,
    prices,
    quality,
    sectors,
    streams,
    trades,
    views,
)

Query = Callable[..., DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        loads,
        feeds,
        views,
        prices,
        sectors,
        quality,
        fundamentals,
        market,
        trades,
        streams,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def duckdb_sql(name: str) -> str | None:
    """Return the DuckDB SQL equivalent to a query with its default arguments, or None if there is none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)


def run_query(
    name: str,
    spark: SparkSession,
    data_dir: str,
    now: datetime,
    raw_args: Mapping[str, str],
) -> DataFrame:
    """Run a query as of ``now``, parsing additional keyword arguments from the strings in ``raw_args``."""
    defaults = QUERIES[name].__kwdefaults__ or {}
    if unknown_args := raw_args.keys() - defaults.keys():
        raise ValueError(
            f"{name} has no argument {', '.join(sorted(unknown_args))}; it takes {', '.join(defaults) or 'none'}"
        )
    time_args = {
        key: value
        for key, value in {"as_of": now.date(), "run_time": now}.items()
        if key in defaults
    }
    return QUERIES[name](
        spark,
        data_dir,
        **time_args
        | {key: _parse_argument(defaults[key], text) for key, text in raw_args.items()},
    )


def _parse_argument(default: object, text: str) -> object:
    """Parse ``text`` as the type of the argument's default. Only date arguments may default to None."""
    if default is None:
        return date.fromisoformat(text)
    if isinstance(default, bool):
        return text.lower() in ("true", "yes", "1")
    if isinstance(default, date):
        return type(default).fromisoformat(text)
    if isinstance(default, tuple):
        return tuple(_parse_argument(default[0], item) for item in text.split(","))
    return type(default)(text)
