"""Helpers for building Spark SQL literals and expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

Value = str | int | date | datetime | None


def literal(value: Value) -> str:
    """Format a value as a SQL literal. Datetimes become TIMESTAMP_NTZ, regardless of system or session time zone."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # An unescaped dollar sign could trigger Spark's variable substitution.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return str(value)


def literals(values: Iterable[Value]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def is_in(expression: str, values: Iterable[Value]) -> str:
    """Build an IN predicate that can be pushed down to the scan; false if ``values`` is empty."""
    in_list = literals(values)
    return f"{expression} IN ({in_list})" if in_list else "false"


def struct(*fields: str) -> str:
    """Build a struct expression. Structs compare field by field, nulls first."""
    return f"struct({', '.join(fields)})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, evaluating ``value`` only once.

    SQL has no let binding, but ``reduce`` over an empty array passes its initial value directly to the finish function.
    """
    return f"reduce(array(), {value}, (kept, unused) -> kept, {name} -> {body})"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to columns for use in ``agg``."""
    return [F.expr(expression) for expression in expressions]
