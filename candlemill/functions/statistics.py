"""Statistical expressions that return null for a constant series instead of floating-point noise or an error."""

from __future__ import annotations

from collections.abc import Iterable

# Means of equal returns can differ by floating-point error; real differences far exceed this relative tolerance.
_ROUNDING_TOLERANCE = 1e-14


def has_variance(x: str) -> str:
    """Build an aggregate that checks whether the group's values differ by more than rounding error."""
    return f"(max({x}) - min({x}) > {_ROUNDING_TOLERANCE} * abs(max({x})))"


def correlation(x: str, y: str) -> str:
    """Build an aggregate for the Pearson correlation; null if either series is constant."""
    return f"if({has_variance(x)} AND {has_variance(y)}, try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) * var_pop({y}))), NULL)"


def slope(x: str, y: str) -> str:
    """Build an aggregate for the least-squares regression slope of ``y`` on ``x``; null if ``x`` is constant."""
    return f"if({has_variance(x)}, try_divide(covar_pop({x}, {y}), var_pop({x})), NULL)"


def clip(value: str, limit: float) -> str:
    """Clip the value to ``[-limit, limit]``, preserving nulls."""
    return f"CASE WHEN {value} > {limit}D THEN {limit}D WHEN {value} < -{limit}D THEN -{limit}D ELSE {value} END"


def weighted_sum(
    terms: Iterable[str], weights: Iterable[float], intercept: float
) -> str:
    """Build the prediction expression for a fitted linear model."""
    products = (
        f"{float(weight)}D * {term}"
        for term, weight in zip(terms, weights, strict=True)
    )
    return f"({' + '.join([f'{float(intercept)}D', *products])})"
