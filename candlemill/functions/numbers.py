"""Numeric parsing for feed cells, and ratios that avoid double rounding."""

from __future__ import annotations

from dataclasses import dataclass

from candlemill.functions.text import matches


@dataclass(frozen=True)
class NumberFormat:
    """The text format and target SQL type of a numeric feed field."""

    sql_type: str
    allows_point: bool
    allows_commas: bool

    def parse(self, text: str) -> str:
        """Parse a trimmed cell as a number; null if the cell is missing, malformed or out of range."""
        digits = f"replace({text}, ',')" if self.allows_commas else text
        pattern = r"[+-]?[0-9]++(?:\.[0-9]++)?" if self.allows_point else "[+-]?[0-9]++"
        return f"if({matches(digits, pattern)}, try_cast({digits} AS {self.sql_type}), NULL)"


def has_value(text: str) -> str:
    """Check whether a trimmed numeric cell has a value. Feeds encode missing values as null, empty or a dash."""
    return f"{text} NOT IN ('', '-')"


def to_cents(price: str) -> str:
    """A decimal(10,2) price as a whole number of cents, held exactly in a double."""
    return f"rint(CAST({price} AS double) * 100)"


def from_hundredths(value: str, sql_type: str) -> str:
    """Convert integer cents or basis points to a decimal with two decimal places."""
    return f"CAST(CAST(CAST({value} AS bigint) AS decimal(15,0)) * 0.01 AS {sql_type})"


def basis_point_change(
    current_cents: str, base_cents: str, *, half_even: bool = False
) -> str:
    """Compute the change between two prices in integer basis points; null if the base is zero.

    Ties round away from zero unless ``half_even`` is set. Double precision is sufficient: both operands are integers
    below 2**48, so floating-point error cannot produce a false tie.
    """
    change = f"try_divide(({current_cents} - {base_cents}) * 10000, {base_cents})"
    return (
        f"CAST(rint({change}) AS bigint)"
        if half_even
        else f"CAST({change} + signum({change}) / 2 AS bigint)"
    )


def percent_change(current: str, base: str, *, half_even: bool = False) -> str:
    """The percent change between two decimal(10,2) prices, to two places; null if the base is zero."""
    return from_hundredths(
        basis_point_change(to_cents(current), to_cents(base), half_even=half_even),
        "decimal(18,2)",
    )


def rounded_ratio(
    numerator: str,
    denominator: str,
    precision: int,
    scale: int = 2,
    *,
    half_even: bool = False,
) -> str:
    """Divide high-precision decimals and round once to ``decimal(precision, scale)``, with a scale of at most four.

    The result is null on division by zero or overflow. Spark's built-in division first rounds such quotients to six
    decimal places, so double rounding would turn 10.0049999 into 10.01. This truncates the quotient to one extra
    decimal place instead, which never moves it across a rounding midpoint.
    """
    divisor = f"if(({denominator}) = 0, NULL, {denominator})"
    scaled = f"(({numerator}) * {10 ** (scale + 1)})"
    remainder = f"({scaled} % {divisor})"
    truncated = f"({scaled} - {remainder}) / {divisor}"
    unit = f"0.{'0' * scale}1"
    if half_even:
        # A quotient that equals the midpoint only after truncation must not be treated as a tie.
        tie_breaker = (
            f"CAST(signum({remainder}) * signum({divisor}) / 10 AS decimal(1,1))"
        )
        rounded = f"bround(({truncated} + {tie_breaker}) * {unit}, {scale})"
    else:
        rounded = f"round({truncated} * {unit}, {scale})"
    return f"try_cast({rounded} AS decimal({precision},{scale}))"


def to_two_places(value: str, sql_type: str) -> str:
    """Round a double half-even to two decimal places and cast it to a decimal type; null on NaN or overflow."""
    return f"try_cast(bround({value}, 2) AS {sql_type})"
