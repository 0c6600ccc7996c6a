"""Numeric SQL expressions. Undefined results are always null, never NaN or infinite."""

from __future__ import annotations

# Floating-point tolerance: differences up to this size never determine whether an alert fires.
EPSILON = 1e-9


def double(value: float) -> str:
    """Format a Python number as a SQL double literal."""
    return f"double('{float(value)!r}')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def round_half_even(value: str, decimals: int) -> str:
    """Round as NumPy does: scale as a double, round half to even, scale back.

    Spark's ``round`` and ``bround`` use the decimal representation of a double, so results can
    differ on half cents: 1.015 rounds to 1.01 here but to 1.02 with the built-ins.
    """
    scale = double(10**decimals)
    return f"rint({value} * {scale}) / {scale}"


def snap_to_zero(value: str, tolerance: float = EPSILON) -> str:
    """Replace values within ``tolerance`` of zero with exactly 0."""
    return f"IF(abs({value}) <= {double(tolerance)}, 0D, {value})"


def exceeds(score: str, threshold: str) -> str:
    """Check if the score exceeds the threshold by more than EPSILON; false for a NaN threshold."""
    return f"({score} > {threshold} + {double(EPSILON)})"


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return f"try_divide(100 * ({numerator}), {denominator})"
