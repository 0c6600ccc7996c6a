"""Window expressions for :meth:`barwatch.plans.series.Series.with_windows`.

Each expression declares its frame bounds, which determine what each slice of a split series needs
from adjacent slices. Frames are measured in rows, not days.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

# Series replaces this placeholder with its PARTITION BY and ORDER BY clauses.
WINDOW_SPEC_PLACEHOLDER = "<series>"


@dataclass(frozen=True)
class BoundedWindowExpr:
    """A window expression over at most ``before`` preceding and ``after`` following rows."""

    sql: str
    before: int = 0
    after: int = 0


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of ``value`` from the start of the series through the current row."""

    aggregate: Literal["sum", "min", "max"]
    value: str


ROW_NUMBER = RunningAggregate("sum", "1L")


def lag(value: str, offset: int = 1) -> BoundedWindowExpr:
    """Return the value ``offset`` rows before the current row."""
    return BoundedWindowExpr(
        f"lag({value}, {offset}) OVER ({WINDOW_SPEC_PLACEHOLDER})", before=offset
    )


def lead(value: str, offset: int = 1) -> BoundedWindowExpr:
    """Return the value ``offset`` rows after the current row."""
    return BoundedWindowExpr(
        f"lead({value}, {offset}) OVER ({WINDOW_SPEC_PLACEHOLDER})", after=offset
    )


def pct_change(value: str, offset: int = 1) -> BoundedWindowExpr:
    """Return the fractional change over ``offset`` rows; null if the lagged value is 0."""
    return BoundedWindowExpr(
        f"try_divide({value}, {lag(value, offset).sql}) - 1", before=offset
    )


def log_change(value: str) -> BoundedWindowExpr:
    """Return ``ln(current / previous)``; null if either value is 0."""
    return BoundedWindowExpr(f"ln(try_divide({value}, {lag(value).sql}))", before=1)


def _trailing_window(window_size: int) -> str:
    return f"OVER ({WINDOW_SPEC_PLACEHOLDER} ROWS BETWEEN {window_size - 1} PRECEDING AND CURRENT ROW)"


def rolling(aggregate: str, value: str, window_size: int) -> BoundedWindowExpr:
    """Aggregate ``window_size`` rows ending at the current row; null if any value is missing."""
    frame = _trailing_window(window_size)
    sql = f"IF(count({value}) {frame} = {window_size}, {aggregate}({value}) {frame}, NULL)"
    return BoundedWindowExpr(sql, before=window_size - 1)


def _rolling_arithmetic(aggregate: str, value: str, window_size: int) -> str:
    """Like :func:`rolling` at half the cost: nulls propagate as NaN, so no count is needed."""
    result = (
        f"{aggregate}(coalesce({value}, double('nan'))) {_trailing_window(window_size)}"
    )
    return f"IF(row_number() OVER ({WINDOW_SPEC_PLACEHOLDER}) >= {window_size}, nanvl({result}, NULL), NULL)"


def rolling_mean(value: str, window_size: int) -> BoundedWindowExpr:
    """Return the mean of the last ``window_size`` values; null if any value is missing."""
    return BoundedWindowExpr(
        f"{_rolling_arithmetic('sum', value, window_size)} / {window_size}",
        before=window_size - 1,
    )


def rolling_deviation(value: str, window_size: int) -> BoundedWindowExpr:
    """Return the rolling sample standard deviation; exactly 0 for a window of equal values."""
    return BoundedWindowExpr(
        _rolling_arithmetic("stddev_samp", value, window_size), before=window_size - 1
    )


def forward_rolling(aggregate: str, value: str, window_size: int) -> BoundedWindowExpr:
    """Aggregate the ``window_size`` rows after the current row; null if any value is missing."""
    frame = f"OVER ({WINDOW_SPEC_PLACEHOLDER} ROWS BETWEEN 1 FOLLOWING AND {window_size} FOLLOWING)"
    sql = f"IF(count({value}) {frame} = {window_size}, {aggregate}({value}) {frame}, NULL)"
    return BoundedWindowExpr(sql, after=window_size)
