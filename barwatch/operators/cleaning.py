"""Cleaning steps for raw bars. The order of the steps matters; see :func:`clean_bars`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from barwatch.functions.columns import derive, missing_value_conditions, require_columns
from barwatch.functions.numbers import double, round_half_even
from barwatch.operators.casting import parse_timestamps
from barwatch.plans.ranking import first_per_group
from barwatch.plans.series import Series, series_operator
from barwatch.schemas import BAR_KEY, BAR_VALUE_COLUMNS, PRICE_COLUMNS

# Valid price range, volume cap in standard deviations, and price precision.
MIN_PRICE = 0.0
MAX_PRICE = 10_000.0
CAP_SIGMAS = 3.0
PRICE_DECIMALS = 2

CAPPED_VOLUME = "IF(volume > volume_bound, volume_bound, double(volume))"

SortOrder = Sequence[str | Column]


def get_price_columns(bars: DataFrame | Series) -> list[str]:
    """Return the price columns present in ``bars``. All cleaning steps skip missing ones."""
    return [name for name in PRICE_COLUMNS if name in bars.columns]


def conform_bars(raw: DataFrame) -> DataFrame:
    """Check for the required columns, and cast the timestamp and prices."""
    require_columns(raw, "ticker", "timestamp", "volume")
    cols_to_cast = [
        name
        for name, dtype in raw.dtypes
        if name in PRICE_COLUMNS and dtype != "double"
    ]
    return derive(
        parse_timestamps(raw), **{c: f"try_cast({c} AS DOUBLE)" for c in cols_to_cast}
    )


def drop_incomplete(bars: DataFrame, optional: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a null or NaN in any column that is not ``optional``."""
    required_cols = [name for name in bars.columns if name not in optional]
    return bars.where(
        f"NOT ({' OR '.join(missing_value_conditions(bars, required_cols))})"
    )


def dedupe_bars(
    bars: DataFrame, order_by: SortOrder | None = None, key: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Deduplicate bars, keeping the first row per ``key``.

    Duplicates are sorted by ``order_by``, which defaults to the input position ``seq``. Without a
    ``seq`` column, the value columns are used so that the result is still deterministic.
    """
    if order_by is None:
        value_cols = [name for name in BAR_VALUE_COLUMNS if name in bars.columns]
        order_by = ["seq"] if "seq" in bars.columns else value_cols
    return first_per_group(bars, key, order_by)


def prices_in_range_expr(
    price_cols: Sequence[str], low: float = MIN_PRICE, high: float = MAX_PRICE
) -> str:
    """Return a SQL predicate checking that every price is null or within the inclusive range."""
    checks = [
        f"({c} BETWEEN {double(low)} AND {double(high)}) IS NOT FALSE"
        for c in price_cols
    ]
    return " AND ".join(checks) or "true"


def filter_prices(
    bars: DataFrame, low: float = MIN_PRICE, high: float = MAX_PRICE
) -> DataFrame:
    """Drop bars with a price below ``low`` or above ``high``."""
    return bars.where(prices_in_range_expr(get_price_columns(bars), low, high))


def repair_high_low(bars: DataFrame) -> DataFrame:
    """Swap high and low where they are inverted. Open and close are unchanged."""
    if not {"high", "low"} <= set(bars.columns):
        return bars
    return derive(
        bars, high="IF(high < low, low, high)", low="IF(high < low, high, low)"
    )


@series_operator
def with_volume_bound(
    bars: Series, sigmas: float = CAP_SIGMAS, volume: str = "volume"
) -> Series:
    """Add ``volume_bound``: the mean volume of the series plus ``sigmas`` standard deviations.

    The bound is null where the standard deviation is 0 or undefined.
    """
    return (
        bars.with_totals(_mean=f"avg({volume})", _deviation=f"stddev_samp({volume})")
        .derive(
            volume_bound=f"IF(_deviation > 0, _mean + {double(sigmas)} * _deviation, NULL)"
        )
        .drop("_mean", "_deviation")
    )


@series_operator
def cap_volume(bars: Series, sigmas: float = CAP_SIGMAS) -> Series:
    """Cap volumes at the upper bound of their series, without iterating.

    The bound is computed over the full history, including outliers and later bars, so it changes
    as new bars arrive. This is not idempotent: reapplying it lowers capped volumes further.
    """
    return (
        with_volume_bound(bars, sigmas)
        .derive(volume=CAPPED_VOLUME)
        .drop("volume_bound")
    )


def round_prices(bars: DataFrame, decimals: int = PRICE_DECIMALS) -> DataFrame:
    """Round every price, by default to the cent."""
    return derive(
        bars, **{c: round_half_even(c, decimals) for c in get_price_columns(bars)}
    )


def mark_clean(bars: DataFrame) -> DataFrame:
    """Add the constant flag ``is_clean``."""
    return derive(bars, is_clean="true")


def tidy_prices(bars: DataFrame) -> DataFrame:
    """Apply the row-level cleaning steps: price range filter, high/low repair and rounding."""
    return (
        bars.transform(filter_prices).transform(repair_high_low).transform(round_prices)
    )


def first_copies(
    raw: DataFrame,
    order_by: SortOrder | None = None,
    optional: Sequence[str] = (),
    key: Sequence[str] = BAR_KEY,
) -> DataFrame:
    """Return the first complete row for each bar, without validating prices."""
    return dedupe_bars(drop_incomplete(conform_bars(raw), optional), order_by, key)


def valid_bars(raw: DataFrame) -> DataFrame:
    """Clean bars without capping volumes, so no history is required."""
    return tidy_prices(first_copies(raw))


@series_operator
def clean_bars(
    raw: Series, order_by: SortOrder | None = None, optional: Sequence[str] = ()
) -> Series:
    """Drop incomplete, duplicate and out-of-range bars, fix high/low, round prices and cap volumes.

    Deduplication runs after the null check and before price validation. If a bar's first row is
    incomplete, the next duplicate is used; if it has an out-of-range price, the bar is dropped
    entirely. Extra columns pass through.

    Args:
        order_by: sort order that decides which duplicate to keep; see :func:`dedupe_bars`.
        optional: columns that may be null.
    """
    return cap_volume(_build_valid_series(raw, order_by, optional)).map(mark_clean)


def clean_series(
    raw: DataFrame | Series,
    order_by: SortOrder | None = None,
    optional: Sequence[str] = (),
) -> Series:
    """Clean bars like :func:`clean_bars`, but drop extra columns and return a chainable Series."""
    series = raw if isinstance(raw, Series) else Series.of(raw)
    valid = _build_valid_series(series, order_by, optional).keep(*BAR_VALUE_COLUMNS)
    return cap_volume(valid).map(mark_clean)


def _build_valid_series(
    raw: Series, order_by: SortOrder | None, optional: Sequence[str]
) -> Series:
    key = (*raw.key, *raw.order)
    return raw.map(lambda df: tidy_prices(first_copies(df, order_by, optional, key)))
