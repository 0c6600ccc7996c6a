"""Return, VWAP, volatility, volume, range and calendar indicators for clean bars.

Individual indicators keep every row and are null where undefined. :func:`build_features` computes
them all in one pass and keeps only the bars on which all are defined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barwatch.functions.columns import (
    derive,
    missing_value_conditions,
    quoted,
    require_columns,
)
from barwatch.functions.numbers import percent, snap_to_zero
from barwatch.functions.windows import (
    RunningAggregate,
    pct_change,
    log_change,
    rolling,
    rolling_deviation,
    rolling_mean,
)
from barwatch.plans.series import Layer, Series, series_operator
from barwatch.schemas import INDICATORS

# Rolling window sizes, in bars.
SHORT_WINDOW = 5
LONG_WINDOW = 20
WINDOWS = (SHORT_WINDOW, LONG_WINDOW)

TYPICAL_PRICE = "(high + low + close) / 3"
TURNOVER = f"{TYPICAL_PRICE} * volume"
SHARES = "double(volume)"
VWAP_TOTAL_COLUMNS = ("total_turnover", "total_volume")
BAR_LEVEL_INDICATORS = (
    "typical_price",
    "vwap_premium",
    "volume_ratio",
    "high_low_range",
    "price_position",
    "day_of_week",
    "month",
)

_DAILY_RETURN = {"daily_return": pct_change("close")}
_LOG_RETURN = {"log_return": log_change("close")}
_VWAP = {"vwap": "try_divide(total_turnover, total_volume)"}


def premium(price: str, avg_price: str) -> str:
    """Return a SQL expression for a price's signed percentage difference from an average price."""
    return snap_to_zero(percent(f"{price} - {avg_price}", avg_price))


def _period_returns_layer(periods: Sequence[int]) -> Layer:
    return {f"returns_{n}d": pct_change("close", n) for n in periods}


def _running_totals_layer(turnover: str, volume: str) -> Layer:
    return {
        "total_turnover": RunningAggregate("sum", turnover),
        "total_volume": RunningAggregate("sum", volume),
    }


def _volatility_layer(windows: Sequence[int]) -> Layer:
    return {f"volatility_{n}d": rolling_deviation("daily_return", n) for n in windows}


def _volume_averages_layer(windows: Sequence[int]) -> Layer:
    return {f"volume_ma_{n}": rolling_mean("volume", n) for n in windows}


def _price_channel_layer(n: int) -> Layer:
    return {
        f"high_{n}d": rolling("max", "high", n),
        f"low_{n}d": rolling("min", "low", n),
    }


@series_operator
def daily_return(bars: Series) -> Series:
    """Add the simple return since the previous bar's close, as a fraction."""
    return bars.with_windows(_DAILY_RETURN)


@series_operator
def log_return(bars: Series) -> Series:
    """Add the log return, ln(close / previous close)."""
    return bars.with_windows(_LOG_RETURN)


@series_operator
def period_returns(bars: Series, periods: Sequence[int] = WINDOWS) -> Series:
    """Add ``returns_<n>d``, the close-to-close return over ``n`` bars, as a fraction."""
    return bars.with_windows(_period_returns_layer(periods))


@series_operator
def all_returns(bars: Series, periods: Sequence[int] = WINDOWS) -> Series:
    """Add the simple, log and period returns in one pass."""
    return bars.with_windows(
        {**_DAILY_RETURN, **_LOG_RETURN, **_period_returns_layer(periods)}
    )


@series_operator
def vwap(bars: Series) -> Series:
    """Add the cumulative VWAP of the typical price since the first bar. It never resets."""
    totals = _running_totals_layer(TURNOVER, SHARES)
    return bars.with_windows(totals, _VWAP).drop(*totals)


@series_operator
def volatility(bars: Series, windows: Sequence[int] = WINDOWS) -> Series:
    """Add ``daily_return`` and ``volatility_<n>d``, its rolling sample stddev (not annualised)."""
    return bars.with_windows(_DAILY_RETURN, _volatility_layer(windows))


@series_operator
def volume_averages(bars: Series, windows: Sequence[int] = WINDOWS) -> Series:
    """Add ``volume_ma_<n>``, the ``n``-bar moving average of volume."""
    return bars.with_windows(_volume_averages_layer(windows))


@series_operator
def price_channel(bars: Series, window: int = SHORT_WINDOW) -> Series:
    """Add ``high_<n>d`` and ``low_<n>d``, the rolling high and low over the last ``n`` bars."""
    return bars.with_windows(_price_channel_layer(window))


def typical_price(bars: DataFrame) -> DataFrame:
    """Add the mean of high, low and close."""
    return derive(bars, typical_price=TYPICAL_PRICE)


def vwap_premium(bars: DataFrame) -> DataFrame:
    """Add the signed percentage difference of the close from ``vwap``."""
    return derive(bars, vwap_premium=premium("close", "vwap"))


def volume_ratio(bars: DataFrame, window: int = LONG_WINDOW) -> DataFrame:
    """Add the ratio of volume to its moving average."""
    return derive(bars, volume_ratio=f"try_divide(volume, volume_ma_{window})")


def high_low_range(bars: DataFrame) -> DataFrame:
    """Add the bar's range as a percentage of its close."""
    return derive(bars, high_low_range=percent("high - low", "close"))


def price_position(bars: DataFrame, window: int = SHORT_WINDOW) -> DataFrame:
    """Add the position of the close within the price channel, as an unclamped percentage."""
    low_col = f"low_{window}d"
    high_col = f"high_{window}d"
    return derive(
        bars, price_position=percent(f"close - {low_col}", f"{high_col} - {low_col}")
    )


def calendar_parts(bars: DataFrame) -> DataFrame:
    """Add ``day_of_week`` (Monday = 0, Sunday = 6) and ``month``."""
    return derive(bars, day_of_week="weekday(timestamp)", month="month(timestamp)")


def bar_level_indicators(bars: DataFrame) -> DataFrame:
    """Add the row-level indicators derived from a bar's values and its window indicators."""
    bars = (
        bars.transform(typical_price)
        .transform(vwap_premium)
        .transform(volume_ratio)
        .transform(high_low_range)
        .transform(price_position)
        .transform(calendar_parts)
    )
    other_cols = [quoted(name) for name in bars.columns if name not in INDICATORS.names]
    return bars.selectExpr(*other_cols, *INDICATORS.names)


@series_operator
def add_indicators(
    clean: Series, turnover: str = TURNOVER, volume: str = SHARES
) -> Series:
    """Add all indicators, plus the VWAP running totals ``total_turnover`` and ``total_volume``.

    ``turnover`` and ``volume`` are SQL expressions for each row's contribution to those totals,
    which lets a streaming job resume from its stored state.
    """
    require_columns(clean.short, "high", "low", "close", "volume")
    returns_layer = {**_DAILY_RETURN, **_LOG_RETURN, **_period_returns_layer(WINDOWS)}
    return clean.with_windows(
        {**returns_layer, **_running_totals_layer(turnover, volume)},
        {
            **_volatility_layer(WINDOWS),
            **_volume_averages_layer(WINDOWS),
            **_price_channel_layer(SHORT_WINDOW),
            **_VWAP,
        },
    ).map(bar_level_indicators)


def mark_featured(bars: DataFrame) -> DataFrame:
    """Add ``is_featured``: whether :func:`drop_warmup` would keep the bar."""
    return derive(
        bars,
        is_featured=f"NOT ({' OR '.join(missing_value_conditions(bars, INDICATORS.names))})",
    )


def drop_warmup(bars: DataFrame) -> DataFrame:
    """Drop bars with an undefined indicator: the 20 warm-up bars and later ones such as halts."""
    return bars.dropna(subset=INDICATORS.names)


@series_operator
def build_features(clean: Series) -> Series:
    """Add the 18 indicators and keep the bars on which all of them are defined."""
    return add_indicators(clean).map(drop_warmup).drop(*VWAP_TOTAL_COLUMNS)
