"""DuckDB SQL equivalents of the queries in :mod:`barwatch.queries.indicators`."""

from barwatch.queries.cleaning_sql import CLEAN_BARS

INDICATOR_COLUMNS = """
    daily_return, log_return, typical_price, vwap, returns_5d, returns_20d, volatility_5d,
    volatility_20d, vwap_premium, volume_ma_5, volume_ma_20, volume_ratio, high_low_range,
    high_5d, low_5d, price_position, day_of_week, month"""
WINDOW_CLAUSE = """
    WINDOW series AS (PARTITION BY ticker ORDER BY timestamp),
        last_5 AS (PARTITION BY ticker ORDER BY timestamp ROWS 4 PRECEDING),
        last_20 AS (PARTITION BY ticker ORDER BY timestamp ROWS 19 PRECEDING)"""


def full_window_sql(agg_func: str, column: str, window_size: int) -> str:
    """Return SQL for a 5- or 20-row rolling aggregate.

    The aggregate is null unless the window contains ``window_size`` non-null values.
    """
    over_clause = f"OVER last_{window_size}"
    return f"IF(count({column}) {over_clause} = {window_size}, {agg_func}({column}) {over_clause}, NULL)"


def _indicators_sql(clean_bars: str) -> str:
    return f"""
    WITH returned AS (
        SELECT *,
            close / nullif(lag(close) OVER series, 0) - 1 AS daily_return,
            ln(nullif(close, 0) / nullif(lag(close) OVER series, 0)) AS log_return,
            (high + low + close) / 3 AS typical_price,
            sum(typical_price * volume) OVER series / nullif(sum(volume) OVER series, 0) AS vwap,
            close / nullif(lag(close, 5) OVER series, 0) - 1 AS returns_5d,
            close / nullif(lag(close, 20) OVER series, 0) - 1 AS returns_20d
        FROM ({clean_bars}) {WINDOW_CLAUSE}),
    rolled AS (
        SELECT *,
            {full_window_sql("stddev_samp", "daily_return", 5)} AS volatility_5d,
            {full_window_sql("stddev_samp", "daily_return", 20)} AS volatility_20d,
            {full_window_sql("avg", "volume", 5)} AS volume_ma_5,
            {full_window_sql("avg", "volume", 20)} AS volume_ma_20,
            {full_window_sql("max", "high", 5)} AS high_5d,
            {full_window_sql("min", "low", 5)} AS low_5d,
            100 * (close - vwap) / nullif(vwap, 0) AS premium
        FROM returned {WINDOW_CLAUSE})
    SELECT * EXCLUDE (premium),
        IF(abs(premium) <= 1e-9, 0, premium) AS vwap_premium,
        volume / nullif(volume_ma_20, 0) AS volume_ratio,
        100 * (high - low) / nullif(close, 0) AS high_low_range,
        100 * (close - low_5d) / nullif(high_5d - low_5d, 0) AS price_position,
        (isodow(timestamp) - 1)::INT AS day_of_week,
        month(timestamp)::INT AS month
    FROM rolled"""


def featured(clean_bars: str) -> str:
    """Return SQL that adds indicators to clean bars and drops rows where any indicator is null."""
    return f"""
    SELECT * EXCLUDE ({INDICATOR_COLUMNS}), {INDICATOR_COLUMNS} FROM ({_indicators_sql(clean_bars)})
    WHERE {INDICATOR_COLUMNS.replace(",", " +")} IS NOT NULL"""


_BARS_WITH_INDICATORS = _indicators_sql(CLEAN_BARS)

BUILD_FEATURES = featured(CLEAN_BARS)

BAR_RETURNS = f"""
    SELECT ticker, timestamp, close, daily_return, log_return, returns_5d, returns_20d
    FROM ({_BARS_WITH_INDICATORS})"""

RUNNING_VWAP = f"""
    SELECT ticker, timestamp, close, typical_price, vwap, vwap_premium FROM ({_BARS_WITH_INDICATORS})"""

ROLLING_VOLATILITY = f"""
    SELECT ticker, timestamp, daily_return, volatility_5d, volatility_20d FROM ({_BARS_WITH_INDICATORS})"""

VOLUME_AVERAGES = f"""
    SELECT ticker, timestamp, volume, volume_ma_5, volume_ma_20, volume_ratio FROM ({_BARS_WITH_INDICATORS})"""

PRICE_CHANNEL = f"""
    SELECT ticker, timestamp, close, high_low_range, high_5d, low_5d, price_position
    FROM ({_BARS_WITH_INDICATORS})"""

EWMA_VOLATILITY = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT ticker, timestamp, daily_return, row_number() OVER series AS n
        FROM ({BUILD_FEATURES}) {WINDOW_CLAUSE}),
    walk AS (
        SELECT *, daily_return ** 2 AS variance, NULL::DOUBLE AS previous FROM numbered WHERE n = 1
        UNION ALL
        SELECT bar.*, 0.94 * walk.variance + 0.06 * bar.daily_return ** 2, walk.variance
        FROM walk JOIN numbered AS bar ON bar.ticker = walk.ticker AND bar.n = walk.n + 1)
    SELECT ticker, timestamp, daily_return, sqrt(variance) AS ewma_volatility,
        daily_return / nullif(sqrt(previous), 0) AS surprise
    FROM walk"""

MAX_DRAWDOWN = f"""
    WITH falls AS (
        SELECT ticker, timestamp, adj_close, max(adj_close) OVER series AS peak,
            1 - adj_close / peak AS drawdown
        FROM ({CLEAN_BARS}) WHERE adj_close > 0 {WINDOW_CLAUSE}),
    worst AS (
        SELECT ticker, max(drawdown) AS max_drawdown,
            arg_max(adj_close, timestamp) / arg_min(adj_close, timestamp) - 1 AS total_return
        FROM falls GROUP BY ticker),
    troughs AS (
        SELECT ticker, min(timestamp) AS trough_at, arg_min(peak, timestamp) AS lost
        FROM falls JOIN worst USING (ticker)
        WHERE max_drawdown > 0 AND drawdown >= max_drawdown - 1e-12 GROUP BY ticker)
    SELECT ticker, total_return, max_drawdown,
        min(timestamp) FILTER (adj_close = lost) AS peak_at, trough_at,
        min(timestamp) FILTER (adj_close >= lost AND timestamp > trough_at) AS recovered_at
    FROM falls JOIN worst USING (ticker) LEFT JOIN troughs USING (ticker) GROUP BY ALL"""
