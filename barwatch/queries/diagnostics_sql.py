"""DuckDB SQL equivalents of the queries in :mod:`barwatch.queries.diagnostics`."""

from barwatch.queries.cleaning_sql import CLEAN_BARS
from barwatch.queries.indicators_sql import BUILD_FEATURES, WINDOW_CLAUSE

TICKER_ALIASES = r"""
    WITH spellings AS (
        SELECT ticker AS alias, count(*) AS alias_rows,
            [unicode(letter) FOR letter IN regexp_extract_all(ticker, '[^\s\v\p{Z}]')] AS codes,
            [IF(code BETWEEN 65281 AND 65374, code - 65248, code) FOR code IN codes] AS narrow,
            [IF(code BETWEEN 97 AND 122, code - 32, code) FOR code IN narrow] AS plain
        FROM raw_bars GROUP BY ticker)
    SELECT alias, alias_rows, first(alias) OVER commonest AS ticker,
        first(alias_rows) OVER commonest AS ticker_rows
    FROM spellings WHERE len(plain) > 0
    WINDOW commonest AS (PARTITION BY plain ORDER BY alias_rows DESC, alias)
    QUALIFY alias <> ticker"""

RANGE_VIOLATIONS = f"""
    WITH prices AS (
        SELECT ticker, timestamp, low, high, unnest(['open', 'close']) AS field,
            unnest([open, close]) AS price
        FROM ({CLEAN_BARS}))
    SELECT *, 100 * (price / nullif(IF(price > high, high, low), 0) - 1) AS excess_pct
    FROM prices WHERE price NOT BETWEEN low AND high"""

TRADING_HALTS = f"""
    WITH numbered AS MATERIALIZED (
        SELECT *, row_number() OVER series AS n FROM ({CLEAN_BARS}) {WINDOW_CLAUSE}),
    halted AS (
        SELECT *, n - row_number() OVER series AS run
        FROM numbered WHERE high = low AND volume = 0 {WINDOW_CLAUSE}),
    halts AS (
        SELECT ticker, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS bars,
            max(n) + 1 AS n, arg_max(close, timestamp) AS last_close
        FROM halted GROUP BY ticker, run HAVING bars >= 2)
    SELECT ticker, started_at, ended_at, bars, timestamp AS resumed_at,
        close / nullif(last_close, 0) - 1 AS resume_return
    FROM halts LEFT JOIN numbered USING (ticker, n)"""

CORPORATE_ACTIONS = f"""
    WITH factors AS (
        SELECT *, adj_close / close AS factor, 0.005 * (1 / close + 1 / adj_close) AS slack
        FROM ({CLEAN_BARS}) WHERE close > 0 AND adj_close > 0),
    steps AS (
        SELECT *, factor / lag(factor) OVER series AS ratio,
            abs(ratio - 1) > slack + lag(slack) OVER series AS is_step
        FROM factors {WINDOW_CLAUSE})
    SELECT ticker, timestamp,
        CASE WHEN ratio >= 1.2 THEN 'split' WHEN ratio <= 1 / 1.2 THEN 'reverse_split'
             WHEN ratio > 1 THEN 'dividend' ELSE 'other' END AS action,
        ratio, close, adj_close
    FROM steps {WINDOW_CLAUSE}
    QUALIFY is_step AND NOT lag(is_step) OVER series AND NOT lead(is_step) OVER series"""

FEATURE_DROPOUTS = f"""
    WITH explained AS (
        SELECT ticker, CASE
            WHEN is_featured THEN 'featured'
            WHEN row_number() OVER series <= 20 THEN 'warm_up'
            WHEN min(close) OVER (series ROWS 20 PRECEDING) = 0 THEN 'zero_close'
            WHEN max(high) OVER last_5 = min(low) OVER last_5 THEN 'flat_channel'
            ELSE 'no_volume' END AS reason
        FROM ({CLEAN_BARS})
        LEFT JOIN (SELECT ticker, timestamp, true AS is_featured FROM ({BUILD_FEATURES}))
            USING (ticker, timestamp)
        {WINDOW_CLAUSE})
    SELECT ticker, count(*) AS clean_bars,
        count(*) FILTER (reason = 'warm_up') AS warm_up,
        count(*) FILTER (reason = 'zero_close') AS zero_close,
        count(*) FILTER (reason = 'flat_channel') AS flat_channel,
        count(*) FILTER (reason = 'no_volume') AS no_volume,
        count(*) FILTER (reason = 'featured') AS featured_bars
    FROM explained GROUP BY ticker"""
