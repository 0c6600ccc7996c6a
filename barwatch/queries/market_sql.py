"""DuckDB SQL equivalents of the queries in :mod:`barwatch.queries.market`."""

from barwatch.queries.alerts_sql import DETECT_ANOMALIES
from barwatch.queries.cleaning_sql import CLEAN_BARS, NOW

DAILY_BARS = f"""
    WITH days AS (
        SELECT ticker, timestamp::DATE AS bar_date, arg_min(open, timestamp) AS open,
            max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close,
            sum(volume) AS volume, count(*) AS bars
        FROM ({CLEAN_BARS}) GROUP BY ticker, bar_date)
    SELECT *, nullif(close, 0) / nullif(lag(close) OVER by_date, 0) - 1 AS day_return
    FROM days WINDOW by_date AS (PARTITION BY ticker ORDER BY bar_date)"""

_RETURNS = f"SELECT ticker, bar_date, day_return FROM ({DAILY_BARS}) WHERE day_return IS NOT NULL"

MARKET_BREADTH = f"""
    WITH alerting AS (
        SELECT ticker, timestamp::DATE AS bar_date, bool_or(anomaly_type = 'Price Spike') AS spiked
        FROM ({DETECT_ANOMALIES}) GROUP BY ALL)
    SELECT bar_date, count(*) AS tickers,
        count(*) FILTER (day_return > 0) AS advancers,
        count(*) FILTER (day_return < 0) AS decliners,
        count(*) FILTER (day_return = 0) AS unchanged,
        IF(abs(median(day_return)) <= 1e-12, 0, median(day_return)) AS median_return,
        sum(volume) AS total_volume,
        count(spiked) AS alerted_tickers, count(*) FILTER (spiked) AS spiked_tickers
    FROM ({DAILY_BARS}) LEFT JOIN alerting USING (ticker, bar_date) GROUP BY bar_date"""

TOP_MOVERS = f"""
    SELECT bar_date, IF(day_return > 0, 'gainer', 'loser') AS side,
        (row_number() OVER by_size)::INT AS mover_rank, ticker, close, day_return, volume
    FROM ({DAILY_BARS}) WHERE day_return <> 0
    WINDOW by_size AS (PARTITION BY bar_date, side ORDER BY round(abs(day_return), 9) DESC, ticker)
    QUALIFY mover_rank <= 10"""

HISTORY_GAPS = f"""
    WITH dates AS (
        SELECT DISTINCT ticker, timestamp::DATE AS bar_date,
            dense_rank() OVER (ORDER BY timestamp::DATE) AS day_no
        FROM ({CLEAN_BARS}) WHERE timestamp <= {NOW})
    SELECT ticker, lag(bar_date) OVER by_date AS last_date, bar_date AS next_date,
        day_no - lag(day_no) OVER by_date - 1 AS missing_days
    FROM dates WINDOW by_date AS (PARTITION BY ticker ORDER BY bar_date)
    QUALIFY missing_days > 0"""

MARKET_BETA = f"""
    WITH paired AS (
        SELECT *, avg(day_return) OVER (PARTITION BY bar_date) AS market FROM ({_RETURNS}))
    SELECT ticker, count(*) AS return_days,
        IF(min(market) < max(market), regr_slope(day_return, market), NULL) AS beta,
        IF(min(market) < max(market), regr_intercept(day_return, market), NULL) AS alpha,
        IF(min(market) < max(market) AND min(day_return) < max(day_return),
           corr(day_return, market) ** 2, NULL) AS r_squared
    FROM paired GROUP BY ticker HAVING return_days >= 20"""

WATCHLIST_CORRELATIONS = f"""
    WITH members AS (SELECT DISTINCT watchlist_id, unnest(symbols) AS ticker FROM watchlists),
    pairs AS (
        SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared_lists
        FROM members AS a JOIN members AS b USING (watchlist_id)
        WHERE a.ticker < b.ticker GROUP BY ALL),
    moves AS MATERIALIZED ({_RETURNS})
    SELECT ticker_a, ticker_b, shared_lists, count(*) AS common_days,
        IF(min(a.day_return) < max(a.day_return) AND min(b.day_return) < max(b.day_return),
           corr(a.day_return, b.day_return), NULL) AS correlation
    FROM pairs
    JOIN moves AS a ON a.ticker = ticker_a
    JOIN moves AS b ON b.ticker = ticker_b AND b.bar_date = a.bar_date
    GROUP BY ticker_a, ticker_b, shared_lists HAVING common_days >= 20"""

COMOVEMENT_GROUPS = f"""
    WITH RECURSIVE edges AS MATERIALIZED (
        SELECT unnest([ticker_a, ticker_b]) AS here, unnest([ticker_b, ticker_a]) AS there
        FROM ({WATCHLIST_CORRELATIONS}) WHERE correlation >= 0.7),
    reachable AS (
        SELECT ticker, ticker AS other FROM ({CLEAN_BARS})
        UNION
        SELECT ticker, there FROM reachable JOIN edges ON other = here)
    SELECT ticker, min(other) AS group_ticker, count(*) AS group_size,
        (SELECT count(*) FROM edges WHERE here = ticker) AS links
    FROM reachable GROUP BY ticker"""

WATCHLIST_PERFORMANCE = f"""
    WITH prices AS (
        SELECT ticker, timestamp::DATE AS bar_date, arg_max(adj_close, timestamp) AS price
        FROM ({CLEAN_BARS}) WHERE adj_close > 0 AND timestamp <= {NOW} GROUP BY ALL),
    moves AS (
        SELECT *, price / lag(price) OVER (PARTITION BY ticker ORDER BY bar_date) - 1 AS move
        FROM prices QUALIFY move IS NOT NULL),
    days AS (
        SELECT watchlist_id, bar_date, count(*) AS priced_symbols,
            IF(abs(avg(move)) <= 1e-9, 0, avg(move)) AS portfolio_return
        FROM (SELECT DISTINCT watchlist_id, unnest(symbols) AS ticker FROM watchlists)
        JOIN moves USING (ticker) GROUP BY ALL),
    grown AS (
        SELECT *, product(1 + portfolio_return) OVER so_far AS growth
        FROM days WINDOW so_far AS (PARTITION BY watchlist_id ORDER BY bar_date)),
    fallen AS (
        SELECT *, 1 - growth / greatest(max(growth) OVER so_far, 1) AS drawdown
        FROM grown WINDOW so_far AS (PARTITION BY watchlist_id ORDER BY bar_date))
    SELECT * REPLACE (IF(drawdown <= 1e-9, 0, drawdown) AS drawdown) FROM fallen"""
