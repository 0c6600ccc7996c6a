"""DuckDB SQL equivalents of the queries in :mod:`barwatch.queries.snapshots`."""

from barwatch.queries.cleaning_sql import NOW
from barwatch.queries.ingestion_sql import (
    LATEST_FETCH_BARS,
    LATEST_FETCHES,
    REQUESTS,
    STORED_BARS,
)

SNAPSHOT_FRESHNESS = f"""
    WITH filled AS (
        SELECT *, (epoch_us({NOW}) - epoch_us(fetched_at)) / 3.6e9 AS age_hours
        FROM snapshot_manifest SEMI JOIN snapshot_bars USING (snapshot_id))
    SELECT ticker, output_size,
        CASE WHEN age_hours < 24 THEN 'HIT' WHEN age_hours >= 24 THEN 'EXPIRED' ELSE 'MISS' END
            AS status,
        snapshot_id, age_hours
    FROM ({REQUESTS}) LEFT JOIN filled USING (ticker, output_size)"""

REPLACE_SNAPSHOTS = f"""
    WITH applying AS (
        FROM ({LATEST_FETCHES}) AS newest ANTI JOIN snapshot_manifest AS entry
            ON entry.ticker = newest.ticker AND entry.output_size = newest.output_size
            AND entry.fetched_at >= newest.fetched_at)
    FROM ({STORED_BARS}) ANTI JOIN applying USING (ticker, output_size)
    UNION ALL
    FROM ({LATEST_FETCH_BARS}) SEMI JOIN applying USING (ticker, output_size)"""

EVICT_SNAPSHOTS = """
    SELECT snapshot_id, entry.ticker, output_size, fetched_at,
        count(bar.snapshot_id) AS stored_rows, max(timestamp) AS last_timestamp
    FROM snapshot_manifest AS entry LEFT JOIN snapshot_bars AS bar USING (snapshot_id)
    WHERE NOT EXISTS (
        FROM cache_clears AS clear
        WHERE coalesce(clear.ticker, '') IN ('', entry.ticker) AND fetched_at <= requested_at)
    GROUP BY ALL"""

SNAPSHOT_STATS = """
    SELECT grouping(ticker) = 1 AS is_total, ticker, count(DISTINCT ticker) AS tickers,
        count(*) AS snapshots, coalesce(sum(row_count), 0)::BIGINT AS recorded_rows
    FROM snapshot_manifest GROUP BY ROLLUP (ticker)"""

SNAPSHOT_AUDIT = """
    SELECT snapshot_id, entry.ticker, row_count AS recorded_rows,
        count(bar.snapshot_id) AS stored_rows, count(DISTINCT timestamp) AS distinct_timestamps,
        CASE WHEN entry.ticker IS NULL THEN 'orphan'
             WHEN stored_rows = 0 AND row_count <> 0 THEN 'missing'
             WHEN stored_rows <> row_count THEN 'count_mismatch' ELSE 'ok' END AS status
    FROM snapshot_manifest AS entry FULL JOIN snapshot_bars AS bar USING (snapshot_id)
    GROUP BY snapshot_id, entry.ticker, row_count"""
