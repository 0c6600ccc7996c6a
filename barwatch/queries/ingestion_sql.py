"""DuckDB SQL equivalents of the queries in :mod:`barwatch.queries.ingestion`."""

from barwatch.queries.cleaning_sql import (
    BAR_COLUMNS_SQL,
    ROUNDED_PRICES,
    CLEAN_BARS,
    CSV_RECORDS,
    NOW,
    iso_timestamp_sql,
)
from barwatch.sources.payloads import ENTRY_FIELDS


def _json_member_sql(json_expr: str, key: str) -> str:
    """Return SQL that extracts the last JSON value for ``key``, or SQL NULL only if it is absent."""
    return f"(SELECT last(value ORDER BY id) FROM json_each({json_expr}) WHERE key = '{key}')"


def _json_number_sql(json_expr: str) -> str:
    return f"""CASE
        WHEN json_type({json_expr}) = 'VARCHAR'
            THEN try_cast(regexp_replace({json_expr} ->> '$', '[^0-9.]', '', 'g') AS DOUBLE)
        WHEN json_type({json_expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {json_expr}::DOUBLE END"""


_PARSED_PAYLOADS = f"""
    WITH documents AS (
        SELECT DISTINCT * REPLACE (
            IF(json_valid(body) AND regexp_matches(body, '^\\s*{{'), body, NULL) AS body)
        FROM quote_payloads),
    members AS (
        SELECT *, json_keys(body) AS keys, {_json_member_sql("body", "Time Series (Daily)")} AS series,
            {_json_member_sql("body", "Error Message")} AS error, {_json_member_sql("body", "Note")} AS note
        FROM documents)
    SELECT *, CASE WHEN body IS NULL THEN 'malformed'
                   WHEN 'Error Message' IN keys THEN 'error'
                   WHEN 'Note' IN keys THEN 'throttled'
                   WHEN json_type(series) = 'OBJECT' THEN 'accepted'
                   ELSE 'unexpected' END AS status
    FROM members"""

TRIAGE_PAYLOADS = f"""
    SELECT payload_id, ticker, output_size, fetched_at, status,
        CASE WHEN status = 'error' AND json_type(error) = 'VARCHAR' THEN error ->> '$'
             WHEN status = 'throttled' AND json_type(note) = 'VARCHAR' THEN note ->> '$'
        END AS message,
        IF(status = 'accepted', len(list_distinct(json_keys(series))), NULL) AS entries
    FROM ({_PARSED_PAYLOADS})"""

_PRICE_FIELDS = {
    column: field for column, field in ENTRY_FIELDS.items() if column != "volume"
}
_NUMERIC_COLUMNS = ", ".join(
    _json_number_sql(f"""(entry -> '$."{field}"')""") + f" AS {column}"
    for column, field in ENTRY_FIELDS.items()
)
_BAD_PRICE = " OR ".join(
    f"""(bool_or('{field}' IN json_keys(entry)) OVER (PARTITION BY payload_id)
         AND NOT coalesce({column} > 0 AND {column} < 10000, false))"""
    for column, field in _PRICE_FIELDS.items()
)

PARSE_QUOTES = f"""
    WITH listed AS (
        SELECT payload_id, fetched_at, ticker, unnest(json_keys(series)) AS entry_key,
            unnest(json_extract(series, '$.*')) AS entry,
            generate_subscripts(json_keys(series), 1) AS position
        FROM ({_PARSED_PAYLOADS}) WHERE status = 'accepted'),
    numbers AS (
        SELECT *, {iso_timestamp_sql("entry_key")} AS timestamp, {_NUMERIC_COLUMNS} FROM listed
        QUALIFY position = max(position) OVER (PARTITION BY payload_id, entry_key)),
    typed AS (SELECT * REPLACE (try_cast(trunc(volume) AS BIGINT) AS volume) FROM numbers)
    SELECT payload_id, entry_key, fetched_at, {BAR_COLUMNS_SQL},
        CASE WHEN timestamp IS NULL THEN 'bad_timestamp'
             WHEN volume IS NULL THEN 'bad_volume'
             WHEN {_BAD_PRICE} THEN 'bad_price' END AS reject_reason
    FROM typed"""

REQUESTS = """
    FROM (
        SELECT DISTINCT unnest(symbols) AS ticker, coalesce(output_size, 'compact') AS output_size
        FROM watchlists)
    WHERE ticker IS NOT NULL"""

LATEST_FETCHES = f"""
    SELECT DISTINCT ON (ticker, output_size) payload_id, ticker, output_size, fetched_at
    FROM ({_PARSED_PAYLOADS}) WHERE status = 'accepted' ORDER BY fetched_at DESC, payload_id DESC"""

_VALID_ENTRIES = f"SELECT * REPLACE ({ROUNDED_PRICES}) FROM ({PARSE_QUOTES}) WHERE reject_reason IS NULL"
LATEST_FETCH_BARS = f"""
    SELECT {BAR_COLUMNS_SQL}, output_size, fetched_at
    FROM ({_VALID_ENTRIES}) JOIN ({LATEST_FETCHES}) USING (payload_id, ticker, fetched_at)"""

INGEST_QUOTES = f"""
    FROM ({LATEST_FETCH_BARS}) SEMI JOIN ({REQUESTS}) USING (ticker, output_size)
    WHERE timestamp <= {NOW}"""

STORED_BARS = f"""
    SELECT {BAR_COLUMNS_SQL}, output_size, fetched_at
    FROM snapshot_manifest
    JOIN (SELECT * EXCLUDE (ticker) FROM snapshot_bars) USING (snapshot_id)"""

INGEST_WITH_CACHE = f"""
    WITH fresh AS (
        FROM ({STORED_BARS}) SEMI JOIN ({REQUESTS}) USING (ticker, output_size)
        WHERE fetched_at > {NOW} - INTERVAL 24 HOURS)
    SELECT *, 'cache' AS source FROM fresh WHERE timestamp <= {NOW}
    UNION ALL
    SELECT *, 'fetch' FROM ({INGEST_QUOTES}) ANTI JOIN fresh USING (ticker, output_size)"""

INGEST_REPORT = f"""
    WITH fresh AS (
        SELECT DISTINCT ticker, output_size, true AS hit FROM ({STORED_BARS})
        WHERE fetched_at > {NOW} - INTERVAL 24 HOURS),
    bars AS (
        SELECT ticker, output_size, count(*) AS bars, min(nullif(close, 'nan')) AS min_close,
            max(nullif(close, 'nan')) AS max_close
        FROM ({INGEST_WITH_CACHE}) GROUP BY ALL),
    failed AS (
        SELECT DISTINCT ON (ticker, output_size) ticker, output_size, status, message,
            count(*) OVER (PARTITION BY ticker, output_size) AS failed_payloads
        FROM ({TRIAGE_PAYLOADS}) WHERE status <> 'accepted'
        ORDER BY fetched_at DESC, payload_id DESC),
    odd AS (
        SELECT ticker, output_size, string_agg(DISTINCT key, '|' ORDER BY key) AS unexpected_keys
        FROM (SELECT *, unnest(keys) AS key FROM ({_PARSED_PAYLOADS}) WHERE status = 'unexpected')
        GROUP BY ALL)
    SELECT ticker, output_size,
        CASE WHEN hit THEN 'cache' WHEN payload_id IS NOT NULL THEN 'fetch'
             WHEN status IS NOT NULL THEN 'failed' ELSE 'no_response' END AS outcome,
        coalesce(bars.bars, 0) AS row_count, min_close, max_close,
        coalesce(failed_payloads, 0) AS failures, status AS last_failure, message AS last_message,
        unexpected_keys
    FROM ({REQUESTS})
    LEFT JOIN fresh USING (ticker, output_size)
    LEFT JOIN ({LATEST_FETCHES}) USING (ticker, output_size)
    LEFT JOIN bars USING (ticker, output_size)
    LEFT JOIN failed USING (ticker, output_size)
    LEFT JOIN odd USING (ticker, output_size)"""

INGEST_PROFILE = f"""
    SELECT grouping(ticker) = 1 AS is_total, ticker, count(DISTINCT ticker) AS tickers,
        count(*) AS row_count, min(close) AS min_close, max(close) AS max_close,
        min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
    FROM ({INGEST_QUOTES}) GROUP BY ROLLUP (ticker)"""

READ_BARS_CSV = (
    f"SELECT file_id, line_no, status, {BAR_COLUMNS_SQL} FROM ({CSV_RECORDS})"
)

UNION_BAR_SOURCES = f"""
    SELECT 'feed' AS source, {BAR_COLUMNS_SQL}, seq, loaded_at FROM raw_bars
    UNION ALL BY NAME
    SELECT 'csv' AS source, {BAR_COLUMNS_SQL}, file_id, line_no FROM ({CSV_RECORDS}) WHERE status = 'ok'
    UNION ALL BY NAME
    SELECT 'snapshot' AS source, {BAR_COLUMNS_SQL}, snapshot_id FROM snapshot_bars"""

UPSERT_BAR_HISTORY = f"""
    SELECT {BAR_COLUMNS_SQL}, payload_id, fetched_at,
        min(fetched_at) OVER (PARTITION BY ticker, timestamp) AS first_fetched_at
    FROM ({_VALID_ENTRIES}) WHERE timestamp <= {NOW}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ticker, timestamp ORDER BY fetched_at DESC, payload_id DESC, entry_key DESC)"""

_REVISION_WINDOW = (
    "(PARTITION BY ticker, timestamp ORDER BY fetched_at, payload_id, entry_key)"
)

QUOTE_VERSIONS = f"""
    WITH changes AS (
        SELECT *, (open, high, low, close, adj_close, volume) AS quoted
        FROM ({PARSE_QUOTES}) WHERE reject_reason IS NULL
        WINDOW by_fetch AS {_REVISION_WINDOW} QUALIFY quoted IS DISTINCT FROM lag(quoted) OVER by_fetch)
    SELECT {BAR_COLUMNS_SQL}, row_number() OVER by_fetch AS version_no, payload_id,
        fetched_at AS valid_from, lead(fetched_at) OVER by_fetch AS valid_to
    FROM changes WINDOW by_fetch AS {_REVISION_WINDOW}"""

RECONCILE_SOURCES = f"""
    WITH quoted AS MATERIALIZED ({UPSERT_BAR_HISTORY}),
    spans AS (
        SELECT ticker, min(timestamp) AS since, max(timestamp) AS until
        FROM quoted GROUP BY ticker),
    fed AS (FROM ({CLEAN_BARS}) JOIN spans USING (ticker) WHERE timestamp BETWEEN since AND until)
    SELECT ticker, count(*) FILTER (quoted.close = fed.close) AS matching,
        count(*) FILTER (quoted.ticker = fed.ticker) - matching AS differing,
        count(*) FILTER (fed.ticker IS NULL) AS payload_only,
        count(*) FILTER (quoted.ticker IS NULL) AS feed_only,
        max(abs(quoted.close - fed.close)) AS max_close_gap
    FROM quoted FULL JOIN fed USING (ticker, timestamp) GROUP BY ticker"""
