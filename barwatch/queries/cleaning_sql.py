"""DuckDB SQL equivalents of the queries in :mod:`barwatch.queries.cleaning`."""

NOW = "TIMESTAMP '2025-01-01'"
BAR_COLUMNS_SQL = "timestamp, ticker, open, high, low, close, adj_close, volume"

_PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
_MISSING_COUNT = " + ".join(
    [f"({column} IS NULL)::INT" for column in ("timestamp", "ticker", "volume")]
    + [f"coalesce(isnan({column}), true)::INT" for column in _PRICE_COLUMNS]
)
_PRICES_IN_RANGE = " AND ".join(
    f"coalesce({column} BETWEEN 0 AND 10000, true)" for column in _PRICE_COLUMNS
)
ROUNDED_PRICES = ", ".join(
    f"round_even({column} * 100, 0) / 100 AS {column}" for column in _PRICE_COLUMNS
)


def valid(complete_bars: str, order_by: str, partition_by: str = "ticker") -> str:
    """Return SQL that deduplicates, filters and repairs complete bars.

    Keeps the first row per ``partition_by`` key and timestamp according to ``order_by``, then
    drops rows with out-of-range prices, swaps inverted highs and lows, and rounds prices.
    """
    return f"""
    WITH kept AS (
        FROM ({complete_bars})
        QUALIFY row_number() OVER (PARTITION BY {partition_by}, timestamp ORDER BY {order_by}) = 1),
    repaired AS (
        SELECT * REPLACE (IF(high < low, low, high) AS high, IF(high < low, high, low) AS low)
        FROM kept WHERE {_PRICES_IN_RANGE})
    SELECT * REPLACE ({ROUNDED_PRICES}) FROM repaired"""


def cap_volumes_sql(valid_bars: str, partition_by: str = "ticker") -> str:
    """Return SQL that caps outlier volumes in valid bars and marks the bars as clean."""
    return f"""
    WITH bounded AS (
        SELECT *, avg(volume) OVER whole + 3 * nullif(stddev_samp(volume) OVER whole, 0) AS bound
        FROM ({valid_bars}) WINDOW whole AS (PARTITION BY {partition_by}))
    SELECT * REPLACE (IF(volume > bound, bound, volume)::DOUBLE AS volume), true AS is_clean
    FROM bounded"""


COMPLETE_ROWS = f"FROM raw_bars WHERE {_MISSING_COUNT} = 0"
VALID_BARS = valid(COMPLETE_ROWS, "seq")
CLEAN_BARS = f"SELECT {BAR_COLUMNS_SQL}, is_clean FROM ({cap_volumes_sql(VALID_BARS)})"


def iso_timestamp_sql(expr: str) -> str:
    """Return a SQL expression that parses an ISO date or datetime string as a timestamp."""
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
    return f"IF(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS TIMESTAMP), NULL)"


def _csv_text_sql(column: str) -> str:
    return f"IF(status = 'ok', nullif(fields[list_position(header, '{column}')], ''), NULL)"


def _csv_number_sql(column: str) -> str:
    pattern = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
    return f"try_cast(regexp_extract({_csv_text_sql(column)}, '{pattern}') AS DOUBLE) AS {column}"


CSV_RECORDS = f"""
    WITH split AS (
        SELECT *, [
            IF(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
        ] AS fields
        FROM bar_csv_lines),
    headed AS (
        SELECT *, first(fields) OVER file AS header FROM split
        WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
        QUALIFY row_number() OVER file > 1 AND line <> ''),
    judged AS (
        SELECT *, CASE
            WHEN NOT list_has_all(header, ['ticker', 'timestamp', 'volume']) THEN 'bad_header'
            WHEN len(fields) <> len(header) THEN 'malformed'
            ELSE 'ok' END AS status
        FROM headed)
    SELECT file_id, line_no, status, header,
        {iso_timestamp_sql(_csv_text_sql("timestamp"))} AS timestamp, {_csv_text_sql("ticker")} AS ticker,
        {", ".join(_csv_number_sql(column) for column in (*_PRICE_COLUMNS, "volume"))}
    FROM judged"""

_COMPLETE_LINES = f"""
    FROM ({CSV_RECORDS})
    WHERE timestamp IS NOT NULL AND ticker IS NOT NULL AND volume IS NOT NULL
        AND {" AND ".join(f"({column} IS NOT NULL OR '{column}' NOT IN header)" for column in _PRICE_COLUMNS)}"""

CLEAN_CSV_FILES = f"""
    SELECT {BAR_COLUMNS_SQL}, is_clean FROM ({cap_volumes_sql(valid(_COMPLETE_LINES, "file_id, line_no"))})"""

_BATCHED_LINES = f"""
    FROM ({_COMPLETE_LINES}) JOIN (
        SELECT file_id, line_no,
            (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1) // 100000 AS batch_no
        FROM ({CSV_RECORDS}) WHERE status = 'ok'
    ) USING (file_id, line_no)"""
_BATCH_SERIES_KEY = "file_id, batch_no, ticker"

CLEAN_CSV_BATCHES = f"""
    SELECT file_id, batch_no, line_no, {BAR_COLUMNS_SQL}, is_clean
    FROM ({cap_volumes_sql(valid(_BATCHED_LINES, "line_no", _BATCH_SERIES_KEY), _BATCH_SERIES_KEY)})"""

QUARANTINE_BARS = f"""
    WITH copies AS (
        SELECT *, min(seq) OVER (PARTITION BY ticker, timestamp) AS lowest FROM ({COMPLETE_ROWS}))
    SELECT seq, {BAR_COLUMNS_SQL}, 'incomplete' AS reason, NULL::BIGINT AS first_seq
    FROM raw_bars WHERE {_MISSING_COUNT} > 0
    UNION ALL
    SELECT seq, {BAR_COLUMNS_SQL}, 'duplicate', lowest FROM copies WHERE seq > lowest
    UNION ALL
    SELECT seq, {BAR_COLUMNS_SQL}, 'bad_price', NULL FROM copies WHERE seq = lowest AND NOT ({_PRICES_IN_RANGE})"""

REPAIRED_BARS = f"""
    SELECT raw.ticker, raw.timestamp, seq,
        raw.high < raw.low AS swapped, clean.volume < raw.volume AS capped,
        raw.high AS raw_high, raw.low AS raw_low, raw.volume AS raw_volume,
        clean.high, clean.low, clean.volume
    FROM ({cap_volumes_sql(VALID_BARS)}) AS clean JOIN raw_bars AS raw USING (seq)
    WHERE swapped OR capped"""

CLEANING_AUDIT = f"""
    WITH removed AS ({QUARANTINE_BARS}), changed AS ({REPAIRED_BARS})
    SELECT count(*) AS rows_in,
        coalesce(sum({_MISSING_COUNT}), 0)::BIGINT AS missing_cells,
        (SELECT count(*) FROM removed WHERE reason = 'incomplete') AS incomplete_rows,
        (SELECT count(*) FROM removed WHERE reason = 'duplicate') AS duplicate_rows,
        (SELECT count(*) FROM removed WHERE reason = 'bad_price') AS bad_price_rows,
        (SELECT count(*) FROM changed WHERE swapped) AS inverted_rows,
        (SELECT count(*) FROM changed WHERE capped) AS capped_rows,
        (SELECT count(*) FROM ({CLEAN_BARS})) AS rows_out,
        (SELECT count(*) FROM removed) AS rows_removed
    FROM raw_bars"""

DUPLICATE_CONFLICTS = f"""
    SELECT ticker, timestamp, count(*) AS copies,
        count(DISTINCT (open, high, low, close, adj_close, volume)) AS versions,
        min(seq) AS first_seq, max(seq) AS last_seq,
        arg_min(close, seq) AS first_close, arg_max(close, seq) AS last_close,
        arg_min(volume, seq) AS first_volume, arg_max(volume, seq) AS last_volume
    FROM ({COMPLETE_ROWS}) GROUP BY ticker, timestamp HAVING versions > 1"""

SETTLED_VOLUME_CAPS = f"""
    WITH RECURSIVE volumes AS MATERIALIZED (SELECT ticker, volume FROM ({VALID_BARS})),
    tests AS (
        SELECT ticker, 0 AS pass, count(*) AS kept, max(volume) AS largest,
            avg(volume) AS mean, stddev_samp(volume) AS deviation
        FROM volumes GROUP BY ticker
        UNION ALL
        SELECT ticker, pass + 1, count(*), max(volume), avg(volume), stddev_samp(volume)
        FROM tests JOIN volumes USING (ticker)
        WHERE deviation > 0 AND largest > mean + 3 * deviation AND volume <= mean + 3 * deviation
        GROUP BY ticker, pass)
    SELECT ticker, max(kept) AS bars, max(kept) - min(kept) AS outliers, max(pass) AS rounds,
        first(mean + 3 * deviation ORDER BY pass) AS first_bound,
        last(mean + 3 * deviation ORDER BY pass) AS final_bound,
        last(mean ORDER BY pass) AS final_mean
    FROM tests GROUP BY ticker"""
