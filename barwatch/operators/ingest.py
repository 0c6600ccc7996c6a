"""Build validated raw bars from watchlists and quote service responses."""

from __future__ import annotations

import functools
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, lit

from barwatch.functions.columns import derive, named
from barwatch.functions.numbers import double
from barwatch.functions.times import timestamp_literal
from barwatch.operators.cleaning import (
    MAX_PRICE,
    MIN_PRICE,
    get_price_columns,
    round_prices,
)
from barwatch.plans.ranking import first_per_group, sort_balanced
from barwatch.plans.skew import join_lookup
from barwatch.plans.totals import with_total_row
from barwatch.schemas import BAR_KEY, BAR_VALUE_COLUMNS, INGESTED_BARS, REQUEST_KEY
from barwatch.sources.payloads import (
    FETCH_COLUMNS,
    explode_quotes,
    classify_payloads,
    project_bars,
)

DEFAULT_OUTPUT_SIZE = "compact"


def get_watchlist_requests(watchlists: DataFrame) -> DataFrame:
    """Return the distinct ``ticker`` and ``output_size`` pairs across all watchlists."""
    pairs = watchlists.selectExpr(
        "explode(symbols) AS ticker",
        f"coalesce(output_size, '{DEFAULT_OUTPUT_SIZE}') AS output_size",
    )
    return pairs.where("ticker IS NOT NULL").distinct()


def resolve_requests(
    spark: SparkSession,
    watchlists: DataFrame | None,
    symbols: Iterable[str] | None = None,
    output_size: str = DEFAULT_OUTPUT_SIZE,
) -> DataFrame:
    """Build requests for ``symbols`` at ``output_size``, or from the watchlists if it is None."""
    if symbols is not None:
        symbols_col = array(*map(lit, symbols)).cast("array<string>").alias("symbols")
        watchlists = spark.range(1).select(
            symbols_col, lit(output_size).alias("output_size")
        )
    return get_watchlist_requests(watchlists)


def filter_requested(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep the rows whose ticker and output size match a request."""
    return join_lookup(df, requests, REQUEST_KEY, "left_semi")


def select_tickers(df: DataFrame, tickers: Iterable[str]) -> DataFrame:
    """Keep the rows for the given tickers."""
    return df.where(col("ticker").isin(list(tickers)))


def drop_future_bars(bars: DataFrame, as_of: datetime) -> DataFrame:
    """Keep the bars dated at or before ``as_of``."""
    return bars.where(f"timestamp <= {timestamp_literal(as_of)}")


def _prices_in_strict_range_expr(
    bars: DataFrame, low: float = MIN_PRICE, high: float = MAX_PRICE
) -> str:
    """Build a SQL range check on the prices in ``offered``, or on all if that column is absent."""
    checks = []
    for price in get_price_columns(bars):
        in_range = f"({price} > {double(low)} AND {price} < {double(high)}) IS TRUE"
        is_required = (
            f"array_contains(offered, '{price}')"
            if "offered" in bars.columns
            else "true"
        )
        checks.append(f"({in_range} OR NOT {is_required})")
    return " AND ".join(checks) or "true"


def filter_prices_strict(
    bars: DataFrame, low: float = MIN_PRICE, high: float = MAX_PRICE
) -> DataFrame:
    """Keep the bars that pass the ingest price check: all prices strictly within the bounds."""
    return bars.where(_prices_in_strict_range_expr(bars, low, high))


def sort_bars(bars: DataFrame) -> DataFrame:
    """Sort by ticker and timestamp, matching the order of the stored raw bars."""
    return sort_balanced(bars, BAR_KEY)


def union_bars(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), frames
    )


def filter_accepted_payloads(classified: DataFrame) -> DataFrame:
    """Keep the payloads classified as accepted, i.e. those that contain a series."""
    return classified.where("status = 'accepted'").select(*FETCH_COLUMNS, "series")


def get_latest_payloads(accepted: DataFrame) -> DataFrame:
    """Return the latest accepted payload per request, breaking ties by highest ``payload_id``."""
    return first_per_group(
        accepted, REQUEST_KEY, [desc("fetched_at"), desc("payload_id")]
    )


def parse_entries(accepted: DataFrame) -> DataFrame:
    """Parse all payload entries into typed, unrounded bars, each with a ``reject_reason``.

    The reason is the first of 'bad_timestamp', 'bad_volume' and 'bad_price' that applies, or null
    for a valid entry. A price field absent from every entry of a payload is not validated.
    """
    bars = project_bars(explode_quotes(accepted))
    return derive(
        bars,
        reject_reason=f"""CASE WHEN timestamp IS NULL THEN 'bad_timestamp'
                               WHEN volume IS NULL THEN 'bad_volume'
                               WHEN NOT ({_prices_in_strict_range_expr(bars)}) THEN 'bad_price' END""",
    ).drop("offered")


def parse_quotes(payloads: DataFrame) -> DataFrame:
    """Deduplicate accepted payloads by ``payload_id`` and parse their entries."""
    accepted = filter_accepted_payloads(classify_payloads(payloads))
    return parse_entries(first_per_group(accepted, ["payload_id"], ["fetched_at"]))


def extract_valid_bars(entries: DataFrame) -> DataFrame:
    """Return the valid entries as bars, with their request key and prices rounded to the cent."""
    return round_prices(entries.where("reject_reason IS NULL")).selectExpr(
        *INGESTED_BARS.names
    )


def latest_fetch_order() -> list[str | Column]:
    """Return the sort order for deduplicating ingested bars: latest fetch, then lowest values."""
    return [desc("fetched_at"), *BAR_VALUE_COLUMNS]


def ingest_quotes(
    payloads: DataFrame, requests: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the valid bars up to ``as_of`` from each request's latest accepted payload."""
    latest = get_latest_payloads(
        filter_accepted_payloads(
            classify_payloads(filter_requested(payloads, requests))
        )
    )
    return drop_future_bars(extract_valid_bars(parse_entries(latest)), as_of)


def ingest_report(
    requests: DataFrame, outcomes: DataFrame, bars: DataFrame
) -> DataFrame:
    """Summarise each request: the source of its bars, row count, close range and failures.

    ``outcome`` is 'cache', 'fetch' if any payload was accepted, 'failed', or 'no_response'.

    Args:
        requests: one row per request, with ``reuse`` set if it is served from a snapshot.
        outcomes: the classified, deduplicated payloads for those requests.
        bars: the bars returned by the ingest.
    """
    failure_filter = "FILTER (WHERE status <> 'accepted')"
    last_failure = (
        f"(max(struct(fetched_at, payload_id, status, message)) {failure_filter})"
    )
    keys = "sort_array(array_distinct(flatten(collect_set(top_keys))))"
    combined = union_bars(
        requests.select(*REQUEST_KEY, "reuse"),
        outcomes,
        bars.selectExpr(*REQUEST_KEY, "true AS is_bar", "nanvl(close, NULL) AS close"),
    )
    return combined.groupBy(*REQUEST_KEY).agg(
        *named(
            outcome="""CASE WHEN bool_or(reuse) THEN 'cache'
                            WHEN bool_or(status = 'accepted') THEN 'fetch'
                            WHEN count(status) > 0 THEN 'failed' ELSE 'no_response' END""",
            row_count="count(is_bar)",
            min_close="min(close)",
            max_close="max(close)",
            failures=f"count(*) {failure_filter}",
            last_failure=f"{last_failure}.status",
            last_message=f"{last_failure}.message",
            unexpected_keys=f"IF(size({keys}) > 0, array_join({keys}, '|'), NULL)",
        )
    )


def profile_ingested_bars(bars: DataFrame) -> DataFrame:
    """Compute the bar count, close range and date range per ticker and overall."""
    per_ticker = bars.groupBy("ticker").agg(
        *named(
            row_count="count(*)",
            min_close="min(close)",
            max_close="max(close)",
            first_timestamp="min(timestamp)",
            last_timestamp="max(timestamp)",
        )
    )
    return with_total_row(
        per_ticker,
        row_count="coalesce(sum(row_count), 0)",
        min_close="min(min_close)",
        max_close="max(max_close)",
        first_timestamp="min(first_timestamp)",
        last_timestamp="max(last_timestamp)",
    )
