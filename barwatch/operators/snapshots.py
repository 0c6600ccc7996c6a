"""Queries over stored snapshots: a manifest of cached requests and the bars for each entry."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest

from barwatch.functions.columns import derive, named
from barwatch.functions.numbers import double
from barwatch.functions.times import micros_between, timestamp_literal
from barwatch.plans.ranking import first_per_group
from barwatch.plans.skew import join_lookup
from barwatch.plans.totals import with_total_row
from barwatch.schemas import BAR_COLUMNS, INGESTED_BARS, REQUEST_KEY

MAX_AGE_HOURS = 24.0
_MICROS_PER_HOUR = 3600 * 10**6


def check_snapshot_freshness(
    requests: DataFrame,
    manifest: DataFrame,
    bars: DataFrame,
    as_of: datetime,
    max_age_hours: float = MAX_AGE_HOURS,
) -> DataFrame:
    """Label each request 'HIT' (snapshot age strictly below the limit), 'EXPIRED' or 'MISS'.

    Manifest entries with no stored bars are ignored. A snapshot must match on both ticker and
    output size.
    """
    non_empty = manifest.join(bars.select("snapshot_id").distinct(), "snapshot_id")
    latest = first_per_group(
        non_empty, REQUEST_KEY, [desc("fetched_at"), desc("snapshot_id")]
    )
    age = f"{micros_between('fetched_at', timestamp_literal(as_of))} / {double(_MICROS_PER_HOUR)}"
    return derive(
        requests.join(latest, list(REQUEST_KEY), "left"), age_hours=age
    ).selectExpr(
        *REQUEST_KEY,
        f"""CASE WHEN snapshot_id IS NULL THEN 'MISS'
                 WHEN age_hours < {double(max_age_hours)} THEN 'HIT'
                 ELSE 'EXPIRED' END AS status""",
        "snapshot_id",
        "age_hours",
    )


def join_manifest_bars(manifest: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the bars of the given manifest entries, with each entry's request and fetch time."""
    metadata = manifest.select("snapshot_id", *REQUEST_KEY, "fetched_at")
    return join_lookup(bars.drop("ticker"), metadata, ["snapshot_id"]).select(
        *INGESTED_BARS.names
    )


def filter_newer_fetches(fetches: DataFrame, manifest: DataFrame) -> DataFrame:
    """Keep the fetches whose request has no manifest entry, or only strictly older ones."""
    stored = manifest.groupBy(*REQUEST_KEY).agg(*named(stored_at="max(fetched_at)"))
    joined = fetches.join(stored, list(REQUEST_KEY), "left")
    return joined.where("stored_at IS NULL OR stored_at < fetched_at").drop("stored_at")


def summarise_fetches(fetches: DataFrame, bars: DataFrame) -> DataFrame:
    """Build manifest metadata for each fetch: fetch time, row count and populated columns."""
    populated_columns = ", ".join(
        f"IF(count({name}) > 0, '{name}', NULL)" for name in BAR_COLUMNS
    )
    bar_stats = bars.groupBy(*REQUEST_KEY).agg(
        *named(
            row_count="count(*)",
            column_names=f"array_compact(array({populated_columns}))",
        )
    )
    return fetches.join(bar_stats, list(REQUEST_KEY), "left").selectExpr(
        *REQUEST_KEY,
        "fetched_at",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(column_names, array()) AS column_names",
    )


def find_invalidated_entries(
    manifest: DataFrame, invalidations: DataFrame
) -> DataFrame:
    """Return the manifest entries fetched at or before an invalidation request for their ticker.

    A request with a null or empty ticker applies to every ticker.
    """
    is_global = expr("coalesce(ticker, '') = ''")
    global_cutoff = invalidations.where(is_global).agg(F.max("requested_at")).scalar()
    ticker_cutoffs = (
        invalidations.where(~is_global)
        .groupBy("ticker")
        .agg(*named(cleared_at="max(requested_at)"))
    )
    is_invalidated = col("fetched_at") <= greatest("cleared_at", global_cutoff)
    return (
        manifest.join(ticker_cutoffs, "ticker", "left")
        .where(is_invalidated)
        .select(*manifest.columns)
    )


def summarise_snapshots(manifest: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each manifest entry with its actual stored row count and latest bar timestamp."""
    bar_stats = bars.groupBy("snapshot_id").agg(
        *named(rows="count(*)", last_timestamp="max(timestamp)")
    )
    return manifest.join(bar_stats, "snapshot_id", "left").selectExpr(
        "snapshot_id",
        *REQUEST_KEY,
        "fetched_at",
        "coalesce(rows, 0) AS stored_rows",
        "last_timestamp",
    )


def snapshot_stats(manifest: DataFrame) -> DataFrame:
    """Count snapshots and recorded rows per ticker and overall, using only the manifest."""
    per_ticker = manifest.groupBy("ticker").agg(
        *named(snapshots="count(*)", recorded_rows="sum(row_count)")
    )
    return with_total_row(
        per_ticker,
        snapshots="coalesce(sum(snapshots), 0)",
        recorded_rows="coalesce(sum(recorded_rows), 0)",
    )


def audit_snapshots(manifest: DataFrame, bars: DataFrame) -> DataFrame:
    """Reconcile the manifest with the stored bars: 'orphan', 'missing', 'count_mismatch' or 'ok'."""
    bar_stats = bars.groupBy("snapshot_id").agg(
        *named(rows="count(*)", times="count(DISTINCT timestamp)")
    )
    joined = manifest.join(bar_stats, "snapshot_id", "full").selectExpr(
        "snapshot_id",
        "ticker",
        "row_count AS recorded_rows",
        "coalesce(rows, 0) AS stored_rows",
        "coalesce(times, 0) AS distinct_timestamps",
    )
    return derive(
        joined,
        status="""CASE WHEN recorded_rows IS NULL THEN 'orphan'
                       WHEN stored_rows = recorded_rows THEN 'ok'
                       WHEN stored_rows = 0 THEN 'missing'
                       ELSE 'count_mismatch' END""",
    )
