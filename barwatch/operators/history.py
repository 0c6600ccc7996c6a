"""Revision history of quote service bars, and reconciliation against the feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from barwatch import schemas
from barwatch.functions.columns import derive, listed, named
from barwatch.functions.windows import ROW_NUMBER, lag, lead
from barwatch.operators.cleaning import round_prices
from barwatch.operators.ingest import drop_future_bars
from barwatch.plans.series import Series
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import stage
from barwatch.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUE_COLUMNS

# Sort order of a bar's revisions; later revisions supersede earlier ones.
REVISION_ORDER = ("fetched_at", "payload_id", "entry_key")
HISTORY_SCHEMA = schemas.schema(
    schemas.BARS,
    payload_id=schemas.LONG,
    fetched_at=schemas.TIMESTAMP_NTZ,
    first_fetched_at=schemas.TIMESTAMP_NTZ,
    entry_key=schemas.STRING,
)


def to_revisions(entries: DataFrame, as_of: datetime) -> DataFrame:
    """Convert valid payload entries up to ``as_of`` to the history schema, rounding prices."""
    valid_entries = round_prices(
        drop_future_bars(entries.where("reject_reason IS NULL"), as_of)
    )
    return derive(valid_entries, first_fetched_at="fetched_at").selectExpr(
        *HISTORY_SCHEMA.names
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each bar, with the time the bar was first fetched."""
    latest = revisions.groupBy(*BAR_KEY).agg(
        *named(
            latest=f"max(struct({listed([*REVISION_ORDER, *BAR_VALUE_COLUMNS])}))",
            first_fetched_at="min(first_fetched_at)",
        )
    )
    return latest.selectExpr("*", "latest.*").selectExpr(*HISTORY_SCHEMA.names)


def build_quote_versions(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each bar, collapsing consecutive identical revisions."""
    valid_entries = stage(
        entries.where("reject_reason IS NULL").select(*BAR_COLUMNS, *REVISION_ORDER)
    )
    values = f"struct({listed(BAR_VALUE_COLUMNS)})"
    versions = (
        Series.of(valid_entries, key=BAR_KEY, order=REVISION_ORDER)
        .with_windows({"previous": lag(values)})
        .where(f"NOT ({values} <=> previous)")
        .drop("previous")
        .with_windows({"version_no": ROW_NUMBER, "valid_to": lead("fetched_at")})
    )
    return versions.to_frame().selectExpr(
        *BAR_COLUMNS, "version_no", "payload_id", "fetched_at AS valid_from", "valid_to"
    )


def reconcile_sources(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Reconcile history and feed closes per ticker, over the period its history covers."""
    history_bars = stage(
        history.selectExpr(*BAR_KEY, "close AS quoted_close", "true AS quoted")
    )
    periods = history_bars.groupBy("ticker").agg(
        *named(since="min(timestamp)", until="max(timestamp)")
    )
    feed_bars = (
        join_lookup(feed, periods, ["ticker"])
        .where("timestamp BETWEEN since AND until")
        .selectExpr(*BAR_KEY, "close AS fed_close", "true AS fed")
    )
    return (
        history_bars.join(feed_bars, list(BAR_KEY), "full")
        .groupBy("ticker")
        .agg(
            *named(
                matching="count_if(quoted_close = fed_close)",
                differing="count_if(quoted AND fed AND (quoted_close = fed_close) IS NOT TRUE)",
                payload_only="count_if(fed IS NULL)",
                feed_only="count_if(quoted IS NULL)",
                max_close_gap="max(abs(quoted_close - fed_close))",
            )
        )
    )
