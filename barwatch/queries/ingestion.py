"""Queries that ingest quote payloads and CSV files and build the bar history from the payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch.functions.columns import derive
from barwatch.functions.times import timestamp_literal
from barwatch.jobs import ingestion
from barwatch.operators import history, ingest
from barwatch.operators.cleaning import valid_bars
from barwatch.plans.staging import stage
from barwatch.queries import inputs
from barwatch.schemas import BAR_COLUMNS
from barwatch.sinks.bar_history import BarHistory
from barwatch.sources import payloads
from barwatch.sources.csv_lines import parse_csv_lines
from barwatch.sources.tables import read_table


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_payloads")


def _load_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.to_revisions(
        ingest.parse_quotes(_read_payloads(spark, data_dir)), inputs.AS_OF
    )


def triage_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw response as accepted, error, throttled, unexpected or malformed."""
    return payloads.triage_payloads(_read_payloads(spark, data_dir))


def parse_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the entries of accepted payloads into typed bars, with a reason for each rejection."""
    entries_df = ingest.parse_quotes(_read_payloads(spark, data_dir))
    return entries_df.select(
        "payload_id", "entry_key", "fetched_at", *BAR_COLUMNS, "reject_reason"
    )


def ingest_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the bars from the latest accepted payload for each requested symbol."""
    return ingestion.ingest_payloads(
        _read_payloads(spark, data_dir),
        inputs.requests(spark, data_dir),
        inputs.AS_OF,
        inputs.target(spark, out_dir),
    )


def ingest_with_cache(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    use_cache: bool = True,
) -> DataFrame:
    """Ingest the requested symbols from fresh snapshots, falling back to payloads."""
    out_dir = inputs.target(spark, out_dir)
    return ingestion.ingest_with_cache(
        _read_payloads(spark, data_dir),
        inputs.requests(spark, data_dir),
        inputs.init_snapshot_store(spark, data_dir, out_dir),
        inputs.AS_OF,
        out_dir,
        use_cache=use_cache,
    )


def ingest_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest with the cache and report each request's source, bar statistics and failures."""
    out_dir = inputs.target(spark, out_dir)
    ingest_with_cache(spark, data_dir, out_dir)
    return spark.read.parquet(ingestion.report_path(out_dir))


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, close range and date range of ingested bars, per symbol and overall."""
    requests_df = inputs.requests(spark, data_dir)
    bars_df = ingest.ingest_quotes(
        _read_payloads(spark, data_dir), requests_df, inputs.AS_OF
    )
    return ingest.profile_ingested_bars(bars_df)


def read_bars_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV files into typed bars, flagging invalid lines and files."""
    records_df = parse_csv_lines(read_table(spark, data_dir, "bar_csv_lines"))
    return records_df.select("file_id", "line_no", "status", *BAR_COLUMNS)


def union_bar_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the bars from the feed, CSV files and snapshots without cleaning them."""
    sources = {
        "feed": read_table(spark, data_dir, "raw_bars"),
        "csv": read_bars_csv(spark, data_dir).where("status = 'ok'"),
        "snapshot": read_table(spark, data_dir, "snapshot_bars"),
    }
    combined_df = ingest.union_bars(
        *(
            derive(df, source=f"'{name}'", volume="double(volume)")
            for name, df in sources.items()
        )
    )
    lineage_columns = ("seq", "loaded_at", "file_id", "line_no", "snapshot_id")
    return combined_df.select("source", *BAR_COLUMNS, *lineage_columns)


def upsert_bar_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load earlier fetches into the history table, upsert the later ones and return the table."""
    revisions_df = stage(_load_revisions(spark, data_dir))
    table = BarHistory(spark, f"{inputs.target(spark, out_dir)}/bar_history")
    initial_load_filter = f"fetched_at < {timestamp_literal(inputs.FIRST_HISTORY_LOAD)}"
    table.merge(revisions_df.where(initial_load_filter))
    table.merge(revisions_df.where(f"NOT {initial_load_filter}"))
    return table.read()


def quote_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every quote service version of each bar with its validity interval (SCD Type 2)."""
    return history.build_quote_versions(
        ingest.parse_quotes(_read_payloads(spark, data_dir))
    )


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching, differing and unmatched bars per symbol between feed and quote service."""
    feed = valid_bars(read_table(spark, data_dir, "raw_bars"))
    return history.reconcile_sources(
        history.get_latest_revisions(_load_revisions(spark, data_dir)), feed
    )
