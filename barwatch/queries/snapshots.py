"""Queries for inspecting and maintaining the snapshot store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch.jobs.ingestion import refresh_snapshots
from barwatch.operators import snapshots
from barwatch.queries import inputs
from barwatch.sources.tables import read_table


def snapshot_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each requested symbol's snapshot is fresh, expired or missing."""
    requests = inputs.requests(spark, data_dir)
    return snapshots.check_snapshot_freshness(
        requests, *inputs.read_snapshots(spark, data_dir), inputs.AS_OF
    )


def replace_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh a copy of the store from the landed payloads and return all stored bars."""
    store = inputs.init_snapshot_store(spark, data_dir, inputs.target(spark, out_dir))
    refresh_snapshots(read_table(spark, data_dir, "quote_payloads"), store)
    return snapshots.join_manifest_bars(store.manifest(), store.bars())


def evict_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply cache eviction requests to a copy of the store and return the remaining snapshots."""
    store = inputs.init_snapshot_store(spark, data_dir, inputs.target(spark, out_dir))
    store.evict(read_table(spark, data_dir, "cache_clears"))
    return snapshots.summarise_snapshots(store.manifest(), store.bars())


def snapshot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest's snapshot and row counts, per symbol and overall."""
    return snapshots.snapshot_stats(read_table(spark, data_dir, "snapshot_manifest"))


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the manifest against the stored bars for inconsistencies left by interrupted runs."""
    return snapshots.audit_snapshots(*inputs.read_snapshots(spark, data_dir))
