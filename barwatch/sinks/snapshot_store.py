"""Persistent cache of quote responses, used to avoid refetching recent requests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from barwatch.functions.columns import derive
from barwatch.operators import snapshots
from barwatch.operators.ingest import select_tickers
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import stage, stage_and_measure
from barwatch.schemas import REQUEST_KEY, SNAPSHOT_BARS, SNAPSHOT_MANIFEST
from barwatch.sinks.keyed_table import KeyedTable


class SnapshotStore:
    """A manifest table with one entry per request, and a table with the bars of each entry.

    The manifest is the source of truth. New bars are appended before it is updated and old bars
    are deleted afterwards, so an interrupted run leaves at worst some orphaned bars, which the
    next update cleans up.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._manifest = KeyedTable(
            spark,
            f"{base_dir}/manifest",
            SNAPSHOT_MANIFEST,
            ["snapshot_id"],
            cluster_by=["ticker"],
        )
        self._bars = KeyedTable(
            spark, f"{base_dir}/bars", SNAPSHOT_BARS, ["snapshot_id"]
        )

    def manifest(self) -> DataFrame:
        """Return the current manifest entries."""
        return self._manifest.read()

    def bars(self) -> DataFrame:
        """Return the stored bars with their ``snapshot_id``."""
        return self._bars.read()

    def seed(self, manifest: DataFrame, bars: DataFrame) -> None:
        """Initialize a new store from existing snapshots. Do nothing if already initialized."""
        if self._manifest.is_new():
            self._bars.overwrite(bars)
            self._manifest.overwrite(manifest)

    def replace(self, fetches: DataFrame, bars: DataFrame) -> None:
        """Upsert each fetch as the snapshot for its request, even if it has no bars.

        Args:
            fetches: ``ticker, output_size, fetched_at``, one row per request.
            bars: the fetched bars, including ``ticker`` and ``output_size``. Read twice.
        """
        manifest = self.manifest()
        # Include the IDs of bars orphaned by an interrupted run, which must not be reused.
        existing_ids = (
            manifest.select("snapshot_id")
            .union(self.bars().select("snapshot_id"))
            .distinct()
        )
        existing_ids, metrics = stage_and_measure(
            existing_ids, last_id="coalesce(max(snapshot_id), 0)"
        )
        new_id_expr = f"{metrics['last_id']} + 1 + monotonically_increasing_id()"
        entries = stage(
            derive(snapshots.summarise_fetches(fetches, bars), snapshot_id=new_id_expr)
        )
        new_keys = entries.select(*REQUEST_KEY, "snapshot_id")
        superseded_keys = join_lookup(
            manifest, entries, REQUEST_KEY, "left_semi"
        ).select(*new_keys.columns)
        self._bars.append(
            join_lookup(bars, entries, REQUEST_KEY, columns=["snapshot_id"])
        )
        self._manifest.replace(entries, new_keys.unionByName(superseded_keys))
        self._sweep(existing_ids)

    def evict(self, clear_requests: DataFrame) -> None:
        """Delete the manifest entries and bars invalidated by the cache clear requests."""
        self._remove(
            snapshots.find_invalidated_entries(self.manifest(), clear_requests)
        )

    def clear(self, tickers: Iterable[str] | None = None) -> None:
        """Delete all snapshots for the given tickers, or for every ticker by default."""
        manifest = self.manifest()
        self._remove(manifest if tickers is None else select_tickers(manifest, tickers))

    def _remove(self, entries: DataFrame) -> None:
        self._manifest.delete(entries)
        self._sweep(self.bars().select("snapshot_id").distinct())

    def _sweep(self, snapshot_ids: DataFrame) -> None:
        """Delete the bars for any of ``snapshot_ids`` that are not in the manifest."""
        self._bars.delete(
            snapshot_ids.join(self.manifest(), "snapshot_id", "left_anti")
        )
