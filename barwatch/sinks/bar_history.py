"""Consolidated bar history, merged from overlapping fetches that may revise earlier bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch.operators.history import HISTORY_SCHEMA, get_latest_revisions
from barwatch.schemas import BAR_KEY
from barwatch.sinks.keyed_table import KeyedTable


class BarHistory:
    """A stored table with the latest revision of every bar, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, HISTORY_SCHEMA, BAR_KEY, month_of="timestamp"
        )

    def merge(self, revisions: DataFrame) -> None:
        """Upsert bar revisions. The merge is idempotent and independent of load order.

        ``revisions`` comes from :func:`barwatch.operators.history.to_revisions` and is read twice.
        """
        self._table.merge(
            revisions,
            lambda existing, updates: get_latest_revisions(
                existing.unionByName(updates)
            ),
        )

    def read(self) -> DataFrame:
        """Return the history, with one row per ticker and timestamp."""
        return self._table.read().drop("entry_key")
