"""Stream deduplication by key, regardless of how late or how often duplicates arrive."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame

from barwatch.functions.columns import derive
from barwatch.plans.ranking import first_per_group
from barwatch.plans.staging import row_count, stage
from barwatch.streaming.job import StreamJob


class DeduplicatingJob(StreamJob):
    """Base job that processes one row per key, in the micro-batch where the key first appears.

    Duplicates can arrive arbitrarily late, so keys never expire. They are stored without their
    values in the append-only table ``seen_keys``. It is partitioned by month, so a batch reads
    only the partitions that its rows fall in.

    Attributes:
        key: the deduplication key. Its last column must be a date or timestamp.
        first_by: the ordering column. Among duplicates in a batch, the lowest value is kept.
        rebalance: how ``seen_keys`` is written; see :class:`barwatch.sinks.keyed_table.KeyedTable`.
    """

    key: Sequence[str]
    first_by: str
    rebalance = False

    @abstractmethod
    def apply_new_rows(self, df: DataFrame, batch_id: int) -> None:
        """Update the output tables with rows whose keys were not seen in any previous batch."""

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        def select_keys(df: DataFrame) -> DataFrame:
            return derive(df.select(*self.key), batch_id=f"{batch_id}L")

        keys_schema = select_keys(batch).schema.toNullable()
        seen_keys = self.table(
            "seen_keys",
            keys_schema,
            self.key,
            month_of=self.key[-1],
            rebalance=self.rebalance,
        )
        # A retried batch may find its own keys already stored. Storing them twice is harmless.
        previous_keys = seen_keys.read_near(batch).where(f"batch_id < {batch_id}")
        deduplicated_df = first_per_group(batch, self.key, [self.first_by])
        new_df = stage(deduplicated_df.join(previous_keys, list(self.key), "left_anti"))
        self.apply_new_rows(new_df, batch_id)
        if row_count(new_df):
            seen_keys.append(select_keys(new_df))
