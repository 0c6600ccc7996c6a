"""Idempotent micro-batch storage: an append-only log, a state table and aggregate upserts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barwatch.functions.columns import derive, create_empty_df, named
from barwatch.plans.staging import stage
from barwatch.sinks.keyed_table import KeyedTable
from barwatch.sources.files import exists, read_parquet


class BatchLog:
    """An append-only Parquet table with one partition per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's partition, overwriting any output from a previous attempt."""
        writer = df.select(*self.schema.names).write.mode("overwrite")
        writer.parquet(f"{self.path}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        if not exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return read_parquet(self.spark, self.path, self.schema).drop("batch_id")


class BatchStateTable:
    """A table that persists state between micro-batches.

    Writes alternate between two directories, so a batch's input state is still intact if the batch
    is retried.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def before(self, batch_id: int) -> DataFrame:
        """Read the state written by the previous batch."""
        if batch_id == 0:
            return create_empty_df(self.spark, self.schema)
        return read_parquet(self.spark, self._folder(batch_id - 1), self.schema)

    def hand_on(self, df: DataFrame, batch_id: int) -> None:
        """Write the state for the next batch. Every batch must call this."""
        df.select(*self.schema.names).write.mode("overwrite").parquet(
            self._folder(batch_id)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{'odd' if batch_id % 2 else 'even'}"


def upsert_aggregates(
    table: KeyedTable, df: DataFrame, batch_id: int, agg_exprs: Mapping[str, str]
) -> None:
    """Aggregate ``df`` by key and merge it into ``table``, skipping keys this batch has updated.

    ``agg_exprs`` maps each column to its aggregate expression, which must work on both input rows
    and stored aggregates. The ``batch_id`` column records the last batch applied to each row.
    """
    aggregates = named(**agg_exprs, batch_id="max(batch_id)")

    def merge_aggregates(stored: DataFrame, updates: DataFrame) -> DataFrame:
        unapplied = updates.join(
            stored.where(f"batch_id = {batch_id}"), table.key, "left_anti"
        )
        return stored.unionByName(unapplied).groupBy(*table.key).agg(*aggregates)

    batch = derive(df, batch_id=f"{batch_id}L")
    table.merge(stage(batch.groupBy(*table.key).agg(*aggregates)), merge_aggregates)
