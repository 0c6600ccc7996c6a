"""Base class for streaming jobs: storage layout, triggers and micro-batch handling."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barwatch.functions.columns import create_empty_df
from barwatch.plans.staging import scratch_space
from barwatch.sinks.keyed_table import KeyedTable
from barwatch.sources.files import read_parquet


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under one shared ``base_dir``.

    A new job on the same directory resumes from the checkpoint. Spark then replays the in-flight
    batch, so :meth:`apply_batch` must be idempotent.

    Attributes:
        copies_batch: whether to materialize each prepared batch before applying it. Unnecessary
            for jobs that immediately stage the data they need from the batch.
    """

    source_schema: StructType
    copies_batch = True

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark, self.folder = spark, base_dir

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stateless, row-level transformations to the stream before batch processing."""

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def read_landed(
        self, landing_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream Parquet files from the landing directory in arrival order."""
        reader = self.spark.readStream.schema(self.source_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(landing_dir)

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Process all available data and stop, or keep triggering at interval ``every`` if set."""
        writer = (
            self.prepare(stream)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._take_batch)
        )
        if every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{every.total_seconds():.3f} seconds"
            )
        return writer.start()

    def table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        cluster_by: Sequence[str] | None = None,
        month_of: str | None = None,
        compression: str | None = None,
        rebalance: bool = False,
    ) -> KeyedTable:
        """Return an updatable keyed table under the job's directory."""
        path = f"{self.folder}/{name}"
        return KeyedTable(
            self.spark, path, schema, key, cluster_by, month_of, compression, rebalance
        )

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.copies_batch:
            # Write the batch so it is computed once. Reading it back binds it to the job's session.
            path = f"{self.folder}/current_batch"
            batch.write.mode("overwrite").parquet(path)
            batch = read_parquet(self.spark, path, batch.schema)
        else:
            # Bind the batch to the job's session: a union uses its left DataFrame's session.
            batch = create_empty_df(self.spark, batch.schema).union(batch)
        with scratch_space(self.spark):
            self.apply_batch(batch, batch_id)
