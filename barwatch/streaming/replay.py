"""Backfill a streaming job's tables by replaying historical data through it."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_percentile, col

from barwatch.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


def replay(
    job: StreamJob,
    df: DataFrame,
    arrival_col: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Run a job over all rows of ``df`` and return its result.

    Rows are written unchanged to ``<job.folder>/landing`` in ``num_batches`` roughly equal batches,
    ordered by the non-null integer column ``arrival_col``. The job resumes from its checkpoint for
    each batch, and can continue processing new files in that directory afterwards.
    """
    landing_dir = f"{job.folder}/landing"
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(approx_percentile(arrival_col, percentiles, 1000)).first()[0] or []
    )
    for lower, upper in itertools.pairwise(
        [None, *sorted(set(upper_bounds[:-1])), None]
    ):
        batch = df if lower is None else df.where(col(arrival_col) > lower)
        batch = batch if upper is None else batch.where(col(arrival_col) <= upper)
        batch.write.mode("append").parquet(landing_dir)
        job.start(job.read_landed(landing_dir)).awaitTermination()
    return job.result()
