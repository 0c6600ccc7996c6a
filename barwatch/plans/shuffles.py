"""Helpers for sizing shuffles by row count and reusing them across actions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from barwatch import settings


def repartition_by_row_count(
    df: DataFrame, key: Sequence[str], num_rows: int
) -> DataFrame:
    """Repartition by ``key`` into enough tasks to sort and aggregate ``num_rows`` rows in memory.

    Spark sizes partitions by compressed bytes, which can put millions of narrow rows in one task.
    That default is used only for tables that fit into one task per core.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(num_rows / settings.get_task_rows(spark))
    num_cores = min(
        spark.sparkContext.defaultParallelism, settings.get_shuffle_partitions(spark)
    )
    if num_tasks <= num_cores:
        return df.repartition(*key)
    return df.repartition(math.ceil(num_tasks / num_cores) * num_cores, *key)


def hash_bucket_expr(exprs: Iterable[str], num_buckets: int) -> str:
    """Return a SQL expression for the zero-based hash bucket of ``exprs``."""
    return f"int(pmod(xxhash64({', '.join(exprs)}), {num_buckets}))"


def reuse_shuffle(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that multiple actions share one shuffle, preserving partitions and order.

    Each DataFrame write plans its own shuffle, whereas jobs on the same RDD share shuffle files.
    Equivalent to ``createDataFrame(df.rdd, df.schema)`` without serialising rows through Python.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )
