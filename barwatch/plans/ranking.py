"""Row numbering and top-N selection per group without an unpartitioned window."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from barwatch.functions.columns import derive, named
from barwatch.plans.staging import stage


def top_n_per_group(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``output_col``.

    Spark applies the limit in every input task before the shuffle, so skewed groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(output_col, row_number).where(f"{output_col} <= {n}")


def first_per_group(
    df: DataFrame, key: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key."""
    return top_n_per_group(df, key, order, 1, "_position").drop("_position")


def sort_balanced(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Sort a stored or staged table with a unique tiebreaker, so equal keys can span partitions."""
    with_row_id = derive(df, _row_id="monotonically_increasing_id()")
    return with_row_id.orderBy(*order, "_row_id").drop("_row_id")


def add_global_row_number(
    df: DataFrame, order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers in the given order as the bigint column ``output_col``.

    After a distributed sort, each partition offsets its local positions by the row count of the
    preceding partitions. Only the offset table, with one row per partition, is broadcast.
    """
    ordered = stage(df).orderBy(*order)
    ordered = stage(
        derive(
            ordered, _part="spark_partition_id()", _id="monotonically_increasing_id()"
        )
    )
    partition_stats = ordered.groupBy("_part").agg(
        *named(rows="count(*)", last_id="max(_id)")
    )
    partition_stats = partition_stats.toArrow().sort_by("_part")
    offsets = (
        partition_stats["rows"].to_numpy().cumsum()
        - partition_stats["last_id"].to_numpy()
    )
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_part": partition_stats["_part"], "_shift": offsets})
    )
    numbered = derive(
        ordered.join(broadcast(offsets_df), "_part"), **{output_col: "_id + _shift"}
    )
    return numbered.select(output_col, *df.columns)
