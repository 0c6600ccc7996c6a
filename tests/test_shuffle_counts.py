"""Test the shuffle row count tracker that other tests rely on."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame

from tests.support import track_shuffled_rows


def test_shuffled_rows_are_counted_when_skipped_stages_exceed_retention_limit(spark):
    dfs = [
        spark.range(start, start + 3, numPartitions=1).repartition(2)
        for start in range(40)
    ]
    union_df = functools.reduce(DataFrame.union, dfs).coalesce(1)
    with track_shuffled_rows(spark) as shuffle_counts:
        # Each rerun skips all 40 shuffle stages, and Spark retains only 1,000 stages.
        for _ in range(30):
            union_df.collect()
    assert [count for count in shuffle_counts if count] == [3] * 40
