"""Test the scalable join, row numbering, connected components and staging helpers."""

from __future__ import annotations

import random
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, spark_partition_id

from barwatch import settings
from barwatch.plans.components import connected_components
from barwatch.plans.ranking import add_global_row_number
from barwatch.plans.skew import (
    find_skewed_keys,
    join_group_aggregates,
    join_lookup,
    join_skewed,
)
from barwatch.plans.staging import row_count, shared_folder, stage
from barwatch.queries import inputs
from tests.support import assert_same_rows, make_df, physical_plan, values


@pytest.fixture
def skewed(spark):
    return spark.range(300).selectExpr(
        "IF(id % 3 = 0, 1, nullif(id % 50, 7)) AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, either_layout, how):
    lookup_df = spark.range(25).selectExpr("id AS key", "id * 2 AS twice")
    assert_same_rows(
        join_lookup(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_group_aggregate_join_matches_plain_join(skewed, either_layout):
    agg_df = skewed.groupBy("key").agg(
        F.min("id").alias("least"), count("*").alias("rows")
    )
    agg_df = agg_df.where("least < 30")
    expected_df = skewed.join(agg_df.drop("rows"), "key")
    assert_same_rows(
        join_group_aggregates(skewed, agg_df, ["key"], "rows"), expected_df
    )
    assert (
        join_group_aggregates(skewed, agg_df.where("false"), ["key"], "rows").collect()
        == []
    )


def test_skewed_key_is_split_across_partitions(skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(settings.SLICE_ROWS, 30)
    counts_df = skewed.groupBy("key").count()

    def count_skewed_key_partitions(joined_df) -> int:
        rows = joined_df.select("key", spark_partition_id().alias("task")).collect()
        return len({row.task for row in rows if row.key == 1})

    assert count_skewed_key_partitions(skewed.join(counts_df, "key")) == 1
    assert (
        count_skewed_key_partitions(
            join_group_aggregates(skewed, counts_df, ["key"], "count")
        )
        == 4
    )
    assert (
        count_skewed_key_partitions(join_skewed(skewed, stage(counts_df), ["key"])) == 4
    )


def test_lookup_above_row_limit_is_not_broadcast(spark, skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = spark.range(25).selectExpr("id AS key")
    configure(settings.BROADCAST_ROWS, 25)
    assert "Broadcast" in physical_plan(join_lookup(skewed, lookup_df, ["key"]))
    configure(settings.BROADCAST_ROWS, 24)
    assert "Broadcast" not in physical_plan(join_lookup(skewed, lookup_df, ["key"]))


def test_slice_size_grows_to_keep_skewed_key_count_within_limit(spark, configure):
    configure(settings.SLICE_ROWS, 2)
    configure("spark.sql.shuffle.partitions", 100)
    df = spark.range(1500).selectExpr("IF(id < 500, -1, id % 100) AS key")
    skew = find_skewed_keys(df, ["key"], at_most=10)
    assert values(skew.keys, "key", by="key") == [-1]
    assert skew.slices == 10


def test_uniformly_distributed_keys_are_not_skewed(spark, configure):
    configure(settings.SLICE_ROWS, 2)
    assert (
        find_skewed_keys(spark.range(1000).selectExpr("id % 50 AS key"), ["key"])
        is None
    )


def test_rows_are_numbered_without_gaps_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(1000).selectExpr("id", "id % 3 AS tied")
    numbered_df = add_global_row_number(df, [desc("tied"), "id"], "position")
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    expected = sorted(range(1000), key=lambda i: (-(i % 3), i))
    assert values(numbered_df, "position", "id", by="position") == list(
        enumerate(expected, start=1)
    )


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = list(range(40))
    random.Random(1).shuffle(chain)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((150, leaf) for leaf in range(100, 150)),
    ]
    edges += [(200, 201), (201, 202), (202, 200), (201, 200), (200, 200)]
    edges_df = make_df(spark, [{"a": a, "b": b} for a, b in edges], "a int, b int")
    expected = [
        (node, node // 100 * 100)
        for node in (*range(40), *range(100, 151), 200, 201, 202)
    ]
    assert (
        values(connected_components(edges_df), "node", "component", by="node")
        == expected
    )


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session("hdfs:///shared/")
    assert shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session(None))


def test_slice_count_exceeds_task_count_to_respect_max_slice_rows(
    spark, configure, monkeypatch
):
    configure(settings.SLICE_ROWS, 10)
    monkeypatch.setattr("barwatch.plans.skew.MAX_SLICE_ROWS", 100)
    assert (
        find_skewed_keys(spark.range(2500).selectExpr("0 AS key"), ["key"]).slices == 25
    )


def test_cleaning_and_scoring_bars_use_one_shuffle(spark, data_dir):
    assert (
        physical_plan(
            inputs.load_labelled_clean_bars(spark, data_dir).to_frame()
        ).count("Exchange")
        == 1
    )


def test_staged_table_preserves_unusual_column_names_and_is_not_restaged_or_recounted(
    spark,
):
    staged_df = stage(spark.range(3).selectExpr("id", "id", "id AS `a.b`"))
    assert staged_df.columns == ["id", "id", "a.b"] and stage(staged_df) is staged_df
    with patch.object(type(staged_df), "count", side_effect=AssertionError):
        assert row_count(staged_df) == 3
