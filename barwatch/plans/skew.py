"""Skewed key detection and skew-aware joins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from barwatch import settings
from barwatch.functions.columns import named
from barwatch.plans.staging import row_count, stage, stage_and_measure

# Upper limit on both the number of skewed keys and the number of slices. This bounds any table with
# one row per skewed key or slice, making it safe to broadcast.
MAX_SLICES = 50_000
# Row limit per slice, applied even if it requires more slices than there are shuffle partitions.
MAX_SLICE_ROWS = 2_000_000
# Hash partitioning is balanced enough as long as a task can hold this many of the largest keys.
_KEYS_PER_TASK = 4


@dataclass(frozen=True)
class SkewedKeys:
    """Keys with too many rows for one task, and the number of slices they need.

    For a single-column key, ``values`` may list the skewed values. Rows are then selected with a
    filter instead of a join, so predicate pushdown can skip Parquet files and pages.
    """

    keys: DataFrame
    slices: int
    values: list | None = None

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows with a skewed key."""
        return self._filter(df, "left_semi")

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows without a skewed key."""
        return self._filter(df, "left_anti")

    def join(self, df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Join to ``lookup`` with a broadcast join for skewed keys and a shuffle for the rest."""
        key = self.keys.columns
        broadcast_joined = self.only(df).join(broadcast(self.only(lookup)), key, how)
        return self.without(df).join(lookup, key, how).unionByName(broadcast_joined)

    def _filter(self, df: DataFrame, how: str) -> DataFrame:
        if self.values is not None:
            key = df[self.keys.columns[0]]
            is_skewed = key.isin(self.values)
            return df.where(
                is_skewed if how == "left_semi" else key.isNull() | ~is_skewed
            )
        keys = self.keys.toDF(*(f"_heavy_{name}" for name in self.keys.columns))
        join_condition = [
            df[name] == keys[f"_heavy_{name}"] for name in self.keys.columns
        ]
        return df.join(broadcast(keys), join_condition, how)


@dataclass(frozen=True)
class KeyCounts:
    """A staged table of row counts per key (``_rows``), reused to avoid recounting.

    The counts only affect partitioning, so they need not be exact.
    """

    table: DataFrame
    total: int
    largest: int
    above_floor: int

    @classmethod
    def of(cls, groups: DataFrame, count_col: str = "count") -> KeyCounts:
        """Stage a table with one row per key, where ``count_col`` holds the key's row count."""
        groups = groups.withColumnRenamed(count_col, "_rows")
        table, metrics = stage_and_measure(groups, **_key_count_aggregates(groups))
        return cls(table, **metrics)


def find_skewed_keys(
    df: DataFrame, key: Sequence[str], at_most: int = MAX_SLICES
) -> SkewedKeys | None:
    """Count rows per non-null key and return the skewed keys, or ``None`` if there are none.

    A key is skewed if its row count is large both in absolute terms and relative to the average
    per task, so many equally long series are not skewed. Returns up to ``at_most`` keys.
    """
    return count_by_key(df, key, at_most)[1]


def count_by_key(
    df: DataFrame,
    key: Sequence[str],
    at_most: int = MAX_SLICES,
    known: KeyCounts | None = None,
) -> tuple[int, SkewedKeys | None]:
    """Count rows with a non-null key and compute :func:`find_skewed_keys` in the same pass.

    ``df`` is not scanned if precomputed key counts are passed as ``known``.
    """
    if known:
        sizes = known.table.select(*key, "_rows").dropna()
        known_metrics = (known.total, known.largest, known.above_floor)
        return known.total, _select_skewed_keys(
            sizes, at_most, *known_metrics, as_values=len(key) == 1
        )
    sizes = df.select(*key).dropna().groupBy(*key).agg(expr("count(*) AS _rows"))
    metrics = sizes.agg(*named(**_key_count_aggregates(sizes))).first()
    return metrics.total, _select_skewed_keys(sizes, at_most, **metrics.asDict())


def _key_count_aggregates(sizes: DataFrame) -> dict[str, str]:
    slice_rows = settings.get_slice_rows(sizes.sparkSession)
    return {
        "total": "coalesce(sum(_rows), 0)",
        "largest": "coalesce(max(_rows), 0)",
        "above_floor": f"sum(IF(_rows > {slice_rows}, _rows, 0))",
    }


def _select_skewed_keys(
    sizes: DataFrame,
    at_most: int,
    total: int,
    largest: int,
    above_floor: int,
    as_values: bool = False,
) -> SkewedKeys | None:
    spark = sizes.sparkSession
    slice_rows = settings.get_slice_rows(spark)
    num_tasks = settings.get_shuffle_partitions(spark)
    skew_threshold = max(
        slice_rows, math.ceil(total / min(_KEYS_PER_TASK * num_tasks, at_most))
    )
    if largest <= skew_threshold:
        return None
    keys = sizes.where(f"_rows > {skew_threshold}").drop("_rows")
    slices_for_parallelism = min(_KEYS_PER_TASK * above_floor // slice_rows, num_tasks)
    slices_for_row_limit = math.ceil(above_floor / MAX_SLICE_ROWS)
    num_slices = min(max(slices_for_parallelism, slices_for_row_limit), at_most)
    if as_values:
        return SkewedKeys(keys, num_slices, [value for (value,) in keys.collect()])
    return SkewedKeys(stage(keys), num_slices)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    width: int = 1,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, handling skewed join keys.

    The lookup is counted and broadcast if it is small. Otherwise only the lookup rows for skewed
    keys are broadcast, and all other keys use a shuffle join.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        width: size of a lookup row as a multiple of a narrow row of about 100 bytes.
        columns: lookup columns to add, defaulting to all. Unlike selecting them beforehand, this
            avoids restaging a lookup that is already staged.
    """
    key = list(key)
    lookup = stage(lookup)
    max_broadcast_rows = settings.broadcast_rows(df.sparkSession) // width
    can_broadcast = row_count(lookup) <= max_broadcast_rows
    lookup = lookup if columns is None else lookup.select(*key, *columns)
    if can_broadcast:
        return df.join(broadcast(lookup), key, how)
    return join_skewed(df, lookup, key, how, width=width)


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    width: int = 1,
) -> DataFrame:
    """Like :func:`join_lookup`, for a stored or staged lookup that should not be fully broadcast.

    The keys of ``df`` are counted first, and rows with skewed keys are joined without a shuffle.
    """
    skewed_keys = find_skewed_keys(df, key, at_most=max(MAX_SLICES // width, 2))
    return (
        skewed_keys.join(df, lookup, how)
        if skewed_keys
        else df.join(lookup, list(key), how)
    )


def join_group_aggregates(
    df: DataFrame, groups: DataFrame, key: Sequence[str], count_col: str
) -> DataFrame:
    """Join ``df`` to its per-key aggregates, where ``count_col`` holds each key's row count.

    That column identifies skewed keys without rescanning ``df``, and is dropped. Unmatched rows
    are dropped too, but a skewed key is only split across tasks if it appears in ``groups``.
    """
    groups = groups.withColumnRenamed(count_col, "_rows")
    groups, metrics = stage_and_measure(groups, **_key_count_aggregates(groups))
    skewed_keys = _select_skewed_keys(
        groups.select(*key, "_rows"), MAX_SLICES, **metrics
    )
    lookup = groups.drop("_rows")
    return (
        skewed_keys.join(df, lookup, "inner")
        if skewed_keys
        else df.join(lookup, list(key))
    )
