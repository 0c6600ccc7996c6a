"""Ordered per-key computation that stays exact and parallel under key skew.

A window partitioned by ticker puts a ticker's whole history into one task. That works well for
daily bars but does not scale to a ticker with billions of intraday bars, so a :class:`Series`
splits its rows into two parts:

* **Short** series are shuffled once by key, with a partition count that scales with the row count.
  Every later step reuses that partitioning and sort order.
* **Long** series are range-partitioned into evenly sized slices. Each slice receives copies of the
  neighbouring rows that its window frames need (overlap rows), and seeds its running aggregates
  with the totals of the preceding slices.

Operators are written once against this class and produce the same results on either part.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, desc, lit, spark_partition_id
from pyspark.sql.types import StructType

from barwatch import settings
from barwatch.functions.columns import derive, listed, named, quoted, require_columns
from barwatch.functions.windows import (
    WINDOW_SPEC_PLACEHOLDER,
    BoundedWindowExpr,
    RunningAggregate,
)
from barwatch.plans.ranking import top_n_per_group
from barwatch.plans.shuffles import hash_bucket_expr, repartition_by_row_count
from barwatch.plans.skew import KeyCounts, count_by_key
from barwatch.plans.staging import stage

Layer = Mapping[str, str | BoundedWindowExpr | RunningAggregate]
Step = Callable[[DataFrame], DataFrame]

_SLICE_COLUMN = "_slice"
_OVERLAP_COLUMN = "_borrowed"
_TASK_COLUMN = "_task"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
# SQL templates that merge the total of the preceding slices with the current slice's aggregate.
_MERGE_TEMPLATES = {
    "sum": "coalesce({earlier} + {own}, {own}, {earlier})",
    "min": "least({earlier}, {own})",
    "max": "greatest({earlier}, {own})",
}


@dataclass(frozen=True)
class Series:
    """Rows grouped by ``key`` and ordered by ``order``, which must be unique within a key."""

    key: tuple[str, ...]
    order: tuple[str, ...]
    short: DataFrame
    long: DataFrame | None = None
    slices: int = 0
    long_is_staged: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str] = ("ticker",),
        order: Sequence[str] = ("timestamp",),
        sizes: KeyCounts | None = None,
    ) -> Series:
        """Count rows per key and split ``df`` into short and long series.

        Counting scans ``df``, so stage an input that is expensive to compute, or pass precomputed
        key counts as ``sizes``.
        """
        require_columns(df, *key, *order)
        num_rows, skewed_keys = count_by_key(df, key, known=sizes)
        if skewed_keys is None:
            return cls(
                tuple(key), tuple(order), repartition_by_row_count(df, key, num_rows)
            )
        short = repartition_by_row_count(skewed_keys.without(df), key, num_rows)
        return cls(
            tuple(key), tuple(order), short, skewed_keys.only(df), skewed_keys.slices
        )

    @classmethod
    def of_buckets(
        cls,
        df: DataFrame,
        num_buckets: int,
        key: Sequence[str] = ("ticker",),
        order: Sequence[str] = ("timestamp",),
        sizes: KeyCounts | None = None,
    ) -> Series:
        """Like :meth:`of`, but all short series in a partition belong to the same hash bucket.

        Results can then be written by bucket without another shuffle. ``_task`` is appended to the
        key. Counting is skipped if precomputed key counts are passed as ``sizes``.
        """
        require_columns(df, *key, *order)
        num_rows, skewed_keys = count_by_key(df, key, known=sizes)
        num_tasks = num_buckets * max(
            math.ceil(num_rows / num_buckets / settings.get_task_rows(df.sparkSession)),
            1,
        )
        bucketed = derive(
            df, **{_TASK_COLUMN: hash_bucket_expr(map(quoted, key), num_tasks)}
        )
        if skewed_keys is None:
            return cls(
                (*key, _TASK_COLUMN),
                tuple(order),
                bucketed.repartitionById(num_tasks, _TASK_COLUMN),
            )
        short = skewed_keys.without(bucketed).repartitionById(num_tasks, _TASK_COLUMN)
        return cls(
            (*key, _TASK_COLUMN),
            tuple(order),
            short,
            skewed_keys.only(bucketed),
            skewed_keys.slices,
        )

    @classmethod
    def of_bounded(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> Series:
        """Create a series without skew detection, for keys that are known to have few rows."""
        return cls(tuple(key), tuple(order), df.repartition(*key))

    @property
    def columns(self) -> list[str]:
        return self.short.columns

    @property
    def schema(self) -> StructType:
        return self.short.schema

    def map(self, transform: Step) -> Series:
        """Apply a transform that preserves unknown columns and treats each point independently."""
        long = None if self.long is None else transform(self.long)
        return replace(self, short=transform(self.short), long=long)

    def derive(self, **exprs: str) -> Series:
        """Add or replace columns using row-level SQL expressions."""
        return self.map(lambda df: derive(df, **exprs))

    def where(self, condition: str) -> Series:
        """Filter rows by ``condition``. Later windows see only the matching rows."""
        return self.map(lambda df: df.where(condition))

    def drop(self, *columns: str) -> Series:
        """Drop the named columns."""
        return self.map(lambda df: df.drop(*columns))

    def keep(self, *columns: str) -> Series:
        """Select only the key columns, the order columns and the named columns.

        The long part is staged between steps, which prevents Spark's automatic column pruning.
        """
        selected_cols = {*self.key, *self.order, *columns}
        return self.drop(*(name for name in self.columns if name not in selected_cols))

    def split_by(self, column: str) -> Series:
        """Append ``column`` to the key, splitting each series by its values without a shuffle."""
        return replace(self, key=(*self.key, column))

    def with_totals(self, **aggregates: str) -> Series:
        """Add per-key aggregate columns. Each must be a single call such as ``avg(volume)``."""
        over_clause = f"OVER (PARTITION BY {listed(self.key)})"
        short = derive(
            self.short, **{n: f"{expr} {over_clause}" for n, expr in aggregates.items()}
        )
        if self.long is None:
            return replace(self, short=short)
        sliced = self._staged_slices()
        totals = sliced.groupBy(*self.key).agg(*named(**aggregates))
        long = sliced.join(broadcast(stage(totals)), list(self.key))
        return replace(self, short=short, long=long, long_is_staged=True)

    def with_windows(self, *layers: Layer) -> Series:
        """Add window columns. Each layer can reference columns from earlier layers.

        :class:`RunningAggregate` columns must be in the first layer, and later layers of the same
        call may reference them on the current row only.
        """
        if any(
            isinstance(expr, RunningAggregate)
            for layer in layers[1:]
            for expr in layer.values()
        ):
            raise ValueError("running aggregates belong in the first layer")
        short = _apply_layers(self.short, layers, self._window(*self.key))
        long = None if self.long is None else self._windows_over_slices(layers)
        return replace(self, short=short, long=long, long_is_staged=False)

    def stage_long(self) -> Series:
        """Stage the long part for reuse. A subsequent window step would stage it anyway."""
        if self.long is None:
            return self
        return replace(self, long=self._staged_slices(), long_is_staged=True)

    @contextmanager
    def short_on_disk(self) -> Iterator[None]:
        """Persist the short part so that actions in the block share one read, shuffle and sort.

        The rows are stored on executor disks, like shuffle files, and are recomputed if lost.
        Unlike staging, this preserves partitioning and sort order for subsequent windows.
        """
        self.short.persist(StorageLevel.DISK_ONLY)
        try:
            # Materialise the cache eagerly, or concurrent actions would each compute it.
            self.short.count()
            yield
        finally:
            self.short.unpersist()

    def summarise(self, aggregate_fn: Step) -> DataFrame:
        """Apply an aggregation that groups by at least the key to both parts and union the results.

        The short part is already partitioned by the key and needs no further shuffle.
        """
        if self.long is None:
            return aggregate_fn(self.short)
        return aggregate_fn(self.short).unionByName(
            aggregate_fn(self.long.drop(_SLICE_COLUMN))
        )

    def to_frame(self) -> DataFrame:
        """Return all rows as a single DataFrame."""
        return self.summarise(lambda df: df)

    def _window(self, *partition_cols: str) -> str:
        return f"PARTITION BY {listed(partition_cols)} ORDER BY {listed(self.order)}"

    def _staged_slices(self) -> DataFrame:
        """Return the long part staged with stable slice IDs, so it is cheap to read repeatedly."""
        if self.long_is_staged:
            return self.long
        if _SLICE_COLUMN in self.long.columns:
            return stage(self.long)
        partitioned = self.long.repartitionByRange(self.slices, *self.key, *self.order)
        return stage(partitioned.withColumn(_SLICE_COLUMN, spark_partition_id()))

    def _windows_over_slices(self, layers: Sequence[Layer]) -> DataFrame:
        sliced = self._staged_slices()
        df = sliced.withColumn(_OVERLAP_COLUMN, lit(False))
        lookback, lookahead = _get_window_extent(layers)
        if lookback:
            df = df.unionByName(self._lent_rows(sliced, lookback, to_later_slices=True))
        if lookahead:
            df = df.unionByName(
                self._lent_rows(sliced, lookahead, to_later_slices=False)
            )
        df = df.repartitionById(self.slices, _SLICE_COLUMN)

        first_layer, *later_layers = layers
        running_aggs = {
            name: expr
            for name, expr in first_layer.items()
            if isinstance(expr, RunningAggregate)
        }
        if running_aggs:
            preceding_totals = self._totals_of_earlier_slices(sliced, running_aggs)
            df = df.join(
                broadcast(preceding_totals), [*self.key, _SLICE_COLUMN], "left"
            )
            local_aggs = {
                name: RunningAggregate(
                    agg.aggregate, f"IF({_OVERLAP_COLUMN}, NULL, {agg.value})"
                )
                for name, agg in running_aggs.items()
            }
            merge_layer = {
                name: _MERGE_TEMPLATES[agg.aggregate].format(
                    earlier=f"_earlier_{name}", own=name
                )
                for name, agg in running_aggs.items()
            }
            layers = [{**first_layer, **local_aggs}, merge_layer, *later_layers]
        df = _apply_layers(df, layers, self._window(*self.key, _SLICE_COLUMN))
        return df.where(f"NOT {_OVERLAP_COLUMN}").drop(
            _OVERLAP_COLUMN, *(f"_earlier_{n}" for n in running_aggs)
        )

    def _lent_rows(
        self, sliced: DataFrame, num_rows: int, *, to_later_slices: bool
    ) -> DataFrame:
        """Return copies of the ``num_rows`` rows adjacent to each slice, tagged with its slice ID.

        Only boundary rows can overlap. Within the set of boundary rows, a row is needed by exactly
        the slices that contain one of the next ``num_rows`` rows, however small some slices are.
        """
        boundary_order = [
            desc(name) if to_later_slices else asc(name) for name in self.order
        ]
        boundary_rows = top_n_per_group(
            sliced, [*self.key, _SLICE_COLUMN], boundary_order, num_rows, "_depth"
        )
        frame = f"1 FOLLOWING AND {num_rows} FOLLOWING"
        if not to_later_slices:
            frame = f"{num_rows} PRECEDING AND 1 PRECEDING"
        target_slices = f"collect_set({_SLICE_COLUMN}) OVER ({self._window(*self.key)} ROWS BETWEEN {frame})"
        return (
            derive(boundary_rows, _nearby=target_slices, **{_OVERLAP_COLUMN: "true"})
            .withColumn(
                _SLICE_COLUMN,
                F.expr(f"explode(array_remove(_nearby, {_SLICE_COLUMN}))"),
            )
            .drop("_depth", "_nearby")
        )

    def _totals_of_earlier_slices(
        self, sliced: DataFrame, running_aggs: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Return one row per key and slice with the aggregates over all preceding slices."""
        totals = sliced.groupBy(*self.key, _SLICE_COLUMN).agg(
            *named(
                **{
                    f"_earlier_{n}": f"{agg.aggregate}({agg.value})"
                    for n, agg in running_aggs.items()
                }
            )
        )
        over_clause = f"OVER (PARTITION BY {listed(self.key)} ORDER BY {_SLICE_COLUMN} {_PRECEDING_FRAME})"
        return derive(
            totals,
            **{
                f"_earlier_{n}": f"{agg.aggregate}(_earlier_{n}) {over_clause}"
                for n, agg in running_aggs.items()
            },
        )


def series_operator(operator: Callable) -> Callable:
    """Decorate a :class:`Series` operator to also accept a DataFrame, and return one in that case.

    Plain DataFrames are keyed by ticker and ordered by timestamp. Chain operators on a
    :class:`Series` to count and shuffle the rows once instead of once per operator.
    """

    @functools.wraps(operator)
    def wrapper(bars: Series | DataFrame, *args, **kwargs):
        if isinstance(bars, Series):
            return operator(bars, *args, **kwargs)
        result = operator(Series.of(bars), *args, **kwargs)
        return result.to_frame() if isinstance(result, Series) else result

    return wrapper


def _get_window_extent(layers: Sequence[Layer]) -> tuple[int, int]:
    """Return the total numbers of preceding and following rows that the layers depend on."""
    bounded_exprs = [
        [expr for expr in layer.values() if isinstance(expr, BoundedWindowExpr)]
        for layer in layers
    ]
    lookback = sum(
        max((expr.before for expr in layer), default=0) for layer in bounded_exprs
    )
    lookahead = sum(
        max((expr.after for expr in layer), default=0) for layer in bounded_exprs
    )
    return lookback, lookahead


def _apply_layers(
    df: DataFrame, layers: Sequence[Layer], window_spec: str
) -> DataFrame:
    def to_sql(expr: str | BoundedWindowExpr | RunningAggregate) -> str:
        if isinstance(expr, RunningAggregate):
            return f"{expr.aggregate}({expr.value}) OVER ({window_spec} {_CUMULATIVE_FRAME})"
        return (
            expr.sql.replace(WINDOW_SPEC_PLACEHOLDER, window_spec)
            if isinstance(expr, BoundedWindowExpr)
            else expr
        )

    for layer in layers:
        df = derive(df, **{name: to_sql(expr) for name, expr in layer.items()})
    return df
