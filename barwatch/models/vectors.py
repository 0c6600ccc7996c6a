"""L2-normalised vectors of each ticker's daily returns, with one dimension per date."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from barwatch.functions.columns import named
from barwatch.operators.market import select_non_null_returns
from barwatch.plans.ranking import add_global_row_number
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import stage

MIN_RETURN_DAYS = 60
# Maximum number of elements (32 MB) in a matrix that is sent to every task or summed across tasks.
MAX_MATRIX_CELLS = 4_000_000

_BLOCK_ROWS = 1024


@dataclass(frozen=True)
class ReturnVectors:
    """Sparse unit vectors of daily returns, with missing returns treated as 0.

    Attributes:
        rows: each ``ticker``, its 0-based indices in ``days``, and the corresponding ``values``.
        calendar: lookup table from ``day`` index to ``bar_date``.
    """

    rows: DataFrame
    calendar: DataFrame
    count: int
    dimensions: int

    @classmethod
    def of(cls, daily: DataFrame, min_days: int = MIN_RETURN_DAYS) -> ReturnVectors:
        """Build vectors for the tickers with at least ``min_days`` returns and a non-zero norm."""
        returns = stage(select_non_null_returns(daily))
        dates = add_global_row_number(
            returns.select("bar_date").distinct(), ["bar_date"], "day_no"
        )
        calendar = dates.selectExpr("bar_date", "int(day_no - 1) AS day")
        rows = stage(
            join_lookup(returns, calendar, ["bar_date"])
            .groupBy("ticker")
            .agg(
                *named(
                    history="sort_array(collect_list(struct(day, day_return)))",
                    length="sqrt(sum(day_return * day_return))",
                )
            )
            .where(f"size(history) >= {min_days} AND length > 0")
            .selectExpr(
                "ticker",
                "history.day AS days",
                "transform(history.day_return, value -> value / length) AS values",
            )
        )
        return cls(rows, calendar, rows.count(), calendar.count())

    def draw(self, size: int, seed: int) -> pa.Table:
        """Return a deterministic sample of ``size`` rows."""
        return (
            self.rows.orderBy(xxhash64(lit(seed), "ticker"), "ticker")
            .limit(size)
            .toArrow()
        )

    def sum_over_blocks(
        self, block_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum ``block_fn(block)``, a matrix of fixed shape, over all dense blocks of vectors."""
        dimensions = self.dimensions

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                block_fn(block) for _, block in iter_dense_blocks(batches, dimensions)
            )
            if isinstance(total, np.ndarray):
                yield pa.record_batch(
                    {"line": np.arange(len(total)), "cells": list(total)}
                )

        matrix_rows = (
            self.rows.mapInArrow(sum_partition, "line bigint, cells array<double>")
            .groupBy("line")
            .agg(
                vector_to_array(Summarizer.sum(array_to_vector("cells"))).alias("cells")
            )
            .toArrow()
            .sort_by("line")
        )
        return np.stack(matrix_rows["cells"].to_numpy())


def to_dense(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Convert sparse :class:`ReturnVectors` rows to a dense matrix."""
    days, values = (
        pa.table(rows)[name].combine_chunks() for name in ("days", "values")
    )
    row_idx = np.repeat(np.arange(len(rows)), days.value_lengths().to_numpy())
    matrix = np.zeros((len(rows), dimensions))
    matrix[row_idx, days.flatten().to_numpy()] = values.flatten().to_numpy()
    return matrix


def iter_dense_blocks(
    batches: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield a partition's rows in blocks of bounded size, each with its dense matrix."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            rows = batch.slice(start, _BLOCK_ROWS)
            yield rows, to_dense(rows, dimensions)
