"""Outlier-robust volume caps, computed by iterating three-sigma clipping to convergence.

Each iteration removes the largest volumes, so the remainder is always a prefix of the sorted
volumes. One pass of cumulative sums gives the upper bound of every prefix. Adding larger volumes
never makes a smaller one an outlier, so clipping converges on the longest prefix whose maximum is
within its bound. Only the iteration count needs a sequential scan, and only over the outliers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barwatch import settings
from barwatch.functions.columns import derive, named
from barwatch.functions.numbers import double
from barwatch.functions.windows import RunningAggregate
from barwatch.operators.cleaning import CAP_SIGMAS
from barwatch.plans.ranking import first_per_group
from barwatch.plans.series import Series
from barwatch.plans.staging import stage


def compute_converged_volume_caps(
    bars: DataFrame, sigmas: float = CAP_SIGMAS
) -> DataFrame:
    """Compute each ticker's initial and final bounds, outlier count and iteration count.

    Only iterations that remove outliers are counted. ``bars`` must contain valid bars with their
    raw, uncapped volumes.
    """
    tail_stats = stage(_compute_tail_prefix_stats(bars, sigmas))
    caps = tail_stats.groupBy("ticker").agg(
        *named(
            bars="max(kept)",
            outliers="max(kept) - min(kept)",
            first_bound="max_by(bound, kept)",
            final_bound="min_by(bound, kept)",
            final_mean="min_by(mean, kept)",
        )
    )
    iteration_counts = _count_iterations(tail_stats.where("volume > settled"))
    return caps.join(iteration_counts, "ticker", "left").selectExpr(
        "ticker",
        "bars",
        "outliers",
        "int(coalesce(repetitions, 0)) AS rounds",
        "first_bound",
        "final_bound",
        "final_mean",
    )


def _compute_tail_prefix_stats(bars: DataFrame, sigmas: float) -> DataFrame:
    """Compute prefix statistics for each distinct volume at or above the largest inlier."""
    volume_counts = stage(
        bars.groupBy("ticker", "volume").agg(*named(copies="count(*)"))
    )
    # Shift by the minimum volume to avoid catastrophic cancellation in the sums of squares.
    shifted = "(double(volume) - least_volume)"
    variance = "try_divide(greatest(squares - total * total / kept, 0), kept - 1)"
    return (
        Series.of(volume_counts, order=["volume"])
        .with_totals(least_volume="min(double(volume))", bars="sum(copies)")
        .with_windows(
            {
                "kept": RunningAggregate("sum", "copies"),
                "total": RunningAggregate("sum", f"copies * {shifted}"),
                "squares": RunningAggregate("sum", f"copies * {shifted} * {shifted}"),
            },
            {"mean": "least_volume + total / kept", "deviation": f"sqrt({variance})"},
            {"bound": f"mean + {double(sigmas)} * deviation"},
        )
        .with_totals(settled="max(IF(deviation > 0 AND volume > bound, NULL, volume))")
        .where("volume >= settled")
        .keep("settled", "bars", "kept", "mean", "bound")
        .to_frame()
    )


def _count_iterations(outliers: DataFrame) -> DataFrame:
    """Count clipping iterations per ticker, scanning outliers largest first in bounded chunks."""
    chunk_rows = settings.get_slice_rows(outliers.sparkSession)
    chunks = stage(
        derive(outliers, chunk=f"(bars - kept) DIV {chunk_rows}")
        .groupBy("ticker", "chunk")
        .agg(
            *named(
                lowest="min(volume)",
                steps="sort_array(collect_list(struct(volume, bound)), false)",
            )
        )
    )
    scan_expr = """
        aggregate(steps, struct(bound, 0 AS repetitions), (at, step) ->
            IF(step.volume <= at.bound,
               struct(step.bound AS bound, at.repetitions + 1 AS repetitions),
               at))"""

    def scan_chunk(chunk: DataFrame) -> DataFrame:
        return stage(derive(chunk, walked=scan_expr).selectExpr("ticker", "walked.*"))

    state = history = scan_chunk(
        derive(chunks.where("chunk = 0"), bound="double('inf')")
    )
    while not (
        remaining := chunks.join(state, "ticker").where("lowest <= bound")
    ).isEmpty():
        state = scan_chunk(first_per_group(remaining, ["ticker"], ["chunk"]))
        history = history.unionByName(state)
    return history.groupBy("ticker").agg(*named(repetitions="sum(repetitions)"))
