"""Histograms and kernel density estimates of pooled measures.

Pass a column name for one measure, or a mapping of names to SQL expressions for several. The input
is scanned twice, for the range and for the counts, so pass a stored or staged table. Charts of the
same measures can reuse the first scan; see :func:`compute_measure_stats`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barwatch.functions.columns import derive, named, quoted
from barwatch.functions.numbers import double, finite_or_null
from barwatch.plans.staging import stage

BINS = 50
CURVE_POINTS = 200
VWAP_PREMIUM = {"vwap_premium": "vwap_premium"}
RETURN_PCT = {"return_pct": "100 * daily_return"}

Measures = str | Mapping[str, str]

_LEAST_DENSITY = 1e-12
# Kernel cutoff radius, in bandwidths. The total contribution of all values beyond it is less than
# the rounding error of the smallest reported density.
_KERNEL_REACH = (
    f"sqrt(2 * greatest(-ln({double(_LEAST_DENSITY * 2**-53)}) - ln(bandwidth), 0))"
)


def _unpivot_measures(df: DataFrame, measures: Measures) -> DataFrame:
    exprs = {measures: quoted(measures)} if isinstance(measures, str) else measures
    wide_df = df.select(
        *named(
            **{name: finite_or_null(f"double({expr})") for name, expr in exprs.items()}
        )
    )
    return wide_df.unpivot([], None, "measure", "value").where("value IS NOT NULL")


def _grid_point_expr(step: str, steps: int) -> str:
    """Return a SQL expression for a point on a uniform grid from ``low`` to exactly ``high``."""
    return f"IF({step} = {steps}, high, low + ({step}) * ((high - low) / {steps}))"


def _sum_per_step(
    rows: DataFrame, grids: DataFrame, step: str, steps: int
) -> DataFrame:
    """Sum ``amount`` by measure and grid step, filling empty steps with 0."""
    group_cols = [*grids.columns, step]
    zeros = grids.selectExpr(
        "*", f"explode(sequence(1, {steps})) AS {step}", "0 AS amount"
    )
    zero_filled = rows.select(*group_cols, "amount").unionByName(zeros)
    return zero_filled.groupBy(*group_cols).agg(*named(amount="sum(amount)"))


def compute_measure_stats(df: DataFrame, measures: Measures) -> DataFrame:
    """Compute each measure's range, count and kernel bandwidth, staged for reuse as ``shapes``."""
    by_measure = _unpivot_measures(df, measures).groupBy("measure")
    shapes = by_measure.agg(
        *named(
            low="min(value)",
            high="max(value)",
            n="count(*)",
            bandwidth="stddev_samp(value) * pow(count(*), -0.2D)",
        )
    )
    return stage(shapes)


def compute_histogram(
    df: DataFrame, measures: Measures, bins: int = BINS, shapes: DataFrame | None = None
) -> DataFrame:
    """Count values in equal-width bins from minimum to maximum, including empty bins.

    Each bin includes its lower edge, and the last bin also includes its upper edge. A constant
    measure gets a range of width 1 centred on its value.
    """
    values = _unpivot_measures(df, measures)
    shapes = compute_measure_stats(df, measures) if shapes is None else shapes
    margin = "IF(low = high, 0.5D, 0D)"
    ranges = shapes.select(
        "measure", *named(low=f"low - {margin}", high=f"high + {margin}")
    )
    binned = derive(
        values.join(broadcast(ranges), "measure"),
        guess=f"int(least(width_bucket(value, low, high, {bins}), {bins}))",
    )
    # Floating-point division can put a value in the wrong bin; correct it using the reported edges.
    corrected_bin_expr = f"""guess - int(value < {_grid_point_expr("guess - 1", bins)})
                        + int(guess < {bins} AND value >= {_grid_point_expr("guess", bins)})"""
    counts = _sum_per_step(
        derive(binned, bin_no=corrected_bin_expr, amount="1L"), ranges, "bin_no", bins
    )
    return counts.selectExpr(
        "measure",
        "bin_no",
        f"{_grid_point_expr('bin_no - 1', bins)} AS bin_low",
        f"{_grid_point_expr('bin_no', bins)} AS bin_high",
        "amount AS bars",
    )


def estimate_kernel_density(
    df: DataFrame,
    measures: Measures,
    points: int = CURVE_POINTS,
    bins: int = BINS,
    shapes: DataFrame | None = None,
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth, as densities and scaled to histogram counts.

    Each value contributes only to grid points within the kernel cutoff, which narrows as the sample
    grows. Measures with fewer than two distinct values are omitted.
    """
    values = _unpivot_measures(df, measures)
    shapes = (compute_measure_stats(df, measures) if shapes is None else shapes).where(
        "low < high"
    )
    x = _grid_point_expr("point_no - 1", points - 1)
    value_point_pairs = derive(
        values.join(broadcast(shapes), "measure"),
        at=f"1 + (value - low) / (high - low) * {points - 1}",
        reach=f"{_KERNEL_REACH} * bandwidth / (high - low) * {points - 1}",
    ).selectExpr(
        "*",
        f"""explode(sequence(int(greatest(floor(at - reach), 1)),
                             int(least(ceil(at + reach), {points})))) AS point_no""",
    )
    weighted = derive(
        value_point_pairs, amount=f"exp(-pow(({x} - value) / bandwidth, 2) / 2)"
    )
    curve = derive(
        _sum_per_step(weighted, shapes, "point_no", points),
        estimate="amount / (n * bandwidth * sqrt(2 * pi()))",
    )
    curve = derive(
        curve, x=x, density=f"IF(estimate >= {double(_LEAST_DENSITY)}, estimate, 0D)"
    )
    scaled = derive(curve, scaled_count=f"density * n * (high - low) / {bins}")
    return scaled.select("measure", "point_no", "x", "density", "scaled_count")
