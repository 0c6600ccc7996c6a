"""Minimum covariance determinant (MCD) estimates for many cohorts at once, using DataFrames.

Implements FAST-MCD (Rousseeuw and Van Driessen, 1999) with two deterministic initial estimates. A
concentration step computes the mean and covariance of the half of a cohort nearest to the previous
estimate, and repeats while the determinant decreases. Every covariance is regularised by adding the
identity matrix (after Boudt et al., 2020), since a mostly zero feature would make it singular.

Each step is one aggregation with map-side combining: rows are summed into narrow distance buckets,
which are selected in order of increasing distance. No task has to hold or sort a cohort's rows.
"""

from __future__ import annotations

import functools
import math
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from barwatch.functions.columns import derive, derive_once, named
from barwatch.llm.frames import expand_struct
from barwatch.plans.ranking import first_per_group
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import row_count, stage

_SUPPORT_FRACTION = 0.5
_REWEIGHTING_LEVEL = 0.975
_SHELLS_PER_DOUBLING = 8
# Stop iterating when the determinant decreases by less than 1%.
_LOG_DETERMINANT_TOLERANCE = 0.01


def fit_estimates(samples: DataFrame, dimensions: int) -> DataFrame:
    """Fit a reweighted MCD estimate per ``cohort`` on the feature columns ``x0``, ``x1``, ...

    Returns ``cohort``, ``centre``, ``precision`` (row-major inverse covariance) and ``log_det``.
    """
    active = stage(_initial_estimates(samples, dimensions))
    history = []
    while not history or row_count(active):
        updated = _run_concentration_step(samples, active, dimensions)
        active = stage(
            updated.where(f"log_det < before - {_LOG_DETERMINANT_TOLERANCE}")
        )
        history.append(active)
    candidates = functools.reduce(DataFrame.unionByName, history)
    best = first_per_group(candidates, ["cohort"], [F.round("log_det", 9), "start"])
    cutoff = chi_square_quantile(_REWEIGHTING_LEVEL, dimensions)
    inliers = with_squared_distance(samples, best, dimensions).where(
        f"squared_distance <= {cutoff}"
    )
    sums = inliers.groupBy("cohort").agg(*named(**_moment_aggregates(dimensions)))
    return stage(
        _estimate_from_moments(
            sums, dimensions, _consistency_factor(_REWEIGHTING_LEVEL, dimensions)
        )
    )


def with_squared_distance(
    df: DataFrame, estimates: DataFrame, dimensions: int
) -> DataFrame:
    """Add each row's squared Mahalanobis distance, using the estimate for its ``cohort`` if any."""
    deviations = ", ".join(f"x{i} - centre[{i}]" for i in range(dimensions))
    term = f"entry * gaps[int(at DIV {dimensions})] * gaps[at % {dimensions}]"
    total = f"aggregate(transform(precision, (entry, at) -> {term}), 0D, (sum, term) -> sum + term)"
    joined = join_lookup(df, estimates, ["cohort"], "left", width=dimensions)
    return derive(
        derive_once(joined, "gaps", f"array({deviations})"), squared_distance=total
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile at ``probability`` for ``dof`` degrees of freedom."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the power series of the incomplete gamma function."""
    powers = (dof / 2 + k for k in range(int(value) + 50))
    return sum(
        math.exp(a * math.log(value / 2) - value / 2 - math.lgamma(a + 1))
        for a in powers
    )


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the covariance correction for a normal sample trimmed to its central ``fraction``."""
    return fraction / _chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )


def _dimension_pairs(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def _moment_aggregates(dimensions: int) -> dict[str, str]:
    first_moments = {f"s{i}": f"sum(x{i})" for i in range(dimensions)}
    second_moments = {
        f"s{i}_{j}": f"sum(x{i} * x{j})" for i, j in _dimension_pairs(dimensions)
    }
    return {"n": "count(*)", **first_moments, **second_moments}


def _initial_estimates(samples: DataFrame, dimensions: int) -> DataFrame:
    """Build two estimates per cohort: medians with identity covariance, and the classical one."""
    # Rounding bounds the number of distinct values that an exact median keeps in memory.
    medians = ", ".join(f"median(rint(x{i} * 10) / 10)" for i in range(dimensions))
    sums = samples.groupBy("cohort").agg(
        *named(**_moment_aggregates(dimensions), middle=f"array({medians})")
    )
    estimates = derive(
        _estimate_from_moments(sums, dimensions, 1.0),
        start="explode(array('median', 'mean'))",
    )
    identity = f"transform(precision, (entry, at) -> double(at % {dimensions + 1} = 0))"
    return derive(
        estimates,
        centre="IF(start = 'median', middle, centre)",
        precision=f"IF(start = 'median', {identity}, precision)",
    ).drop("middle")


def _run_concentration_step(
    samples: DataFrame, estimates: DataFrame, dimensions: int
) -> DataFrame:
    """Run one concentration step. The ``before`` column holds the previous log determinant."""
    prev_log_det = "log_det" if "before" in estimates.columns else "double('inf')"
    distances = with_squared_distance(samples, estimates, dimensions).where(
        "start IS NOT NULL"
    )
    bucket = f"floor({_SHELLS_PER_DOUBLING} * log2(squared_distance + 0.01))"
    moments = _moment_aggregates(dimensions)
    buckets = distances.groupBy(
        "cohort", "start", *named(before=prev_log_det, shell=bucket)
    ).agg(*named(**moments))
    n_support = f"{_SUPPORT_FRACTION}D * (sum(n) OVER (PARTITION BY cohort, start) + 1)"
    n_closer = "sum(n) OVER (PARTITION BY cohort, start ORDER BY shell) - n"
    support = derive(
        buckets, share=f"least(1, ({n_support} - ({n_closer})) / n)"
    ).where("share > 0")
    sums = support.groupBy("cohort", "start", "before").agg(
        *named(**{name: f"sum(share * {name})" for name in moments})
    )
    return _estimate_from_moments(
        sums, dimensions, _consistency_factor(_SUPPORT_FRACTION, dimensions)
    )


def _estimate_from_moments(sums: DataFrame, size: int, correction: float) -> DataFrame:
    """Compute the centre, inverse covariance and covariance log determinant from moment sums."""
    centre = ", ".join(f"s{i} / n" for i in range(size))
    covariance = ", ".join(
        f"{correction}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n + {int(i == j)}"
        for i, j in product(range(size), repeat=2)
    )
    # In-place Gauss-Jordan inversion. A positive definite matrix needs no pivoting.
    row = f"int(at DIV {size})"
    column = f"at % {size}"
    pivot = f"m.precision[k * {size + 1}]"
    col_entry = f"m.precision[{row} * {size} + k]"
    row_entry = f"m.precision[k * {size} + {column}]"
    eliminated = f"""transform(m.precision, (entry, at) -> CASE
        WHEN {row} = k THEN IF({column} = k, 1, entry) / {pivot}
        WHEN {column} = k THEN -entry / {pivot}
        ELSE entry - {col_entry} * {row_entry} / {pivot} END)"""
    inverted = f"""aggregate(
        sequence(0, {size - 1}),
        named_struct('precision', array({covariance}), 'log_det', 0D),
        (m, k) -> named_struct('precision', {eliminated}, 'log_det', m.log_det + ln({pivot})))"""
    estimate = expand_struct(derive(sums, centre=f"array({centre})"), expr(inverted))
    return estimate.drop(*_moment_aggregates(size))
