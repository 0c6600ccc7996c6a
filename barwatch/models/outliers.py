"""Per-ticker multivariate outlier detection on bar return, volume and range."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame

from barwatch.functions.columns import derive, named
from barwatch.functions.numbers import double
from barwatch.plans.skew import join_lookup

MEASURES = ("daily_return", "volume_ratio", "high_low_range")
MIN_BARS = 30
MAX_DISTANCE = 4.0

_MIN_DETERMINANT = 1e-6
_DEVIATIONS = [f"sqrt(covariance[{i}][{i}])" for i in range(len(MEASURES))]
_CORRELATIONS = {
    f"r{i}{j}": f"try_divide(covariance[{i}][{j}], {_DEVIATIONS[i]} * {_DEVIATIONS[j]})"
    for i, j in combinations(range(len(MEASURES)), 2)
}
_DETERMINANT = "(1 + 2 * r01 * r02 * r12 - r01 * r01 - r02 * r02 - r12 * r12)"
# The quadratic form of the inverse correlation matrix, expanded using cofactors.
_SQUARED_DISTANCE = f"""
    ((1 - r12 * r12) * z0 * z0 + (1 - r02 * r02) * z1 * z1 + (1 - r01 * r01) * z2 * z2
     + 2 * (r02 * r12 - r01) * z0 * z1
     + 2 * (r01 * r12 - r02) * z0 * z2
     + 2 * (r01 * r02 - r12) * z1 * z2) / {_DETERMINANT}"""


def fit_outlier_model(featured: DataFrame, min_bars: int = MIN_BARS) -> DataFrame:
    """Fit each ticker's ``mean`` vector and sample ``covariance`` matrix of the three measures.

    Tickers with too few bars, a constant measure or nearly collinear measures are excluded.
    """
    cov_rows = (
        f"array({', '.join(f'covar_samp({a}, {b})' for b in MEASURES)})"
        for a in MEASURES
    )
    moments = featured.groupBy("ticker").agg(
        *named(
            bars="count(*)",
            mean=f"array({', '.join(f'avg({name})' for name in MEASURES)})",
            covariance=f"array({', '.join(cov_rows)})",
            all_vary=" AND ".join(f"min({name}) < max({name})" for name in MEASURES),
        )
    )
    is_valid = f"bars >= {min_bars} AND all_vary AND {_DETERMINANT} >= {double(_MIN_DETERMINANT)}"
    return (
        derive(moments, **_CORRELATIONS)
        .where(is_valid)
        .drop("all_vary", *_CORRELATIONS)
    )


def find_outliers(
    bars: DataFrame, model: DataFrame, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Return bars whose Mahalanobis ``distance`` from the ticker mean exceeds ``max_distance``."""
    z_scores = {
        f"z{i}": f"({name} - mean[{i}]) / {_DEVIATIONS[i]}"
        for i, name in enumerate(MEASURES)
    }
    joined = join_lookup(
        bars, derive(model.drop("bars"), **_CORRELATIONS), ["ticker"], width=3
    )
    scored = derive(
        derive(joined, **z_scores), distance=f"sqrt(abs({_SQUARED_DISTANCE}))"
    )
    return scored.where(f"distance > {double(max_distance)}").select(
        *bars.columns, "distance"
    )
