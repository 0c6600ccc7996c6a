"""Linear regression forecast of the next five bars' volatility from current indicators."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame

from barwatch.functions.columns import named
from barwatch.functions.numbers import double
from barwatch.functions.times import timestamp_literal
from barwatch.functions.windows import lead
from barwatch.operators.features import SHORT_WINDOW
from barwatch.plans.series import Series, series_operator

INPUTS = ("volatility_5d", "volatility_20d", "high_low_range", "volume_ratio")

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12


@series_operator
def forecast_examples(featured: Series) -> DataFrame:
    """Return each bar's features, labelled with the ``actual`` volatility five bars ahead.

    ``known_at`` is the time at which the label becomes available.
    """
    label_exprs = {
        "actual": lead("volatility_5d", SHORT_WINDOW),
        "known_at": lead("timestamp", SHORT_WINDOW),
    }
    return featured.keep(*INPUTS).with_windows(label_exprs).to_frame()


def fit_forecast(examples: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit ordinary least squares on the examples whose label is known before ``cutoff``.

    The covariances are computed in a single aggregation. The model is one row with the intercept
    and a weight per feature, all of which are null if there is no unique solution.
    """
    columns = (*INPUTS, "actual")
    covariance_sql = ", ".join(f"covar_pop({a}, {b})" for a in INPUTS for b in columns)
    moments = (
        examples.where(f"known_at < {timestamp_literal(cutoff)}")
        .agg(
            *named(
                rows="count(*)",
                all_vary=" AND ".join(f"min({name}) < max({name})" for name in INPUTS),
                means=f"array({', '.join(f'avg({name})' for name in columns)})",
                covariances=f"array({covariance_sql})",
            )
        )
        .first()
    )
    coefficients = dict.fromkeys(("intercept", *INPUTS), "double(NULL)")
    if moments.all_vary:
        covariance = np.reshape(moments.covariances, (len(INPUTS), len(columns)))
        stddevs = np.sqrt(covariance.diagonal())
        correlation = covariance[:, :-1] / np.outer(stddevs, stddevs)
        if np.linalg.eigvalsh(correlation)[0] > _COLLINEARITY_TOLERANCE:
            weights = (
                np.linalg.solve(correlation, covariance[:, -1] / stddevs) / stddevs
            )
            intercept = moments.means[-1] - weights @ moments.means[:-1]
            coefficients = dict(
                zip(coefficients, map(double, (intercept, *weights)), strict=True)
            )
    single_row_df = examples.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(
        *named(training_rows=f"{moments.rows}L", **coefficients)
    )


def apply_forecast(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return the model's ``forecast`` and the ``actual`` value for each example."""
    coefficients = model.first()
    forecast_expr = "double(NULL)"
    if coefficients.intercept is not None:
        weighted_terms = (f"{double(coefficients[name])} * {name}" for name in INPUTS)
        forecast_expr = " + ".join((double(coefficients.intercept), *weighted_terms))
    return examples.selectExpr(
        "ticker", "timestamp", f"{forecast_expr} AS forecast", "actual"
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row of error metrics over the forecasts with a known ``actual`` value."""
    return forecasts.where("actual IS NOT NULL").agg(
        *named(
            scored_rows="count(*)",
            mean_absolute_error="avg(abs(forecast - actual))",
            root_mean_squared_error="sqrt(avg(pow(forecast - actual, 2)))",
            r_squared="1 - try_divide(avg(pow(forecast - actual, 2)), var_pop(actual))",
        )
    )
