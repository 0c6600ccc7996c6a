"""Jobs that train each model, save it and score with the saved model."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from barwatch.functions.times import timestamp_literal
from barwatch.models import alert_risk, forecast, outliers, segments
from barwatch.models.factor import fit_market_factor
from barwatch.models.regimes import fit_regimes
from barwatch.models.vectors import ReturnVectors
from barwatch.operators.anomalies import RULE_INPUT_COLUMNS, label_bars, score_bars
from barwatch.plans.series import Series, series_operator
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import stage
from barwatch.schemas import BAR_KEY
from barwatch.sinks.files import write_parquet

log = logging.getLogger(__name__)


def _get_holdout_set(examples: DataFrame, cutoff: datetime) -> DataFrame:
    return examples.where(f"timestamp >= {timestamp_literal(cutoff)}")


def _report_metrics(metrics: DataFrame, out_dir: str, name: str) -> None:
    log.info(
        "%s: %s",
        name,
        write_parquet(metrics, f"{out_dir}/{name}.parquet").first().asDict(),
    )


@series_operator
def train_volatility_forecast(
    featured: Series, cutoff: datetime, out_dir: str
) -> DataFrame:
    """Train on data available before ``cutoff``, then forecast and evaluate on the holdout set."""
    examples = stage(forecast.forecast_examples(featured))
    model = forecast.fit_forecast(examples, cutoff)
    model = write_parquet(model, f"{out_dir}/forecast_model.parquet")
    forecasts = forecast.apply_forecast(_get_holdout_set(examples, cutoff), model)
    _report_metrics(forecast.forecast_errors(forecasts), out_dir, "forecast_errors")
    return forecasts


@series_operator
def train_alert_risk(featured: Series, cutoff: datetime, out_dir: str) -> DataFrame:
    """Train on data available before ``cutoff``, then score and evaluate on the holdout set."""
    examples = stage(alert_risk.risk_examples(featured))
    path = f"{out_dir}/risk_model"
    alert_risk.fit_risk_model(examples, cutoff).write().overwrite().save(path)
    model = PipelineModel.load(path)
    predictions = stage(
        alert_risk.apply_risk_model(_get_holdout_set(examples, cutoff), model)
    )
    _report_metrics(alert_risk.risk_quality(predictions), out_dir, "risk_quality")
    return predictions


@series_operator
def train_segments(featured: Series, out_dir: str) -> DataFrame:
    """Cluster tickers, save the scaling parameters and centroids, and return the assignments."""
    model = segments.fit_segments(featured.summarise(segments.ticker_traits))
    write_parquet(model.scaling, f"{out_dir}/segment_scaling.parquet")
    write_parquet(model.centres, f"{out_dir}/segment_centres.parquet")
    return model.members


@series_operator
def train_outliers(featured: Series, out_dir: str) -> DataFrame:
    """Fit and save per-ticker outlier models; return outlier bars with their alert type, if any."""
    labelled = score_bars(featured.keep(*RULE_INPUT_COLUMNS, *outliers.MEASURES)).map(
        label_bars
    )
    bars = stage(labelled.keep(*outliers.MEASURES, "anomaly_type").to_frame())
    model = write_parquet(
        outliers.fit_outlier_model(bars), f"{out_dir}/usual_mix.parquet"
    )
    outlier_bars = outliers.find_outliers(bars, model)
    return outlier_bars.select(*BAR_KEY, *outliers.MEASURES, "distance", "anomaly_type")


def train_market_factor(daily_returns: DataFrame, out_dir: str) -> DataFrame:
    """Fit the market factor, save its daily values and return each ticker's factor loading."""
    factor = fit_market_factor(ReturnVectors.of(daily_returns))
    write_parquet(factor.values, f"{out_dir}/market_factor.parquet")
    return factor.loadings


@series_operator
def train_regimes(labelled: Series, out_dir: str) -> DataFrame:
    """Fit and save per-ticker regime models; return each bar with its regime and alert type."""
    regimes = fit_regimes(labelled, carry=["anomaly_type"])
    parameters = write_parquet(
        regimes.parameters, f"{out_dir}/regime_parameters.parquet"
    )
    return join_lookup(regimes.labels, parameters, ["ticker"]).selectExpr(
        *regimes.labels.drop("anomaly_type").columns,
        "IF(regime = 'calm', calm_volatility, turbulent_volatility) AS regime_volatility",
        "anomaly_type",
    )
