"""Model-based queries: forecasts, alert risk, segments, factors, peers and regimes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch.jobs import training
from barwatch.models.peers import find_similar_tickers
from barwatch.models.vectors import ReturnVectors
from barwatch.queries import inputs


def volatility_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast volatility over the next five bars throughout the holdout period."""
    return training.train_volatility_forecast(
        inputs.featured(spark, data_dir),
        inputs.TRAINING_CUTOFF,
        inputs.target(spark, out_dir),
    )


def alert_risk_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the risk of a spike or shock after each bar in the holdout period."""
    return training.train_alert_risk(
        inputs.featured(spark, data_dir),
        inputs.TRAINING_CUTOFF,
        inputs.target(spark, out_dir),
    )


def ticker_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster tickers by volatility, range, drift and liquidity."""
    return training.train_segments(
        inputs.featured(spark, data_dir), inputs.target(spark, out_dir)
    )


def multivariate_outliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect each ticker's multivariate outliers in return, volume and range."""
    return training.train_outliers(
        inputs.featured(spark, data_dir), inputs.target(spark, out_dir)
    )


def market_factor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each ticker's exposure to the dominant common factor in daily returns."""
    daily_bars = inputs.daily(spark, data_dir)
    return training.train_market_factor(daily_bars, inputs.target(spark, out_dir))


def approx_similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five approximate nearest neighbours market-wide, by daily returns."""
    return find_similar_tickers(ReturnVectors.of(inputs.daily(spark, data_dir)))


def volatility_regimes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each clean bar as calm or turbulent, with its regime's volatility and any alert."""
    labelled_bars = inputs.load_labelled_clean_bars(spark, data_dir)
    return training.train_regimes(labelled_bars, inputs.target(spark, out_dir))
