"""Queries for data quality issues that remain after cleaning and distort or suppress alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch.operators import diagnostics
from barwatch.queries import inputs
from barwatch.sources.tables import read_table


def ticker_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each misspelt ticker in the raw feed to its likely canonical ticker."""
    return diagnostics.find_ticker_aliases(read_table(spark, data_dir, "raw_bars"))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean bars whose open or close lies outside their high-low range."""
    return diagnostics.find_range_violations(inputs.clean(spark, data_dir).to_frame())


def trading_halts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's trading halts and the return when trading resumed."""
    return diagnostics.trading_halts(inputs.clean(spark, data_dir))


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer splits and dividends from adjusted closes; alert rules treat them as price moves."""
    return diagnostics.corporate_actions(inputs.clean(spark, data_dir))


def feature_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean bars excluded from anomaly detection, by ticker and reason."""
    return diagnostics.feature_dropouts(inputs.clean(spark, data_dir))
