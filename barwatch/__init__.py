"""Market bar analytics on Spark: ingest, clean, compute indicators and detect anomalies."""

import sys

from pyspark import cloudpickle

from barwatch.operators.anomalies import Thresholds, find_anomalies, score_bars
from barwatch.operators.cleaning import clean_bars, clean_series
from barwatch.operators.features import build_features
from barwatch.plans.series import Series

__all__ = [
    "Series",
    "Thresholds",
    "build_features",
    "clean_bars",
    "clean_series",
    "find_anomalies",
    "score_bars",
]

# Pickle the NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
