"""Early-warning model for the probability of a price spike or volume shock within five bars."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from barwatch.functions.columns import derive, named
from barwatch.functions.numbers import double
from barwatch.functions.times import timestamp_literal
from barwatch.functions.windows import (
    ROW_NUMBER,
    RunningAggregate,
    lead,
    forward_rolling,
)
from barwatch.operators.anomalies import (
    PRICE_SPIKE,
    RULE_INPUT_COLUMNS,
    VOLUME_SHOCK,
    label_bars,
    score_bars,
)
from barwatch.operators.features import LONG_WINDOW
from barwatch.plans.series import Series, series_operator

HORIZON = 5


def _clamp(value: str, low: float, high: float) -> str:
    return f"least(greatest(coalesce({value}, 0), {low}), {high})"


def _log_ratio(numerator: str, denominator: str) -> str:
    return _clamp(f"ln(({numerator} + 1e-6) / ({denominator} + 1e-6))", -3, 3)


_INDICATORS = (
    "volatility_5d",
    "volatility_20d",
    "volume_ma_5",
    "volume_ma_20",
    "volume_ratio",
    "high_low_range",
)
_EVENT = f"({PRICE_SPIKE.reported} OR {VOLUME_SHOCK.reported})"
_RELATIVE_VOLUME = _clamp("volume_ratio", 0, LONG_WINDOW)
_BAND = "price_std_20 / close"
# Features are dimensionless, so one model works for all tickers, and have no look-ahead.
FEATURES = {
    "stretch": "coalesce(abs(z_score), 0)",
    "stretch_squared": "coalesce(z_score * z_score, 0)",
    "band_width": _log_ratio(_BAND, "volatility_20d"),
    "range_to_band": _log_ratio("high_low_range / 100", _BAND),
    "volatility_trend": _log_ratio("volatility_5d", "volatility_20d"),
    "volume_level": f"log1p({_RELATIVE_VOLUME})",
    "volume_trend": _clamp("try_divide(volume_ma_5, volume_ma_20)", 0, 4),
    "volume_unrest": "ln((volume_swings + 1) / (bars_so_far + 3))",
    "event_rate": "ln((events_so_far + 1) / (bars_so_far + 100))",
    # The anomaly rules cannot fire before their rolling windows are full.
    "armed_share": _clamp(
        f"(bars_so_far - {LONG_WINDOW - HORIZON - 1}) / {HORIZON}", 0, 1
    ),
}


@series_operator
def risk_examples(featured: Series) -> DataFrame:
    """Build each bar's features, ``label`` (null near the series end) and its ``known_at`` time."""
    labelled = score_bars(featured.keep(*RULE_INPUT_COLUMNS, *_INDICATORS)).map(
        label_bars
    )
    examples = labelled.with_windows(
        {
            "bars_so_far": ROW_NUMBER,
            "events_so_far": RunningAggregate("sum", f"int({_EVENT})"),
            "volume_swings": RunningAggregate("sum", f"abs({_RELATIVE_VOLUME} - 1)"),
            "label": forward_rolling("max", _EVENT, HORIZON),
            "known_at": lead("timestamp", HORIZON),
        },
        FEATURES,
    )
    return examples.keep(*FEATURES, "label", "known_at").to_frame()


def fit_risk_model(examples: DataFrame, cutoff: datetime) -> PipelineModel:
    """Fit a logistic regression on the examples whose label is known before ``cutoff``.

    Falls back to a smoothed base rate if the training data does not contain both classes.
    """
    training = derive(
        examples.where(f"known_at < {timestamp_literal(cutoff)}"),
        outcome="double(label)",
    )
    n_rows, n_events = training.selectExpr("count(*)", "count_if(label)").first()
    if n_events in (0, n_rows):
        rate = double((n_events + 1) / (n_rows + 2))
        return PipelineModel(
            [SQLTransformer(statement=f"SELECT *, {rate} AS risk FROM __THIS__")]
        )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(labelCol="outcome", regParam=1e-4, tol=1e-5)
    return Pipeline(stages=[assembler, regression]).fit(training)


def apply_risk_model(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each example's predicted ``risk``, between 0 and 1, along with its label."""
    scored = model.transform(examples)
    if "risk" not in scored.columns:
        scored = scored.withColumn("risk", vector_to_array("probability")[1])
    return scored.select("ticker", "timestamp", "label", "risk")


def risk_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with calibration metrics and the ROC AUC for the labelled examples."""
    labelled = derive(predictions.where("label IS NOT NULL"), outcome="double(label)")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="outcome"
    )
    auc = double(evaluator.evaluate(labelled))
    return labelled.agg(
        *named(
            labelled_rows="count(*)",
            event_share="avg(outcome)",
            mean_risk="avg(risk)",
            area_under_roc=f"IF(min(outcome) < max(outcome), {auc}, NULL)",
        )
    )
