"""Three anomaly detection rules, prioritised to raise at most one alert per bar."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.functions.columns import derive, quoted
from barwatch.functions.numbers import double, exceeds, snap_to_zero
from barwatch.functions.windows import rolling_deviation, rolling_mean
from barwatch.operators.features import (
    BAR_LEVEL_INDICATORS,
    LONG_WINDOW,
    VWAP_TOTAL_COLUMNS,
    add_indicators,
    bar_level_indicators,
    mark_featured,
)
from barwatch.plans.ranking import add_global_row_number
from barwatch.plans.series import Layer, Series, series_operator
from barwatch.schemas import ALERTS, CLEAN_BARS


@dataclass(frozen=True)
class Thresholds:
    """The score above which each rule fires.

    The 20-bar window includes the current bar, so a z-score cannot exceed 4.25 and a volume ratio
    cannot exceed 20. Higher thresholds effectively disable the rule.
    """

    price_zscore: float = 3.0
    volume_ratio: float = 5.0
    vwap_divergence: float = 2.0

    def as_formulas(self) -> dict[str, str]:
        """Return each threshold as a SQL literal, keyed by field name."""
        return {name: double(value) for name, value in asdict(self).items()}


@dataclass(frozen=True)
class Rule:
    """An anomaly rule: alert type, priority, score expression and :class:`Thresholds` field."""

    anomaly_type: str
    priority: str
    score: str
    threshold: str

    @property
    def counter(self) -> str:
        """Name of this rule's alert count column, such as ``price_spikes``."""
        return self.anomaly_type.lower().replace(" ", "_") + "s"

    @property
    def reported(self) -> str:
        """Null-safe SQL predicate matching bars labelled with this rule's anomaly type."""
        return f"(anomaly_type <=> '{self.anomaly_type}')"

    def fires(self, thresholds: Mapping[str, str]) -> str:
        """Return a SQL predicate for the score exceeding this rule's entry in ``thresholds``."""
        return exceeds(self.score, thresholds[self.threshold])


PRICE_SPIKE = Rule("Price Spike", "HIGH", "abs(z_score)", "price_zscore")
VOLUME_SHOCK = Rule("Volume Shock", "MEDIUM", "detector_volume_ratio", "volume_ratio")
VWAP_DIVERGENCE = Rule("VWAP Divergence", "LOW", "abs(vwap_premium)", "vwap_divergence")
# In precedence order: a bar is reported under the first rule that fires, regardless of severity.
RULES = (PRICE_SPIKE, VOLUME_SHOCK, VWAP_DIVERGENCE)

DEFAULT_THRESHOLDS = Thresholds()
RULE_INPUT_COLUMNS = ("close", "volume", "vwap_premium")
ALERT_SUMMARY_COLUMNS = (
    "ticker",
    "timestamp",
    "close",
    "anomaly_type",
    "severity",
    "priority",
)


def build_zscore_layers(
    price_col: str, mean_col: str, std_col: str, score_col: str
) -> tuple[Layer, Layer]:
    """Build window layers for a price column's 20-bar mean, standard deviation and z-score."""
    return (
        {
            mean_col: rolling_mean(price_col, LONG_WINDOW),
            std_col: rolling_deviation(price_col, LONG_WINDOW),
        },
        {score_col: snap_to_zero(f"try_divide({price_col} - {mean_col}, {std_col})")},
    )


_PRICE_WINDOW, _PRICE_SCORE = build_zscore_layers(
    "close", "price_ma_20", "price_std_20", "z_score"
)
_VOLUME_WINDOW = {"detector_volume_ma": rolling_mean("volume", LONG_WINDOW)}
_VOLUME_SCORE = {"detector_volume_ratio": "try_divide(volume, detector_volume_ma)"}


@series_operator
def price_zscore(featured: Series) -> Series:
    """Add ``price_ma_20``, ``price_std_20`` and the ``z_score`` of the close."""
    return featured.with_windows(_PRICE_WINDOW, _PRICE_SCORE)


@series_operator
def detector_volume_ratio(featured: Series) -> Series:
    """Add ``detector_volume_ma`` and ``detector_volume_ratio``, over featured bars only."""
    return featured.with_windows(_VOLUME_WINDOW, _VOLUME_SCORE)


@series_operator
def score_bars(featured: Series) -> Series:
    """Add the price and volume scores in one pass.

    The windows cover featured bars only, so the scores are null for the first 19 featured bars.
    """
    return featured.with_windows(
        {**_PRICE_WINDOW, **_VOLUME_WINDOW}, {**_PRICE_SCORE, **_VOLUME_SCORE}
    )


@series_operator
def score_clean_bars(clean: Series, *columns: str) -> Series:
    """Add ``is_featured`` and scores to all clean bars. Non-featured bars get null scores.

    This lets a job that needs both clean bars and alerts shuffle the input only once. If
    ``columns`` are given, only those and the rule inputs are kept; otherwise all indicators are.
    """
    bars = add_indicators(clean).map(mark_featured).drop(*VWAP_TOTAL_COLUMNS)
    if columns:
        bars = bars.keep("is_featured", *RULE_INPUT_COLUMNS, *columns)
    score_cols = ("z_score", "detector_volume_ratio", "vwap_premium")
    scored = replace(score_bars(bars.split_by("is_featured")), key=clean.key)
    return scored.derive(
        **{name: f"IF(is_featured, {name}, NULL)" for name in score_cols}
    )


def anomaly_type_expr(thresholds: Mapping[str, str]) -> str:
    """Return a SQL expression for a scored bar's anomaly type, null if no rule fires."""
    cases = [
        f"WHEN {rule.fires(thresholds)} THEN '{rule.anomaly_type}'" for rule in RULES
    ]
    return f"CASE {' '.join(cases)} END"


def add_alert_priority(alerts: DataFrame) -> DataFrame:
    """Add ``priority``, derived from ``anomaly_type``."""
    cases = [f"WHEN {rule.reported} THEN '{rule.priority}'" for rule in RULES]
    return derive(alerts, priority=f"CASE {' '.join(cases)} END")


def label_bars(
    scored: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``anomaly_type``, ``severity`` and ``priority``, all null on a bar without an alert."""
    labelled = derive(scored, anomaly_type=anomaly_type_expr(thresholds.as_formulas()))
    cases = [f"WHEN {rule.reported} THEN {rule.score}" for rule in RULES]
    return add_alert_priority(derive(labelled, severity=f"CASE {' '.join(cases)} END"))


def select_alert_per_bar(
    scored: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the alerting bars, each labelled with the first rule that fires.

    Price spikes keep the volume average and ratio from the feature table. All other alerts use the
    detector's values, even where those are still null.
    """
    alerts = label_bars(scored, thresholds).where("anomaly_type IS NOT NULL")
    return derive(
        alerts,
        volume_ma_20=f"IF({PRICE_SPIKE.reported}, volume_ma_20, detector_volume_ma)",
        volume_ratio=f"IF({PRICE_SPIKE.reported}, volume_ratio, detector_volume_ratio)",
    ).drop("detector_volume_ma", "detector_volume_ratio")


@series_operator
def find_anomalies(
    featured: Series, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Series:
    """Score the featured bars and return one alert per bar on which a rule fires."""
    return score_bars(featured).map(
        lambda scored: select_alert_per_bar(scored, thresholds)
    )


def drop_derived_score_columns(scored: DataFrame) -> DataFrame:
    """Drop indicators and scores that can be recomputed per row, before staging."""
    return scored.drop(*BAR_LEVEL_INDICATORS, *_PRICE_SCORE, *_VOLUME_SCORE)


def restore_derived_score_columns(df: DataFrame) -> DataFrame:
    """Recompute the columns that :func:`drop_derived_score_columns` dropped from featured bars."""
    return derive(bar_level_indicators(df), **_PRICE_SCORE, **_VOLUME_SCORE)


def drop_derived_alert_columns(alerts: DataFrame) -> DataFrame:
    """Drop columns that can be recomputed per row, before a shuffle or staging."""
    return alerts.drop(*BAR_LEVEL_INDICATORS, *_PRICE_SCORE, "priority")


def restore_derived_alert_columns(df: DataFrame) -> DataFrame:
    """Recompute the columns that :func:`drop_derived_alert_columns` dropped."""
    alerts = add_alert_priority(derive(bar_level_indicators(df), **_PRICE_SCORE))
    added_cols = ALERTS.names[len(CLEAN_BARS) :]
    return alerts.selectExpr(
        *(quoted(c) for c in alerts.columns if c not in added_cols), *added_cols
    )


def _apply_rule(scored: Series, rule: Rule, threshold: float) -> Series:
    hits = scored.where(rule.fires({rule.threshold: double(threshold)}))
    return hits.derive(anomaly_type=f"'{rule.anomaly_type}'", severity=rule.score)


@series_operator
def price_spikes(
    featured: Series, threshold: float = Thresholds.price_zscore
) -> Series:
    """Return bars that close more than ``threshold`` standard deviations from the 20-bar mean."""
    return _apply_rule(price_zscore(featured), PRICE_SPIKE, threshold)


@series_operator
def volume_shocks(
    featured: Series, threshold: float = Thresholds.volume_ratio
) -> Series:
    """Return bars whose volume exceeds ``threshold`` times the 20-bar mean."""
    return _apply_rule(detector_volume_ratio(featured), VOLUME_SHOCK, threshold)


@series_operator
def vwap_divergences(
    featured: Series, threshold: float = Thresholds.vwap_divergence
) -> Series:
    """Return bars that close more than ``threshold`` percent away from their running VWAP."""
    return _apply_rule(featured, VWAP_DIVERGENCE, threshold)


def find_rule_hits(
    scored: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per bar and triggered rule, including hits suppressed by rule precedence."""
    rule_structs = [
        f"struct('{rule.anomaly_type}' AS anomaly_type, {rule.score} AS severity,"
        f" {rule.fires(thresholds.as_formulas())} AS fires)"
        for rule in RULES
    ]
    return (
        derive(
            scored, hits=f"filter(array({', '.join(rule_structs)}), test -> test.fires)"
        )
        .selectExpr(
            "ticker", "timestamp", "size(hits) AS rules_fired", "posexplode(hits)"
        )
        .selectExpr(
            "ticker",
            "timestamp",
            "col.anomaly_type",
            "col.severity",
            "rules_fired",
            "pos = 0 AS is_reported",
        )
    )


def rank_alerts(alerts: DataFrame) -> DataFrame:
    """Rank alerts globally by descending severity, although its units differ by alert type."""
    sort_order = [F.round("severity", 6).desc(), "ticker", "timestamp"]
    return add_global_row_number(alerts, sort_order, "severity_rank")
