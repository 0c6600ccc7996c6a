"""Point-in-time scoring of each bar, using only the data available when it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from barwatch.operators.anomalies import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    label_bars,
    score_bars,
)
from barwatch.operators.features import (
    LONG_WINDOW,
    TURNOVER,
    add_indicators,
    mark_featured,
)
from barwatch.plans.concurrency import side_by_side
from barwatch.plans.ranking import top_n_per_group
from barwatch.plans.series import Series
from barwatch.plans.skew import KeyCounts
from barwatch.plans.staging import stage
from barwatch.schemas import (
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    double_schema,
    schema,
)
from barwatch.streaming.bars import (
    ValidBarJob,
    drop_future_dated_bars,
    with_running_max_timestamp,
)
from barwatch.streaming.storage import BatchLog, BatchStateTable

_BAR_KEY_SCHEMA = schema(ticker=STRING, timestamp=TIMESTAMP_NTZ)
_FEATURE_STATE_SCHEMA = schema(_BAR_KEY_SCHEMA, double_schema("close", "volume"))
_PRICE_SCHEMA = schema(_FEATURE_STATE_SCHEMA, double_schema("high", "low"))
_BAR_STATE_SCHEMA = schema(
    _PRICE_SCHEMA, double_schema("total_turnover", "total_volume"), age=INT
)
LIVE_ALERTS = schema(
    schema(seq=LONG),
    _BAR_KEY_SCHEMA,
    close=DOUBLE,
    anomaly_type=STRING,
    severity=DOUBLE,
    priority=STRING,
)


class LiveAlertsJob(ValidBarJob):
    """Appends alerts that are never retracted. Late bars are dropped and volumes are not capped.

    Per-ticker state is limited to the last 20 bars with their running VWAP totals, and the last 19
    featured bars. These state rows have a null ``seq`` and are prepended to the new bars before the
    batch operators run, so the cost of a batch does not grow with history.
    """

    copies_batch = False
    rebalance = True

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, base_dir)
        self._thresholds = thresholds
        self._alerts = BatchLog(spark, f"{base_dir}/live_alerts", LIVE_ALERTS)
        self._recent_bars = BatchStateTable(
            spark, f"{base_dir}/recent_bars", _BAR_STATE_SCHEMA
        )
        self._recent_featured = BatchStateTable(
            spark, f"{base_dir}/recent_featured", _FEATURE_STATE_SCHEMA
        )

    def apply_bars(self, batch: DataFrame, batch_id: int) -> None:
        recent_bars = self._recent_bars.before(batch_id)
        incoming_bars = drop_future_dated_bars(batch).select(
            "seq", *_PRICE_SCHEMA.names
        )
        # An upper bound on the bars to score per ticker, so one count can partition both series.
        sizes = KeyCounts.of(
            incoming_bars.select("ticker")
            .union(recent_bars.select("ticker"))
            .groupBy("ticker")
            .count()
        )
        arrival_series = with_running_max_timestamp(incoming_bars, recent_bars, sizes)
        # With late bars dropped, arrival order matches event-time order, so one shuffle is enough.
        bars = add_indicators(
            arrival_series.where("timestamp = newest_seen").drop("newest_seen"),
            turnover=f"CASE WHEN age IS NULL THEN {TURNOVER} WHEN age = 1 THEN total_turnover END",
            volume="CASE WHEN age IS NULL THEN volume WHEN age = 1 THEN total_volume END",
        )
        required_cols = ("seq", "vwap_premium", "is_featured", *_BAR_STATE_SCHEMA.names)
        bars = stage(mark_featured(bars.to_frame()).select(*required_cols))
        # State rows are at most the first 20 of their series, so they are filtered out as warm-up.
        featured = bars.where("is_featured").select(
            "seq", "vwap_premium", *_FEATURE_STATE_SCHEMA.names
        )
        featured = featured.unionByName(
            self._recent_featured.before(batch_id), allowMissingColumns=True
        )
        scored = score_bars(Series.of(featured, sizes=sizes)).to_frame()
        labelled = label_bars(scored, self._thresholds).where("seq IS NOT NULL")
        side_by_side(
            self.spark,
            lambda: self._alerts.append(
                labelled.where("anomaly_type IS NOT NULL"), batch_id
            ),
            lambda: self._recent_bars.hand_on(_latest(bars, LONG_WINDOW), batch_id),
            lambda: self._recent_featured.hand_on(
                _latest(featured, LONG_WINDOW - 1), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


def _latest(bars: DataFrame, num_bars: int) -> DataFrame:
    return top_n_per_group(bars, ["ticker"], [desc("timestamp")], num_bars, "age")
