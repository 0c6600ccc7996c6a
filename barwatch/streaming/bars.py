"""Streaming jobs that treat bars as immutable. The bar feed must arrive in ``seq`` order."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from barwatch import schemas
from barwatch.functions.columns import derive, named
from barwatch.functions.times import micros_between, start_of_week
from barwatch.functions.windows import RunningAggregate
from barwatch.operators.cleaning import drop_incomplete, tidy_prices
from barwatch.operators.features import TURNOVER, premium
from barwatch.plans.series import Series
from barwatch.plans.skew import KeyCounts
from barwatch.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    DATE,
    DOUBLE,
    LONG,
    RAW_BARS,
    STRING,
    TIMESTAMP_NTZ,
    schema,
)
from barwatch.streaming.dedupe import DeduplicatingJob
from barwatch.streaming.storage import BatchLog, BatchStateTable, upsert_aggregates

VALID_BARS = schema(schema(seq=LONG), schemas.BARS)
LATE_BARS = schema(
    seq=LONG,
    ticker=STRING,
    timestamp=TIMESTAMP_NTZ,
    loaded_at=TIMESTAMP_NTZ,
    newest_seen=TIMESTAMP_NTZ,
    behind_micros=LONG,
)
RUNNING_VWAP = schema(
    ticker=STRING,
    bars=LONG,
    total_volume=DOUBLE,
    vwap=DOUBLE,
    last_timestamp=TIMESTAMP_NTZ,
    last_close=DOUBLE,
    vwap_premium=DOUBLE,
    turnover=DOUBLE,
    batch_id=LONG,
)
WEEKLY_BARS = schema(
    schema(ticker=STRING, week_start=DATE),
    schemas.double_schema("open", "high", "low", "close", "volume"),
    bars=LONG,
    opened_at=TIMESTAMP_NTZ,
    closed_at=TIMESTAMP_NTZ,
    batch_id=LONG,
)

_VWAP_EXPR = "try_divide(sum(turnover), sum(total_volume))"
_LAST_CLOSE_EXPR = "max_by(last_close, last_timestamp)"
_VWAP_AGGREGATES = {
    "bars": "sum(bars)",
    "total_volume": "sum(total_volume)",
    "turnover": "sum(turnover)",
    "vwap": _VWAP_EXPR,
    "last_timestamp": "max(last_timestamp)",
    "last_close": _LAST_CLOSE_EXPR,
    "vwap_premium": premium(_LAST_CLOSE_EXPR, _VWAP_EXPR),
}
_WEEKLY_AGGREGATES = {
    "open": "min_by(open, opened_at)",
    "high": "max(high)",
    "low": "min(low)",
    "close": "max_by(close, closed_at)",
    "volume": "sum(volume)",
    "bars": "sum(bars)",
    "opened_at": "min(opened_at)",
    "closed_at": "max(closed_at)",
}


class ValidBarJob(DeduplicatingJob):
    """Base job that processes the first complete record of each bar, leaving volume unchanged."""

    source_schema, key, first_by = RAW_BARS, BAR_KEY, "seq"

    @abstractmethod
    def apply_bars(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables with the new valid bars in a micro-batch."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_incomplete(stream)

    def apply_new_rows(self, df: DataFrame, batch_id: int) -> None:
        self.apply_bars(tidy_prices(df).selectExpr(*RAW_BARS.names), batch_id)


class BarValidationJob(ValidBarJob):
    """Validates and deduplicates the feed into the append-only table ``valid_bars``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self._bars = BatchLog(spark, f"{base_dir}/valid_bars", VALID_BARS)

    def apply_bars(self, batch: DataFrame, batch_id: int) -> None:
        self._bars.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self._bars.read()


class RunningVwapJob(ValidBarJob):
    """Maintains one row per ticker with its running VWAP and the premium of its latest close."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self._tickers = self.table("running_vwap", RUNNING_VWAP, ["ticker"])

    def apply_bars(self, batch: DataFrame, batch_id: int) -> None:
        bars = batch.selectExpr(
            "ticker",
            "1L AS bars",
            "double(volume) AS total_volume",
            f"{TURNOVER} AS turnover",
            "timestamp AS last_timestamp",
            "close AS last_close",
        )
        upsert_aggregates(self._tickers, bars, batch_id, _VWAP_AGGREGATES)

    def result(self) -> DataFrame:
        return self._tickers.read().drop("turnover", "batch_id")


class WeeklyBarsJob(ValidBarJob):
    """Maintains one bar per ticker and week. Late bars update their own week, with no cutoff."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        key = ["ticker", "week_start"]
        self._weeks = self.table("weekly_bars", WEEKLY_BARS, key, month_of="week_start")

    def apply_bars(self, batch: DataFrame, batch_id: int) -> None:
        bars = derive(
            batch,
            week_start=start_of_week("timestamp"),
            volume="double(volume)",
            bars="1L",
            opened_at="timestamp",
            closed_at="timestamp",
        )
        upsert_aggregates(self._weeks, bars, batch_id, _WEEKLY_AGGREGATES)

    def result(self) -> DataFrame:
        return self._weeks.read().drop("opened_at", "closed_at", "batch_id")


def drop_future_dated_bars(bars: DataFrame) -> DataFrame:
    """Drop bars dated after their load time, which would make all subsequent bars look late."""
    return bars.where("timestamp <= loaded_at")


def with_running_max_timestamp(
    bars: DataFrame, previous_state: DataFrame, key_counts: KeyCounts | None = None
) -> Series:
    """Add ``newest_seen``, the ticker's maximum timestamp up to and including each arrival.

    ``previous_state`` holds each ticker's latest bars from before ``bars``. They have no ``seq``,
    so they sort first in the series, which is in arrival order. ``key_counts`` optionally gives
    each ticker's row count across both inputs.
    """
    arrivals = bars.unionByName(previous_state, allowMissingColumns=True)
    return Series.of(
        arrivals, order=["seq", "timestamp"], sizes=key_counts
    ).with_windows({"newest_seen": RunningAggregate("max", "timestamp")})


class LateBarsJob(ValidBarJob):
    """Appends bars that arrive out of timestamp order for their ticker to ``late_bars``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self._late = BatchLog(spark, f"{base_dir}/late_bars", LATE_BARS)
        self._newest = BatchStateTable(
            spark,
            f"{base_dir}/newest_bars",
            schema(ticker=STRING, timestamp=TIMESTAMP_NTZ),
        )

    def apply_bars(self, batch: DataFrame, batch_id: int) -> None:
        bars = drop_future_dated_bars(batch)
        previous_state = self._newest.before(batch_id)
        arrivals = with_running_max_timestamp(
            bars.drop(*BAR_VALUE_COLUMNS), previous_state
        )
        late_bars = arrivals.where("timestamp < newest_seen").to_frame()
        self._late.append(
            derive(late_bars, behind_micros=micros_between("timestamp", "newest_seen")),
            batch_id,
        )
        by_ticker = previous_state.unionByName(bars.select(*BAR_KEY)).groupBy("ticker")
        self._newest.hand_on(
            by_ticker.agg(*named(timestamp="max(timestamp)")), batch_id
        )

    def result(self) -> DataFrame:
        return self._late.read()
