"""Jobs that monitor the quote service. Payloads may be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch.functions.columns import derive
from barwatch.operators import fetches
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import stage
from barwatch.schemas import (
    DATE,
    DOUBLE,
    LONG,
    QUOTE_PAYLOADS,
    REQUEST_KEY,
    STRING,
    TIMESTAMP_NTZ,
    schema,
)
from barwatch.sources.payloads import classify_payloads
from barwatch.streaming.dedupe import DeduplicatingJob
from barwatch.streaming.storage import upsert_aggregates

HOURLY_HEALTH = schema(
    hour_start=TIMESTAMP_NTZ,
    payloads=LONG,
    **dict.fromkeys(fetches.STATUS_COUNTERS.values(), LONG),
    failure_share=DOUBLE,
    batch_id=LONG,
)
BURSTS = schema(
    ticker=STRING,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    failures=LONG,
    throttled=LONG,
)
OUTCOMES = schema(
    payload_id=LONG,
    ticker=STRING,
    output_size=STRING,
    fetched_at=TIMESTAMP_NTZ,
    status=STRING,
)
RECOVERIES = schema(OUTCOMES, recovery_id=LONG, wait_seconds=DOUBLE)


class FetchOutcomeJob(DeduplicatingJob):
    """Base class for jobs that process each new payload's status. Bodies are never stored."""

    source_schema, key, first_by = (
        QUOTE_PAYLOADS,
        ("payload_id", "fetched_at"),
        "status",
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return classify_payloads(stream).select(*OUTCOMES.names)


class FetchHealthJob(FetchOutcomeJob):
    """Maintains hourly counts of usable, throttled and failed responses."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        hour_col = "hour_start"
        self._hours = self.table(
            "hourly_health", HOURLY_HEALTH, [hour_col], month_of=hour_col
        )

    def apply_new_rows(self, df: DataFrame, batch_id: int) -> None:
        upsert_aggregates(
            self._hours,
            fetches.to_hourly_counts(df),
            batch_id,
            fetches.HOURLY_AGGREGATES,
        )

    def result(self) -> DataFrame:
        return self._hours.read().drop("batch_id")


class FailureBurstsJob(FetchOutcomeJob):
    """Sessionizes each ticker's failed fetches into bursts. A late failure can merge two bursts."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        slot_schema = schema(BURSTS, slot=TIMESTAMP_NTZ, batch_id=LONG)
        self._slots = self.table(
            "failure_slots", slot_schema, ["ticker", "slot"], month_of="slot"
        )
        start_col = "started_at"
        self._bursts = self.table(
            "failure_bursts", BURSTS, ["ticker", start_col], month_of=start_col
        )

    def apply_new_rows(self, df: DataFrame, batch_id: int) -> None:
        failures = fetches.to_single_failure_bursts(df)
        upsert_aggregates(self._slots, failures, batch_id, fetches.BURST_AGGREGATES)
        tickers = stage(failures.select("ticker").distinct())
        slots, stored_bursts = (
            join_lookup(table.read(), tickers, ["ticker"], "left_semi")
            for table in (self._slots, self._bursts)
        )
        bursts = stage(fetches.failure_bursts(slots))
        changed_bursts = stage(bursts.subtract(stored_bursts))
        self._bursts.replace(
            changed_bursts, changed_bursts.union(stored_bursts.subtract(bursts))
        )

    def result(self) -> DataFrame:
        return self._bursts.read()


class FetchRecoveryJob(FetchOutcomeJob):
    """Matches each failed fetch to its successful retry, if one has arrived.

    A retry must occur within 24 hours, so a payload can only affect failures with the same request
    key on the same or the previous date. Only those matches are recomputed.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        table_options = {"key": ["payload_id"], "month_of": "fetch_date"}
        self._outcomes = self.table(
            "outcomes", schema(OUTCOMES, fetch_date=DATE), **table_options
        )
        self._recoveries = self.table(
            "recoveries", schema(RECOVERIES, fetch_date=DATE), **table_options
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return derive(super().prepare(stream), fetch_date="date(fetched_at)")

    def apply_new_rows(self, df: DataFrame, batch_id: int) -> None:
        def get_request_dates(days_ahead: int) -> DataFrame:
            dates_expr = (
                f"sequence(date_sub(fetch_date, 1), date_add(fetch_date, {days_ahead}))"
            )
            return df.selectExpr(
                *REQUEST_KEY, f"explode({dates_expr}) AS fetch_date"
            ).distinct()

        self._outcomes.replace(df)
        recoveries = fetches.match_recoveries(
            self._outcomes.lookup(get_request_dates(1))
        )
        affected_keys = get_request_dates(0)
        updates = join_lookup(
            recoveries, affected_keys, affected_keys.columns, "left_semi"
        )
        self._recoveries.replace(stage(updates))

    def result(self) -> DataFrame:
        return self._recoveries.read().drop("fetch_date")
