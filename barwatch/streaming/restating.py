"""Jobs that keep the featured and alert tables consistent with a batch run over all input so far.

A new bar changes its ticker's volume cap, which affects historical volumes, VWAPs and alerts. These
jobs therefore store their bars and fully recompute only the tickers that a batch changes. Input may
arrive out of order.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barwatch import schemas, settings
from barwatch.functions.columns import create_empty_df, named
from barwatch.functions.times import timestamp_literal
from barwatch.operators import anomalies, cleaning, ingest
from barwatch.operators.anomalies import DEFAULT_THRESHOLDS, Thresholds
from barwatch.operators.features import build_features
from barwatch.operators.reports import get_distinct_tickers
from barwatch.plans.concurrency import side_by_side
from barwatch.plans.series import Series
from barwatch.plans.skew import KeyCounts
from barwatch.plans.staging import row_count, stage
from barwatch.schemas import BAR_KEY, LONG, REQUEST_KEY, STRING, TIMESTAMP_NTZ
from barwatch.sinks.keyed_table import SharedKeys
from barwatch.sources.payloads import classify_payloads
from barwatch.streaming.job import StreamJob

# ``next_due`` is the timestamp of the request's earliest stored bar not yet in the output tables.
_STORED_FETCHES_SCHEMA = schemas.schema(
    ticker=STRING,
    output_size=STRING,
    fetched_at=TIMESTAMP_NTZ,
    payload_id=LONG,
    next_due=TIMESTAMP_NTZ,
)
_FETCH_KEY = (*REQUEST_KEY, "fetched_at", "payload_id")
_LARGE_TABLE_OPTIONS = {"compression": "zstd", "rebalance": True}


class RestatingJob(StreamJob):
    """Base class for jobs that overwrite the ``featured_bars`` and ``alerts`` tables per ticker."""

    def __init__(self, spark: SparkSession, base_dir: str, thresholds: Thresholds):
        super().__init__(spark, base_dir)
        self._thresholds = thresholds
        self.featured = self.table(
            "featured_bars", schemas.FEATURED_BARS, ["ticker"], **_LARGE_TABLE_OPTIONS
        )
        self.alerts = self.table(
            "alerts", schemas.ALERTS, ["ticker"], **_LARGE_TABLE_OPTIONS
        )

    def restate(
        self,
        tickers: DataFrame | SharedKeys,
        raw_bars: DataFrame,
        order_by: cleaning.SortOrder | None = None,
        sizes: KeyCounts | None = None,
    ) -> None:
        """Overwrite all rows for ``tickers`` with the results from ``raw_bars``, even if empty.

        The bars are shuffled and cleaned once, and each table is written by the tasks that compute
        it. Recomputing the indicators per table moves far less data than materializing them, as
        they are several times the size of a bar.

        Args:
            sizes: raw bar counts per ticker, if the caller has already computed them.
        """
        num_buckets = self.featured.bucket_count(sizes.total if sizes else raw_bars)
        cleaned = cleaning.clean_series(
            Series.of_buckets(raw_bars, num_buckets, sizes=sizes), order_by
        )
        with cleaned.short_on_disk():
            featured = build_features(cleaned).stage_long()
            scored = anomalies.score_bars(featured).to_frame()
            alerts = anomalies.select_alert_per_bar(scored, self._thresholds)
            side_by_side(
                self.spark,
                lambda: self.featured.replace(
                    featured.to_frame(), tickers, num_buckets
                ),
                lambda: self.alerts.replace(alerts, tickers, num_buckets),
            )


def _filter_new_bars(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Deduplicate the batch and drop bars already stored with an equal or lower ``seq``."""
    incoming, stored = cleaning.dedupe_bars(batch), stored.select(*BAR_KEY, "seq")
    key_conditions = [incoming[name] == stored[name] for name in BAR_KEY]
    return incoming.join(
        stored, [*key_conditions, stored["seq"] <= incoming["seq"]], "left_anti"
    )


def _get_changed_ticker_sizes(stored: DataFrame, changed: DataFrame) -> KeyCounts:
    """Count stored plus changed bars for each ticker that has changes."""
    bars = ingest.union_bars(
        stored.select("ticker"), changed.selectExpr("ticker", "true AS is_new")
    )
    counts = bars.groupBy("ticker").agg(
        *named(count="count(*)", has_new="bool_or(is_new)")
    )
    return KeyCounts.of(counts.where("has_new").drop("has_new"))


class FeedFeaturesJob(RestatingJob):
    """Consumes the raw bar feed. Its result is the featured table."""

    source_schema = schemas.RAW_BARS
    copies_batch = False

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, base_dir, thresholds)
        self._bars = self.table(
            "first_copies",
            schemas.RAW_BARS,
            BAR_KEY,
            cluster_by=["ticker"],
            **_LARGE_TABLE_OPTIONS,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return cleaning.drop_incomplete(stream)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        stored_bars = self._bars.read_near(batch)
        changed_bars = stage(_filter_new_bars(stored_bars, batch))
        if not row_count(changed_bars):
            return
        sizes = _get_changed_ticker_sizes(stored_bars, changed_bars)
        tickers = SharedKeys(get_distinct_tickers(sizes.table))
        raw_bars = (
            self._bars.lookup(tickers).unionByName(changed_bars).drop("loaded_at")
        )
        self.restate(tickers, raw_bars, sizes=sizes)
        # Store the bars last, so a retry of an interrupted batch still detects them as changed.
        self._hold(changed_bars)

    def result(self) -> DataFrame:
        return self.featured.read()

    def _hold(self, changed_bars: DataFrame) -> None:
        """Upsert small batches into the existing files and append large batches as new files.

        Appending leaves superseded rows in the table. Deduplication discards them during cleaning.
        """
        if row_count(changed_bars) > settings.broadcast_rows(self.spark):
            self._bars.append(changed_bars)
        else:
            self._bars.replace(changed_bars)


def _get_request_progress(stored_bars: DataFrame, now: datetime) -> DataFrame:
    """Return each request's count of stored bars due by ``now`` and its next due timestamp."""
    return stored_bars.groupBy(*REQUEST_KEY).agg(
        *named(
            due_bars=f"count_if(timestamp <= {timestamp_literal(now)})",
            next_due=f"min(timestamp) FILTER (WHERE timestamp > {timestamp_literal(now)})",
        )
    )


class QuoteRefreshJob(RestatingJob):
    """Consumes quote payloads for the requested tickers. Its result is the alert table.

    Args:
        requests: the (ticker, output size) pairs to track.
        as_of: the cutoff timestamp, or a callable that returns it. Later bars are deferred until
            the first batch or :meth:`catch_up` call at which they are due.
    """

    source_schema = schemas.QUOTE_PAYLOADS
    copies_batch = False

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        requests: DataFrame,
        as_of: datetime | Callable[[], datetime] = datetime.now,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, base_dir, thresholds)
        self._requests = stage(requests)
        self.clock = as_of if callable(as_of) else lambda: as_of
        self._fetches = self.table(
            "held_fetches", _STORED_FETCHES_SCHEMA, REQUEST_KEY, rebalance=True
        )
        self._bars = self.table(
            "held_bars", schemas.INGESTED_BARS, REQUEST_KEY, ["ticker"], rebalance=True
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return ingest.filter_accepted_payloads(classify_payloads(stream))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        latest_payloads = ingest.get_latest_payloads(
            ingest.filter_requested(batch, self._requests)
        )
        version_expr = "struct(fetched_at, payload_id)"
        stored_versions = self._fetches.read().selectExpr(
            *REQUEST_KEY, f"{version_expr} AS held"
        )
        joined = latest_payloads.join(stored_versions, list(REQUEST_KEY), "left")
        updates = stage(
            joined.where(f"held IS NULL OR {version_expr} > held").drop("held")
        )
        if row_count(updates):
            self._bars.replace(
                stage(ingest.extract_valid_bars(ingest.parse_entries(updates))), updates
            )
        self._restate_requests(updates.select(*_FETCH_KEY))

    def catch_up(self) -> None:
        """Process deferred bars that are now due. Call only while no batch is running."""
        self._restate_requests(
            create_empty_df(self.spark, _STORED_FETCHES_SCHEMA).select(*_FETCH_KEY)
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _restate_requests(self, new_fetches: DataFrame) -> None:
        """Recompute tickers that appear in ``new_fetches`` or have deferred bars now due."""
        now = self.clock()
        due_fetches = (
            self._fetches.read()
            .where(f"next_due <= {timestamp_literal(now)}")
            .select(*_FETCH_KEY)
        )
        fetches = stage(ingest.get_latest_payloads(new_fetches.union(due_fetches)))
        if not row_count(fetches):
            return
        tickers = SharedKeys(get_distinct_tickers(fetches))
        stored_bars = stage(self._bars.lookup(tickers))
        progress = stage(_get_request_progress(stored_bars, now))
        sizes = KeyCounts.of(
            progress.groupBy("ticker").agg(*named(count="sum(due_bars)"))
        )
        self.restate(
            tickers,
            ingest.drop_future_bars(stored_bars, now),
            ingest.latest_fetch_order(),
            sizes,
        )
        pending_requests = progress.where("next_due IS NOT NULL").drop("due_bars")
        # Store the fetches last, so a retry after an interruption still sees them as new or due.
        self._fetches.replace(
            stage(fetches.join(pending_requests, list(REQUEST_KEY), "left"))
        )
