"""Return correlations and co-movement groups for tickers that share a watchlist.

Return histories are never shuffled per ticker pair. Watchlists with the same symbols are
deduplicated and then split into blocks. Each ticker's returns are shuffled once per block of its
watchlist, and a task correlates one pair of blocks (a tile) at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barwatch.functions.columns import derive, named
from barwatch.functions.numbers import double
from barwatch.operators.market import select_non_null_returns
from barwatch.plans.components import connected_components
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import stage

MIN_COMMON_DAYS = 20
MIN_EDGE_CORRELATION = 0.7
TICKERS_PER_BLOCK = 64

_PAIRS_SCHEMA = (
    "ticker_a string, ticker_b string, copies bigint, days bigint, pearson double"
)
_PAIR_BATCH_SIZE = 64
# Approximate size of a multi-year daily return history, measured in narrow rows.
_HISTORY_WIDTH = 100


def compute_watchlist_correlations(
    daily_df: DataFrame,
    watchlists: DataFrame,
    min_days: int = MIN_COMMON_DAYS,
    block_tickers: int = TICKERS_PER_BLOCK,
    min_correlation: float | None = None,
) -> DataFrame:
    """Compute the Pearson correlation over common dates for each ticker pair sharing a watchlist.

    Pairs with fewer than ``min_days`` common dates are excluded. The correlation is null if either
    ticker's returns are constant on those dates. Pairs below ``min_correlation`` are filtered out
    before the final shuffle.
    """
    histories = (
        select_non_null_returns(daily_df)
        .groupBy("ticker")
        .agg(
            *named(
                history="collect_list(struct(unix_date(bar_date) AS day, day_return))"
            )
        )
        .where(f"size(history) >= {min_days}")
        .selectExpr("ticker", "history.day AS days", "history.day_return AS returns")
    )
    distinct_watchlists = (
        derive(watchlists, symbols="array_sort(array_distinct(array_compact(symbols)))")
        .groupBy("symbols")
        .agg(*named(watchlist_id="min(watchlist_id)", copies="count(*)"))
    )
    members = distinct_watchlists.selectExpr(
        "watchlist_id",
        "copies",
        f"(size(symbols) - 1) DIV {block_tickers} AS last_block",
        "posexplode(symbols) AS (position, ticker)",
    )
    members = derive(
        join_lookup(members, histories, ["ticker"], width=_HISTORY_WIDTH),
        block=f"position DIV {block_tickers}",
        other="explode(sequence(0, last_block))",
    )
    tile = {
        "first_block": "least(block, other)",
        "second_block": "greatest(block, other)",
    }
    tiles = derive(members, **tile).groupBy("watchlist_id", *tile)
    pairs = tiles.applyInArrow(_correlate_tile, _PAIRS_SCHEMA).where(
        f"days >= {min_days}"
    )
    if min_correlation is not None:
        pairs = pairs.where(f"pearson >= {double(min_correlation)}")
    return pairs.groupBy("ticker_a", "ticker_b").agg(
        *named(
            shared_lists="sum(copies)",
            common_days="min(days)",
            correlation="min(pearson)",
        )
    )


def _correlate_tile(tile: pa.Table) -> pa.Table:
    """Correlate tickers in the tile's first block with those in its second (upper triangle)."""
    tile = tile.sort_by("position")
    days = tile["days"].combine_chunks()
    returns = tile["returns"].combine_chunks()
    dates, date_idx = np.unique(days.flatten().to_numpy(), return_inverse=True)
    matrix = np.full((len(tile), len(dates)), np.nan)
    matrix[days.value_parent_indices().to_numpy(), date_idx] = (
        returns.flatten().to_numpy()
    )

    block_ids = tile["block"].to_numpy()
    block_masks = (
        block_ids == tile[name].to_numpy() for name in ("first_block", "second_block")
    )
    idx_a, idx_b = np.nonzero(np.triu(np.outer(*block_masks), 1))
    common_days = np.empty(len(idx_a), np.int64)
    pearson = np.empty(len(idx_a))
    for start in range(0, len(idx_a), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        common_days[batch], pearson[batch] = _compute_pearson(
            matrix[idx_a[batch]], matrix[idx_b[batch]]
        )
    return pa.table(
        {
            "ticker_a": tile["ticker"].take(idx_a),
            "ticker_b": tile["ticker"].take(idx_b),
            "copies": tile["copies"].take(idx_a),
            "days": common_days,
            "pearson": pa.array(pearson, from_pandas=True),
        }
    )


def _compute_pearson(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise count and Pearson correlation of pairwise non-NaN observations."""
    valid_mask = ~(np.isnan(a) | np.isnan(b))
    count = valid_mask.sum(axis=1)
    first_valid_idx = (np.arange(len(a)), valid_mask.argmax(axis=1))

    def demean(values: np.ndarray) -> np.ndarray:
        # Subtract the first valid value so a constant row is exactly zero and yields NaN below.
        shifted = np.where(valid_mask, values - values[first_valid_idx][:, None], 0.0)
        return (shifted - (shifted.sum(axis=1) / count)[:, None]) * valid_mask

    with np.errstate(invalid="ignore", divide="ignore"):
        x, y = demean(a), demean(b)
        denominator = np.sqrt(np.einsum("ij,ij->i", x, x) * np.einsum("ij,ij->i", y, y))
        return count, np.clip(np.einsum("ij,ij->i", x, y) / denominator, -1.0, 1.0)


def find_comovement_groups(
    tickers: DataFrame,
    correlations: DataFrame,
    min_correlation: float = MIN_EDGE_CORRELATION,
) -> DataFrame:
    """Group tickers into connected components of strongly correlated pairs.

    A ticker with no edges forms its own group.
    """
    correlated_pairs = correlations.where(f"correlation >= {double(min_correlation)}")
    edges = stage(correlated_pairs.select("ticker_a", "ticker_b"))
    members = connected_components(edges).toDF("ticker", "group_ticker")
    group_sizes = members.groupBy("group_ticker").agg(*named(group_size="count(*)"))
    endpoints = edges.selectExpr("explode(array(ticker_a, ticker_b)) AS ticker")
    return (
        tickers.join(
            join_lookup(members, group_sizes, ["group_ticker"]), "ticker", "left"
        )
        .join(endpoints.groupBy("ticker").count(), "ticker", "left")
        .selectExpr(
            "ticker",
            "coalesce(group_ticker, ticker) AS group_ticker",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(count, 0) AS links",
        )
    )
