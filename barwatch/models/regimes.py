"""Calm and turbulent regime detection with a two-state hidden Markov model of returns per ticker.

Every ticker is fitted with the same Baum-Welch iterations until convergence. Series are split into
blocks of bounded length. A single-block series is fitted within one task. For a multi-block series,
each iteration reduces the blocks to 2x2 transfer matrices and scans them to get each block's exact
boundary probabilities. The block size therefore affects how work is distributed, not the result.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barwatch.functions.columns import derive, listed, named
from barwatch.functions.windows import ROW_NUMBER, lag, log_change
from barwatch.models import hidden_markov
from barwatch.models.hidden_markov import (
    SUFFICIENT_STATISTICS,
    DEGREES_OF_FREEDOM,
    Blocks,
    Parameters,
)
from barwatch.plans.series import Series, series_operator
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import stage

log = logging.getLogger(__name__)

BLOCK_ROWS = 50_000
# Fits that do not converge within this many iterations are logged and marked as not ``settled``.
MAX_ITERATIONS = 5_000

_BARS_PER_BATCH = 20_000
_BLOCK_KEY = ["ticker", "block"]
_MODEL_SCHEMA = "ticker string, scale double, counts array<double>, settled boolean"
_BOUNDARIES_SCHEMA = (
    "ticker string, block bigint, entry array<double>, exit array<double>"
)
# A return that reverses a jump of over this many typical returns counts as a bad print correction.
_JUMP_THRESHOLD = 5


@dataclass(frozen=True)
class Regimes:
    """Each ticker's fitted ``parameters``, and the regime ``labels`` of all bars."""

    parameters: DataFrame
    labels: DataFrame


@series_operator
def fit_regimes(
    clean: Series, block_rows: int = BLOCK_ROWS, carry: Iterable[str] = ()
) -> Regimes:
    """Fit a model per ticker and label each bar with its regime.

    Labels are smoothed, so they also depend on later bars.

    Args:
        carry: additional bar columns to pass through to the labels.
    """
    blocks = stage(_split_into_blocks(clean, block_rows, list(carry)))
    # Estimate the mean absolute return under normality via the geometric mean, which resists jumps.
    scale_expr = "coalesce(1.5 * exp(try_divide(sum(log_travel), sum(moves))), 0)"
    tickers = stage(
        blocks.groupBy("ticker").agg(*named(scale=scale_expr, blocks="count(*)"))
    )
    tickers = derive(
        tickers,
        counts=f"array_repeat(0D, {len(SUFFICIENT_STATISTICS)})",
        settled="false",
    )

    single_block = _join_model_params(blocks, tickers.where("blocks = 1"))
    models = stage(single_block.mapInPandas(_fit_single_block_series, _MODEL_SCHEMA))
    boundaries = None
    if not (multi_block := tickers.where("blocks > 1").drop("blocks")).isEmpty():
        returns = stage(
            _join_model_params(blocks, multi_block).select(
                "ticker", "block", "returns", "rebounds"
            )
        )
        multi_block = stage(_fit_multi_block_series(returns, multi_block))
        models = models.unionByName(multi_block)
        boundaries = _compute_boundary_weights(returns, multi_block)
    if num_unconverged := models.where("NOT settled").count():
        log.warning("the regimes of %d tickers did not settle", num_unconverged)
    return Regimes(
        _summarise_model_params(models), _label_regimes(blocks, models, boundaries)
    )


def _split_into_blocks(clean: Series, block_rows: int, carry: list[str]) -> DataFrame:
    """Return one row per block with its bars in order. ``rebounds`` flags return reversals."""
    bars = clean.keep("close", *carry).with_windows(
        {"position": ROW_NUMBER, "log_return": log_change("close")},
        {"previous": lag("log_return"), "block": f"(position - 1) DIV {block_rows}"},
    )
    bar_expr = f"struct({listed(['timestamp', 'log_return', *carry])}) AS bar"
    rebound_expr = "(abs(log_return + previous) < abs(previous) / 3) IS TRUE AS rebound"
    aggregations = named(
        rows=f"sort_array(collect_list(struct({bar_expr}, {rebound_expr})))",
        log_travel="sum(ln(abs(log_return)))",
        moves="count_if(log_return <> 0)",
    )
    blocks = bars.summarise(lambda df: df.groupBy("ticker", "block").agg(*aggregations))
    arrays = {
        "bars": "rows.bar",
        "returns": "rows.bar.log_return",
        "rebounds": "rows.rebound",
    }
    return derive(blocks, **arrays).drop("rows")


def _join_model_params(blocks: DataFrame, models: DataFrame) -> DataFrame:
    returns = blocks.select("ticker", "block", "returns", "rebounds")
    return join_lookup(returns, models, ["ticker"], width=2)


def _fit_single_block_series(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in _iter_bounded_batches(frames):
        returns, counts = _standardise_returns(frame), np.stack(frame.counts)
        active = np.arange(len(frame))
        for _ in range(MAX_ITERATIONS):
            old_counts = counts[active]
            blocks = Blocks([returns[i] for i in active], old_counts)
            counts[active] = blocks.smooth(
                blocks.parameters.stationary(), np.ones((2, 1))
            )[1]
            active = active[~hidden_markov.has_converged(old_counts, counts[active])]
            if not len(active):
                break
        converged = np.isin(np.arange(len(frame)), active, invert=True)
        yield frame[["ticker", "scale"]].assign(counts=list(counts), settled=converged)


def _fit_multi_block_series(blocks: DataFrame, active: DataFrame) -> DataFrame:
    def compute_counts(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _iter_bounded_batches(frames):
            yield frame[["ticker", "scale", "counts"]].assign(
                own=list(_smooth_blocks(frame)[1])
            )

    def merge_counts(partials: pd.DataFrame) -> pd.DataFrame:
        model = partials.iloc[:1]
        counts = np.stack(partials.own).sum(axis=0, keepdims=True)
        converged = hidden_markov.has_converged(np.stack(model.counts), counts)
        return model[["ticker", "scale"]].assign(counts=list(counts), settled=converged)

    counts_schema = (
        "ticker string, scale double, counts array<double>, own array<double>"
    )
    fitted = active.where("settled")
    for _ in range(MAX_ITERATIONS):
        joined = join_lookup(
            _join_model_params(blocks, active),
            _compute_boundary_weights(blocks, active),
            _BLOCK_KEY,
        )
        updated = (
            joined.mapInPandas(compute_counts, counts_schema)
            .groupBy("ticker")
            .applyInPandas(merge_counts, _MODEL_SCHEMA)
        )
        active = stage(updated)
        num_converged, num_active = active.selectExpr(
            "count_if(settled)", "count_if(NOT settled)"
        ).first()
        if not num_active:
            break
        if num_converged:
            fitted = fitted.unionByName(active.where("settled"))
            active = active.where("NOT settled")
    return fitted.unionByName(active)


def _compute_boundary_weights(blocks: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each block's entry and exit weights. The scan shuffles one row per block."""

    def compute_transfers(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _iter_bounded_batches(frames):
            transfers = Blocks(
                _standardise_returns(frame), np.stack(frame.counts)
            ).transfers()
            yield frame[[*_BLOCK_KEY, "counts"]].assign(
                transfer=list(transfers.reshape(-1, 4))
            )

    def scan_transfers(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("block")
        initial = Parameters.of(np.stack(series.counts[:1])).stationary()[:, 0]
        transfers = np.stack(series.transfer).reshape(-1, 2, 2)
        entries, exits = hidden_markov.compute_block_boundaries(transfers, initial)
        return series[_BLOCK_KEY].assign(entry=list(entries.T), exit=list(exits.T))

    transfers_schema = (
        "ticker string, block bigint, counts array<double>, transfer array<double>"
    )
    transfers = _join_model_params(blocks, models).mapInPandas(
        compute_transfers, transfers_schema
    )
    return transfers.groupBy("ticker").applyInPandas(scan_transfers, _BOUNDARIES_SCHEMA)


def _label_regimes(
    blocks: DataFrame, models: DataFrame, boundaries: DataFrame | None
) -> DataFrame:
    def decode(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _iter_bounded_batches(frames):
            offsets = frame.returns.map(len).cumsum().to_numpy()[:-1]
            p_turbulent, p_outlier = (
                np.split(p, offsets) for p in _smooth_blocks(frame)[0]
            )
            yield frame[_BLOCK_KEY].assign(turbulent=p_turbulent, odd=p_outlier)

    joined = _join_model_params(blocks, models)
    if boundaries is not None:
        joined = join_lookup(joined, boundaries, _BLOCK_KEY, "left")
    decoded = joined.mapInPandas(
        decode,
        "ticker string, block bigint, turbulent array<double>, odd array<double>",
    )
    return (
        blocks.join(decoded, _BLOCK_KEY)
        .selectExpr(
            "ticker", "inline(arrays_zip(bars, turbulent, odd)) AS (bar, chance, odd)"
        )
        .selectExpr(
            "ticker",
            "bar.*",
            "IF(chance > 0.5, 'turbulent', 'calm') AS regime",
            "least(chance, 1) AS turbulent_probability",
            "odd > 0.5 AS is_outlier",
        )
    )


def _summarise_model_params(models: DataFrame) -> DataFrame:
    """Return each regime's per-bar volatility and mean duration in bars, and the outlier share."""
    t_variance = DEGREES_OF_FREEDOM / (DEGREES_OF_FREEDOM - 2)

    def summarise(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            params = Parameters.of(np.stack(frame.counts))
            yield frame[["ticker", "settled"]].assign(
                calm_volatility=frame.scale * np.sqrt(t_variance * params.variances[0]),
                calm_duration=1 / params.moves[0, 1],
                turbulent_volatility=frame.scale
                * np.sqrt(t_variance * params.variances[1]),
                turbulent_duration=1 / params.moves[1, 0],
                outlier_share=params.outlier_share,
            )

    return models.mapInPandas(
        summarise,
        """ticker string, calm_volatility double, calm_duration double, turbulent_volatility double,
        turbulent_duration double, outlier_share double, settled boolean""",
    )


def _iter_bounded_batches(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield batches of blocks that exceed ``_BARS_PER_BATCH`` by at most one block."""
    for frame in frames:
        for _, batch in frame.groupby(
            frame.returns.map(len).cumsum() // _BARS_PER_BATCH
        ):
            yield batch


def _standardise_returns(frame: pd.DataFrame) -> list[np.ndarray]:
    """Scale returns per ticker and mask jump reversals, so a bad print is one outlier, not two."""
    scaled = (
        returns / (scale or 1.0) for returns, scale in zip(frame.returns, frame.scale)
    )
    return [
        np.where(rebounds & (np.abs(returns) > _JUMP_THRESHOLD), np.nan, returns)
        for returns, rebounds in zip(scaled, frame.rebounds)
    ]


def _smooth_blocks(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Smooth blocks using their boundary weights. A block without any is a complete series."""
    blocks = Blocks(_standardise_returns(frame), np.stack(frame.counts))
    entries = blocks.parameters.stationary()
    exits = np.ones((2, len(frame)))
    for i, entry in enumerate(frame.get("entry", ())):
        if entry is not None:
            entries[:, i], exits[:, i] = entry, frame["exit"].iloc[i]
    return blocks.smooth(entries, exits)
