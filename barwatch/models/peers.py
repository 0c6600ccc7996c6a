"""Approximate nearest-neighbour search for each ticker's peers by cosine similarity.

Spherical k-means partitions the tickers into cells, and large cells are split into shards. Each
ticker probes only its nearest cells and a few shards in each, which avoids quadratic work even with
many near-duplicate vectors. The number of probes needed depends on the data, so the search computes
exact results for a validation sample and doubles the probe count until an upper confidence bound on
the similarity error is within the tolerance, or until the search is exhaustive. Each round keeps
the peers found so far and probes only new shards.

The sample is capped at 256 tickers and the centroids at 32 MB. Neither cap loosens the bound: a
noisier sample or coarser cells only increase the amount of searching.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from barwatch import schemas
from barwatch.functions.columns import derive, create_empty_df, named
from barwatch.models.vectors import (
    MAX_MATRIX_CELLS,
    ReturnVectors,
    iter_dense_blocks,
    to_dense,
)
from barwatch.plans.ranking import top_n_per_group
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import row_count, stage

log = logging.getLogger(__name__)

NUM_PEERS = 5
TOLERANCE = 0.05
TILE_ROWS = 2048

ArrowRows = pa.Table | pa.RecordBatch

_VALIDATION_SAMPLE_SIZE = 256
_STANDARD_ERRORS = 4
_INITIAL_PROBES = 4
_KMEANS_ITERATIONS = 2
_PAIRS_SCHEMA = schemas.schema(
    ticker=schemas.STRING, peer=schemas.STRING, similarity=schemas.DOUBLE
)


def find_similar_tickers(
    vectors: ReturnVectors,
    k: int = NUM_PEERS,
    tolerance: float = TOLERANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each ticker's approximate top ``k`` peers, ranked by exact cosine similarity.

    Args:
        tolerance: maximum loss in mean similarity compared with the exact top ``k`` peers.
        tile_rows: approximate number of tickers per task on each side of a comparison.
    """
    k = min(k, vectors.count - 1)
    top_peers = _rank_peers(
        create_empty_df(vectors.rows.sparkSession, _PAIRS_SCHEMA), 1
    )
    if k < 1:
        return top_peers
    centroids = _fit_centroids(vectors)
    sample = vectors.draw(min(_VALIDATION_SAMPLE_SIZE, 4 * len(centroids)), seed=1)
    exact = _exact_similarities(vectors, sample, k)
    index = stage(_with_nearest_cells(vectors.rows, centroids, 1))

    queries = vectors.rows
    prev_probes = 0
    num_probes = _INITIAL_PROBES
    max_probes = max(len(centroids), vectors.count / tile_rows)
    while True:
        pairs = _search_shards(
            index, queries, centroids, range(prev_probes, num_probes), k, tile_rows
        )
        top_peers = stage(
            _rank_peers(top_peers.drop("peer_rank").unionByName(pairs), k)
        )
        if num_probes >= max_probes:
            return top_peers
        approx = _mean_similarities(top_peers.where(col("ticker").isin(*exact)), k)
        errors = np.array(
            [score - approx.get(ticker, 0) for ticker, score in exact.items()]
        )
        error_bound = errors.mean() + _STANDARD_ERRORS * errors.std(ddof=1) / math.sqrt(
            len(errors)
        )
        log.info(
            "a reach of %d leaves a shortfall of at most %.4f", num_probes, error_bound
        )
        if error_bound <= tolerance:
            if row_count(top_peers) == k * vectors.count:
                return top_peers
            queries = vectors.rows.join(
                top_peers.where(f"peer_rank = {k}"), "ticker", "left_anti"
            )
        prev_probes = num_probes
        num_probes = 2 * num_probes


def _mean_similarities(ranked: DataFrame, k: int) -> dict[str, float]:
    """Return each ticker's mean of 1 + similarity. The offset makes a missing peer score lowest."""
    return dict(
        ranked.groupBy("ticker").agg(expr(f"sum(1 + similarity) / {k}")).collect()
    )


def _rank_peers(pairs: DataFrame, k: int) -> DataFrame:
    ranked = top_n_per_group(
        pairs, ["ticker"], [desc("similarity"), "peer"], k, "peer_rank"
    )
    return ranked.select("ticker", "peer", "peer_rank", "similarity")


def _fit_centroids(vectors: ReturnVectors) -> np.ndarray:
    num_cells = min(
        math.isqrt(vectors.count), max(MAX_MATRIX_CELLS // vectors.dimensions, 1)
    )
    centroids = to_dense(vectors.draw(num_cells, seed=0), vectors.dimensions)
    for _ in range(_KMEANS_ITERATIONS):

        def sum_by_cell(
            block: np.ndarray, centroids: np.ndarray = centroids
        ) -> np.ndarray:
            sums = np.zeros_like(centroids)
            np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
            return sums

        sums = vectors.sum_over_blocks(sum_by_cell)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _find_top_k_pairs(
    queries: ArrowRows, candidates: ArrowRows, dimensions: int, k: int
) -> pa.Table:
    """Return each query's ``k + 1`` most similar candidates, minus any self-match."""
    similarity = to_dense(queries, dimensions) @ to_dense(candidates, dimensions).T
    top_idx = np.argsort(-similarity, axis=1)[:, : k + 1]
    query_idx = np.repeat(np.arange(len(queries)), top_idx.shape[1])
    candidate_idx = top_idx.ravel()
    pairs = pa.table(
        {
            "ticker": queries["ticker"].take(query_idx),
            "peer": candidates["ticker"].take(candidate_idx),
            "similarity": np.clip(similarity[query_idx, candidate_idx], -1.0, 1.0),
        }
    )
    return pairs.filter(pc.not_equal(pairs["ticker"], pairs["peer"]))


def _exact_similarities(
    vectors: ReturnVectors, sample: pa.Table, k: int
) -> dict[str, float]:
    """Score each sampled ticker against its exact top ``k`` peers in one brute-force scan."""
    dimensions = vectors.dimensions

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k_pairs(sample, batch, dimensions, k).to_batches()

    return _mean_similarities(
        _rank_peers(vectors.rows.mapInArrow(scan, _PAIRS_SCHEMA), k), k
    )


def _with_nearest_cells(
    df: DataFrame, centroids: np.ndarray, num_cells: int
) -> DataFrame:
    """Add a ``cells`` column with the indices of each row's ``num_cells`` nearest centroids."""

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in iter_dense_blocks(batches, centroids.shape[1]):
            nearest = np.argsort(-(block @ centroids.T).round(9), axis=1, kind="stable")
            yield batch.append_column("cells", pa.array(list(nearest[:, :num_cells])))

    return df.mapInArrow(
        assign_cells, f"{df.schema.toNullable().toDDL()}, cells array<bigint>"
    )


def _search_shards(
    index: DataFrame,
    queries: DataFrame,
    centroids: np.ndarray,
    probes: range,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Return each query's top candidates in the shards newly covered by the ``probes`` range.

    A probe count of n covers n shards in each of a query's n nearest cells.
    """
    dimensions = centroids.shape[1]
    queries = derive(
        stage(_with_nearest_cells(queries, centroids, probes.stop)), seeks="true"
    )
    assigned = derive(index, seeks="false").unionByName(queries)
    assigned = assigned.selectExpr("*", "posexplode(cells) AS (nearness, cell)").drop(
        "cells"
    )
    sizes = assigned.groupBy("cell").agg(
        *named(
            seekers="count_if(seeks)", shards=f"ceil(count_if(NOT seeks) / {tile_rows})"
        )
    )
    num_probed = f"least({probes.stop}, shards)"
    # Salt each shard's queries into buckets (``party``) and replicate the shard to every bucket.
    sizes = derive(
        sizes.where("shards > 0"),
        visitors=f"greatest(seekers, 1) * {num_probed} / shards",
    )
    tiles = join_lookup(
        assigned, derive(sizes, parties=f"ceil(visitors / {tile_rows})"), ["cell"]
    )
    tiles = derive(tiles, step=f"explode(sequence(0, IF(seeks, {num_probed} - 1, 0)))")
    tiles = tiles.where(f"NOT seeks OR greatest(nearness, step) >= {probes.start}")
    query_salt = "array(pmod(hash(ticker), parties))"
    tiles = derive(
        tiles,
        shard="pmod(pmod(xxhash64(ticker), shards) + step, shards)",
        party=f"explode(IF(seeks, {query_salt}, sequence(0, parties - 1)))",
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["seeks"]
        return _find_top_k_pairs(
            tile.filter(is_query), tile.filter(pc.invert(is_query)), dimensions, k
        )

    return tiles.groupBy("cell", "shard", "party").applyInArrow(
        search_tile, _PAIRS_SCHEMA
    )
