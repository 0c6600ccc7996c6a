"""Test the models against brute-force NumPy references, synthetic data and holdout metrics."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from barwatch import build_features
from barwatch.models import alert_risk, forecast, outliers, segments
from barwatch.models.factor import fit_market_factor
from barwatch.models.peers import find_similar_tickers
from barwatch.models.regimes import fit_regimes
from barwatch.models.vectors import ReturnVectors
from barwatch.queries import alerts_sql, cleaning_sql, market_sql, models
from barwatch.queries.inputs import TRAINING_CUTOFF
from tests.support import (
    assert_same_rows,
    NOW,
    bar,
    day,
    run_duckdb_query,
    feed,
    make_df,
    with_feed_metadata,
    random_walk,
    values,
    write_landed_tables,
)

BAR_SORT_COLUMNS = ["ticker", "timestamp"]


@pytest.fixture(scope="module")
def bars(data_dir) -> pd.DataFrame:
    """Return bars with features and alert labels, sorted by ticker and timestamp."""
    return in_order(run_duckdb_query(alerts_sql.LABELLED_BARS, data_dir).to_pandas())


@pytest.fixture(scope="module")
def unit_vectors(data_dir) -> pd.DataFrame:
    """Return the L2-normalised daily return vector of each eligible ticker."""
    daily_bars = run_duckdb_query(market_sql.DAILY_BARS, data_dir).to_pandas()
    returns = daily_bars.pivot(index="ticker", columns="bar_date", values="day_return")
    returns = returns[
        (returns.count(axis=1) >= 60) & (returns.abs().sum(axis=1) > 0)
    ].fillna(0)
    return returns.div(np.linalg.norm(returns, axis=1), axis=0)


def in_order(pdf: pd.DataFrame, by=BAR_SORT_COLUMNS) -> pd.DataFrame:
    return pdf.sort_values(by).reset_index(drop=True)


def make_return_vectors(spark, returns: np.ndarray) -> ReturnVectors:
    rows = [
        {"ticker": f"T{t:03}", "bar_date": day(d).date(), "day_return": value}
        for (t, d), value in np.ndenumerate(returns)
    ]
    daily_df = make_df(spark, rows, "ticker string, bar_date date, day_return double")
    return ReturnVectors.of(daily_df, min_days=1)


def test_forecast_matches_least_squares_fit_on_training_data(spark, data_dir, bars):
    targets = bars.groupby("ticker")[["timestamp", "volatility_5d"]].shift(-5)
    design = np.c_[np.ones(len(bars)), bars[list(forecast.INPUTS)]]
    is_train = targets.timestamp < TRAINING_CUTOFF
    is_holdout = bars.timestamp >= TRAINING_CUTOFF
    weights = np.linalg.lstsq(design[is_train], targets.volatility_5d[is_train])[0]

    result = in_order(models.volatility_forecast(spark, data_dir).toPandas())
    np.testing.assert_allclose(result.forecast, design[is_holdout] @ weights, rtol=1e-7)
    np.testing.assert_allclose(
        result.actual, targets.volatility_5d[is_holdout], atol=1e-12
    )


@pytest.mark.parametrize("third", ["2 * id + 1", "7"], ids=["collinear", "constant"])
def test_forecast_is_null_for_rank_deficient_features(spark, third):
    feature_exprs = zip(
        ("id", "id * id", third, "id % 3"), forecast.INPUTS, strict=True
    )
    examples_df = spark.range(20).selectExpr(
        *(f"double({expr}) AS {name}" for expr, name in feature_exprs),
        "'A' AS ticker",
        "sqrt(id) AS actual",
        *(
            f"TIMESTAMP_NTZ '2024-01-01' AS {name}"
            for name in ("timestamp", "known_at")
        ),
    )
    forecasts_df = forecast.apply_forecast(
        examples_df, forecast.fit_forecast(examples_df, NOW)
    )
    assert values(forecasts_df, "forecast") == [None] * 20


def test_risk_is_calibrated_and_beats_chance_on_holdout_set(
    spark, data_dir, bars, tmp_path
):
    events = bars.rule.isin([1, 2]).astype(float).groupby(bars.ticker)
    future_alerts = sum(events.shift(-offset) for offset in range(1, 6))[
        bars.timestamp >= TRAINING_CUTOFF
    ]

    result = in_order(
        models.alert_risk_model(spark, data_dir, str(tmp_path)).toPandas()
    )
    np.testing.assert_array_equal(
        result.label.astype(float), future_alerts.clip(upper=1)
    )
    assert result.risk.between(0, 1).all()
    labelled = result.dropna().astype({"label": bool})
    positives, negatives = (
        labelled.risk[labelled.label == label].to_numpy() for label in (True, False)
    )
    auc = (positives[:, None] > negatives).mean()
    assert auc > 0.62
    assert labelled.risk.mean() == pytest.approx(labelled.label.mean(), abs=0.01)
    metrics = spark.read.parquet(f"{tmp_path}/risk_quality.parquet").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)


def test_risk_features_have_no_lookahead_bias(spark):
    def compute_features(rows: list[dict]) -> list:
        examples = alert_risk.risk_examples(build_features(feed(spark, rows)))
        return values(examples, *alert_risk.FEATURES)

    rows = random_walk("AAA", 120, seed=4)
    assert compute_features(rows[:80]) == compute_features(rows)[:60]


def test_every_bar_gets_default_risk_without_training_rows(spark, tmp_path):
    recent_dir = write_landed_tables(
        tmp_path, raw_bars=with_feed_metadata(bar(300 + i) for i in range(23))
    )
    assert (
        values(models.alert_risk_model(spark, recent_dir), "label", "risk")
        == [(None, 0.5)] * 3
    )


def test_outliers_are_bars_above_mahalanobis_threshold(spark, data_dir, bars):
    expected = []
    for _, group in bars.groupby("ticker"):
        points = group[list(outliers.MEASURES)]
        if (
            len(group) >= 30
            and points.nunique().min() > 1
            and np.linalg.det(points.corr()) >= 1e-6
        ):
            centred = (points - points.mean()).to_numpy()
            distance = np.sqrt(
                (centred @ np.linalg.inv(points.cov()) * centred).sum(axis=1)
            )
            expected.append(group.assign(distance=distance)[distance > 4])
    result = in_order(
        models.multivariate_outliers(spark, data_dir).toArrow().to_pandas()
    )
    pd.testing.assert_frame_equal(
        result, in_order(pd.concat(expected))[result.columns], rtol=1e-8
    )


def test_outlier_model_excludes_short_constant_and_collinear_series(spark):
    range_exprs = {
        "constant": "2D",
        "collinear": "id + id % 7",
        "usable": "id % 5",
        "short": "id % 5",
    }
    stack_args = ", ".join(
        f"'{name}', double({expr})" for name, expr in range_exprs.items()
    )
    df = spark.range(30).selectExpr(
        "double(id) AS daily_return",
        "double(id % 7) AS volume_ratio",
        f"stack(4, {stack_args}) AS (ticker, high_low_range)",
    )
    model = outliers.fit_outlier_model(
        df.where("ticker <> 'short' OR daily_return > 0")
    )
    assert values(model, "ticker", by="ticker") == ["usable"]


def best_kmeans_cost(points: np.ndarray, num_clusters: int) -> float:
    """Return the lowest k-means cost over 500 random initialisations."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(500):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(15):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[assignments == k].mean(axis=0) for k in set(assignments)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_segments_have_near_optimal_kmeans_cost(spark, data_dir, bars):
    result = in_order(models.ticker_segments(spark, data_dir).toPandas(), "ticker")
    feature_columns = ["volatility_20d", "high_low_range", "vwap_premium", "volume"]
    by_ticker = bars.assign(vwap_premium=bars.vwap_premium.abs()).groupby("ticker")
    means = by_ticker[feature_columns].mean()[by_ticker.size() >= 20]
    features = means.assign(volume=np.log1p(means.volume.clip(lower=0)))
    np.testing.assert_allclose(result[list(segments.SEGMENT_FEATURES)], features)

    points = ((features - features.mean()) / features.std()).to_numpy()
    centroids = np.array(
        [points[result.segment == k].mean(axis=0) for k in (1, 2, 3, 4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_array_equal(result.segment, distances.argmin(axis=1) + 1)
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-9)
    assert (result.distance**2).sum() <= 1.05 * best_kmeans_cost(points, 4)


@pytest.mark.parametrize("different", [0, 1, 3])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, different):
    varying_col, *constant_cols = segments.SEGMENT_FEATURES
    features_df = spark.range(2 * different).selectExpr(
        "string(id) AS ticker",
        f"double(id DIV 2) AS {varying_col}",
        *(f"1D AS {c}" for c in constant_cols),
    )
    members_df = segments.fit_segments(features_df).members
    expected = [(i // 2 + 1, 0.0) for i in range(2 * different)]
    assert values(members_df, "segment", "distance", by="ticker") == expected


def leading_loadings(matrix: np.ndarray) -> np.ndarray:
    loadings = matrix @ np.linalg.svd(matrix, full_matrices=False).Vh[0]
    return loadings * np.sign(loadings.sum())


def test_market_factor_matches_leading_singular_vector(
    spark, data_dir, unit_vectors, tmp_path
):
    result = in_order(
        models.market_factor(spark, data_dir, str(tmp_path)).toPandas(), "ticker"
    )
    loadings = leading_loadings(unit_vectors.to_numpy())
    assert list(result.ticker) == list(unit_vectors.index)
    np.testing.assert_allclose(result.loading, loadings, atol=1e-10)
    np.testing.assert_allclose(result.explained_share, (loadings**2).mean())
    saved_factor = (
        pd.read_parquet(tmp_path / "market_factor.parquet").set_index("bar_date").factor
    )
    np.testing.assert_allclose(
        unit_vectors[saved_factor.index] @ saved_factor, loadings, atol=1e-10
    )


def test_market_factor_is_fitted_iteratively_above_max_cells(spark):
    rng = np.random.default_rng(2)
    returns = np.outer(rng.normal(size=12), rng.normal(size=20))
    returns += 0.05 * rng.normal(size=returns.shape)
    model = fit_market_factor(make_return_vectors(spark, returns), max_cells=20 * 6)
    expected = leading_loadings(
        returns / np.linalg.norm(returns, axis=1, keepdims=True)
    )
    assert values(model.loadings, "loading", by="ticker") == pytest.approx(
        expected, abs=1e-9
    )


def assert_peers_near_optimal(
    result: pd.DataFrame, vectors: pd.DataFrame, max_shortfall: float
) -> None:
    similarities = vectors @ vectors.T
    num_peers = min(5, len(vectors) - 1)
    result = in_order(result, ["ticker", "peer_rank"])
    assert list(result.peer_rank) == [*range(1, num_peers + 1)] * len(vectors)
    assert (
        not result.duplicated(["ticker", "peer"]).any()
        and (result.ticker != result.peer).all()
    )
    assert (result.groupby("ticker").similarity.diff().dropna() <= 0).all()
    expected = [similarities.at[row.ticker, row.peer] for row in result.itertuples()]
    np.testing.assert_allclose(result.similarity, expected, atol=1e-12)
    exact_top_k = np.sort(similarities.to_numpy() - 3 * np.eye(len(vectors)), axis=1)[
        :, -num_peers:
    ]
    assert result.similarity.mean() >= exact_top_k.mean() - max_shortfall


def test_approximate_peers_are_near_optimal(spark, data_dir, unit_vectors):
    assert_peers_near_optimal(
        models.approx_similar_tickers(spark, data_dir).toPandas(), unit_vectors, 0.03
    )


@pytest.mark.parametrize(
    ("tickers", "tolerance", "shortfall"),
    [(3, 0.002, 1e-12), (150, 0.002, 0.01), (150, -1.0, 1e-12)],
    ids=["few tickers", "close", "exhaustive"],
)
def test_peer_search_widens_for_noisy_and_duplicate_vectors(
    spark, tickers, tolerance, shortfall
):
    returns = np.random.default_rng(3).normal(size=(tickers, 30))
    returns[: tickers // 3] = returns[0]
    vectors = make_return_vectors(spark, np.vstack([returns, np.zeros(30)]))
    result = find_similar_tickers(vectors, tolerance=tolerance, tile_rows=8).toPandas()
    normalised = returns / np.linalg.norm(returns, axis=1, keepdims=True)
    assert_peers_near_optimal(
        result,
        pd.DataFrame(normalised, [f"T{t:03}" for t in range(tickers)]),
        shortfall,
    )


@pytest.mark.parametrize("block_rows", [640, 100], ids=["one block", "shared model"])
def test_synthetic_regimes_are_recovered_despite_stock_split(spark, block_rows):
    is_turbulent = np.arange(600) // 60 % 3 == 1
    log_returns = np.random.default_rng(4).normal(size=600) * np.where(
        is_turbulent, 0.03, 0.008
    )
    log_returns[200] = -np.log(2)
    rows = [
        bar(i, close=close)
        for i, close in enumerate(100 * np.exp(log_returns.cumsum()))
    ]
    edge_cases = [
        bar(0, ticker="ONE"),
        *(bar(i, ticker="ZERO", close=float(i < 5)) for i in range(9)),
    ]

    regimes = fit_regimes(feed(spark, rows + edge_cases), block_rows)
    labels = in_order(regimes.labels.toPandas())
    assert len(labels) == 610 and labels.turbulent_probability.between(0, 1).all()
    assert ((labels.regime[:600] == "turbulent") == is_turbulent).mean() > 0.95
    assert list(np.flatnonzero(labels.is_outlier)) == [200]
    assert set(labels.regime[600:]) == {"calm"}
    params = regimes.parameters.where("ticker = 'AAA'").first()
    volatilities = (params.calm_volatility, params.turbulent_volatility)
    assert volatilities == pytest.approx((0.008, 0.03), rel=0.25)


def test_regimes_cover_all_bars_persist_and_separate_return_magnitudes(
    spark, data_dir, bars
):
    labels = in_order(models.volatility_regimes(spark, data_dir).toArrow().to_pandas())
    clean_bars = in_order(
        run_duckdb_query(cleaning_sql.CLEAN_BARS, data_dir).to_pandas()
    )
    pd.testing.assert_frame_equal(
        labels[BAR_SORT_COLUMNS], clean_bars[BAR_SORT_COLUMNS]
    )
    assert labels.anomaly_type.count() == bars.anomaly_type.count()

    assert labels.is_outlier.mean() < 0.01
    inliers = labels.assign(move=labels.log_return.abs())[~labels.is_outlier]
    mean_abs_returns = inliers.pivot_table(
        "move", index="ticker", columns="regime"
    ).dropna()
    assert (mean_abs_returns.turbulent > mean_abs_returns.calm).all()
    assert (mean_abs_returns.turbulent / mean_abs_returns.calm).median() > 2
    assert (labels.regime == labels.regime.shift()).mean() > 0.95
    persistence = labels.groupby("ticker").regime.agg(
        lambda s: (s == s.shift())[1:].mean()
    )
    assert persistence.min() > 0.9


def test_regimes_are_independent_of_block_size(spark):
    is_turbulent = np.arange(900) // 90 % 3 == 1
    log_returns = np.random.default_rng(5).standard_t(5, 900) * np.where(
        is_turbulent, 0.02, 0.007
    )
    bars_df = feed(
        spark,
        [bar(i, close=c) for i, c in enumerate(100 * np.exp(log_returns.cumsum()))],
    )
    single_block_fit, *multi_block_fits = (
        fit_regimes(bars_df, block_rows) for block_rows in (10**6, 640, 100)
    )
    for regimes in multi_block_fits:
        assert_same_rows(regimes.labels, single_block_fit.labels)
        assert_same_rows(regimes.parameters, single_block_fit.parameters)
    assert single_block_fit.parameters.first().settled


def test_calm_intraday_series_stays_calm_despite_bad_ticks(spark):
    rng = np.random.default_rng(6)
    closes = 100 * np.exp(rng.normal(0, 0.001, 6000).cumsum())
    closes[rng.choice(6000, 40)] *= rng.choice([0.9, 0.98, 1.03, 1.1], 40)
    regimes = fit_regimes(
        feed(spark, [bar(i / 1000, close=c) for i, c in enumerate(closes)])
    )
    assert set(values(regimes.labels, "regime")) == {"calm"}


def test_market_factor_handles_tied_singular_values(spark):
    model = fit_market_factor(make_return_vectors(spark, np.eye(20)[:2]), max_cells=20)
    loadings = np.array(values(model.loadings, "loading", by="ticker"))
    assert loadings @ loadings == pytest.approx(1)
