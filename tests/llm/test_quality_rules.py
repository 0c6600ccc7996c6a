"""Tests for rule-based quality filtering. The low-quality texts are deliberately corrupted."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from barwatch.llm import robust
from barwatch.llm.quality_rules import (
    COUNT_COLUMNS,
    drop_low_quality,
    apply_quality_rules,
    with_text_metrics,
)
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.support import physical_plan, values


def test_counts_match_brute_force(spark):
    texts = [
        None,
        "",
        " \n\t\n",
        "a b c d",
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e f A b c d e",
        "one\n\n\none\none \n \n \none",
        "😀é\u00a0x\x0by\x1cz\r\n#*$%&|<>@",
        f"{generate_text(100_000, 1)} {generate_text(30, 1)}",
    ]
    actual = values(
        with_text_metrics(documents(spark, texts)), *COUNT_COLUMNS[:5], by="doc_id"
    )
    assert actual == list(map(brute_force.text_counts, texts))


def test_chi_square_quantiles_match_reference_values():
    assert robust.chi_square_quantile(0.975, 6) == pytest.approx(14.4494, abs=1e-4)
    assert robust.chi_square_quantile(0.5, 1) == pytest.approx(0.4549, abs=1e-4)


def test_estimate_is_robust_to_outlier_cluster(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[900.0, 500.0], [500.0, 400.0]])
    inliers = rng.multivariate_normal([50, -20], covariance, 3000)
    points = np.vstack([inliers, inliers, rng.normal([0, 100], 5, (1500, 2))])
    cohorts = np.repeat([0, 1], [3000, 4500])
    samples = pa.table({"cohort": cohorts, "x0": points[:, 0], "x1": points[:, 1]})
    estimates = robust.fit_estimates(spark.createDataFrame(samples), 2).collect()
    assert len(estimates) == 2
    for estimate in estimates:
        assert estimate.centre == pytest.approx([50, -20], abs=2)
        scatter = np.linalg.inv(np.reshape(estimate.precision, (2, 2)))
        np.testing.assert_allclose(scatter, covariance, rtol=0.15)
        assert estimate.log_det == pytest.approx(np.linalg.slogdet(scatter).logabsdet)


def test_filters_outliers_per_cohort(spark):
    def make_tabular_text(seed: int) -> str:
        return generate_text(80, seed).replace(" ", " | ")

    clean_rows = [{"text": generate_text(60 + seed, seed)} for seed in range(120)]
    clean_rows += [
        {"text": make_tabular_text(seed) + " ab" * (seed % 4), "source": "tables"}
        for seed in range(90)
    ]
    clean_rows += [
        {"text": generate_text(n, 7), "lang": None, "source": None}
        for n in (12, 30_000)
    ]
    clean_rows += [{"text": generate_text(70, 500), "doc_id": None}] * 2
    low_quality = [
        None,
        "",
        generate_text(9, 1),
        generate_text(40, 1) * 3,
        generate_text(90, 2).upper(),
        *[make_tabular_text(1)] * 200,
    ]
    low_quality += [
        {
            "text": generate_text(90, 3).replace(" ", "### "),
            "source": "alone",
            "lang": "yy",
        }
    ]

    docs = with_clashing_columns(documents(spark, clean_rows + low_quality))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id", by="doc_id") == [
        None,
        None,
        *range(len(clean_rows) - 2),
    ]
    assert "Python" not in physical_plan(filtered_df) + physical_plan(
        with_text_metrics(docs)
    )


@pytest.mark.parametrize(
    ("texts", "verdicts"),
    [
        ([], []),
        ([None, generate_text(50, 1)], [(True, False, None), (False, True, 0.0)]),
    ],
    ids=["no rows", "one usable row"],
)
def test_handles_too_few_rows_to_fit_estimate(spark, texts, verdicts):
    result_df = apply_quality_rules(with_text_metrics(documents(spark, texts)))
    assert values(result_df, "base_failed", "kept", "distance", by="doc_id") == verdicts
