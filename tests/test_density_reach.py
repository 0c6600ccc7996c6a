"""Tests that kernel density estimation skips only negligible terms."""

from __future__ import annotations

import numpy as np
import pytest

from barwatch.operators import distributions
from tests.support import make_df, values


@pytest.mark.parametrize("scale", [1e-9, 1.0, 1e6])
def test_kernel_truncation_limits_terms_without_losing_accuracy(
    spark, monkeypatch, scale
):
    sample = scale * np.append(
        np.random.default_rng(1).normal(size=2000), [-30.0, 30.0]
    )
    original_sum_per_step = distributions._sum_per_step
    term_counts = []

    def spy_sum_per_step(terms_df, *grid_args):
        term_counts.append(terms_df.count())
        return original_sum_per_step(terms_df, *grid_args)

    monkeypatch.setattr(distributions, "_sum_per_step", spy_sum_per_step)
    density_df = distributions.estimate_kernel_density(
        make_df(spark, [{"v": v} for v in sample], "v double"), "v"
    )
    x, density = np.transpose(values(density_df, "x", "density", by="point_no"))

    bandwidth = sample.std(ddof=1) * len(sample) ** -0.2
    kernels = np.exp(-(((x[:, None] - sample) / bandwidth) ** 2) / 2)
    expected = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    np.testing.assert_allclose(
        density, np.where(expected < 1e-12, 0, expected), rtol=1e-11
    )
    assert term_counts[0] < 35 * len(sample)
