"""Tests for resampling sources to match target mixture weights."""

from __future__ import annotations

import random

import numpy as np
import pytest

from barwatch.llm import mixing
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, values

DOC_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"


def sized(spark, rows):
    return make_df(
        spark,
        [dict(zip(("doc_id", "source", "size"), row)) for row in rows],
        DOC_SIZE_SCHEMA,
    )


def test_exponentially_tilted_rates_meet_targets_deterministically(spark):
    rng = random.Random(0)
    counts = {
        "hot": 1500,
        "Z": 200,
        "a": 12,
        "é": 150,
        "😀": 60,
        "\uffff": 300,
        "": 80,
        None: 90,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, source, int(rng.lognormvariate(5, 1))) for n, source in enumerate(sources)
    ]
    docs = sized(spark, [*rows, (-1, "wordless", 0)])
    weights = mixing.cyclic_weights(docs, (1, 2, 3))
    mixed_df = mixing.mix_sources(docs, weights)

    result = mixed_df.collect()
    totals = {
        row.source: sum(r.size for r in result if r.source == row.source)
        for row in result
    }
    for source, target in brute_force.compute_mix_targets(totals).items():
        source_rows = [row for row in result if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            totals[source],
            pytest.approx(target),
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, abs=0.2
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.002)
        multipliers = [
            np.log(row.rate) / row.size for row in source_rows if 0 < row.rate < 3
        ] or [0]
        assert np.ptp(multipliers) < 1e-12
    assert all(abs(row.copies - row.rate) < 1 and row.copies <= 3 for row in result)
    assert_same_rows(mixed_df, mixing.mix_sources(docs.repartition(7), weights))


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (1, "a", None),
        (2, "a", -4),
        (None, "a", 10),
        (None, "a", 10),
        (3, "unlisted", 10**12),
    ]
    weights = [{"source": "a", "weight": 1.0}] * 2 + [
        {"source": "absent", "weight": 5.0}
    ]
    weights = make_df(spark, weights, "source string, weight double")
    mixed_df = mixing.mix_sources(with_clashing_columns(sized(spark, rows)), weights)
    assert_clashing_columns_preserved(mixed_df, "size", "rate", "copies")
    assert values(mixed_df, "copies", by="doc_id") == [3, 3, 0, 0, 0]
    assert values(mixing.explode_copies(mixed_df), "copy", by="copy") == [
        1,
        1,
        2,
        2,
        3,
        3,
    ]


def test_rounding_is_unbiased_for_equal_length_documents(spark):
    docs = sized(spark, [(n, "ab"[n % 2], 100) for n in range(600)])
    mixed_df = mixing.mix_sources(docs, mixing.cyclic_weights(docs, (1, 2)))
    sampled_sizes = values(
        mixed_df.groupBy("source").sum("taken"), "sum(taken)", by="source"
    )
    assert sampled_sizes == pytest.approx([20_000, 40_000], abs=100)


def test_counts_words_and_handles_empty_table(spark):
    word_counts_df = mixing.with_word_count(
        documents(spark, [None, "", "a\u00a0b\x0bc ", "a " * 10**6])
    )
    assert values(word_counts_df, "size", by="doc_id") == [0, 0, 2, 10**6]
    empty_df = sized(spark, [])
    assert (
        mixing.mix_sources(empty_df, mixing.cyclic_weights(empty_df, (1,))).collect()
        == []
    )
