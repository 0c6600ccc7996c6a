"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from barwatch import settings
from barwatch.llm.minhash import MinHash
from barwatch.llm.near_duplicates import (
    TILE_SHINGLES,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import values


def make_edge_case_corpus() -> list[str | None]:
    """Build a shuffled corpus of near-duplicate edge cases.

    Covers pairs exactly at the similarity threshold, transitive matches, a large cluster
    with outliers, and texts that share boilerplate.
    """
    rng = random.Random(0)
    words = [f"w{n}" for n in range(104)]
    texts = [
        None,
        "",
        " \n",
        "",
        "Two words",
        "two\tWORDS",
        "two words more",
        "É a",
        "é a",
    ]
    texts += [" ".join(part) for part in (words, words[:79], words[26:])]
    texts += [
        replace_words(generate_text(100, 1), range(5, 5 + 14 * step, 7))
        for step in range(7)
    ]
    texts += [
        replace_words(generate_text(120, 2), rng.sample(range(120), n % 7), n)
        for n in range(90)
    ]
    texts += [
        replace_words(generate_text(120, 2), [*range(9, 60, 10), 70 + n], "clan")
        for n in range(12)
    ]
    texts += [
        f"{generate_text(60, 3)} {generate_text(4 + n, 100 + n)}" for n in range(40)
    ]
    texts += [
        f"{generate_text(60, 3)} {generate_text(15, 200 + n // 2)} end{n}"
        for n in range(120)
    ]
    texts += [generate_text(50, 4)] * 60 + [
        generate_text(60_000, 5),
        replace_words(generate_text(60_000, 5), [7]),
    ]
    rng.shuffle(texts)
    return texts


def assert_groups_equal_brute_force(
    spark, texts: list[str | None], tile_shingles: int
) -> None:
    expected = brute_force.near_duplicate_groups(dict(enumerate(texts)))
    groups_df = group_near_duplicates(
        documents(spark, texts), tile_shingles=tile_shingles
    )
    assert values(groups_df, *groups_df.columns, by="doc_id") == [
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for doc_id, (n_shingles, component_id) in expected.items()
    ]


@pytest.mark.parametrize(
    "tile_shingles", [TILE_SHINGLES, 1000], ids=["roomy", "tiny tiles"]
)
def test_groups_match_brute_force(spark, tile_shingles):
    assert_groups_equal_brute_force(spark, make_edge_case_corpus(), tile_shingles)


def test_splitting_skewed_keys_preserves_groups(spark, configure, monkeypatch):
    configure(settings.SLICE_ROWS, 20)
    monkeypatch.setattr("barwatch.plans.skew._KEYS_PER_TASK", 1000)
    assert_groups_equal_brute_force(spark, make_edge_case_corpus(), 1000)


@pytest.mark.parametrize(
    ("similarity", "least_share", "most_share"), [(0.75, 0.995, 1), (0.4, 0, 0.001)]
)
def test_candidate_pruning_respects_miss_probability(
    similarity, least_share, most_share
):
    minhash = MinHash.design(miss_probability=0.01)
    n_pairs = 20_000
    mismatches = (
        np.random.default_rng(1).random((n_pairs, len(minhash.multipliers)))
        > similarity
    )
    candidates = minhash.survivors(
        np.zeros(mismatches.shape[1], bool), mismatches, np.arange(n_pairs)
    )
    assert least_share <= len(candidates) / n_pairs <= most_share


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a = generate_text(80, 1)
    text_b = generate_text(80, 2)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, replace_words(text_a, [3])),
        (2, text_b),
        (3, text_b),
    ]
    rows += [(None, text_a), (4, None), (5, None)]
    docs = documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    docs = with_clashing_columns(docs)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", by="doc_id") == [None, 1, 4, 5]


def test_handles_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
