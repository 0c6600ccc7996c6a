"""Tests for the quality classifier. The low-quality texts are deliberately corrupted."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from barwatch.llm.boosting import BoostingParams
from barwatch.llm.quality_classifier import (
    STATISTICS,
    fit_quality_model,
    score_quality,
    compute_text_statistics,
)
from barwatch.llm.tables import CORPUS_TABLES
from barwatch.llm.texts import TextBatch
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, values


def labels(spark, pairs):
    rows = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs]
    return make_df(spark, rows, CORPUS_TABLES["labels"])


def test_trees_learn_feature_interaction_and_match_row_wise_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    y_true = ((rows[:, 0] > 0.3) != (rows[:, 2] > -0.5)).astype(int)
    model = BoostingParams(trees=30).fit(rows[:2000], y_true[:2000])
    assert ((model.probabilities(rows[2000:]) > 0.5) == y_true[2000:]).mean() > 0.97

    for row, probability in zip(rows[:20], model.probabilities(rows[:20])):
        margin = model.base
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_statistics_do_not_leak_between_adjacent_texts():
    rows = compute_text_statistics(
        TextBatch.of(pa.array(["ab cd", None, "Ab cd\nab cd", ""]))
    )
    assert not rows[[1, 3]].any()
    first, third = (dict(zip(STATISTICS, row)) for row in rows[[0, 2]])
    assert (first["words"], first["repeated_1gram_share"]) == (2, 0)
    assert (third["repeated_2gram_share"], third["repeated_line_share"]) == (
        1 / 3,
        1 / 2,
    )
    assert (third["capital_share"], third["words_per_line"]) == (1 / 11, 2)


def test_classifies_unlabelled_documents_with_edge_case_rows(spark):
    def make_text(doc_id: int) -> str:
        clean = generate_text(50 + doc_id, doc_id)
        return (clean, clean.upper(), clean, clean.replace(" ", " | "))[doc_id % 4]

    edge_cases = [
        None,
        "",
        generate_text(300_000, 1),
        *[{"doc_id": None, "text": generate_text(99, 2)}] * 2,
    ]
    docs = with_clashing_columns(
        documents(spark, [*map(make_text, range(200)), *edge_cases])
    )
    label_rows = [(n, 1 - n % 2) for n in range(150)] * 2 + [
        (None, 1),
        (3, None),
        (999, 0),
        (200, 0),
    ]
    scored_df = score_quality(
        docs, fit_quality_model(docs, labels(spark, label_rows), max_rows=120)
    )
    assert_clashing_columns_preserved(scored_df, "score")
    dup_score_a, dup_score_b, *scores, null_score, empty_score, long_score = values(
        scored_df, "score", by="doc_id"
    )
    assert [score > 0.7 for score in scores[150:]] == [True, False] * 25
    assert (
        dup_score_a == dup_score_b
        and null_score == empty_score
        and 0 < empty_score < 1
        and 0 < long_score < 1
    )


def test_handles_empty_tables(spark):
    docs = documents(spark, ["some text"])
    model = fit_quality_model(docs, labels(spark, []))
    assert score_quality(docs, model).first().score == 0.5
    assert score_quality(documents(spark, []), model).collect() == []
