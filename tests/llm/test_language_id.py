"""Tests for language identification, using two synthetic languages."""

from __future__ import annotations

import numpy as np
import pytest

from barwatch.llm import ppm
from barwatch.llm.language_id import ORDER, fit_language_models, identify_language
from tests.llm import brute_force
from tests.llm.corpus import (
    SYLLABLES,
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import values

LANGUAGES = {"aa": SYLLABLES, "bb": "kä ol im en ür as it ov reb nad leg soh".split()}
TRAINING_TEXTS = {
    lang: [generate_text(60, seed, syllables) for seed in range(15)]
    for lang, syllables in LANGUAGES.items()
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        {"lang": lang, "text": text}
        for lang, texts in TRAINING_TEXTS.items()
        for text in texts
    ]
    invalid_rows = [
        {"lang": None, "text": "ka"},
        {"lang": "cc", "text": "12"},
        {"lang": "dd"},
    ]
    return with_clashing_columns(documents(spark, rows + rows[:1] * 50 + invalid_rows))


@pytest.fixture(scope="module")
def models(labelled):
    return fit_language_models(labelled)


def test_code_lengths_match_bytewise_reference_coder(spark, models):
    texts = [
        "k",
        "Ka lo",
        "unseen 😀 bytes\x00",
        generate_text(40, 99),
        generate_text(40, 98, LANGUAGES["bb"]),
    ]
    predictions_df = identify_language(documents(spark, texts), models)
    for text, (lang, bits) in zip(
        texts, values(predictions_df, "lang_pred", "code_bits", by="doc_id")
    ):
        bits_by_lang = {
            name: brute_force.ppm_bits(samples, text, ORDER)
            for name, samples in TRAINING_TEXTS.items()
        }
        assert bits == pytest.approx(min(bits_by_lang.values())) == bits_by_lang[lang]


@pytest.mark.parametrize("context", [b" kal", b"zzzz", b"\xff" * 4])
def test_next_byte_probabilities_sum_to_one(models, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(-ppm.code_lengths(models["aa"], ngrams)).sum() == pytest.approx(1)


def test_classifies_held_out_and_edge_case_texts(spark, models):
    held_out_texts = [
        generate_text(8, 100 + n, LANGUAGES[lang])
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    docs = documents(
        spark, [None, "", "12 + 3 😀", *held_out_texts, generate_text(300_000, 1)]
    )
    predictions_df = identify_language(with_clashing_columns(docs), models)
    assert_clashing_columns_preserved(predictions_df, "score")
    languages, scores = zip(*values(predictions_df, "lang_pred", "score", by="doc_id"))
    assert list(languages) == ["und"] * 3 + ["aa", "bb"] * 10 + ["aa"]
    assert scores[:3] == (0, 0, 0) and 0.99 < min(scores[3:]) <= max(scores) <= 1


def test_ties_resolve_to_first_language(spark, models):
    predictions_df = identify_language(
        documents(spark, ["ka"]), {"a": models["aa"], "b": models["aa"]}
    )
    assert values(predictions_df, "lang_pred", "score", by="doc_id") == [("a", 0.5)]


def test_training_sample_is_bounded_and_covers_every_language(labelled):
    models = fit_language_models(labelled, bytes_per_language=1)
    assert list(models) == ["aa", "bb"]
    assert models["aa"][0]["totals"][0] in {
        len(text.encode()) for text in TRAINING_TEXTS["aa"]
    }


def test_handles_empty_tables(spark, models):
    assert identify_language(documents(spark, []), models).collect() == []
    empty_models = fit_language_models(documents(spark, []))
    assert (
        identify_language(documents(spark, ["ka"]), empty_models).first().lang_pred
        == "und"
    )
