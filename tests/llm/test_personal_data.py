"""Tests for PII detection and masking. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given, settings, strategies

from barwatch.llm import identifiers
from barwatch.llm.personal_data import (
    find_personal_data,
    learn_patterns,
    mask_personal_data,
)
from barwatch.settings import BROADCAST_ROWS
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.support import values

PII_FRAGMENTS = [
    "a@b.c",
    "_",
    "@",
    ".",
    "1",
    "25",
    "256",
    " ",
    "-",
    "+",
    "(",
    "4111",
    "1111",
    "1.2.3.4",
]


@settings(max_examples=500, deadline=None, database=None)
@given(
    strategies.lists(strategies.sampled_from(PII_FRAGMENTS), max_size=14).map("".join)
)
def test_linear_time_search_matches_reference_regexes(text):
    spans = [
        f"{kind}:{start}:{end}"
        for start, end, kind in identifiers.find_seeds(text.encode())
    ]
    assert sorted(spans) == sorted(brute_force.find_pii_spans(text))


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus that requires two rounds of pattern bootstrapping.

    The "ring us on" pattern is learned from seed matches, while "hotline" can only be
    learned from the numbers that "ring us on" finds.
    """
    texts = [f"Ring us on +44 20 7946 09{n:02} today." for n in range(8)]
    texts += [f"Ring us on 555-01{n:02} soon." for n in range(5)]
    texts += [f"Hotline: 555-01{n:02}" for n in range(5)]
    texts += [f"See the host{n}@example.org {'and the others ' * 20}" for n in range(8)]
    texts += [f"Logged at 192.0.2.{n}. Logged at 2024-01-1{n}." for n in range(8)]
    texts += ["Copied line from 198.51.100.7"] * 30
    return documents(spark, texts)


@pytest.fixture(scope="module")
def patterns(corpus):
    return learn_patterns(corpus)


def test_bootstraps_patterns_except_common_ambiguous_or_duplicated_contexts(patterns):
    kind_by_context = dict(values(patterns, "context", "kind", by="context"))
    assert kind_by_context["ring us on _"] == kind_by_context["hotline _"] == "phone"
    assert not {"the _", "logged at _", "from _"} & set(kind_by_context)


@pytest.mark.parametrize("broadcast_rows", [1000, 0], ids=["broadcast", "joined"])
def test_patterns_find_unseen_identifiers(spark, patterns, configure, broadcast_rows):
    configure(BROADCAST_ROWS, broadcast_rows)
    texts = [
        "Größe 😀 hotline (030) 901 820.",
        "Hotline 2024-05-06",
        "the 5550199 rivets",
        None,
    ]
    pii_df = find_personal_data(documents(spark, texts), patterns)
    assert values(pii_df, "masked_text", by="doc_id") == [
        "Größe 😀 hotline [PHONE].",
        *texts[1:],
    ]
    assert values(pii_df, "pii_spans", by="doc_id") == [
        [(16, 29, "phone", True)],
        [],
        [],
        [],
    ]


def test_masks_overlapping_and_adjacent_identifiers(spark):
    texts = [
        "me@192.0.2.1 wrote",
        "192.0.2.1 4111 1111 1111 1111",
        f'token = "{"ab12" * 10}"',
        "4111 1111 1111 1112 and 1.2.3.400",
    ]
    masked_df = mask_personal_data(documents(spark, texts))
    expected = ["[EMAIL] wrote", "[IP] [CARD]", 'token = "[KEY]"', texts[3]]
    assert values(masked_df, "text", by="doc_id") == expected


def test_handles_edge_case_rows_and_long_character_runs(spark):
    long_text = " ".join(
        ["a" * 400_000 + "@", "7" * 400_000, "+1" + " " * 400_000, generate_text(9, 1)]
    )
    rows = [
        None,
        "",
        f"{long_text} x@example.org",
        *[{"doc_id": None, "text": "192.0.2.9"}] * 2,
    ]
    docs = with_clashing_columns(documents(spark, rows))
    masked_df = mask_personal_data(docs)
    assert masked_df.columns == docs.columns
    assert values(masked_df, "text", by="doc_id") == [
        "[IP]",
        "[IP]",
        None,
        "",
        f"{long_text} [EMAIL]",
    ]


def test_handles_empty_table(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
