"""Tests for benchmark decontamination. All questions and answers are synthetic."""

from __future__ import annotations

import pytest

from barwatch.llm.decontamination import drop_contaminated, find_contamination
from barwatch.llm.tables import CORPUS_TABLES
from barwatch.settings import SLICE_ROWS
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, physical_plan, values

QUESTION = "Which of the nine moons of Zoré turns fastest, and why does it do so?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, "turns fastest"),
    (2, generate_text(40, 1)),
    (None, "nameless item"),
    (4, None),
    (5, " ?! "),
    (6, "la " * 12),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return make_df(spark, rows, CORPUS_TABLES["benchmark"])


@pytest.mark.parametrize(
    "automaton_bytes", [10_000, 150], ids=["one automaton", "in parts"]
)
def test_hits_match_brute_force_reference(spark, automaton_bytes):
    long_item = generate_text(40, 1).split()
    texts = [
        None,
        "",
        "...",
        QUESTION.upper(),
        QUESTION.replace(" ", " -_\n"),
        "it turns",
        "fastest of all",
        "returns fastestly",
        "a nameless item",
        " ".join(long_item[3:12]),
        " ".join([*long_item[:11], "gap", *long_item[25:]]),
        "la " * 3000,
        f"{generate_text(300_000, 2)} {QUESTION}",
    ]
    docs = documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    result = find_contamination(docs, benchmark(spark), automaton_bytes=automaton_bytes)
    expected = brute_force.find_benchmark_overlaps(texts, BENCHMARK_ITEMS)
    assert values(result, "n_words", "n_hit", "item_ids", by="doc_id") == expected
    assert expected[-1] == (300_015, 15, ["10", "9"])


def test_spans_are_code_point_offsets_into_original_text(spark):
    text = f"😀 größer:  {QUESTION}  Ende. It TURNS\t fastest!"
    row = find_contamination(documents(spark, [text]), benchmark(spark)).first()
    assert [text[s.start : s.end] for s in row.hit_spans] == [
        QUESTION[:-1],
        "TURNS\t fastest",
    ]


def test_handles_duplicate_rows_null_ids_and_clashing_columns(spark):
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id in (1, None)
        for text in (QUESTION, "ok")
    ]
    docs = with_clashing_columns(documents(spark, rows * 2))
    assert_clashing_columns_preserved(
        find_contamination(docs, benchmark(spark)), "n_words"
    )
    clean_docs = drop_contaminated(docs, benchmark(spark))
    assert clean_docs.columns == docs.columns
    assert (
        values(clean_docs, "doc_id", "text", by="doc_id")
        == [(None, "ok")] * 2 + [(1, "ok")] * 2
    )


def test_handles_empty_tables(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    result = find_contamination(documents(spark, [QUESTION]), benchmark(spark, []))
    assert values(result, "n_words", "n_hit", by="doc_id") == [(15, 0)]


def test_texts_are_scanned_once_and_never_shuffled(spark):
    docs = spark.range(5).selectExpr("id AS doc_id", "string(id) AS text")
    plan = physical_plan(drop_contaminated(docs, benchmark(spark)))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_duplicate_and_null_texts_do_not_skew_partitions_between_passes(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(SLICE_ROWS, 10)
    texts = [QUESTION, None] * 30 + ["it turns"]
    items = [(1, QUESTION), (2, "it turns")]
    docs = documents(spark, texts)
    item_bytes = len(QUESTION.encode())
    result = find_contamination(
        docs, benchmark(spark, items), automaton_bytes=item_bytes
    )
    rows = (
        result.selectExpr("*", "spark_partition_id() AS task")
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (r.n_words, r.n_hit, r.item_ids) for r in rows
    ] == brute_force.find_benchmark_overlaps(texts, items)
    assert all(
        len({r.task for r in rows if r.text == text}) == 3 for text in (QUESTION, None)
    )
