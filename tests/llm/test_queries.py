"""Tests for the corpus reports on the input tables, using brute force and held-out labels."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from barwatch.llm import queries
from tests.llm import brute_force
from tests.support import values


def table(data_dir: str, name: str) -> list[dict]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


@pytest.fixture(scope="module")
def docs(data_dir) -> list[dict]:
    return table(data_dir, "documents")


def test_benchmark_overlap(spark, data_dir, docs):
    items = [(item["item_id"], item["text"]) for item in table(data_dir, "benchmark")]
    result = queries.benchmark_overlap(spark, data_dir)
    assert values(result, *result.columns[1:6], by="doc_id") == [
        (n_words, n_matched, len(item_ids), brute_force.sha256(item_ids), n_matched > 0)
        for n_words, n_matched, item_ids in brute_force.find_benchmark_overlaps(
            [doc["text"] for doc in docs], items
        )
    ]


def test_personal_data_report(spark, data_dir, docs):
    result = queries.personal_data_report(spark, data_dir).orderBy("doc_id").collect()
    for doc, row in zip(docs, result, strict=True):
        base_spans = brute_force.find_pii_spans(doc["text"])
        assert row.base_sha256 == brute_force.sha256(base_spans) and set(
            base_spans
        ) <= {*row.spans.split(",")}
        counts = Counter(span.split(":")[0] for span in base_spans)
        assert row[1:5] == (
            counts["email"],
            counts["ip"],
            counts["card"],
            counts["phone"],
        )


def test_quality_verdicts(spark, data_dir, docs):
    result = {
        row.doc_id: row for row in queries.quality_verdicts(spark, data_dir).collect()
    }
    assert all(
        result[doc["doc_id"]][1:6] == brute_force.text_counts(doc["text"])
        for doc in docs
    )
    labelled = [
        (result[row["doc_id"]], row["quality"]) for row in table(data_dir, "labels")
    ]
    is_correct = [
        row.kept == quality for row, quality in labelled if not row.base_failed
    ]
    assert sum(is_correct) > 0.99 * len(is_correct)


def test_near_duplicate_groups(spark, data_dir, docs):
    expected = brute_force.near_duplicate_groups(
        {doc["doc_id"]: doc["text"] for doc in docs}
    )
    result = queries.near_duplicate_groups(spark, data_dir)
    assert values(result, "n_shingles", "component_id", by="doc_id") == list(
        expected.values()
    )


def test_source_mix(spark, data_dir, docs):
    result = queries.source_mix(spark, data_dir).orderBy("doc_id").collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for doc, row in zip(docs, result, strict=True):
        source_sizes[doc["source"]] += len(brute_force.words(doc["text"]))
        sampled_sizes[doc["source"]] += row.taken
        targets[doc["source"]] = row.target
    assert targets == pytest.approx(brute_force.compute_mix_targets(source_sizes))
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.01)


def test_quality_scores(spark, data_dir):
    result = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert all(
        r.held_out == (zlib.crc32(b"%d" % r.doc_id) % 4 == 2) for r in result.values()
    )
    labelled = [
        (result[row["doc_id"]], row["quality"]) for row in table(data_dir, "labels")
    ]
    is_correct = [row.predicted == quality for row, quality in labelled if row.held_out]
    assert sum(is_correct) > 0.97 * len(is_correct)


def test_language_predictions(spark, data_dir, docs):
    result = queries.language_predictions(spark, data_dir).orderBy("doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    is_correct = [
        row.lang_pred == doc["lang"] for doc, row in zip(docs, result) if row.held_out
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_page_texts(spark, data_dir):
    def extract_article_text(source: str) -> str:
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(text).split()) for text in fragments))
        )

    expected = [extract_article_text(page["html"]) for page in table(data_dir, "pages")]
    assert values(queries.page_texts(spark, data_dir), "text", by="page_id") == expected
