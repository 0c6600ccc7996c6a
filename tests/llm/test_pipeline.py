"""End-to-end tests for the corpus pipeline. The email address and benchmark item are synthetic."""

from __future__ import annotations

import corpus_pipeline
from barwatch.llm.tables import CORPUS_TABLES
from barwatch.plans.staging import stage
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    replace_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, values

BENCHMARK_ITEM = generate_text(15, 900)


def write_benchmark(spark, data_dir) -> None:
    benchmark_df = make_df(
        spark, [{"item_id": 1, "text": BENCHMARK_ITEM}], CORPUS_TABLES["benchmark"]
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    clean_rows = [
        {"text": generate_text(80 + n, n), "source": ("a", "b", None)[n % 3]}
        for n in range(60)
    ]
    clean_rows[1] |= {"text": generate_text(20_000, 1), "lang": None}
    pii_text = f"{generate_text(90, 60)} someone@example.org"
    contaminated = f"{generate_text(90, 61)} {BENCHMARK_ITEM}"
    near_duplicate = replace_words(clean_rows[5]["text"], [40])
    low_quality = [None, "", generate_text(90, 63).replace(" ", " | ")]
    edge_cases = [
        clean_rows[0] | {"doc_id": 0},
        {"doc_id": None, "text": generate_text(90, 64)},
    ]
    docs = documents(
        spark,
        [
            *clean_rows,
            pii_text,
            contaminated,
            near_duplicate,
            *low_quality,
            *edge_cases,
        ],
    )
    docs = with_clashing_columns(docs)

    stage_outputs = {}
    for name, apply_stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = stage(apply_stage(spark, docs, str(tmp_path)))
        assert docs.columns[: len(input_df.columns)] == input_df.columns
        stage_outputs[name] = docs

    def get_doc_ids(stage_name: str) -> list:
        return values(stage_outputs[stage_name], "doc_id", by="doc_id")

    assert get_doc_ids("quality_rules") == [None, 0, *range(63)]
    assert get_doc_ids("near_dedup") == [None, *range(62)]
    assert (
        get_doc_ids("decontamination")
        == get_doc_ids("personal_data")
        == [None, *range(61)]
    )
    expected_texts = [
        *(row["text"] for row in clean_rows),
        f"{generate_text(90, 60)} [EMAIL]",
    ]
    masked_rows = values(
        stage_outputs["personal_data"], "text", "n_chars", by="doc_id"
    )[1:]
    assert masked_rows == [(text, len(text)) for text in expected_texts]
    assert values(docs.where("doc_id = 2"), "copy", by="copy") == [1, 2, 3]
    assert_clashing_columns_preserved(docs)


def test_writes_every_stage_output_for_empty_input(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect() == []
    assert {path.name for path in (tmp_path / "out").iterdir()} == set(
        dict(corpus_pipeline.STAGES)
    )
