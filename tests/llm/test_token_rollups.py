"""Tests for token counts and their rollups under inserts, deletes, updates and batch replays."""

from __future__ import annotations

import os

import pytest
import sentencepiece
import tokenizers
from pyspark.errors import PySparkException

from barwatch.llm.token_counts import Tokenizer, count_tokens
from barwatch.llm.token_rollups import (
    TOTALS_SCHEMA,
    TokenRollup,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, values

TOKEN_COUNTS_SCHEMA = (
    "source string, lang string, tokenizer string, n_tokens bigint, n_bytes bigint"
)
TEXTS = [
    None,
    "",
    "Hello world",
    "größer 😀  \n\n x",
    "<|endoftext|>",
    generate_text(20_000, 1),
]


def make_token_counts_df(spark, *rows):
    columns = ("source", "lang", "tokenizer", "n_tokens")
    return make_df(
        spark,
        [{**dict(zip(columns, row)), "n_bytes": 4 * row[3]} for row in rows],
        TOKEN_COUNTS_SCHEMA,
    )


def totals(rollup, *args):
    return values(
        rollup.totals(*args), *TOTALS_SCHEMA.names[:5], by=TOTALS_SCHEMA.names
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_tiktoken_and_json_counts_match_reference_tokenizer(spark, name):
    reference = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    reference.encode_special_tokens = True
    result = count_tokens(
        with_clashing_columns(documents(spark, TEXTS)), Tokenizer.from_file(name)
    )
    assert_clashing_columns_preserved(result, "tokenizer")
    expected = [
        (len(reference.encode(text or "")), len((text or "").encode()))
        for text in TEXTS
    ]
    assert values(result, "n_tokens", "n_bytes", by="doc_id") == expected


def test_sentencepiece_counts_match_reference_tokenizer(spark):
    tokenizer = Tokenizer.from_file("piece_bpe_32k.model")
    reference = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
    result = count_tokens(documents(spark, TEXTS), tokenizer)
    assert values(result, "n_tokens", by="doc_id") == [
        len(reference.encode(t or "")) for t in TEXTS
    ]


def test_handles_whitespace_run_that_overflows_builtin_pretokenizer(spark):
    docs = documents(spark, [" " * 1_200_000 + "x"])
    result = count_tokens(docs, Tokenizer.from_file("byte_bpe_50k.tiktoken"))
    assert result.first().n_tokens == 1_200_000


def test_deltas_are_applied_exactly_once(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path / "totals"))
    assert totals(rollup) == []
    dup_row = ("web", "en", "v1", 10)
    null_key_row = (None, None, "v1", 7)
    v2_row = ("web", "en", "v2", 9)
    inserts_df = build_insert_deltas(
        make_token_counts_df(
            spark, dup_row, dup_row, null_key_row, v2_row, ("empty", "en", "v1", 0)
        )
    )
    updates_df = build_update_deltas(
        make_token_counts_df(spark, null_key_row),
        make_token_counts_df(spark, (None, "de", "v1", 8)),
    )
    batches = [
        (inserts_df, 1),
        (updates_df, "fix"),
        (inserts_df, 1),
        (build_delete_deltas(make_token_counts_df(spark, dup_row)), 0),
    ]
    batches += [
        (updates_df, "fix"),
        (build_insert_deltas(make_token_counts_df(spark)), "nothing"),
    ]
    assert [rollup.commit(*batch) for batch in batches] == [
        True,
        True,
        False,
        True,
        False,
        True,
    ]
    assert totals(rollup) == [
        (None, "de", "v1", 1, 8),
        ("empty", "en", "v1", 1, 0),
        ("web", "en", "v1", 1, 10),
        ("web", "en", "v2", 1, 9),
    ]
    assert ("web", "en", "v1", 2, 20) in totals(rollup, 1)


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    counts_df = make_token_counts_df(spark, ("web", "en", "v1", 5))
    rollup.commit(build_delete_deltas(counts_df), "early")
    failing_df = counts_df.repartition(1).selectExpr(
        "* EXCEPT (n_bytes)", "5 DIV (n_tokens - 5) AS n_bytes"
    )
    with pytest.raises(PySparkException):
        rollup.commit(build_insert_deltas(failing_df), "late")
    assert totals(rollup) == [("web", "en", "v1", -1, -5)]
    assert TokenRollup(spark, str(tmp_path)).commit(
        build_insert_deltas(counts_df), "late"
    )
    assert totals(rollup) == []


def test_stream_replay_after_checkpoint_loss_is_idempotent(spark, tmp_path):
    make_token_counts_df(spark, ("web", "en", "v1", 5)).write.parquet(
        f"{tmp_path}/landing"
    )
    rollup = TokenRollup(spark, f"{tmp_path}/totals")
    for attempt in range(2):
        stream = build_insert_deltas(
            spark.readStream.schema(TOKEN_COUNTS_SCHEMA).parquet(f"{tmp_path}/landing")
        )
        writer = stream.writeStream.option(
            "checkpointLocation", f"{tmp_path}/checkpoint{attempt}"
        )
        writer.foreachBatch(rollup.commit).trigger(
            availableNow=True
        ).start().awaitTermination()
    assert totals(rollup) == [("web", "en", "v1", 1, 5)]
