"""Benchmark decontamination with an Aho-Corasick automaton.

Test questions and answers are normalised to lower-case words. Each benchmark word is encoded as a
token ID, and each word n-gram becomes a pattern in the automaton. Documents are then scanned in one
pass without a shuffle, and matches are mapped back to offsets in the original text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, pmod, struct, to_json, xxhash64

from barwatch.llm.frames import (
    stash_columns,
    text_digest,
    expand_struct,
    join_findings,
    restore_with_results,
)
from barwatch.llm.texts import TextBatch, WordBatch, text_udf
from barwatch.plans.staging import stage

WINDOW_WORDS = 10
# An automaton uses about 100 times its input size in memory, in every Python worker.
MAX_AUTOMATON_BYTES = 4 << 20

# All non-alphanumeric ASCII characters are word separators.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SPANS_TYPE = "array<struct<start: bigint, end: bigint, words: bigint>>"
_MATCH_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, hit_spans {_SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Find the passages of each ``text`` that occur in the benchmark (``item_id``, ``text``).

    A pattern is ``window`` consecutive words of an item, or the entire item if it is shorter. Words
    are runs of letters, digits and non-ASCII characters; matching is ASCII case-insensitive. To
    match a question and its answer independently, pass them as two rows with the same ``item_id``.

    Adds the following columns, overwriting any with the same name:

    * ``n_words``, the word count, and ``n_hit``, the number of words covered by a match;
    * ``item_ids``, the IDs of the matched items, as sorted strings;
    * ``hit_spans``, the merged matches: code points ``start`` to ``end`` of the original text.

    Each row is evaluated independently on its full text, so duplicate rows get identical results.
    A null or empty text has no words. Items without words never match, and duplicate items count
    once. An item with a null ID still matches but is omitted from ``item_ids``. An empty benchmark
    produces no matches.

    Each automaton is built from at most about ``automaton_bytes`` of item text. A larger benchmark
    is split into chunks that each require one pass; this does not affect the result.
    """
    work_df = stash_columns(docs, text="text", digest=text_digest())
    empty = array()
    defaults = {
        "known_items": empty.cast("array<string>"),
        "known_spans": empty.cast(_SPANS_TYPE),
    }
    result_df = None
    for items in _split_benchmark(benchmark, automaton_bytes):
        if result_df is None:
            input_df = work_df.withColumns(defaults)
        else:
            known_df = (
                result_df.where("n_hit > 0")
                .select("digest", "item_ids", "hit_spans")
                .distinct()
            )
            input_df = join_findings(work_df, known_df.toDF("digest", *defaults))
        index = docs.sparkSession.sparkContext.broadcast(_build_index(items, window))
        result_df = expand_struct(
            input_df,
            text_udf(partial(_scan_texts, index), _MATCH_SCHEMA)("text", *defaults),
        )
    return restore_with_results(
        result_df, docs, "n_words", "n_hit", "item_ids", "hit_spans"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` finds no match, unchanged."""
    result_df = find_contamination(
        stash_columns(docs, text="text"), benchmark, **options
    )
    return restore_with_results(result_df.where("n_hit = 0"), docs)


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield deduplicated items in chunks that fit in ``max_bytes`` or contain a single item."""
    items_df = benchmark.selectExpr(
        "CAST(item_id AS string) AS item_id", "text"
    ).distinct()
    stack = [(items_df, 0)]
    while stack:
        chunk_df, depth = stack.pop()
        n_rows, n_bytes = chunk_df.selectExpr(
            "count(*)", "coalesce(sum(octet_length(text)), 0)"
        ).first()
        if n_bytes <= max_bytes or n_rows == 1:
            yield chunk_df.where("text <> ''").toArrow()
        else:
            chunk_df, n_buckets = stage(chunk_df), math.ceil(1.1 * n_bytes / max_bytes)
            bucket = pmod(xxhash64(lit(depth), to_json(struct("*"))), lit(n_buckets))
            stack += [
                (chunk_df.where(bucket == bucket_id), depth + 1)
                for bucket_id in range(n_buckets)
            ]


def _encode_words(words: WordBatch, vocabulary: pa.Array) -> tuple[int, ...]:
    """Encode words as token IDs. All out-of-vocabulary words share one ID."""
    token_ids = pc.index_in(words.values, vocabulary).fill_null(len(vocabulary))
    return tuple(token_ids.to_numpy().tolist())


def _build_index(items: pa.Table, window: int) -> tuple:
    """Return the automaton, its vocabulary, and each pattern's word count and item IDs."""
    words = TextBatch.of(items["text"].combine_chunks()).words(_SEPARATORS)
    vocabulary = words.values.unique()
    token_ids = _encode_words(words, vocabulary)
    bounds = words.bounds.tolist()
    items_by_pattern = defaultdict(set)
    for item_id, item_start, item_end in zip(
        items["item_id"].to_pylist(), bounds, bounds[1:]
    ):
        if length := min(window, item_end - item_start):
            for start in range(item_start, item_end - length + 1):
                items_by_pattern[token_ids[start : start + length]].add(item_id)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for pattern_id, pattern in enumerate(items_by_pattern):
        automaton.add_word(pattern, pattern_id)
    automaton.make_automaton()
    pattern_lengths = np.fromiter(map(len, items_by_pattern), np.int64)
    return (
        automaton,
        vocabulary,
        pattern_lengths,
        [tuple(ids - {None}) for ids in items_by_pattern.values()],
    )


def _scan_texts(
    index: Broadcast, texts: TextBatch, known_items: pa.Array, known_spans: pa.Array
) -> dict:
    automaton, vocabulary, pattern_lengths, items_by_pattern = index.value
    words = texts.words(_SEPARATORS)
    matches = (
        automaton.iter(_encode_words(words, vocabulary)) if items_by_pattern else ()
    )
    last_word, pattern_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
    first_word = last_word - pattern_lengths[pattern_ids] + 1

    item_ids = [ids or [] for ids in known_items.to_pylist()]
    spans = [
        [(s["start"], s["end"]) for s in doc_spans or ()]
        for doc_spans in known_spans.to_pylist()
    ]
    match_offsets = np.searchsorted(last_word, words.bounds)
    for doc_idx in np.flatnonzero(np.diff(match_offsets) + list(map(len, spans))):
        match_idx = np.arange(match_offsets[doc_idx], match_offsets[doc_idx + 1])
        low, high = words.bounds[doc_idx : doc_idx + 2]
        match_idx = match_idx[first_word[match_idx] >= low]
        starts = texts.code_points(doc_idx, words.starts[low:high])
        ends = texts.code_points(doc_idx, words.ends[low:high])
        new_spans = zip(
            starts[first_word[match_idx] - low].tolist(),
            ends[last_word[match_idx] - low].tolist(),
        )
        spans[doc_idx] = [
            (start, end, np.searchsorted(starts, end) - np.searchsorted(starts, start))
            for start, end in _merge_spans([*spans[doc_idx], *new_spans])
        ]
        matched_items = (
            items_by_pattern[pattern_id]
            for pattern_id in np.unique(pattern_ids[match_idx])
        )
        item_ids[doc_idx] = sorted(set(item_ids[doc_idx]).union(*matched_items))
    return {
        "n_words": np.diff(words.bounds),
        "n_hit": [sum(span[2] for span in doc_spans) for doc_spans in spans],
        "item_ids": item_ids,
        "hit_spans": spans,
    }


def _merge_spans(spans: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
