"""PII detection by bootstrapped pattern extraction, based on Snowball (Agichtein and Gravano).

Identifiers recognisable by their format are the seeds. Their adjacent words become lexical
patterns, such as ``call me on _``. Patterns and the instances they match form a bipartite graph
over the whole corpus, whose two sides are scored alternately: a pattern is trusted if it matches
known identifiers, and instances matched by trusted patterns become evidence for further patterns.
Trusted patterns then detect identifiers in formats that no seed rule covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, inline, struct

from barwatch import settings
from barwatch.functions.columns import derive, named, quoted
from barwatch.llm import identifiers
from barwatch.llm.frames import (
    stash_columns,
    text_digest,
    expand_struct,
    join_findings,
    restore_with_results,
)
from barwatch.llm.identifiers import HARMLESS, KINDS, Span
from barwatch.llm.texts import TextBatch, iter_chunk_slices, text_udf, window_hashes
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import row_count, stage

MIN_SUPPORT = 3
MIN_CONFIDENCE = 0.75
MIN_SPECIFICITY = 0.1

_NOT_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
# Context windows as (word count, follows the mention), and their maximum gap from the mention.
_CONTEXTS = ((1, False), (2, False), (3, False), (2, True))
_MAX_GAP_BYTES = 6
# Confidence penalties for a pattern: per harmless instance, per unknown instance, and the prior.
_HARMLESS_WEIGHT = 2.0
_UNKNOWN_WEIGHT = 0.1
_PRIOR = 0.5
_MAX_FILTER_WORDS = 1 << 21
# Each phrase sets four bits in one Bloom filter word, indexed by 6-bit hash slices at these shifts.
_FILTER_SHIFTS = (38, 44, 50, 56)
_PII_PREFILTER = r"text RLIKE r'[0-9@(\[]'"
_EDGES_SCHEMA = "edges array<struct<pattern: bigint, context: string, instance: bigint, kind: string>>"
_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, kind: string, learned: boolean>>"
)


def learn_patterns(
    docs: DataFrame,
    *,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_specificity: float = MIN_SPECIFICITY,
) -> DataFrame:
    """Learn trusted patterns, returning ``pattern``, ``context``, ``kind`` and ``confidence``.

    A pattern must match ``min_support`` distinct known identifiers, so duplicate texts add no
    support. Its phrase must be adjacent to a candidate identifier in at least ``min_specificity``
    of its occurrences, which excludes generic phrases. Dates and amounts lower its confidence.
    Scoring repeats until the number of trusted patterns stops growing. Null texts are skipped, and
    the result is empty if there are no seeds.
    """
    mentions = _build_edges(docs.select("text")).groupBy("pattern", "instance")
    graph = stage(
        mentions.agg(*named(uses="count(*)", context="min(context)", kind="min(kind)"))
    )
    specific_patterns = _select_specific_patterns(
        docs, graph, min_support, min_specificity
    )
    edges = stage(
        join_lookup(graph, specific_patterns, ["pattern"], "left_semi").drop("kind")
    )
    seeds = graph.where("kind IS NOT NULL").groupBy("instance")
    seeds = stage(seeds.agg(*named(kind="min(kind)", belief="1D")))

    patterns = _score_patterns(edges, seeds, min_support, min_confidence)
    previous_count = 0
    while row_count(patterns) > previous_count:
        previous_count = row_count(patterns)
        discovered = _score_instances(edges, patterns).join(
            seeds, "instance", "left_anti"
        )
        patterns = _score_patterns(
            edges, seeds.union(discovered), min_support, min_confidence
        )
    return patterns


def find_personal_data(docs: DataFrame, patterns: DataFrame | None = None) -> DataFrame:
    """Detect PII in each full ``text``, adding or overwriting ``pii_spans`` and ``masked_text``.

    Spans are ``start`` and ``end`` code point offsets, sorted by start and then in ``KINDS`` order.
    They include all seeds, plus any further matches of ``patterns``, which are flagged ``learned``.
    By default, patterns are learned from ``docs``. ``masked_text`` replaces the spans with
    placeholders.

    Null and empty texts have no spans and are unchanged. Duplicate rows get identical results, and
    empty input returns an empty DataFrame. Patterns are broadcast if they fit within the broadcast
    row limit, and are otherwise joined to the texts.
    """
    spark = docs.sparkSession
    patterns = stage(learn_patterns(docs) if patterns is None else patterns)
    pattern_cols = ["pattern", "confidence", "kind"]
    working_df = stash_columns(docs, text="text", digest=text_digest())
    if row_count(patterns) <= settings.broadcast_rows(spark):
        shared = _index_by_pattern(patterns.select(*pattern_cols).toArrow().to_pylist())
        working_df = derive(working_df, own_patterns="CAST(NULL AS array<string>)")
    else:
        candidate_patterns = (
            _build_edges(working_df.select("text", "digest"))
            .select("digest", "pattern")
            .distinct()
        )
        doc_patterns = join_lookup(candidate_patterns, patterns, ["pattern"]).groupBy(
            "digest"
        )
        doc_patterns = doc_patterns.agg(
            collect_list(struct(*pattern_cols)).alias("own_patterns")
        )
        shared = {}
        working_df = join_findings(working_df, doc_patterns)
    find_spans = partial(_find_and_mask_spans, spark.sparkContext.broadcast(shared))
    find_spans = text_udf(find_spans, f"pii_spans {_SPANS_TYPE}, masked string")
    working_df = expand_struct(
        working_df,
        find_spans(expr(f"IF({_PII_PREFILTER}, text, NULL)"), "own_patterns"),
    )
    working_df = derive(working_df, masked_text="coalesce(masked, text)")
    return restore_with_results(working_df, docs, "pii_spans", "masked_text")


def mask_personal_data(docs: DataFrame, patterns: DataFrame | None = None) -> DataFrame:
    """Mask PII in ``text`` using :func:`find_personal_data`, preserving all rows and columns."""
    annotated = find_personal_data(stash_columns(docs, text="text"), patterns)
    masked = restore_with_results(derive(annotated, text="masked_text"), docs, "text")
    return masked.select(*map(quoted, docs.columns))


def _build_edges(docs: DataFrame) -> DataFrame:
    """Return one edge per context of each seed or candidate, with a null ``kind`` if unknown."""
    mentions = text_udf(_extract_mentions, _EDGES_SCHEMA)("text")
    return docs.where(_PII_PREFILTER).select("*", inline(mentions["edges"]))


def _select_specific_patterns(
    docs: DataFrame, graph: DataFrame, min_support: int, min_specificity: float
) -> DataFrame:
    """Select the patterns that meet the minimum instance count and specificity.

    Phrases are counted across all texts. A Bloom filter of bounded size drops most irrelevant
    phrases before the shuffle, and the join removes the false positives.
    """
    candidates = graph.groupBy("pattern").agg(
        *named(instances="count(*)", uses="sum(uses)")
    )
    candidates = stage(
        derive(candidates.where(f"instances >= {min_support}"), phrase="pattern DIV 2")
    )
    bits = np.zeros(min(4 * row_count(candidates) + 1, _MAX_FILTER_WORDS), np.int64)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(phrase, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    filter_words = candidates.groupBy(*named(word=f"phrase % {len(bits)}"))
    filter_words = filter_words.agg(*named(bits=f"bit_or({mask})")).toArrow()
    bits[filter_words["word"].to_numpy()] = filter_words["bits"].to_numpy()
    count_phrases = partial(
        _count_phrases, docs.sparkSession.sparkContext.broadcast(bits)
    )
    counts = docs.select("text").mapInArrow(
        count_phrases, "phrase bigint, occurrences bigint"
    )
    counts = counts.groupBy("phrase").agg(*named(occurrences="sum(occurrences)"))
    specific_patterns = candidates.join(counts, "phrase").where(
        f"uses >= {min_specificity} * occurrences"
    )
    return specific_patterns.select("pattern")


def _score_patterns(
    edges: DataFrame,
    instance_scores: DataFrame,
    min_support: int,
    min_confidence: float,
) -> DataFrame:
    scored_edges = join_lookup(edges, instance_scores, ["instance"], "left")
    kind_stats = scored_edges.groupBy("pattern", "kind").agg(
        *named(context="min(context)", instances="count(*)", belief="sum(belief)")
    )
    pii_filter = f"FILTER (WHERE kind <> '{HARMLESS}')"
    penalty = f"""sum(IF(kind = '{HARMLESS}', {_HARMLESS_WEIGHT} * instances,
        {_UNKNOWN_WEIGHT} * (instances - coalesce(belief, 0))))"""
    pattern_scores = kind_stats.groupBy("pattern").agg(
        *named(
            context="min(context)",
            kind=f"max_by(kind, struct(instances, kind)) {pii_filter}",
            support=f"sum(instances) {pii_filter}",
            confidence=f"1 / (1 + ({penalty} + {_PRIOR}) / sum(belief) {pii_filter})",
        )
    )
    return stage(
        pattern_scores.where(
            f"support >= {min_support} AND confidence >= {min_confidence}"
        )
    )


def _score_instances(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """Score each instance as the noisy-OR of the confidences of its matching trusted patterns."""
    matches = join_lookup(edges.select("pattern", "instance"), patterns, ["pattern"])
    return matches.groupBy("instance").agg(
        *named(
            kind="max_by(kind, struct(confidence, kind))",
            belief="1 - exp(sum(ln(1 - confidence)))",
        )
    )


def _index_by_pattern(rows: list[dict]) -> dict[int, tuple[float, str]]:
    return {row["pattern"]: (row["confidence"], row["kind"]) for row in rows}


def _phrases(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return 62-bit phrase hashes. A pattern id is ``2 * hash``, plus 1 for a trailing context."""
    return (window_hashes(word_hashes, width) >> np.uint64(2)).view(np.int64)


class _Contexts:
    """Extracts the context patterns around spans in a batch of texts."""

    def __init__(self, texts: TextBatch) -> None:
        self._offsets = texts.offsets
        self._words = texts.words(_NOT_LETTERS)
        hashes = self._words.hashes()
        self._phrases = {width: _phrases(hashes, width) for width in dict(_CONTEXTS)}

    def around(self, text_idx: int, span: Span) -> Iterator[tuple[int, str]]:
        """Yield the id and human-readable form of each pattern around a span of the given text."""
        words, (low, high) = self._words, self._words.bounds[text_idx : text_idx + 2]
        start = self._offsets[text_idx] + span[0]
        end = self._offsets[text_idx] + span[1]
        before = words.ends.searchsorted(start, "right")
        after = words.starts.searchsorted(end)
        for width, is_trailing in _CONTEXTS:
            first = after if is_trailing else before - width
            if first < low or first + width > high:
                continue
            gap = (
                words.starts[after] - end
                if is_trailing
                else start - words.ends[before - 1]
            )
            if gap <= _MAX_GAP_BYTES:
                phrase = b" ".join(words.values[first : first + width].to_pylist())
                context = (b"_ " + phrase if is_trailing else phrase + b" _").decode(
                    errors="replace"
                )
                yield 2 * int(self._phrases[width][first]) + is_trailing, context


def _extract_mentions(texts: TextBatch) -> dict:
    contexts, edges = _Contexts(texts), []
    for text_idx, text in enumerate(texts):
        seeds = identifiers.find_seeds(text)
        edges.append(
            [
                (
                    pattern,
                    context,
                    xxhash.xxh3_64_intdigest(text[span[0] : span[1]]) >> 1,
                    span[2],
                )
                for span in seeds + identifiers.find_candidates(text, seeds)
                for pattern, context in contexts.around(text_idx, span)
            ]
        )
    return {"edges": edges}


def _count_phrases(
    bits: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the phrases that pass the Bloom filter, emitting one row per phrase per batch."""
    for batch in batches:
        matches = []
        for chunk_slice in iter_chunk_slices(batch["text"]):
            words = TextBatch.of(batch["text"][chunk_slice]).words(_NOT_LETTERS)
            hashes = words.hashes()
            text_indices = words.owners()
            for width in dict(_CONTEXTS):
                phrases = _phrases(hashes, width)
                phrases = phrases[
                    text_indices[: len(phrases)] == text_indices[width - 1 :]
                ]
                for shift in _FILTER_SHIFTS:
                    filter_words = bits.value[phrases % len(bits.value)]
                    phrases = phrases[filter_words >> (phrases >> shift & 63) & 1 == 1]
                matches.append(phrases)
        phrase_counts = np.unique(np.concatenate(matches), return_counts=True)
        yield pa.record_batch(list(phrase_counts), ["phrase", "occurrences"])


def _find_and_mask_spans(
    shared: Broadcast, texts: TextBatch, own_patterns: pa.Array
) -> dict:
    contexts = _Contexts(texts)
    all_spans = [[]] * len(texts)
    masked = [None] * len(texts)
    for text_idx in np.flatnonzero(np.diff(texts.offsets)):
        text = texts[text_idx]
        doc_patterns = own_patterns[text_idx].as_py()
        trusted = _index_by_pattern(doc_patterns) if doc_patterns else shared.value
        seeds = identifiers.find_seeds(text)
        spans = [(*span, False) for span in seeds]
        for span in identifiers.find_candidates(text, seeds) if trusted else ():
            matches = [
                trusted[p] for p, _ in contexts.around(text_idx, span) if p in trusted
            ]
            if matches and span[2] != HARMLESS:
                spans.append((span[0], span[1], max(matches)[1], True))
        if spans:
            spans.sort(key=lambda span: (span[0], KINDS.index(span[2])))
            byte_offsets = texts.offsets[text_idx] + np.array(
                [span[:2] for span in spans]
            )
            char_offsets = texts.code_points(text_idx, byte_offsets)
            all_spans[text_idx] = [
                (*pair, *span[2:]) for pair, span in zip(char_offsets.tolist(), spans)
            ]
            masked[text_idx] = identifiers.mask_spans(
                text, [s[:3] for s in spans]
            ).decode(errors="replace")
    return {"pii_spans": all_spans, "masked": masked}
