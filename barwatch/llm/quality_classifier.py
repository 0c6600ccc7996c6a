"""Text quality classifier using gradient-boosted trees on document-level features."""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from barwatch.llm.boosting import BoostingParams, TreeEnsemble
from barwatch.llm.frames import stash_columns, expand_struct, restore_with_results
from barwatch.llm.texts import (
    TextBatch,
    WordBatch,
    segment_sums,
    text_udf,
    window_hashes,
)
from barwatch.plans.staging import stage

MAX_TRAINING_ROWS = 50_000

_BYTE_CLASSES = {
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "stop_share": b".",
    "pause_share": b",;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#*$%&|<>=_~^{}[]\\",
    "non_ascii_share": bytes(range(128, 256)),
}
STATISTICS = (
    "words",
    "mean_word_bytes",
    "word_bytes_variance",
    "short_word_share",
    "words_per_line",
    "repeated_line_share",
    "repeated_1gram_share",
    "repeated_2gram_share",
    "repeated_5gram_share",
    *_BYTE_CLASSES,
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Train a model to predict ``labels`` (``doc_id``, ``quality`` of 0 or 1) from ``docs.text``.

    At most ``max_rows`` labels are sampled by a hash of the id. Only the ``STATISTICS`` features of
    their texts are collected to the driver. Labels with a null id, an invalid value or no matching
    document are skipped. Duplicate rows count once, and a document with conflicting labels counts
    for both classes. If there are no valid labels, the model always predicts 0.5.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", "quality"
    )
    sort_keys = [xxhash64("doc_id"), "quality"]
    sample = stage(valid_labels.distinct().orderBy(*sort_keys).limit(max_rows))
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    features_udf = text_udf(
        lambda texts: {"row": list(compute_text_statistics(texts))}, "row array<double>"
    )
    examples = expand_struct(examples, features_udf("text")).drop("text").distinct()
    table = examples.orderBy(*sort_keys, "row").limit(max_rows).toArrow()
    features = (
        table["row"].combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS))
    )
    return boosting.fit(features, table["quality"].to_numpy())


def score_quality(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Set ``score`` to the predicted probability that ``quality`` is 1, using only ``text``.

    Null texts are scored as empty strings, duplicate rows get identical scores, and empty input
    returns an empty DataFrame.
    """
    score_udf = text_udf(
        lambda texts: {"score": model.probabilities(compute_text_statistics(texts))},
        "score double",
    )
    return restore_with_results(
        expand_struct(stash_columns(docs, text="text"), score_udf("text")),
        docs,
        "score",
    )


def compute_text_statistics(texts: TextBatch) -> np.ndarray:
    """Return one row of ``STATISTICS`` features per text, all zeros for an empty text."""
    words, lines = texts.words(), texts.words(b"\n")
    word_counts = np.diff(words.bounds)
    lengths = words.ends - words.starts
    hashes = words.hashes()

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.bounds) / np.maximum(word_counts, 1)

    features = {
        "words": word_counts,
        "mean_word_bytes": average_over_words(lengths),
        "word_bytes_variance": average_over_words(lengths**2)
        - average_over_words(lengths) ** 2,
        "short_word_share": average_over_words(lengths <= 3),
        "words_per_line": word_counts / np.maximum(np.diff(lines.bounds), 1),
        "repeated_line_share": _duplicate_ngram_fraction(lines, lines.hashes(), 1),
    }
    for width in (1, 2, 5):
        features[f"repeated_{width}gram_share"] = _duplicate_ngram_fraction(
            words, hashes, width
        )
    byte_counts = np.maximum(np.diff(texts.offsets), 1)
    for name, class_bytes in _BYTE_CLASSES.items():
        class_mask = texts.data.translate(
            bytes(byte in class_bytes for byte in range(256))
        )
        features[name] = (
            segment_sums(np.frombuffer(class_mask, bool), texts.offsets) / byte_counts
        )
    return np.column_stack([features[name] for name in STATISTICS])


def _duplicate_ngram_fraction(
    tokens: WordBatch, hashes: np.ndarray, width: int
) -> np.ndarray:
    """Return the fraction of each text's n-grams of ``width`` tokens that repeat an earlier one."""
    ngram_hashes = window_hashes(hashes, width)
    text_indices = tokens.owners().astype(np.uint64)
    within_text = text_indices[: len(ngram_hashes)] == text_indices[width - 1 :]
    index_bits = len(tokens.bounds).bit_length()
    keys = np.sort(
        (text_indices[width - 1 :] << 64 - index_bits | ngram_hashes >> index_bits)[
            within_text
        ]
    )
    duplicate_text_indices = (
        keys[1:][keys[1:] == keys[:-1]] >> 64 - index_bits
    ).astype(np.intp)
    ngram_counts = np.maximum(np.diff(tokens.bounds) - width + 1, 1)
    return (
        np.bincount(duplicate_text_indices, minlength=len(ngram_counts)) / ngram_counts
    )
