"""Language identification: predict the language whose PPM model gives the shortest code length."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barwatch.functions.columns import derive, named
from barwatch.llm import ppm
from barwatch.llm.frames import (
    stash_columns,
    hash_uniform,
    expand_struct,
    restore_with_results,
)
from barwatch.llm.texts import TextBatch, sizes_to_offsets, segment_sums, text_udf
from barwatch.plans.staging import row_count, stage

UNDETERMINED = "und"
ORDER = 4
BYTES_PER_LANGUAGE = 2 << 20
MAX_SAMPLE_BYTES = 32 << 20
MAX_LANGUAGES = 10_000

_HAS_LETTER = r"text RLIKE r'\p{L}'"


def fit_language_models(
    labelled_df: DataFrame,
    *,
    order: int = ORDER,
    bytes_per_language: int = BYTES_PER_LANGUAGE,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
) -> dict[str, ppm.ContextTree]:
    """Fit a context tree on ``text`` for each ``lang``, with contexts of up to ``order`` bytes.

    Each model is trained on a hash-based sample of deduplicated, untruncated texts. To bound model
    size, the sample ends with the text that reaches the byte budget: the smaller of
    ``bytes_per_language`` and an equal share of ``max_sample_bytes``. Rows with a null ``lang`` or
    no letters are skipped, and empty input produces no models.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must be from 0 to {ppm.MAX_ORDER}")
    valid_df = labelled_df.where(f"lang IS NOT NULL AND {_HAS_LETTER}")
    valid_df = valid_df.select("lang", "text", hash_uniform("text").alias("draw"))
    sizes_df = valid_df.select(
        "lang", "draw", *named(size="octet_length(text)")
    ).distinct()
    sizes_df = stage(
        sizes_df.groupBy("lang").agg(*named(size="sum(size)", first_draw="min(draw)"))
    )
    if row_count(sizes_df) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it is no language label"
        )
    byte_budget = min(
        bytes_per_language, max_sample_bytes // max(row_count(sizes_df), 1)
    )

    sample_df = valid_df.join(broadcast(sizes_df), "lang")
    sample_df = sample_df.where(
        f"draw <= greatest(first_draw, {byte_budget} / size)"
    ).select(*valid_df.columns)

    def count_ngrams(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("draw")["text"].combine_chunks()
        n_texts = np.searchsorted(
            sizes_to_offsets(pc.binary_length(texts).to_numpy()), max(byte_budget, 1)
        )
        ngrams, counts = np.unique(
            ppm.extract_ngrams(TextBatch.of(texts[:n_texts]), order), return_counts=True
        )
        return pa.table(
            {"lang": sample["lang"][:1], "grams": [ngrams], "counts": [counts]}
        )

    schema = "lang string, grams array<bigint>, counts array<bigint>"
    ngram_counts = (
        sample_df.distinct()
        .groupBy("lang")
        .applyInArrow(count_ngrams, schema)
        .toArrow()
    )
    return {
        lang.as_py(): ppm.build_tree(
            ngrams.values.to_numpy(), counts.values.to_numpy(), order
        )
        for lang, ngrams, counts in zip(*ngram_counts.sort_by("lang").columns)
    }


def identify_language(docs: DataFrame, models: dict[str, ppm.ContextTree]) -> DataFrame:
    """Classify each full ``text``, adding or replacing ``lang_pred``, ``score`` and ``code_bits``.

    ``code_bits`` is the exact code length under the best model, and ``score`` is that model's
    posterior under a uniform prior. Ties go to the first model. If a text is null or has no letters,
    or if there are no models, the prediction is ``und`` with score 0 and a null code length.
    Duplicate rows get identical results, and empty input produces empty output.
    """
    predict = partial(_predict, docs.sparkSession.sparkContext.broadcast(models))
    predict = text_udf(predict, "lang_pred string, score double, code_bits double")
    work_df = derive(
        stash_columns(docs, text="text"), text=f"IF({_HAS_LETTER}, text, NULL)"
    )
    return restore_with_results(
        expand_struct(work_df, predict("text")), docs, "lang_pred", "score", "code_bits"
    )


def _predict(models: Broadcast, texts: TextBatch) -> dict:
    trees = list(models.value.values())
    if not trees:
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "code_bits": None}
        return {name: [value] * len(texts) for name, value in defaults.items()}
    # The models are static, so code length is position-independent: score each distinct n-gram once.
    ngram_ids, ngrams = pd.factorize(
        ppm.extract_ngrams(texts, len(trees[0]) - 1), sort=True
    )
    bits = np.array(
        [
            segment_sums(ppm.code_lengths(tree, ngrams)[ngram_ids], texts.offsets)
            for tree in trees
        ]
    )
    min_bits = bits.min(axis=0)
    is_empty = np.diff(texts.offsets) == 0
    predictions = np.array(list(models.value), object)[bits.argmin(axis=0)]
    return {
        "lang_pred": np.where(is_empty, UNDETERMINED, predictions),
        "score": np.where(is_empty, 0.0, 1 / np.exp2(min_bits - bits).sum(axis=0)),
        "code_bits": np.ma.array(min_bits, mask=is_empty),
    }
