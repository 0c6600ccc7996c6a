"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask PII and mix.

Each stage takes a Spark session, the previous stage's output, and the directory of corpus tables.
Extra columns pass through regardless of name, and empty input produces empty output. See the
operators in ``barwatch.llm`` for details on edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch.functions.columns import derive
from barwatch.llm import mixing
from barwatch.llm.decontamination import drop_contaminated
from barwatch.llm.frames import stash_columns, restore_with_results
from barwatch.llm.near_duplicates import drop_near_duplicates
from barwatch.llm.personal_data import mask_personal_data
from barwatch.llm.quality_rules import drop_low_quality
from barwatch.llm.queries import SOURCE_WEIGHTS
from barwatch.llm.tables import read_corpus_table
from barwatch.plans.staging import make_unique_path, scratch_space
from barwatch.sinks.files import write_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive, or outliers in their language and source.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates, choosing the lowest ID.

    Rows with no words or a null ID are never treated as duplicates and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share an n-gram with the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows and nulls are preserved."""
    return derive(mask_personal_data(docs), n_chars="bigint(length(text))")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times, numbered by ``copy``, to match the source weights.

    A null source sorts last, and rows with no words are excluded.
    """
    with_counts = mixing.with_word_count(
        stash_columns(docs, doc_id="doc_id", source="source", text="text")
    )
    mixed = mixing.mix_sources(with_counts, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    return restore_with_results(mixing.explode_copies(mixed), docs, "copy")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_identifiers),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and return the training mix.

    Each stage's output is written to ``<out_dir>/<stage>`` and read back for the next stage.
    ``out_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    out_dir = out_dir or make_unique_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        with scratch_space(spark):
            docs = write_parquet(
                apply_stage(spark, docs, sf_dir), f"{out_dir}/{name}", "error"
            )
    return docs
