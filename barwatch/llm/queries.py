"""Predefined reports over a directory of corpus tables, each with one row per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch.functions.columns import derive, named
from barwatch.llm import mixing, quality_rules
from barwatch.llm.decontamination import find_contamination
from barwatch.llm.html_extraction import extract_main_text
from barwatch.llm.identifiers import BASE_KINDS
from barwatch.llm.language_id import fit_language_models, identify_language
from barwatch.llm.near_duplicates import group_near_duplicates
from barwatch.llm.personal_data import find_personal_data
from barwatch.llm.quality_classifier import fit_quality_model, score_quality
from barwatch.llm.tables import read_corpus_table
from barwatch.llm.url_filter import Rule, UrlBlocklist, classify_urls
from barwatch.plans.staging import stage

SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_CUTOFF = 0.7
SITE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: its size, spans and a hash of the item IDs."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    columns = named(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="n_hit > 0",
        spans="array_join(transform(hit_spans, s -> concat_ws(':', s.start, s.end)), ',')",
    )
    return find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", *columns
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII counts and spans for each document."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pii = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    pii = derive(
        pii, base=f"filter(pii_spans, s -> NOT s.learned AND s.kind IN {BASE_KINDS})"
    )
    counts = {
        f"n_{k}": f"bigint(size(filter(base, s -> s.kind = '{k}')))" for k in BASE_KINDS
    }
    columns = named(
        **counts,
        base_sha256=f"sha2({format_spans('base')}, 256)",
        spans=format_spans("pii_spans"),
        n_learned="bigint(size(filter(pii_spans, s -> s.learned)))",
    )
    return pii.select("doc_id", *columns)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and whether they are typical for its language and source."""
    metrics = quality_rules.with_text_metrics(
        read_corpus_table(spark, data_dir, "documents")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = quality_rules.apply_quality_rules(metrics.drop("text"))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and which member to keep."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights cycling through 1, 2 and 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = stage(mixing.with_word_count(docs).select("doc_id", "source", "size"))
    mixed = mixing.mix_sources(
        doc_sizes, mixing.cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    held_out = "crc32(string(doc_id)) % 4 <=> 2"
    scored = score_quality(
        docs, fit_quality_model(docs, labels.where(f"NOT {held_out}"))
    )
    columns = named(
        held_out=held_out, score="score", predicted=f"int(score >= {QUALITY_CUTOFF}D)"
    )
    return scored.select("doc_id", *columns)


def url_verdicts(
    spark: SparkSession, data_dir: str, blocked_urls: DataFrame
) -> DataFrame:
    """Allow or block each page by the site rules, falling back to the ``blocked_urls`` table."""
    pages = read_corpus_table(spark, data_dir, "pages")
    classified = classify_urls(pages, UrlBlocklist.of(blocked_urls), SITE_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = derive(docs, held_out="crc32(string(doc_id)) % 5 <=> 0")
    predictions = identify_language(
        docs, fit_language_models(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "code_bits")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")
