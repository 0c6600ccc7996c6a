"""Quality rules: reject documents whose statistics are robust multivariate outliers.

Typical values vary by language and source, so each such cohort gets its own minimum covariance
determinant (MCD) estimate, which tolerates outliers in up to half of the cohort.
Implemented with DataFrame and SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, struct

from barwatch.functions.columns import derive, named
from barwatch.llm import robust
from barwatch.llm.frames import stash_columns, expand_struct, restore_with_results
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import stage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
CONFIDENCE = 0.9999
MIN_COHORT = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)
# Each transformed statistic and its minimum scale, which applies even at zero variance. The
# constants in the denominators smooth the noisy rates of short texts towards typical values.
_STATISTICS = (
    ("ln((word_chars + 50) / (n_words + 10))", 0.1),
    ("sqrt(n_symbols / (n_words + 10))", 0.06),
    ("n_dup_lines / (n_lines + 4)", 0.06),
    ("sqrt(n_repeat_words / (n_words + 10))", 0.15),
    ("sqrt(n_capitals / (word_chars + 50))", 0.06),
    ("sqrt(n_non_letters / (word_chars + 50))", 0.09),
)
_FEATURE_EXPRS = {
    f"x{i}": f"{expr} / {scale}D" for i, (expr, scale) in enumerate(_STATISTICS)
}
# A cohort is a (language, source) pair, a whole language, or the whole corpus.
_COHORT_KEYS = {
    "own": "xxhash64(2, lang IS NULL, lang, source IS NULL, source)",
    "language": "xxhash64(1, lang IS NULL, lang)",
    "corpus": "0L",
}


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, computed over the full ``text``, replacing columns of the same name.

    Words are runs of characters other than ASCII whitespace. ``word_chars`` counts their code
    points and ``n_symbols`` the characters in ``#*$%&|<>``. ``n_lines`` counts non-blank lines and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words in
    any five-word window that occurs more than once. All counts are 0 for null or empty text.
    """
    df = stash_columns(docs, text=coalesce("text", lit("")))
    df = derive(
        df,
        words=r"regexp_extract_all(text, r'\S+', 0)",
        lines=r"filter(split(text, '\n'), line -> line RLIKE r'\S')",
    )
    counts = named(
        n_words="size(words)",
        word_chars="length(concat_ws('', words))",
        n_symbols="regexp_count(text, '[#*$%&|<>]')",
        n_dup_lines="size(lines) - size(array_distinct(lines))",
        n_repeat_words=f"""aggregate(
            transform(repeats, (at, i) -> least({REPEAT_WINDOW}, get(repeats, i + 1) - at)),
            0, (total, covered) -> total + covered)""",
        n_lines="size(lines)",
        n_capitals=r"regexp_count(text, r'\p{Lu}')",
        n_non_letters=r"regexp_count(text, r'[^a-z \p{L}\p{M}\s]')",
    )
    fields_ddl = ", ".join(f"{name}: bigint" for name in COUNT_COLUMNS)
    df = expand_struct(_with_repeats(df), struct(*counts).cast(f"struct<{fields_ddl}>"))
    return restore_with_results(df, docs, *COUNT_COLUMNS)


def apply_quality_rules(
    metrics: DataFrame, *, confidence: float = CONFIDENCE, min_cohort: int = MIN_COHORT
) -> DataFrame:
    """Evaluate rows that have ``lang``, ``source`` and the counts from :func:`with_text_metrics`.

    Adds, replacing columns of the same name:

    * ``base_failed``: fewer than ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` repeated;
    * ``distance``: the robust Mahalanobis distance from the cohort, null if ``base_failed``;
    * ``kept``: the squared distance is within the chi-square quantile at ``confidence``.

    Estimates are fitted on all rows that pass the base rules. Rows with equal statistics count
    once, so duplicates cannot bias the fit, and they all get the same result. A (language, source)
    pair with fewer than ``min_cohort`` distinct rows falls back to its language, and then to the
    whole corpus. A null language or source is treated as its own value. Empty input returns an
    empty DataFrame.

    The input is staged, so drop ``text`` first unless it is needed afterwards.
    """
    df = stash_columns(
        metrics, **{name: name for name in ("lang", "source", *COUNT_COLUMNS)}
    )
    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    df = derive(stage(df), base_failed=failed, **_FEATURE_EXPRS, **_COHORT_KEYS)

    features = stage(
        df.where("NOT base_failed").select(*_COHORT_KEYS, *_FEATURE_EXPRS).distinct()
    )
    cohort_map = stage(_choose_cohorts(features, min_cohort))
    samples = features.selectExpr(
        f"explode(array({', '.join(_COHORT_KEYS)})) AS cohort", *_FEATURE_EXPRS
    )
    samples = join_lookup(
        samples, cohort_map.select("cohort").distinct(), ["cohort"], "left_semi"
    )
    estimates = robust.fit_estimates(stage(samples), len(_FEATURE_EXPRS))

    df = join_lookup(df, cohort_map, ["own"], "left")
    threshold = robust.chi_square_quantile(confidence, len(_FEATURE_EXPRS))
    df = derive(
        robust.with_squared_distance(df, estimates, len(_FEATURE_EXPRS)),
        distance="IF(base_failed, NULL, sqrt(abs(squared_distance)))",
        kept=f"NOT base_failed AND coalesce(squared_distance <= {threshold}, true)",
    )
    return restore_with_results(df, metrics, "base_failed", "distance", "kept")


def drop_low_quality(docs: DataFrame, **options: float) -> DataFrame:
    """Return rows that pass :func:`apply_quality_rules`, unchanged. Null and empty texts fail."""
    df = stash_columns(docs, text="text", lang="lang", source="source")
    evaluated = apply_quality_rules(with_text_metrics(df).drop("text"), **options)
    return restore_with_results(evaluated.where("kept"), docs)


def _with_repeats(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted positions of the word n-grams that occur more than once.

    Only texts with duplicate n-gram hashes need their n-grams sorted and compared; most have none.
    """
    next_words = ", ".join(f"words[i + {offset}]" for offset in range(1, REPEAT_WINDOW))
    start_words = f"slice(words, 1, greatest(size(words) - {REPEAT_WINDOW - 1}, 0))"
    df = derive(
        df,
        hashes=f"transform({start_words}, (word, i) -> xxhash64(word, {next_words}))",
    )
    ngram = f"concat_ws(' ', slice(words, i + 1, {REPEAT_WINDOW}))"
    window = f"struct(hash, {ngram} AS phrase, i AS at)"
    candidates = "IF(size(array_distinct(hashes)) < size(hashes), hashes, array())"
    df = derive(
        df, windows=f"sort_array(transform({candidates}, (hash, i) -> {window}))"
    )
    is_repeated = (
        "own.phrase IN (get(windows, i - 1).phrase, get(windows, i + 1).phrase)"
    )
    return derive(
        df, repeats=f"sort_array(filter(windows, (own, i) -> {is_repeated}).at)"
    )


def _choose_cohorts(features: DataFrame, min_cohort: int) -> DataFrame:
    """Map each (language, source) key, ``own``, to the narrowest ``cohort`` with enough rows."""
    sizes = stage(features.groupBy(*_COHORT_KEYS).agg(*named(in_own="count(*)")))
    language_sizes = sizes.groupBy("language").agg(*named(in_language="sum(in_own)"))
    cohort = f"""CASE WHEN in_own >= {min_cohort} THEN own
        WHEN in_language >= {min_cohort} THEN language ELSE corpus END"""
    return join_lookup(sizes, language_sizes, ["language"]).select(
        "own", *named(cohort=cohort)
    )
