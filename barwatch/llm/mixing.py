"""Resample sources to target weights with entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's token target, entropy balancing selects those
closest in relative entropy to using every document once. The rates are exponentially tilted,
``rate = min(max_copies, exp(multiplier * size))``, with one Lagrange multiplier per token
constraint, so short documents stay near one copy and long ones account for most of the change. The
multipliers minimise a convex dual, solved by Newton's method with one aggregation per iteration.

Rates are then rounded to integer copy counts. The documents themselves are never shuffled: they are
aggregated by source and size, and the result is joined back as a lookup table keyed by source.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, asc_nulls_last, col, expr, lit

from barwatch.functions.columns import derive, named
from barwatch.llm.frames import stash_columns, hash_uniform, restore_with_results
from barwatch.plans.ranking import add_global_row_number
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import row_count, stage

MAX_COPIES = 3

_TOLERANCE = 1e-7
# Low enough that the sampling rate underflows to 0 for any document size.
_MIN_MULTIPLIER = -1000.0
_PRIORITY_LEVELS = 1024
_CLASSES_PER_DOUBLING = 2
# Null-safe join key for the source column.
_SOURCE_KEY = "coalesce(concat('=', source), '')"


def with_word_count(docs: DataFrame) -> DataFrame:
    """Set ``size`` to the word count of ``text``, split on ASCII whitespace, or 0 if it is null."""
    return derive(docs, size=r"bigint(coalesce(regexp_count(text, r'\S+'), 0))")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight``, repeating ``cycle`` in code point order (nulls last)."""
    ranked = add_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "rank"
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return ranked.select(
        "source", weights[(col("rank") - 1) % len(cycle)].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Compute a copy count for each row of ``doc_id``, ``source`` and ``size`` (token count).

    The token budget, ``budget`` times the corpus size, is split across sources by ``weights``
    (``source``, ``weight``). Each target is capped at ``max_copies`` times the source size, and the
    excess is redistributed to the other sources.

    Adds ``source_size``, ``target``, the document's ``rate``, ``copies`` (the rate rounded down or
    up) and ``taken`` (copies times size), overwriting columns of the same name. Rounding is
    deterministic, based on a hash of ``seed``, ``doc_id`` and ``size``, and shorter documents
    compensate for the rounding error of longer ones.

    A null source is treated as a regular source. Sources without a positive weight get no copies,
    and multiple weights for one source are summed. A row with a null or non-positive size counts as
    0 tokens and gets no copies. Duplicate rows are each counted and are rounded identically, as are
    rows with a null id and the same source and size. Empty input returns an empty DataFrame.
    """
    working_df = stash_columns(
        docs,
        key=expr(_SOURCE_KEY),
        size=expr("greatest(bigint(size), 0)"),
        draw=hash_uniform(lit(seed), "doc_id", "size"),
    )
    doc_sizes = stage(working_df.select("key", "size", "draw"))
    token_counts = stage(
        doc_sizes.groupBy("key", "size").agg(*named(tokens="sum(size)"))
    )
    targets = _allocate_budget(token_counts, weights, budget, max_copies)
    sources = stage(_solve_dual(token_counts, targets, max_copies))

    prioritised = _with_rounding_priority(
        join_lookup(doc_sizes, sources, ["key"]), max_copies
    )
    sampling_plan = sources.join(_choose_cutoffs(prioritised), "key", "left")
    working_df = _with_rounding_priority(
        join_lookup(working_df, sampling_plan, ["key"], width=8), max_copies
    )
    should_round_up = (
        "rate > floor(rate) AND place <= try_element_at(cutoffs, size_class + 1)"
    )
    working_df = derive(
        working_df, copies=f"int(floor(rate) + IF({should_round_up}, 1, 0))"
    )
    working_df = derive(working_df, taken="copies * size")
    return restore_with_results(
        working_df, docs, "source_size", "target", "rate", "copies", "taken"
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row from :func:`mix_sources` ``copies`` times, numbered from 1 in ``copy``."""
    return derive(mixed.where("copies > 0"), copy="explode(sequence(1, copies))")


def _allocate_budget(
    token_counts: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing capped sources' excess by water-filling."""
    sources = token_counts.groupBy("key").agg(
        *named(
            source_size="sum(tokens)",
            shortest="min(nullif(size, 0))",
            longest="max(nullif(size, 0))",
            typical="try_divide(sum(double(tokens) * size), sum(tokens))",
        )
    )
    weights = weights.where("weight > 0 AND NOT isnan(weight)").groupBy(
        *named(key=_SOURCE_KEY)
    )
    weights = weights.agg(*named(weight="sum(double(weight))"))
    sources = stage(sources.join(weights, "key", "left").fillna({"weight": 0.0}))

    cap, level = f"{max_copies}D * source_size", 0.0
    while True:
        is_capped = f"{level!r}D * weight > {cap}"
        remaining_budget = (
            f"{float(budget)!r}D * sum(source_size) - sum(IF({is_capped}, {cap}, 0))"
        )
        next_level = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(IF({is_capped}, 0, weight)))"
        ).first()
        if next_level[0] is None or next_level[0] <= level * (1 + 1e-12):
            return derive(sources, target=f"least({cap}, {level!r}D * weight)")
        level = next_level[0]


def _sampling_rate_expr(max_copies: int) -> str:
    return f"IF(size > 0, least({max_copies}D, exp(multiplier * size)), 0D)"


def _solve_dual(
    token_counts: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``multiplier`` with Newton's method.

    Falls back to bisection when a step leaves its bracket. The gradient of the dual is the expected
    token count minus the target, and the Hessian is diagonal.
    """
    output_cols = ["key", "source_size", "target", "multiplier"]
    is_at_bound = f"target <= 0 OR target >= {max_copies} * source_size"
    solved = derive(
        targets.where(is_at_bound),
        multiplier=f"IF(target > 0, {-_MIN_MULTIPLIER}D, {_MIN_MULTIPLIER}D)",
    )
    endpoints = (
        "ln(target / source_size) / shortest, ln(target / source_size) / longest"
    )
    active = derive(
        targets.where(f"NOT ({is_at_bound})"),
        multiplier="ln(target / source_size) / typical",
        low=f"least({endpoints})",
        high=f"greatest({endpoints})",
    )
    solved = solved.select(*output_cols)
    active = stage(active.select(*output_cols, "low", "high"))
    while row_count(active):
        rates = derive(
            join_lookup(token_counts, active, ["key"]),
            rate=_sampling_rate_expr(max_copies),
        )
        derivatives = rates.groupBy(*active.columns).agg(
            *named(
                gradient="sum(tokens * rate) - target",
                hessian=f"sum(IF(rate < {max_copies}, rate * tokens * size, 0))",
            )
        )
        derivatives = stage(derivatives)
        has_converged = f"abs(gradient) <= greatest(0.1, {_TOLERANCE} * target)"
        solved = solved.unionByName(
            derivatives.where(has_converged).select(*output_cols)
        )
        unconverged = derive(
            derivatives.where(f"NOT ({has_converged})"),
            low="IF(gradient < 0, multiplier, low)",
            high="IF(gradient > 0, multiplier, high)",
            step="multiplier - try_divide(gradient, hessian)",
        )
        next_multiplier = "IF(low < step AND step < high, step, (low + high) / 2)"
        active = stage(
            derive(unconverged, multiplier=next_multiplier).select(*active.columns)
        )
    return solved


def _with_rounding_priority(df: DataFrame, max_copies: int) -> DataFrame:
    """Add ``rate``, ``size_class`` and ``place``, the priority for rounding up (lowest first).

    Rounding up every row with ``place < 0`` would be unbiased stochastic rounding.
    """
    return derive(
        derive(df, rate=_sampling_rate_expr(max_copies)),
        size_class=f"int({_CLASSES_PER_DOUBLING} * log2(greatest(size, 1)))",
        place=f"int(floor({_PRIORITY_LEVELS} * (draw - (rate - floor(rate)))))",
    )


def _choose_cutoffs(prioritised: DataFrame) -> DataFrame:
    """Compute the maximum ``place`` to round up for each source and size class.

    Pre-aggregating to one row per size class and ``place`` bounds the size of each pandas group.
    """
    histogram = prioritised.groupBy("key", "target", "size_class", "place").agg(
        *named(
            certain="sum(size * floor(rate))",
            optional="sum(IF(rate > floor(rate), size, 0))",
            expected="sum(bigint(rint(size * (rate - floor(rate)))))",
        )
    )
    return histogram.groupBy("key").applyInPandas(
        _compute_source_cutoffs, "key string, cutoffs array<int>"
    )


def _compute_source_cutoffs(source: pd.DataFrame) -> pd.DataFrame:
    """Greedily choose one source's cutoffs, from the largest size class to the smallest.

    Each cutoff leaves a token deficit as close as possible to the range the remaining classes can
    cover, with ties broken by distance from their expected contribution.
    """
    deficit = source.target.iloc[0] - source.certain.sum()
    optional_tokens = source.optional.sum()
    expected_tokens = source.expected.sum()
    cutoffs = np.full(source.size_class.max() + 1, -_PRIORITY_LEVELS - 1, np.int32)
    ordered = source.sort_values(["size_class", "place"], ascending=[False, True])
    for size_class, bins in ordered.groupby("size_class", sort=False):
        optional_tokens -= bins.optional.sum()
        expected_tokens -= bins.expected.sum()
        residuals = deficit - np.concatenate([[0], bins.optional.cumsum()])
        infeasibility = np.abs(residuals - np.clip(residuals, 0, optional_tokens))
        num_selected = np.lexsort([np.abs(residuals - expected_tokens), infeasibility])[
            0
        ]
        if num_selected:
            cutoffs[size_class] = bins.place.iloc[num_selected - 1]
        deficit = residuals[num_selected]
    return pd.DataFrame({"key": source.key.iloc[:1], "cutoffs": [cutoffs]})
