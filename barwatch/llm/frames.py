"""Helpers for adding result columns to a DataFrame with an arbitrary schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    sha2,
    shiftrightunsigned,
    xxhash64,
)

from barwatch.plans.skew import join_skewed
from barwatch.plans.staging import stage

# Approximate size of the findings for one long text, as a multiple of a narrow row's size.
_FINDINGS_WIDTH = 100


def stash_columns(df: DataFrame, **inputs: Column | str) -> DataFrame:
    """Rename the columns of ``df`` to positional aliases and append the named ``inputs``.

    This prevents name collisions between intermediate columns and the caller's columns.
    """
    stashed_names = [
        _stashed_column_name(position) for position in range(len(df.columns))
    ]
    return df.select("*", *inputs.values()).toDF(*stashed_names, *inputs)


def restore_with_results(
    work_df: DataFrame, original_df: DataFrame, *result_cols: str
) -> DataFrame:
    """Undo :func:`stash_columns` and append ``result_cols``, replacing columns of the same name."""
    replaced_names = {name.lower() for name in result_cols}
    restored_cols = [
        col(_stashed_column_name(position)).alias(name)
        for position, name in enumerate(original_df.columns)
        if name.lower() not in replaced_names
    ]
    return work_df.select(*restored_cols, *result_cols)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Append an expensive struct's fields so that downstream filters do not re-evaluate it."""
    return df.select("*", inline(array(struct)))


def text_digest() -> Column:
    """Return a non-null SHA-256 join key for ``text``, treating null as an empty string."""
    return sha2(coalesce("text", lit("")), 256)


def join_findings(work_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Left-join ``findings_df`` on ``digest`` without shuffling rows with skewed keys."""
    return join_skewed(
        work_df, stage(findings_df), ["digest"], "left", width=_FINDINGS_WIDTH
    )


def hash_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic pseudo-random value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)


def _stashed_column_name(position: int) -> str:
    return f"_input_{position}"
