"""Helpers for building small test corpora. All words and identifiers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barwatch.llm.tables import CORPUS_TABLES
from tests.support import make_df

SYLLABLES = "ka lo mi ne ru sa ti vo ber dan gel hos jun pal wen zor".split()
# Names that collide with output or intermediate columns, or need special handling in SQL.
CLASHING_NAMES = (
    "_input_0 a.b block cohort copies count digest draw Kept key listed n_words neighbourhood "
    "rate score size tile tokenizer words x0"
).split()


def generate_text(num_words: int, seed: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate synthetic sentences, a few per line. Different seeds produce no shared passages."""
    rng, parts = random.Random(seed), []
    for position in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        word = word.capitalize() if position % 12 == 0 else word
        parts.append(word + {11: ". ", 23: ". ", 35: ".\n"}.get(position % 36, " "))
    return "".join(parts).strip()


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at ``positions`` with new placeholder words."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{tag}x{position}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[str | Mapping | None]) -> DataFrame:
    """Build a documents DataFrame from texts or column overrides, with IDs starting at 0."""
    overrides = (row if isinstance(row, Mapping) else {"text": row} for row in rows)
    records = (
        {"doc_id": i, "lang": "xx", "source": "web", **row}
        for i, row in enumerate(overrides)
    )
    return make_df(spark, records, CORPUS_TABLES["documents"]).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each missing ``CLASHING_NAMES`` column, filled with the sentinel value 'mine'."""
    extra_cols = [
        lit("mine").alias(name) for name in CLASHING_NAMES if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def assert_clashing_columns_preserved(result: DataFrame, *replaced_cols: str) -> None:
    """Assert that column names are unique and sentinels are intact outside ``replaced_cols``."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    row = result.first().asDict()
    assert {row[name] for name in CLASHING_NAMES if name not in replaced_cols} == {
        "mine"
    }
