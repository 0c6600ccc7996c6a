"""Helpers for writing DataFrame transformations as named SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def listed(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted, names))


def named(**exprs: str) -> list[Column]:
    """Return an aliased column for each SQL expression, for use in ``select`` and ``agg``."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in exprs.items()]


def derive(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns. All expressions are resolved against the input DataFrame."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def derive_once(df: DataFrame, name: str, formula: str) -> DataFrame:
    """Add an expensive column, such as parsed JSON, evaluating it once per row.

    Predicate pushdown inlines an ordinary derived column's expression at every reference in a
    filter. Wrapping it in a generator prevents this: filters on its output are not pushed down.
    """
    return df.withColumn(name, F.expr(f"explode(array({formula}))"))


def missing_value_conditions(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return a SQL predicate for each named column that checks for null or NaN."""
    float_columns = {
        quoted(name) for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    return [
        (
            f"({column} IS NULL OR isnan({column}))"
            if column in float_columns
            else f"({column} IS NULL)"
        )
        for column in map(quoted, names)
    ]


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` unless ``df`` has all the named columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the column names and types in ``schema``."""
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
