"""Helpers for validating, dropping, renaming and adding columns, and for unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.sql import identifier


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``KeyError`` if any of the columns is missing."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise KeyError(f"no such columns: {', '.join(missing)}")
    return df


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Like ``DataFrame.drop``, but raise ``KeyError`` for an unknown column."""
    return require_columns(df, names).drop(*names)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Like ``DataFrame.withColumnsRenamed``, but raise ``KeyError`` for an unknown column."""
    return require_columns(df, new_names).withColumnsRenamed(dict(new_names))


def compute_once(df: DataFrame, name: str, expression: str | Column) -> DataFrame:
    """Add an expensive column that downstream filters and joins reuse instead of recomputing.

    Predicate pushdown inlines a projected expression into every predicate pushed past it. Predicates
    on generator output are not pushed down, so exploding a one-element array acts as a barrier.
    """
    if isinstance(expression, str):
        return df.selectExpr("*", f"explode(array({expression})) AS {identifier(name)}")
    return df.select("*", F.explode(F.array(expression)).alias(name))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
