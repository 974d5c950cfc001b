"""Joins with SQL semantics that a plain equi-join does not give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exclude_not_in(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """Rows of ``df`` where ``col NOT IN (select other_col from other)`` is true.

    Same result as SQL's null-aware NOT IN: one NULL in the list rejects every
    row, and a NULL key survives only when the list is empty. Built as a
    left-anti join, which Spark broadcasts or shuffles by the list's measured
    size, plus two uncorrelated EXISTS checks; the null-aware anti join that
    ``NOT IN`` compiles to is always broadcast, whatever the list's size.
    """
    keys = other.select(F.col(other_col).alias("_excluded"))
    kept = df.join(keys, df[col] == keys["_excluded"], "left_anti")
    list_has_null = keys.where(F.col("_excluded").isNull()).exists()
    list_is_empty = ~keys.exists()
    return kept.where(~list_has_null & (F.col(col).isNotNull() | list_is_empty))
