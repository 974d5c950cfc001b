"""Ranked rows to columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_ranks(df: DataFrame, keys: list[str], rank_col: str,
                values: dict[str, str], k: int, agg=F.max) -> DataFrame:
    """One row per group with a column per (rank, value): ``values`` maps an output
    name template such as ``part_{n}_key`` to the source column.

    Ranks missing from a group give NULL. Written as conditional aggregates -
    the same plan as ``pivot`` with listed values, with all measures in one pass.
    """
    exprs = []
    for n in range(1, k + 1):
        for template, source in values.items():
            exprs.append(agg(F.when(F.col(rank_col) == n, F.col(source))).alias(template.format(n=n)))
    return df.groupBy(*keys).agg(*exprs)
