"""Top-k per group and rank-1-with-ties, planned as Spark's group-limited windows.

A filter on ``row_number``/``rank`` <= k lets Spark add ``WindowGroupLimit``
before the shuffle, so each map task keeps at most k rows per group and a hot
group cannot flood one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows numbered 1..k per group in ``order``; ties are broken by the order list only."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def best_with_ties(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Every row ranked first in its group; rows that tie on ``order`` all stay."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def arg_max_count(df: DataFrame, keys: list[str], item: str, count_col: str) -> DataFrame:
    """Per group, the item with the largest count; ties go to the smallest item.

    A plain aggregate over ``struct(-count, item)`` - partial, no sort.
    """
    best = F.min(F.struct((-F.col(count_col)).alias("neg"), F.col(item).alias("item")))
    return (df.groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, F.col("_best.item").alias(item),
                    (-F.col("_best.neg")).alias(count_col)))
