"""Distinct counts that are estimated for large groups and exact for small ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by_group(df: DataFrame, keys: list[str], col: str, out: str,
                             lg_config_k: int = 16, exact_below: int = 100) -> DataFrame:
    """Per group, the number of distinct non-NULL ``col`` values.

    Every group gets a HyperLogLog sketch with 2^lg_config_k buckets
    (relative standard error about 1.04 / 2^(lg_config_k / 2), 0.4% at 16) -
    at most a few tens of kilobytes per group, merged map-side, so a hot
    group costs no more than a cold one. Groups estimated below twice
    ``exact_below`` are then counted exactly from their own rows only; since
    the estimate's error is a fraction of a percent, every group whose true
    count is under ``exact_below`` is among them. The result is a double.
    """
    sketch = F.hll_sketch_agg(F.col(col), lg_config_k)
    est = df.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).alias("_est"))
    small = est.where(F.col("_est") < 2 * exact_below).select(*keys)
    exact = (df.join(small, keys, "left_semi")
             .groupBy(*keys).agg(F.count_distinct(col).alias("_exact")))
    return (est.join(exact, keys, "left")
            .select(*keys, F.coalesce("_exact", "_est").cast("double").alias(out)))
