"""Approximate aggregates with stated error bounds.

* Distinct counts use the HyperLogLog sketch of Apache DataSketches
  (``hll_sketch_agg``).  Its memory per group is bounded by ``2^lg_k``
  registers whatever the cardinality, and while a group is small the sketch
  keeps the hashed values themselves, so small counts come out exact.  With
  ``lg_k = 14`` the relative standard error is about 0.8%, with 16 about 0.4%.
  One pass, partial aggregation before the shuffle, no second scan.
* Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``),
  which returns a value of the group whose rank is within ``1/accuracy`` of n.
* Heavy hitters are exact per-key counts: a partial aggregate leaves one row
  per key and task before the shuffle, so a hot key costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 14
QUANTILE_ACCURACY = 2000


def distinct_sketch_count(value, lg_k: int = DEFAULT_LG_K):
    """Aggregate expression: estimated distinct non-null values."""
    c = F.col(value) if isinstance(value, str) else value
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def distinct_estimate(df: DataFrame, groups: Sequence[str], value: str, out: str,
                      lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct non-null ``value`` per group."""
    return (df.where(F.col(value).isNotNull()).groupBy(*groups)
            .agg(distinct_sketch_count(value, lg_k).cast("bigint").alias(out)))


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with count and share."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("records"))
    total = df.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    # The total is a single row, so broadcasting it is bounded.
    return (counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .withColumn("share", F.col("records") / F.col("_n"))
            .where(F.col("share") >= min_share).select(key, "records", "share"))
