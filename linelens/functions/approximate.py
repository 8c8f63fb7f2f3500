"""Approximate distinct counts that are exact where they are small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

# Estimates up to this are replaced by exact counts; the margin above 100
# covers what a sketch may be off by there.
RECOUNTED = 110


def approx_distinct(df: DataFrame, key: str, item: str, alias: str, lg_config_k: int = 12) -> DataFrame:
    """Distinct non-null ``item`` values per ``key``: (key, alias).

    Each key has one HLL sketch, built per task and merged, so memory per key
    is bounded; ``lg_config_k=12`` gives about 1.6% standard error. Even a
    small set can lose a value to a hash collision, so keys with a small
    estimate are counted again exactly. Few values make few (key, item) pairs,
    which combine map-side before they are shuffled.
    """
    sketched = reliable_checkpoint(
        df.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(item), lg_config_k)).cast("long").alias("_estimate"))
    )
    large = sketched.where(F.col("_estimate") > RECOUNTED).select(key)
    exact = df.select(key, item).join(large, key, "left_anti").distinct().groupBy(key).agg(F.count(item).alias("_exact"))
    exact = exact.select(F.col(key).alias("_key"), "_exact")
    return sketched.join(exact, F.col(key).eqNullSafe(F.col("_key")), "left").select(
        key, F.coalesce("_exact", "_estimate").alias(alias)
    )
