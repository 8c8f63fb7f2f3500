"""Exact grouped medians without gathering a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def exact_median(df: DataFrame, key: str, value: str, alias: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values
    for an even count), as (key, alias). Null keys and values are left out.

    The input is read once, into a count per (key, value), so a value that
    much of a group shares is one row. Those rows are dealt by range into
    blocks, which also splits a large group. The totals of a group's blocks
    tell which blocks hold its two middle ranks, and only these are searched.
    """
    counts = (
        df.select(F.col(key).alias("_k"), F.col(value).alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy("_k", "_v")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # The block number is stored with its rows, so every later step sees the same blocks.
    blocks = reliable_checkpoint(counts.repartitionByRange("_k", "_v").withColumn("_block", F.spark_partition_id()))

    group = Window.partitionBy("_k")
    totals = blocks.groupBy("_k", "_block").agg(F.sum("_n").alias("_inside"))
    through = F.sum("_inside").over(group.orderBy("_block"))
    size = F.sum("_inside").over(group)
    # 1-based ranks of the two middle values (equal for an odd count).
    middle = totals.select(
        "_k",
        "_block",
        "_inside",
        (through - F.col("_inside")).alias("_before"),
        F.floor((size + 1) / 2).alias("_r1"),
        (F.floor(size / 2) + 1).alias("_r2"),
    ).where((F.col("_before") < F.col("_r2")) & (F.col("_before") + F.col("_inside") >= F.col("_r1")))

    last = F.col("_before") + F.sum("_n").over(Window.partitionBy("_k", "_block").orderBy("_v"))
    ranked = blocks.join(middle.drop("_inside"), ["_k", "_block"]).withColumn("_last", last)

    def holds(rank: str):
        return (F.col("_last") >= F.col(rank)) & (F.col("_last") - F.col("_n") < F.col(rank))

    return ranked.groupBy(F.col("_k").alias(key)).agg(
        ((F.max(F.when(holds("_r1"), F.col("_v"))) + F.max(F.when(holds("_r2"), F.col("_v")))) / 2).alias(alias)
    )
