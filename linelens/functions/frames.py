"""Small DataFrame combinators shared by the jobs."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .lookups import MAX_BROADCAST_ROWS, sized


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate ``totals`` to every row of ``df``.

    ``totals`` is a global aggregate, so it has exactly one row and is
    broadcast; the equi-join on a constant key keeps ``df`` where it is.
    """
    key = "_totals_key"
    return df.withColumn(key, F.lit(0)).join(F.broadcast(totals.withColumn(key, F.lit(0))), key).drop(key)


def with_computed(df: DataFrame, *columns) -> DataFrame:
    """Append named columns to ``df``, each evaluated exactly once per row.

    The expressions are produced by a one-element ``inline`` generator, so
    later filters and projections refer to its output columns instead of
    having the optimizer copy (and re-run) expensive parse expressions into
    every place a column is used.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def ranked(df: DataFrame, limit: int, *order) -> DataFrame:
    """The first ``limit`` rows of ``df`` in ``order`` with a 1-based ``rank``.

    ``orderBy(...).limit`` plans as a top-k that keeps ``limit`` rows per
    task, so only ``limit`` rows per task reach the final ranking.
    """
    top = df.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def number_lines(ordered: DataFrame) -> DataFrame:
    """Attach a 1-based ``line_no`` to the rows of an ordered DataFrame.

    The ordered rows are checkpointed once (a range sort samples its bounds,
    so recomputing it could move rows), then each row's number is its
    position in its partition plus the row count of earlier partitions. Only
    one small row per partition is combined with a window.
    """
    tagged = reliable_checkpoint(
        ordered.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_seq"))
    )
    parts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        "line_no", (F.col("_seq") - F.col("_first") + F.col("_before") + 1).cast("long")
    )
    return numbered.drop("_part", "_seq", "_first", "_before")


def running_total(df: DataFrame, order: str, amount: str, total: str) -> DataFrame:
    """``df`` with the sum of ``amount`` up to and including each row in ``order``.

    Values of ``order`` must be distinct. Rows are sorted into ranges, every
    range is summed up on its own, and the sum of the earlier ranges is carried
    into it; only one small row per range is combined across ranges.
    """
    tagged = reliable_checkpoint(df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()))
    sums = tagged.groupBy("_range").agg(F.sum(amount)).orderBy("_range").collect()
    before = accumulate((row[1] for row in sums), initial=0)
    carried = df.sparkSession.createDataFrame([(row[0], int(n)) for row, n in zip(sums, before)], "_range int, _carried long")
    within = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = tagged.join(F.broadcast(carried), "_range").withColumn(total, F.sum(amount).over(within) + F.col("_carried"))
    return summed.drop("_range", "_carried")


def split_join(
    left: DataFrame,
    right: DataFrame,
    key: str | tuple[str, ...],
    left_spread: str,
    right_spread: str,
    part_rows: int = 10_000,
    counted: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Inner equi-join on the column or columns ``key`` whose heavy keys are cut
    into bounded cells.

    A key's rows are dealt into parts of about ``part_rows`` on either side,
    by hashing the spread columns, and every left part meets every right part
    in a cell of its own. So a cell makes at most about ``part_rows`` squared
    pairs however many rows a key has, and every matching pair meets exactly
    once. Without heavy keys this is a plain join.

    To find heavy keys, the rows of both sides are counted, or only those in
    ``counted`` if the caller knows which keys can have over ``part_rows`` rows.
    """
    keys = [key] if isinstance(key, str) else list(key)

    def parts(side: DataFrame, name: str) -> DataFrame:
        return (
            side.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias(name)).where(F.col(name) > 1)
        )

    heavy = reliable_checkpoint(
        parts(counted[0] if counted else left, "_lefts")
        .join(parts(counted[1] if counted else right, "_rights"), keys, "full")
        .select(*keys, F.coalesce("_lefts", F.lit(1)).alias("_lefts"), F.coalesce("_rights", F.lit(1)).alias("_rights"))
    )
    if heavy.isEmpty():
        return left.join(right, keys)
    # Keys of several columns take more room, so fewer of them are broadcast.
    heavy = sized(heavy, MAX_BROADCAST_ROWS // len(keys))

    def dealt(side: DataFrame, spread: str, own: str, n_own: str, other: str, n_other: str) -> DataFrame:
        part = F.pmod(F.xxhash64(spread), F.coalesce(n_own, F.lit(1))).cast("int")
        copies = F.sequence(F.lit(0), F.coalesce(n_other, F.lit(1)) - 1)
        return side.join(heavy, keys, "left").select(*side.columns, part.alias(own), F.explode(copies).alias(other))

    cells = dealt(left, left_spread, "_i", "_lefts", "_j", "_rights").join(
        dealt(right, right_spread, "_j", "_rights", "_i", "_lefts"), [*keys, "_i", "_j"]
    )
    return cells.drop("_i", "_j")
