"""What arrived of each delivered file.

Input is landing rows of any format with a ``source`` column. File lines are
numbered from 1, so a number that no row has is a line that got lost. Lines
lost at the end of a file leave no trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Line numbers of one file that are put in order together.
BLOCK_LINES = 1_000_000

FILE = ("source", "file_name")


def file_delivery_audit(lines: DataFrame) -> DataFrame:
    """Per file: (source, file_name, rows_landed, last_line, missing_lines,
    resent_lines, conflicting_lines, first_landed, last_landed).

    A line number with several rows was sent again, and is in conflict if their
    texts differ. Texts are compared by 64-bit hashes, so that none of them is
    shuffled. Rows without a number of 1 or more count as landed only.
    """
    number = F.when(F.col("line_no") >= 1, F.col("line_no"))
    text = F.xxhash64("line")
    # Rows of one number are combined before the shuffle, so a large file is no hot key.
    numbers = (
        lines.where(F.col("file_name").isNotNull())
        .groupBy(*FILE, number.alias("number"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(text).alias("low"),
            F.max(text).alias("high"),
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
        )
    )
    again = F.col("number").isNotNull() & (F.col("n") > 1)
    last_line = F.coalesce(F.max("number"), F.lit(0)).cast("long")
    return numbers.groupBy(*FILE).agg(
        F.sum("n").alias("rows_landed"),
        last_line.alias("last_line"),
        (last_line - F.count("number")).alias("missing_lines"),
        F.count_if(again).alias("resent_lines"),
        F.count_if(again & (F.col("low") != F.col("high"))).alias("conflicting_lines"),
        F.min("first").alias("first_landed"),
        F.max("last").alias("last_landed"),
    )


def missing_line_ranges(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Ranges of line numbers to ask for again: (source, file_name,
    first_missing, last_missing).

    Numbers are put in order block by block, and then the blocks of a file, so
    that no task sorts a whole large file.
    """
    block = F.floor(F.col("line_no") / block_lines).alias("block")
    numbers = lines.where(F.col("file_name").isNotNull() & (F.col("line_no") >= 1)).select(*FILE, "line_no", block)
    inside = Window.partitionBy(*FILE, "block").orderBy("line_no")
    gaps = numbers.distinct().withColumn("before", F.lag("line_no").over(inside))
    borders = numbers.groupBy(*FILE, "block").agg(F.min("line_no").alias("line_no"), F.max("line_no").alias("last"))
    between = borders.withColumn("before", F.lag("last", 1, 0).over(Window.partitionBy(*FILE).orderBy("block")))
    return (
        gaps.select(*FILE, "before", "line_no")
        .unionByName(between.select(*FILE, "before", "line_no"))
        .where(F.col("line_no") - F.col("before") > 1)
        .select(*FILE, (F.col("before") + 1).cast("long").alias("first_missing"), (F.col("line_no") - 1).cast("long").alias("last_missing"))
    )
