"""Landing tables: one row per raw line, as received.

Every landing table has the columns ``line_id`` (unique landing id),
``file_name`` and ``line_no`` (source file and 1-based line, null for lines
that came over a live feed), ``landed_at`` (arrival instant) and ``line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LANDING_COLUMNS = ("line_id", "file_name", "line_no", "landed_at", "line")

# Landing table of each record format.
CALLS = "call_log_lines"
PLAYS = "play_log_lines"
TEXT = "text_lines"
SALARIES = "salary_lines"
TEMPERATURES = "temperature_lines"
WEATHER = "weather_lines"
CITATIONS = "citation_lines"


def landing_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_landing(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one landing table stored as Parquet under ``folder``."""
    return spark.read.parquet(landing_path(folder, table))


def read_lines(spark: SparkSession, path: str, name_column: str | None = None) -> DataFrame:
    """Read a text file or a folder of text files into one row per line.

    Lines split on LF, CR and CRLF; blank lines are kept as ''. The result
    has ``file_name``, ``line_no`` (1-based line number within its file) and
    ``line``; a leading U+FEFF on a file's first line is removed.
    ``file_name`` is the file's path, or, when ``name_column`` names a
    partition column of the folder (``<name_column>=<value>`` directories),
    that column's value.

    Files are split into blocks and read in parallel. A line's number is its
    position within its block plus the line count of the file's earlier
    blocks; both come from small per-block aggregates, so no file is ever
    read whole by a single task.
    """
    # Without a partition column every file below the folder is read,
    # however deeply nested.
    reader = spark.read if name_column else spark.read.option("recursiveFileLookup", "true")
    raw = reader.text(path)
    name = F.col(name_column) if name_column else F.input_file_name()
    rows = raw.select(
        F.input_file_name().alias("_path"),
        name.alias("file_name"),
        F.input_file_block_start().alias("_block"),
        # Consecutive within a task, and a block is read by one task.
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    blocks = rows.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_seq").alias("_first_seq")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    numbered = rows.join(blocks, ["_path", "_block"]).select(
        "file_name",
        (F.col("_seq") - F.col("_first_seq") + F.col("_before") + 1).cast("int").alias("line_no"),
        "line",
    )
    return numbered.select(
        "file_name",
        "line_no",
        F.when(F.col("line_no") == 1, F.regexp_replace("line", "^\\x{FEFF}", ""))
        .otherwise(F.col("line"))
        .alias("line"),
    )

