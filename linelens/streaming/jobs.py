"""Streaming jobs over landing-table rows read as a stream.

Each ``*_stream`` function takes a streaming DataFrame with the landing
columns (line_id, file_name, line_no, landed_at, line) and returns the
streaming result; ``run_stream`` drives it to a sink with a checkpoint, and
``read_latest`` / ``read_appended`` give the result table.

Exactly-once: the sink writes each micro-batch to a folder named after its
batch id with overwrite, so a batch replayed after a restart from the
checkpoint replaces its own earlier output instead of adding to it, and
aggregation state lives in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.rules import whole_minutes
from ..operators import ingest
from ..operators.calls import is_std
from ..operators.text import tokens


def std_subscribers_stream(lines: DataFrame) -> DataFrame:
    """Running long-distance minutes per caller: (caller, total_minutes).

    Every caller's total is kept in state; apply the 60-minute threshold
    when reading the result, since a later negative-duration call can take
    a caller back below it.
    """
    calls = ingest.valid(ingest.parse_calls(lines))
    return (
        calls.where(is_std())
        .groupBy("caller")
        .agg(F.sum(whole_minutes(F.col("start_ts"), F.col("end_ts"))).cast("long").alias("total_minutes"))
    )


def std_subscribers_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed call lines of the stream: (line_id, line, reason)."""
    return ingest.rejected(ingest.parse_calls(lines)).select("line_id", "line", "reason")


def word_count_stream(lines: DataFrame) -> DataFrame:
    """Running occurrences per token: (word, occurrences)."""
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def track_plays_hourly_stream(lines: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Valid plays per track per UTC hour of arrival: (window_start, track_id, plays).

    The watermark follows ``landed_at`` and is set before validity checks,
    so every arriving row moves it, malformed or heartbeat rows included. In append mode each hour is emitted
    once, when the watermark passes its end.
    """
    parsed = ingest.parse_plays(lines.withWatermark("landed_at", lateness), ("user_id", "track_id"))
    # The validity test mentions the event-time column, so the optimizer
    # keeps it above the watermark and rejected rows still advance it.
    plays = parsed.where(F.when(F.col("landed_at").isNotNull(), F.col("reason").isNull()))
    return (
        plays.groupBy(F.window("landed_at", "1 hour").alias("w"), "track_id")
        .agg(F.count(F.lit(1)).alias("plays"))
        .select(F.col("w.start").alias("window_start"), "track_id", "plays")
    )


def _with_lateness(lines: DataFrame, max_delay_hours: int) -> DataFrame:
    calls = ingest.valid(ingest.parse_calls(lines)).where(
        F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    )
    ended = F.greatest("start_ts", "end_ts")
    return calls.withColumn(
        "late", F.unix_micros("landed_at") - F.unix_micros(ended) > F.lit(max_delay_hours * 3_600_000_000)
    )


def call_minutes_hourly_stream(lines: DataFrame, max_delay_hours: int = 6) -> DataFrame:
    """Hourly call counts and long-distance minutes by call start time,
    keeping only lines that arrive within ``max_delay_hours`` of the call's
    end: (window_start, calls, std_minutes).

    Lateness is judged from each line's own arrival time, so the kept set
    depends neither on batch boundaries nor on other lines: a call dated far
    ahead, or one that lasted for days, drops nothing. The state is one small
    row per hour with calls, so it is kept without a watermark.
    """
    kept = _with_lateness(lines, max_delay_hours).where(~F.col("late"))
    minutes = F.when(is_std(), whole_minutes(F.col("start_ts"), F.col("end_ts")))
    return (
        kept.groupBy(F.window("start_ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("calls"), F.coalesce(F.sum(minutes), F.lit(0)).cast("long").alias("std_minutes"))
        .select(F.col("w.start").alias("window_start"), "calls", "std_minutes")
    )


def late_call_stream(lines: DataFrame, max_delay_hours: int = 6) -> DataFrame:
    """Lines dropped by ``call_minutes_hourly_stream`` for arriving late."""
    return _with_lateness(lines, max_delay_hours).where(F.col("late")).select(
        "line_id", "caller", "start_ts", "end_ts", "landed_at"
    )


# ------------------------------------------------------------------ runner


def run_stream(
    result: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    output_mode: str = "update",
    available_now: bool = True,
    query_name: str | None = None,
):
    """Start ``result`` with a checkpoint and an idempotent per-batch sink.

    With ``available_now`` the query processes everything available and
    stops; otherwise it keeps running and the handle is returned.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_path}/batch_id={batch_id}")

    writer = (
        result.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_latest(spark: SparkSession, sink_path: str, keys: list[str]) -> DataFrame:
    """Result of an update-mode stream: each key's row from its latest batch."""
    batches = spark.read.parquet(sink_path)
    latest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return batches.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r", "batch_id")


def read_appended(spark: SparkSession, sink_path: str) -> DataFrame:
    """Result of an append-mode stream: every emitted row."""
    return spark.read.parquet(sink_path).drop("batch_id")
