"""Stored tables kept up to date batch by batch.

``TrackMetricsStore`` keeps per-track play metrics current by merging each
day's landed play lines; ``write_call_daily_totals`` maintains a per-caller
daily table partitioned by call date, overwriting only recomputed dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import utc_date
from ..operators import calls as calls_ops
from ..operators import ingest
from ..session import scratch_path
from .reports import list_children, publish_atomically

METRIC_COLUMNS = ("track_id", "total_plays", "unique_listeners", "shares", "radio_plays", "skips")
# Parts of the listener history that a commit can read by themselves.
LISTENER_BUCKETS = 1024

METRIC_SCHEMA = "track_id string, total_plays long, unique_listeners long, shares long, radio_plays long, skips long"


class TrackMetricsStore:
    """Per-track metrics (total_plays, unique_listeners, shares, radio_plays,
    skips) upserted by track_id as daily batches of play lines arrive.

    Batches are identified by their UTC landing day and applied in day
    order. A commit merges one batch, or several consecutive pending ones
    (the merge is a sum per track plus a union of listener sets, so the
    result is the same either way), and writes one folder
    ``state/through=<day>`` holding

    - ``kind = 'M'`` rows: the whole metrics table after the commit, and
    - ``kind = 'P'`` rows: the (track_id, user_id) pairs first seen in the
      commit, so later commits count only new listeners. They are sorted by
      ``bucket``, a hash of the user, so that only the pairs of some users can be read;
    - ``kind = 'L'`` rows: the lines merged, by landing day. Lines that land on a
      day after it was merged are told by them and merged in a commit of their
      own, ``through=<last day>.<number>``.

    The folder is published by a single atomic rename, so its presence is
    the record that every batch up to ``<day>`` was applied: applying such a
    batch again is a no-op, and a commit stopped part-way leaves nothing
    behind but an unreferenced staging folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _state_root(self) -> str:
        return f"{self.root}/state"

    def _path(self, day: str) -> str:
        return f"{self._state_root()}/through={day}"

    def applied_through(self) -> str | None:
        """The last applied batch day, or None before the first commit."""
        days = self._commits()
        return days[-1][:10] if days else None

    def _commits(self) -> list[str]:
        names = list_children(self.spark, self._state_root())
        return sorted(name.split("=", 1)[1] for name in names if name.startswith("through="))

    def merged_lines(self) -> DataFrame | None:
        """(day, line_id) of every line merged so far; None before the first commit."""
        if not self._commits():
            return None
        return self.spark.read.parquet(self._state_root()).where(F.col("kind") == "L").select("day", "line_id")

    def current(self) -> DataFrame:
        """The stored table after the latest commit."""
        commits = self._commits()
        if not commits:
            return self.spark.createDataFrame([], METRIC_SCHEMA)
        state = self.spark.read.parquet(self._path(commits[-1]))
        return state.where(F.col("kind") == "M").select(*METRIC_COLUMNS)

    def _earlier_listeners(self, buckets: list[int] | None) -> DataFrame | None:
        """Listener pairs of all commits so far in these buckets (default: all)."""
        if not self._commits():
            return None
        pairs = self.spark.read.parquet(self._state_root()).where(F.col("kind") == "P")
        if buckets is not None:
            pairs = pairs.where(F.col("bucket").isin(buckets))
        return pairs.select("track_id", "user_id")

    def new_listeners(self, pairs: DataFrame, buckets: list[int] | None = None) -> DataFrame:
        """Those (track_id, user_id) of ``pairs`` that no commit has stored yet, each
        once, with the first ``day`` they have if there is one. ``buckets`` names
        the pairs' listener buckets if they are known."""
        day = F.col("day") if "day" in pairs.columns else F.lit(None).cast("string")
        pairs = pairs.select("track_id", "user_id", day.alias("day"), F.lit(1).alias("_new"))
        earlier = self._earlier_listeners(buckets)
        if earlier is not None:
            # A union plus one aggregation instead of a join.
            pairs = pairs.unionByName(earlier.select("*", F.lit(None).cast("string").alias("day"), F.lit(0).alias("_new")))
        firsts = pairs.groupBy("track_id", "user_id").agg(F.min("day").alias("day"), F.min("_new").alias("_new"))
        return firsts.where(F.col("_new") == 1).drop("_new")

    def apply(self, day: str, plays: DataFrame, new_pairs: DataFrame | None = None) -> bool:
        """Merge the valid plays (``ingest_plays`` output) of every pending
        batch up to ``day``; False when ``day`` was already applied. ``new_pairs``
        holds the plays' ``new_listeners`` if they are known."""
        last = self.applied_through()
        if last is not None and day <= last:
            return False
        return self._commit(day, plays if "day" in plays.columns else plays.withColumn("day", F.lit(day)), new_pairs)

    def apply_late(self, plays: DataFrame, new_pairs: DataFrame | None = None) -> bool:
        """Merge plays (with their landing ``day``) of days merged earlier."""
        last = self._commits()[-1]
        number = int(last[11:] or 0) + 1
        return self._commit(f"{last[:10]}.{number:06d}", plays, new_pairs)

    def _commit(self, name: str, plays: DataFrame, new_pairs: DataFrame | None) -> bool:
        new_pairs = (self.new_listeners(plays) if new_pairs is None else new_pairs).select("track_id", "user_id")
        zero = F.lit(0).cast("long")
        one = F.lit(1).cast("long")
        rows = (
            self.current()
            .unionByName(
                plays.select(
                    "track_id",
                    one.alias("total_plays"),
                    zero.alias("unique_listeners"),
                    F.col("shared").cast("long").alias("shares"),
                    F.col("radio").cast("long").alias("radio_plays"),
                    F.col("skipped").cast("long").alias("skips"),
                )
            )
            .unionByName(
                new_pairs.select(
                    "track_id",
                    zero.alias("total_plays"),
                    one.alias("unique_listeners"),
                    zero.alias("shares"),
                    zero.alias("radio_plays"),
                    zero.alias("skips"),
                )
            )
        )
        merged = rows.groupBy("track_id").agg(*[F.sum(c).cast("long").alias(c) for c in METRIC_COLUMNS[1:]])
        columns = {"track_id": "string", **dict.fromkeys(METRIC_COLUMNS[1:], "long"), "user_id": "int", "bucket": "int", "day": "string", "line_id": "long"}

        def kind(letter: str, rows: DataFrame) -> DataFrame:
            values = [(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()]
            return rows.select(F.lit(letter).alias("kind"), *values)

        state = (
            kind("M", merged)
            .unionByName(kind("P", new_pairs.withColumn("bucket", listener_bucket())))
            .unionByName(kind("L", plays.select("day", "line_id")))
        )
        return publish_atomically(self.spark, lambda p: state.sortWithinPartitions("kind", "bucket").write.parquet(p), self._path(name))


def listener_bucket() -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(LISTENER_BUCKETS)).cast("int")


def daily_batches(lines: DataFrame) -> DataFrame:
    """Valid plays of landed play lines with their batch ``day`` (UTC landing
    date as 'yyyy-MM-dd')."""
    parsed = ingest.valid(ingest.parse_plays(lines)).withColumn("day", F.date_format(utc_date(F.col("landed_at")), "yyyy-MM-dd"))
    return parsed.select("day", "line_id", *ingest.PLAY_FIELDS)


def merge_daily_batches(store: TrackMetricsStore, lines: DataFrame, days_per_commit: int = 1) -> DataFrame:
    """Apply every pending landing day of ``lines`` in day order, committing
    ``days_per_commit`` consecutive days at a time; returns the final table.

    The lines that aren't merged yet are parsed once and staged by day, and so are
    the listeners that are new on each day, found in one pass for all days. So a
    commit reads only its own days, however many came before. Lines that landed on
    days merged earlier come first, in one commit.
    """
    spark = store.spark
    last = store.applied_through()
    batches = daily_batches(lines)
    if last is not None:
        merged = store.merged_lines()
        # One row per day reaches the driver; only days that grew are compared line by line.
        landed, known = batches.groupBy("day").agg(F.count(F.lit(1)).alias("n")), merged.groupBy("day").agg(F.count(F.lit(1)).alias("known"))
        grown = [r["day"] for r in landed.join(known, "day", "left").where(F.col("n") > F.coalesce("known", F.lit(0))).collect()]
        old = merged.where(F.col("day").isin(grown)).select("line_id")
        batches = batches.where(F.col("day").isin(grown)).join(old, "line_id", "left_anti")
    staged_path = scratch_path(spark, "plays-by-day")
    # Rebalancing splits a large day over several tasks and files.
    batches.hint("rebalance", "day").write.partitionBy("day").parquet(staged_path)
    pending = sorted(name.split("=", 1)[1] for name in list_children(spark, staged_path) if name.startswith("day="))
    if not pending:
        return store.current()
    staged = spark.read.parquet(staged_path).withColumn("day", F.col("day").cast("string"))
    buckets = None
    if last is not None:
        buckets = [r["bucket"] for r in staged.select(listener_bucket().alias("bucket")).distinct().collect()]
    listeners_path = scratch_path(spark, "new-listeners-by-day")
    store.new_listeners(staged, buckets).hint("rebalance", "day").write.partitionBy("day").parquet(listeners_path)
    listeners = spark.read.schema("track_id string, user_id int, day string").parquet(listeners_path)

    def part(days: list[str]) -> tuple[DataFrame, DataFrame]:
        return staged.where(F.col("day").isin(days)), listeners.where(F.col("day").isin(days))

    late = [day for day in pending if last is not None and day <= last]
    if late:
        store.apply_late(*part(late))
    pending = pending[len(late) :]
    for start in range(0, len(pending), days_per_commit):
        group = pending[start : start + days_per_commit]
        store.apply(group[-1], *part(group))
    return store.current()


def write_call_daily_totals(calls: DataFrame, path: str, dates: list[str] | None = None) -> None:
    """Write (call_date, caller, calls, std_calls, std_minutes) partitioned by
    call_date. Only the dates present in this write are replaced (dynamic
    partition overwrite); with ``dates`` the write is limited to them."""
    totals = calls_ops.daily_caller_totals(calls)
    if dates is not None:
        totals = totals.where(F.col("call_date").isin([dt.date.fromisoformat(d) for d in dates]))
    (
        # Rebalancing splits a large date over several tasks and files.
        totals.hint("rebalance", "call_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("call_date")
        .parquet(path)
    )


def read_call_daily_totals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("call_date").cast("date"), "caller", "calls", "std_calls", "std_minutes"
    )
