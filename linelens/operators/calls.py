"""Jobs over call detail records.

Input is the typed output of ``ingest_calls`` (line_id, caller, callee,
start_ts, end_ts, std_flag), optionally with ``landed_at``. A call is
long-distance when its flag is exactly '1'. A call's minutes are its length
in seconds divided by 60, truncated toward zero, so negative lengths give
negative minutes. Every valid line counts, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.approximate import approx_distinct
from ..functions.frames import attach_totals, ranked, running_total, split_join
from ..functions.lookups import sized
from ..functions.rules import elapsed_seconds, utc_date, utc_hour_of_day, whole_minutes
from ..session import reliable_checkpoint

STD_FLAG = "1"

# Long-distance minutes that make a caller a subscriber.
STD_MINUTES = 60


def is_std(calls_flag: Column | None = None) -> Column:
    return (calls_flag if calls_flag is not None else F.col("std_flag")) == STD_FLAG


def call_minutes() -> Column:
    return whole_minutes(F.col("start_ts"), F.col("end_ts"))


def caller_std_minutes(calls: DataFrame) -> DataFrame:
    """Long-distance calls and minutes per caller, no threshold:
    (caller, std_calls, total_minutes)."""
    return (
        calls.where(is_std())
        .groupBy("caller")
        .agg(F.count(F.lit(1)).alias("std_calls"), F.sum(call_minutes()).cast("long").alias("total_minutes"))
    )


def std_subscribers(calls: DataFrame, min_minutes: int | None = STD_MINUTES, by: tuple[str, ...] = ()) -> DataFrame:
    """Callers whose long-distance minutes total at least ``min_minutes``.

    Minutes are summed (partially per task, then per caller) and the
    threshold applies to the final total only, for each value of the columns
    ``by``. None keeps every total, for totals that are yet to be added up.
    """
    totals = calls.where(is_std()).groupBy(*by, "caller").agg(F.sum(call_minutes()).cast("long").alias("total_minutes"))
    return totals if min_minutes is None else totals.where(F.col("total_minutes") >= min_minutes)


def caller_call_summary(calls: DataFrame) -> DataFrame:
    """Per caller: calls, std_calls, distinct_callees, std_minutes, other_minutes."""
    minutes = call_minutes()
    return calls.groupBy("caller").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(is_std()).alias("std_calls"),
        F.count_distinct("callee").alias("distinct_callees"),
        F.coalesce(F.sum(F.when(is_std(), minutes)), F.lit(0)).cast("long").alias("std_minutes"),
        F.coalesce(F.sum(F.when(~is_std() | F.col("std_flag").isNull(), minutes)), F.lit(0))
        .cast("long")
        .alias("other_minutes"),
    )


def top_std_callers(calls: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` callers with most long-distance minutes: (rank, caller, total_minutes)."""
    totals = caller_std_minutes(calls)
    return ranked(totals, limit, F.desc("total_minutes"), F.asc("caller")).select(
        "rank", "caller", "total_minutes"
    )


def daily_std_subscribers(calls: DataFrame, min_minutes: int = 60) -> DataFrame:
    """(call_date, caller) whose long-distance minutes that UTC day reach ``min_minutes``."""
    return (
        calls.where(is_std())
        .groupBy(utc_date(F.col("start_ts")).alias("call_date"), "caller")
        .agg(F.sum(call_minutes()).cast("long").alias("total_minutes"))
        .where(F.col("total_minutes") >= min_minutes)
    )


def hourly_call_volume(calls: DataFrame) -> DataFrame:
    """Calls per UTC hour of day of start_ts and flag: (hour_of_day, std_flag, calls)."""
    return (
        calls.where(F.col("start_ts").isNotNull())
        .groupBy(utc_hour_of_day(F.col("start_ts")).alias("hour_of_day"), "std_flag")
        .agg(F.count(F.lit(1)).alias("calls"))
    )


def duration_bucket(minutes: Column) -> Column:
    """Label of a call length in whole minutes."""
    return (
        F.when(minutes < 0, "negative")
        .when(minutes == 0, "0")
        .when(minutes < 5, "1-4")
        .when(minutes < 15, "5-14")
        .when(minutes < 60, "15-59")
        .when(minutes < 180, "60-179")
        .otherwise("180+")
    )


def call_duration_histogram(calls: DataFrame) -> DataFrame:
    """Long-distance calls per length bucket: (bucket, calls, total_minutes)."""
    minutes = call_minutes()
    return (
        calls.where(is_std())
        .select(minutes.alias("minutes"))
        .groupBy(duration_bucket(F.col("minutes")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("calls"), F.sum("minutes").cast("long").alias("total_minutes"))
    )


def negative_duration_calls(calls: DataFrame) -> DataFrame:
    """Calls that end before they start: (line_id, caller, start_ts, end_ts, seconds)."""
    return calls.where(F.col("end_ts") < F.col("start_ts")).select(
        "line_id",
        "caller",
        "start_ts",
        "end_ts",
        elapsed_seconds(F.col("start_ts"), F.col("end_ts")).cast("long").alias("seconds"),
    )


def caller_callee_minutes(calls: DataFrame) -> DataFrame:
    """Call graph edges: (caller, callee, calls, std_calls, minutes)."""
    return calls.groupBy("caller", "callee").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(is_std()).alias("std_calls"),
        F.coalesce(F.sum(call_minutes()), F.lit(0)).cast("long").alias("minutes"),
    )


def callee_fan_in(calls: DataFrame, min_callers: int = 100) -> DataFrame:
    """Numbers called by at least ``min_callers`` distinct callers:
    (callee, distinct_callers, calls)."""
    return (
        calls.groupBy("callee")
        .agg(F.count_distinct("caller").alias("distinct_callers"), F.count(F.lit(1)).alias("calls"))
        .where(F.col("distinct_callers") >= min_callers)
    )


def approx_distinct_callees(calls: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct callees per caller, exact up to 100:
    (caller, approx_callees). See ``approx_distinct``."""
    return approx_distinct(calls, "caller", "callee", "approx_callees", lg_config_k)


def late_call_lines(calls: DataFrame) -> DataFrame:
    """Arrival delay of call records per UTC date of end_ts.

    Needs ``landed_at``. Delay is landed_at - end_ts in whole seconds,
    truncated toward zero.
    """
    micros = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("end_ts"))
    delay = ((micros - micros % 1_000_000) / 1_000_000).cast("long")
    return (
        calls.where(F.col("end_ts").isNotNull())
        .select(utc_date(F.col("end_ts")).alias("call_date"), delay.alias("delay"))
        .groupBy("call_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("delay") > 3600).alias("late_1h"),
            F.count_if(F.col("delay") > 21600).alias("late_6h"),
            F.count_if(F.col("delay") > 86400).alias("late_1d"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def daily_caller_totals(calls: DataFrame) -> DataFrame:
    """Per (UTC call date of start_ts, caller): calls, std_calls, std_minutes."""
    return (
        calls.where(F.col("start_ts").isNotNull())
        .groupBy(utc_date(F.col("start_ts")).alias("call_date"), "caller")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(is_std()).alias("std_calls"),
            F.coalesce(F.sum(F.when(is_std(), call_minutes())), F.lit(0)).cast("long").alias("std_minutes"),
        )
    )


# ------------------------------------------------------------- sessions


def _sessionize(rows: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Number sessions within ``keys``: a row opens a session when its start
    is more than ``gap_seconds`` after the latest end of all earlier rows.

    Rows carry ``s`` and ``e`` (epoch seconds) and ``n`` (calls); returns the
    rows with ``sid``, the session's ordinal within its key.
    """
    order = Window.partitionBy(*keys).orderBy("s", "e")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    latest_end = F.max("e").over(earlier)
    opens = F.when(latest_end.isNull() | (F.col("s") > latest_end + gap_seconds), 1).otherwise(0)
    return rows.withColumn("_opens", opens).withColumn(
        "sid", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )


def caller_call_sessions(calls: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 10) -> DataFrame:
    """Group each caller's calls into sessions separated by more than
    ``gap_minutes`` without a call: (caller, session_start, session_end, calls).

    Calls that start in one time bucket no wider than the gap always belong
    together, so they are first combined per (caller, bucket), map-side as far
    as possible. Only these rows, at most one per bucket of a caller's time,
    are ordered per caller. ``bucket_minutes`` is cut to the gap if it is wider.
    """
    gap = gap_minutes * 60
    rows = calls.where(
        F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull() & (F.col("end_ts") >= F.col("start_ts"))
    ).select(
        "caller",
        F.unix_seconds("start_ts").alias("s"),
        F.unix_seconds("end_ts").alias("e"),
    )
    width = max(1, min(bucket_minutes * 60, gap))
    local = rows.groupBy("caller", F.floor(F.col("s") / width).alias("bucket")).agg(
        F.min("s").alias("s"), F.max("e").alias("e"), F.count(F.lit(1)).alias("n")
    )
    merged = (
        _sessionize(local, ["caller"], gap)
        .groupBy("caller", "sid")
        .agg(F.min("s").alias("s"), F.max("e").alias("e"), F.sum("n").alias("calls"))
    )
    return merged.select(
        "caller",
        F.timestamp_seconds("s").alias("session_start"),
        F.timestamp_seconds("e").alias("session_end"),
        F.col("calls").cast("long").alias("calls"),
    )


# ------------------------------------------------------------ overlaps


# Bucket widths in seconds, from a minute to more than the calendar holds. A call is filed under the
# narrowest one that it fits into, so it touches two buckets at most.
BUCKET_SECONDS = tuple(64 * 16**k for k in range(10))


def _buckets(width: Column) -> Column:
    """Numbers of the buckets of ``width`` that the span from s to e touches. A
    call without length lies in the bucket of its start, as it overlaps any
    call that runs across that instant."""
    first = F.floor(F.col("s") / width)
    return F.sequence(first, F.greatest(first, F.floor((F.col("e") - 1) / width)))


def overlapping_calls(calls: DataFrame, part_rows: int = 10_000, bucket_minutes: float | None = None) -> DataFrame:
    """Pairs of one caller's calls whose time spans overlap:
    (caller, line_a, line_b, overlap_seconds) with line_a < line_b.

    A band join on time buckets that are as wide as the calls are long. Two
    calls meet in buckets of the longer one's width: the shorter one visits
    those widths that its caller has calls of, and a pair is kept in the bucket
    that holds the start of their common time. So neither short calls nor one
    that lasts for years are copied often, and calls meet few others than those
    they overlap. Buckets that are full nonetheless are split into cells of at
    most about ``part_rows`` calls on either side. ``bucket_minutes`` sets the
    width of the narrowest buckets, by default about a minute; pairs don't depend on it.
    """
    length = F.col("e") - F.col("s")
    narrowest = BUCKET_SECONDS[0] if bucket_minutes is None else max(1, int(bucket_minutes * 60))
    widths = (narrowest, *(w for w in BUCKET_SECONDS if w > narrowest))
    width = F.coalesce(*[F.when(length <= w, F.lit(w)) for w in widths]).cast("long")
    spans = reliable_checkpoint(
        calls.where(F.col("end_ts") >= F.col("start_ts"))
        .select("caller", "line_id", F.unix_seconds("start_ts").alias("s"), F.unix_seconds("end_ts").alias("e"))
        .withColumn("width", width)
    )
    callers = reliable_checkpoint(
        spans.groupBy("caller")
        .agg(F.collect_set("width").alias("widths"), F.count(F.lit(1)).alias("calls"))
        .where((F.size("widths") > 1) | (F.col("calls") > part_rows))
    )
    visits = F.filter(F.coalesce("widths", F.array("width")), lambda w: w >= F.col("width"))

    def filed(side: DataFrame, at: Column, suffix: str) -> DataFrame:
        placed = side.withColumn("at", at).withColumn("bucket", F.explode(_buckets(F.col("at"))))
        return placed.select("caller", "at", "bucket", *[F.col(c).alias(f"{c}_{suffix}") for c in ("line_id", "s", "e", "width")])

    # A call is in a bucket once, so only callers with many calls can fill one. Up
    # to 10,000 such callers, about a megabyte, are broadcast; more are shuffled.
    busy = spans.join(sized(callers.where(F.col("calls") > part_rows), 10_000), "caller")
    met = split_join(
        filed(spans, F.col("width"), "a"),
        filed(spans.join(callers, "caller", "left"), F.explode(visits), "b"),
        ("caller", "at", "bucket"),
        "line_id_a",
        "line_id_b",
        part_rows,
        (filed(busy, F.col("width"), "a"), filed(busy, F.explode(visits), "b")),
    )
    start, end = F.greatest("s_a", "s_b"), F.least("e_a", "e_b")
    once = (F.col("width_b") < F.col("at")) | (F.col("line_id_a") < F.col("line_id_b"))
    return met.where(
        once & (F.col("s_a") < F.col("e_b")) & (F.col("s_b") < F.col("e_a")) & (F.floor(start / F.col("at")) == F.col("bucket"))
    ).select(
        "caller",
        F.least("line_id_a", "line_id_b").alias("line_a"),
        F.greatest("line_id_a", "line_id_b").alias("line_b"),
        (end - start).alias("overlap_seconds"),
    )


# ------------------------------------------------------------ sampling


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A Bernoulli sample of raw lines: each kept with probability ``fraction``.

    Sampling before parsing means only the sampled lines are ever parsed.
    """
    return lines.sample(withReplacement=False, fraction=float(fraction), seed=seed)


def std_minutes_estimate(sampled_calls: DataFrame, fraction: float = 0.01, z: float = 1.96) -> DataFrame:
    """Estimate long-distance minutes per UTC day from valid calls parsed out
    of a Bernoulli sample of lines taken with probability ``p = fraction``.

    A day's estimate is its sample sum divided by p (Horvitz-Thompson). The
    estimator's variance, (1 - p) / p * n_d * E[y^2] for n_d lines that day,
    is estimated with the day's line count read off the sample, (m_d + 1) / p
    for m_d sampled lines (the +1 keeps days with very few sampled lines from
    getting a near-zero width), and the second moment E[y^2] pooled over
    every sampled line, which stays stable when a day has only a handful of
    samples. The interval is estimate +- z standard errors.
    """
    p = float(fraction)
    sample = sampled_calls.where(is_std() & F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()).select(
        utc_date(F.col("start_ts")).alias("call_date"), call_minutes().cast("double").alias("y")
    )
    moment = sample.agg(F.avg(F.col("y") * F.col("y")).alias("ey2"))
    daily = sample.groupBy("call_date").agg((F.sum("y") / p).alias("est_minutes"), F.count(F.lit(1)).alias("m"))
    var = F.lit((1 - p) / (p * p)) * (F.col("m") + 1) * F.col("ey2")
    half = F.lit(z) * F.sqrt(var)
    return attach_totals(daily, moment).select(
        "call_date",
        "est_minutes",
        (F.col("est_minutes") - half).alias("low"),
        (F.col("est_minutes") + half).alias("high"),
    )


def caller_weekly_std_trend(calls: DataFrame) -> DataFrame:
    """Long-distance minutes per caller and UTC calendar week (weeks start on
    Monday), with the change from the calendar week before:
    (caller, week_start, std_calls, std_minutes, prev_week_minutes, change).
    A week before which the caller made no long-distance call has
    prev_week_minutes 0. The previous week is found with an equi-join on
    (caller, week), so no caller's weeks are gathered in one task."""
    day = utc_date(F.col("start_ts"))
    monday = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    weekly = (
        calls.where(is_std())
        .groupBy("caller", monday.alias("week_start"))
        .agg(F.count(F.lit(1)).alias("std_calls"), F.sum(call_minutes()).cast("long").alias("std_minutes"))
    )
    previous = weekly.select(
        "caller", F.date_add("week_start", 7).alias("week_start"), F.col("std_minutes").alias("prev_week_minutes")
    )
    return weekly.join(previous, ["caller", "week_start"], "left").select(
        "caller",
        "week_start",
        "std_calls",
        "std_minutes",
        F.coalesce("prev_week_minutes", F.lit(0)).cast("long").alias("prev_week_minutes"),
        (F.col("std_minutes") - F.coalesce("prev_week_minutes", F.lit(0))).cast("long").alias("change"),
    )


def peak_concurrent_calls(calls: DataFrame) -> DataFrame:
    """Most calls in progress at one moment, and the seconds of traffic carried,
    per UTC hour in which a call starts: (hour_start, peak_calls, busy_seconds).

    A call is in progress from its start up to, not including, its end. Calls
    are reduced to the change in their number at each second, so a call takes
    two rows however long it lasts, and a running total over these changes
    gives the calls in progress.
    """
    timed = calls.where(F.col("end_ts") > F.col("start_ts"))
    changes = (
        timed.select(F.unix_seconds("start_ts").alias("second"), F.lit(1).alias("change"), F.lit(1).alias("start"))
        .unionByName(timed.select(F.unix_seconds("end_ts").alias("second"), F.lit(-1).alias("change"), F.lit(0).alias("start")))
        .groupBy("second")
        .agg(F.sum("change").alias("change"), F.sum("start").alias("starts"))
    )
    levels = running_total(changes, "second", "change", "calls")
    into_hour = F.pmod("second", F.lit(3600))
    before = F.col("calls") - F.col("change")
    return (
        levels.groupBy((F.col("second") - into_hour).alias("_hour"))
        .agg(
            # The calls before a change were in progress in this hour too,
            # unless the change comes with its first second.
            F.max(F.when(into_hour > 0, F.greatest("calls", before)).otherwise(F.col("calls"))).alias("peak_calls"),
            # What the hour began with lasts for all of it; each change counts
            # for the rest of the hour.
            (F.min_by(before, "second") * 3600 + F.sum(F.col("change") * (3600 - into_hour))).alias("busy_seconds"),
            F.sum("starts").alias("_starts"),
        )
        .where(F.col("_starts") > 0)
        .select(F.timestamp_seconds("_hour").alias("hour_start"), "peak_calls", "busy_seconds")
    )


def lasting_code(text: Column, secret: Column) -> Column:
    """A code of 64 letters for a text, the same whenever the secret is.

    Without the secret, codes can't be computed from a list of all texts. They
    hold no digits, so no phone number ever shows in one by chance.
    """
    inner = F.unhex(F.sha2(F.concat(secret, text.cast("binary")), 256))
    return F.translate(F.sha2(F.concat(secret, inner), 256), "0123456789", "ghijklmnop")


def shareable_call_records(calls: DataFrame, secret: Column) -> DataFrame:
    """Calls without phone numbers: (line_id, caller_code, callee_code,
    start_ts, end_ts, long_distance). A number has the same code on both ends."""
    return calls.select(
        "line_id",
        lasting_code(F.col("caller"), secret).alias("caller_code"),
        lasting_code(F.col("callee"), secret).alias("callee_code"),
        "start_ts",
        "end_ts",
        (F.col("std_flag") == "1").alias("long_distance"),
    )
