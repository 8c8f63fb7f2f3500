"""Jobs over music play events.

Input is the typed output of ``ingest_plays`` (line_id, user_id, track_id,
shared, radio, skipped). ``track_id`` is text ('007' and '7' are different
tracks) while ``user_id`` is an integer ('007' and '7' are one user). Every
valid line is a play, repeats included. ``by`` names columns to group by as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.approximate import approx_distinct
from ..functions.frames import number_lines, ranked
from ..functions.rules import utc_date
from ..session import reliable_checkpoint




def _radio_skip():
    return (F.col("radio") == 1) & (F.col("skipped") == 1)


def track_unique_listeners(plays: DataFrame) -> DataFrame:
    """Exact distinct users per track: (track_id, unique_listeners).

    Planned as a (track, user) dedupe followed by a count per track, so a
    popular track's listeners are spread over many tasks instead of one
    in-memory set.
    """
    return plays.groupBy("track_id").agg(F.count_distinct("user_id").alias("unique_listeners"))


def track_total_plays(plays: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Play rows per track: (track_id, total_plays)."""
    return plays.groupBy(*by, "track_id").agg(F.count(F.lit(1)).alias("total_plays"))


def track_shares(plays: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Total share count per track, zero totals kept: (track_id, shares)."""
    return plays.groupBy(*by, "track_id").agg(F.sum("shared").cast("long").alias("shares"))


def track_radio_plays(plays: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Total radio plays per track, zero totals kept: (track_id, radio_plays)."""
    return plays.groupBy(*by, "track_id").agg(F.sum("radio").cast("long").alias("radio_plays"))


def track_skips(plays: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per track: total_plays, skips (sum of the skip field) and radio_skips
    (rows both on radio and skipped)."""
    return plays.groupBy(*by, "track_id").agg(
        F.count(F.lit(1)).alias("total_plays"),
        F.sum("skipped").cast("long").alias("skips"),
        F.count_if(_radio_skip()).alias("radio_skips"),
    )


def track_play_summary(plays: DataFrame) -> DataFrame:
    """All per-track measures from one pass over the plays."""
    return plays.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("total_plays"),
        F.count_distinct("user_id").alias("unique_listeners"),
        F.sum("shared").cast("long").alias("shares"),
        F.sum("radio").cast("long").alias("radio_plays"),
        F.sum("skipped").cast("long").alias("skips"),
        F.count_if(_radio_skip()).alias("radio_skips"),
    )


def user_listening_summary(plays: DataFrame) -> DataFrame:
    """Per user: plays, distinct_tracks, shares, radio_plays, skips."""
    return plays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").alias("distinct_tracks"),
        F.sum("shared").cast("long").alias("shares"),
        F.sum("radio").cast("long").alias("radio_plays"),
        F.sum("skipped").cast("long").alias("skips"),
    )


def top_tracks_by_listeners(plays: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` tracks with most distinct listeners: (rank, track_id, unique_listeners)."""
    return ranked(track_unique_listeners(plays), limit, F.desc("unique_listeners"), F.asc("track_id")).select(
        "rank", "track_id", "unique_listeners"
    )


def top_users_by_plays(plays: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` heaviest listeners: (rank, user_id, plays, distinct_tracks)."""
    per_user = plays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("track_id").alias("distinct_tracks")
    )
    return ranked(per_user, limit, F.desc("plays"), F.asc("user_id")).select(
        "rank", "user_id", "plays", "distinct_tracks"
    )


def track_skip_rate(plays: DataFrame, min_plays: int = 20) -> DataFrame:
    """Skip rates per track with at least ``min_plays`` plays:
    (track_id, plays, skip_rate, radio_plays, radio_skip_rate)."""
    per_track = plays.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("skipped") == 1).alias("skipped_plays"),
        F.count_if(F.col("radio") == 1).alias("radio_plays"),
        F.count_if(_radio_skip()).alias("radio_skips"),
    )
    return per_track.where(F.col("plays") >= min_plays).select(
        "track_id",
        "plays",
        (F.col("skipped_plays") / F.col("plays")).alias("skip_rate"),
        "radio_plays",
        F.when(F.col("radio_plays") > 0, F.col("radio_skips") / F.col("radio_plays")).alias("radio_skip_rate"),
    )


def user_track_play_counts(plays: DataFrame) -> DataFrame:
    """The implicit-feedback matrix: (user_id, track_id, plays, skips, shares)."""
    return plays.groupBy("user_id", "track_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("skipped").cast("long").alias("skips"),
        F.sum("shared").cast("long").alias("shares"),
    )


def approx_track_unique_listeners(plays: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct listeners per track, exact up to 100:
    (track_id, approx_listeners). See ``approx_distinct``."""
    return approx_distinct(plays, "track_id", "user_id", "approx_listeners", lg_config_k)


def repeated_play_rows(plays: DataFrame, min_copies: int = 2) -> DataFrame:
    """Parsed play records occurring at least ``min_copies`` times, with ``copies``."""
    return (
        plays.groupBy("user_id", "track_id", "shared", "radio", "skipped")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= min_copies)
    )


def track_listener_share_by_radio(plays: DataFrame) -> DataFrame:
    """Per track: distinct listeners on radio, off radio, and in both sets.

    Each (track, user) pair is reduced to two flags first, so the per-track
    counts are plain sums over the deduplicated pairs.
    """
    per_listener = plays.groupBy("track_id", "user_id").agg(
        F.max(F.when(F.col("radio") == 1, 1).otherwise(0)).alias("on_radio"),
        F.max(F.when(F.col("radio") != 1, 1).otherwise(0)).alias("off_radio"),
    )
    return per_listener.groupBy("track_id").agg(
        F.sum("on_radio").cast("long").alias("radio_listeners"),
        F.sum("off_radio").cast("long").alias("other_listeners"),
        F.count_if((F.col("on_radio") == 1) & (F.col("off_radio") == 1)).alias("both_listeners"),
    )


def listeners(plays: DataFrame) -> DataFrame:
    """Distinct (track_id, user_id) listening pairs."""
    return plays.select("track_id", "user_id").distinct()


def track_co_listening_pairs(plays: DataFrame, min_common: int = 5, part_listeners: int = 2_000_000) -> DataFrame:
    """Pairs of tracks with at least ``min_common`` shared listeners:
    (track_a, track_b, common_listeners, jaccard).

    Tracks with fewer than ``min_common`` listeners can never qualify and are
    removed first (exact). The others are dealt into parts of about
    ``part_listeners`` listening pairs, and every two parts meet in one task,
    which counts the shared listeners of their tracks in arrays. So two tracks
    that a user heard never become a row of their own, only pairs that qualify
    do, and a task's memory is bounded however long the users' lists are.
    """
    listened = reliable_checkpoint(listeners(plays))
    sizes = listened.groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    eligible = number_lines(sizes.where(F.col("n") >= min_common).orderBy("track_id"))
    parts = max(1, -(-(eligible.agg(F.sum("n")).first()[0] or 0) // part_listeners))
    part = F.pmod(F.xxhash64("line_no"), F.lit(parts)).cast("int")
    eligible = eligible.select("track_id", F.col("line_no").alias("track"), "n", part.alias("part"))
    heard = listened.join(eligible, "track_id").select("part", "track", "user_id")
    # A track's name and size come once per cell, as the row without a user.
    names = eligible.select("part", "track", F.lit(None).cast("int").alias("user_id"), "track_id", "n")
    rows = heard.select("*", F.lit(None).cast("string").alias("track_id"), F.lit(None).cast("long").alias("n")).unionByName(names)
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("other"))
    cells = rows.groupBy(F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
    return cells.applyInArrow(
        lambda key, cell: _common_listeners(cell, key[0].as_py(), key[1].as_py(), min_common), "track_a string, track_b string, common_listeners long, jaccard double"
    )


def _common_listeners(cell: pa.Table, one: int, other: int, min_common: int) -> pa.Table:
    """Pairs between parts ``one`` and ``other`` (or within a part) with
    their shared listeners, counted track by track."""
    named = cell.filter(pc.is_valid(cell["track_id"])).sort_by("track")
    heard = cell.filter(pc.is_null(cell["track_id"]))
    track, size, part = (named[name].to_numpy() for name in ("track", "n", "part"))
    of = np.searchsorted(track, heard["track"].to_numpy())
    users, user = np.unique(heard["user_id"].to_numpy(), return_inverse=True)
    # Listeners by track, and the tracks of the second part by listener.
    second = part == other
    column = np.cumsum(second) - 1
    listeners_of, first = user[np.argsort(of, kind="stable")], np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(track)))])
    inner = second[of]
    tracks_of = column[of[inner][np.argsort(user[inner], kind="stable")]]
    start = np.concatenate([[0], np.cumsum(np.bincount(user[inner], minlength=len(users)))])
    others = np.flatnonzero(second)
    found = []
    for a in np.flatnonzero(part == one):
        who = listeners_of[first[a] : first[a + 1]]
        counts = start[who + 1] - start[who]
        at = np.arange(counts.sum()) + np.repeat(start[who] - (np.cumsum(counts) - counts), counts)
        common = np.bincount(tracks_of[at], minlength=len(others))
        if second[a]:
            common[: column[a] + 1] = 0  # each pair once, and no track with itself
        b = np.flatnonzero(common >= min_common)
        found.append(np.stack([np.full(len(b), a), others[b], common[b]]))
    a, b, common = np.concatenate([np.zeros((3, 0), dtype=np.int64), *found], axis=1)
    # Tracks are numbered in the order of their ids.
    return pa.table(
        {
            "track_a": named["track_id"].take(pa.array(np.minimum(a, b))),
            "track_b": named["track_id"].take(pa.array(np.maximum(a, b))),
            "common_listeners": common,
            "jaccard": common / (size[a] + size[b] - common),
        }
    )


def similar_track_pairs_minhash(
    plays: DataFrame,
    min_listeners: int = 5,
    threshold: float = 0.4,
    bands: int = 50,
    rows_per_band: int = 4,
    seed: int = 7,
) -> DataFrame:
    """Track pairs with listener-set Jaccard similarity near or above 0.5,
    found by MinHash locality-sensitive hashing without comparing all pairs.

    Each track's listener set is summarised by ``bands * rows_per_band``
    MinHash values (computed as grouped minima of hashed user ids). Tracks
    whose signatures agree on every row of some band become candidates; with
    50 bands of 4 rows a pair at Jaccard 0.5 becomes a candidate with
    probability 1 - (1 - 0.5^4)^50 ~ 0.96, and above 0.999 at 0.6, while a
    pair at 0.2 does so with probability ~0.08. Candidates are then scored
    with their exact Jaccard from the listener sets and kept at
    ``threshold`` or above.
    """
    listened = listeners(plays)
    sizes = listened.groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    eligible = sizes.where(F.col("n") >= min_listeners)
    members = listened.join(eligible.select("track_id"), "track_id")
    n_hashes = bands * rows_per_band
    signature = members.groupBy("track_id").agg(
        F.array(*[F.min(F.xxhash64("user_id", F.lit(seed * 1000 + i))) for i in range(n_hashes)]).alias("sig")
    )
    banded = signature.select(
        "track_id",
        F.posexplode(
            F.array(
                *[
                    F.xxhash64(F.slice("sig", band * rows_per_band + 1, rows_per_band))
                    for band in range(bands)
                ]
            )
        ).alias("band", "bucket"),
    )
    x = banded.select("band", "bucket", F.col("track_id").alias("track_a"))
    y = banded.select("band", "bucket", F.col("track_id").alias("track_b"))
    candidates = (
        x.join(y, ["band", "bucket"]).where(F.col("track_a") < F.col("track_b")).select("track_a", "track_b").distinct()
    )
    la = members.select(F.col("track_id").alias("track_a"), "user_id")
    lb = members.select(F.col("track_id").alias("track_b"), "user_id")
    common = (
        candidates.join(la, "track_a")
        .join(lb, ["track_b", "user_id"])
        .groupBy("track_a", "track_b")
        .agg(F.count(F.lit(1)).alias("common"))
    )
    sa = eligible.select(F.col("track_id").alias("track_a"), F.col("n").alias("n_a"))
    sb = eligible.select(F.col("track_id").alias("track_b"), F.col("n").alias("n_b"))
    scored = common.join(sa, "track_a").join(sb, "track_b").select(
        "track_a", "track_b", (F.col("common") / (F.col("n_a") + F.col("n_b") - F.col("common"))).alias("jaccard")
    )
    return scored.where(F.col("jaccard") >= threshold)


def merge_track_metrics(plays: DataFrame) -> DataFrame:
    """Per-track metric columns used by the incremental table: total_plays,
    unique_listeners, shares, radio_plays, skips."""
    return track_play_summary(plays).drop("radio_skips")



def track_daily_listeners(plays: DataFrame) -> DataFrame:
    """Per UTC landing day and track: plays and distinct listeners. Needs
    ``landed_at``: (day, track_id, plays, listeners)."""
    return plays.groupBy(utc_date(F.col("landed_at")).alias("day"), "track_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def _plays_by_week(plays: DataFrame, *fields: str) -> DataFrame:
    """``fields`` of every play with the ``week`` (its Monday, UTC) in which its line landed.

    ``plays`` holds valid lines with file_name, line_no and landed_at. A line
    delivered again counts at its first landing only, so that a file sent
    twice isn't taken for listening.
    """
    # A feed line has no file to be sent again with; its own id keeps it single.
    delivered = plays.groupBy("file_name", "line_no", F.when(F.col("file_name").isNull(), F.col("line_id")).alias("_feed")).agg(
        F.min(F.struct("landed_at", "line_id", *fields)).alias("first")
    )
    day = utc_date(F.col("first.landed_at"))
    return delivered.select(*[F.col(f"first.{name}").alias(name) for name in fields], F.date_sub(day, F.weekday(day)).alias("week"))


def weekly_track_chart(plays: DataFrame, length: int = 100) -> DataFrame:
    """The ``length`` tracks with the most distinct listeners of each week:
    (week, position, track_id, listeners, previous_position, weeks_on_chart,
    peak_position). Equal tracks stand in the order of their ids.

    previous_position is null for a track that wasn't on the chart of the week
    just before; the last two count every chart up to this one.
    """
    listeners = _plays_by_week(plays, "user_id", "track_id").groupBy("week", "track_id").agg(F.count_distinct("user_id").alias("listeners"))
    # Each task keeps only its own best tracks of a week before they meet.
    order = Window.partitionBy("week").orderBy(F.desc("listeners"), "track_id")
    chart = listeners.withColumn("position", F.row_number().over(order)).where(F.col("position") <= length)
    earlier = Window.partitionBy("track_id").orderBy("week")
    before = F.lag(F.struct("week", "position")).over(earlier)
    return chart.select(
        "week",
        "position",
        "track_id",
        "listeners",
        F.when(before.week == F.date_sub("week", 7), before.position).alias("previous_position"),
        F.row_number().over(earlier).alias("weeks_on_chart"),
        F.min("position").over(earlier).alias("peak_position"),
    )


def listener_retention(plays: DataFrame) -> DataFrame:
    """How many of the listeners who first appear in a week listen in each later
    one: (cohort_week, weeks_later, listeners, retention)."""
    weeks = _plays_by_week(plays, "user_id")
    # A listener has at most one entry per week, however much they play.
    listeners = weeks.groupBy("user_id").agg(F.collect_set("week").alias("weeks"))
    counts = (
        listeners.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
        .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("listeners"))
    )
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("listeners"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("retention", F.col("listeners") / cohort)
