"""Learned and statistical models over the typed records, on Spark ML.

Features are built with DataFrame aggregations and joins; the models are
Spark ML estimators (logistic regression, ALS, k-means), so training and
scoring run distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.frames import attach_totals, number_lines
from ..functions.rules import utc_date, utc_hour_of_day, utc_hour_start, whole_minutes
from ..session import reliable_checkpoint, stored

# ------------------------------------------------------------ skip model


def _key_stats(train: DataFrame, key: str) -> DataFrame:
    return train.groupBy(key).agg(F.count(F.lit(1)).alias(f"{key}_n"), F.sum("label").alias(f"{key}_s"))


def skip_features(plays: DataFrame, train: DataFrame, strength: float = 20.0, leave_one_out: bool = False) -> DataFrame:
    """Features per play from training lines only: smoothed user and track
    skip rates (shrunk toward the global training rate), their activity,
    radio and shared.

    With ``leave_one_out`` (for the training lines themselves) each line's
    own label is taken out of its user and track rates, so the model cannot
    learn from a feature that already contains the answer. Unknown users or
    tracks fall back to the global rate.
    """
    prior = train.agg(F.avg("label").alias("prior"))
    joined = attach_totals(
        plays.join(_key_stats(train, "user_id"), "user_id", "left").join(_key_stats(train, "track_id"), "track_id", "left"),
        prior,
    )
    own = F.col("label") if leave_one_out else F.lit(0.0)
    own_n = F.lit(1) if leave_one_out else F.lit(0)

    def rate(key: str):
        n = F.coalesce(F.col(f"{key}_n"), F.lit(0)) - own_n
        s = F.coalesce(F.col(f"{key}_s"), F.lit(0.0)) - own
        return (s + F.lit(strength) * F.col("prior")) / (n + F.lit(strength)), F.log1p(n.cast("double"))

    user_rate, user_n = rate("user_id")
    track_rate, track_n = rate("track_id")
    return joined.select(
        "*",
        user_rate.alias("f_user"),
        track_rate.alias("f_track"),
        user_n.alias("f_user_n"),
        track_n.alias("f_track_n"),
        F.col("radio").cast("double").alias("f_radio"),
        F.col("shared").cast("double").alias("f_shared"),
    )


FEATURES = ("f_user", "f_track", "f_user_n", "f_track_n", "f_radio", "f_shared")


def train_skip_model(train_features: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``label`` on the play features."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-4),
        ]
    )
    return pipeline.fit(train_features)


def skip_probabilities(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(line_id, p_skip) for scored plays."""
    scored = model.transform(features)
    return scored.select("line_id", vector_to_array("probability")[1].alias("p_skip"))


def skip_prediction(plays: DataFrame, is_holdout, model_path: str | None = None) -> DataFrame:
    """Train on plays where ``is_holdout`` is false and score the others.

    ``is_holdout`` is a boolean Column over the plays. The hold-out lines'
    skip labels are never read. With ``model_path`` the fitted pipeline is
    saved there (overwriting an earlier model at that path).
    """
    labelled = plays.withColumn("label", (F.col("skipped") == 1).cast("double"))
    train = labelled.where(~is_holdout)
    holdout = plays.where(is_holdout)
    model = train_skip_model(skip_features(train, train, leave_one_out=True))
    if model_path:
        model.write().overwrite().save(model_path)
    return skip_probabilities(model, skip_features(holdout, train))


# ------------------------------------------------------------ churn model

CHURN_FEATURES = ("calls", "recent_calls", "last_days", "active_days", "quiet_days", "age_days", "callees", "std_share", "silence_odds")


def churn_features(calls: DataFrame, cutoff: str, since: str) -> DataFrame:
    """What is known of each customer at ``cutoff``, from earlier calls only.

    Customers are the callers with a call from ``since`` on. Days are counted
    back from the cutoff. ``silence_odds`` is the chance of a silent month if
    calls kept coming at random at the customer's own rate.
    """
    days_ago = (F.unix_seconds(F.lit(cutoff).cast("timestamp")) - F.unix_seconds("start_ts")) / 86400
    known = calls.where(F.col("start_ts") < F.lit(cutoff).cast("timestamp"))
    stats = known.groupBy("caller").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(days_ago <= 28).alias("n_recent"),
        F.count_if(days_ago <= 7).alias("n_last"),
        F.min(days_ago).alias("quiet"),
        F.max(days_ago).alias("age"),
        F.count_distinct(F.floor(days_ago)).alias("active"),
        F.approx_count_distinct("callee").alias("callees"),
        F.avg((F.col("std_flag") == "1").cast("double")).alias("std_share"),
        F.max("start_ts").alias("latest"),
    )
    return stats.where(F.col("latest") >= F.lit(since).cast("timestamp")).select(
        "caller",
        F.log1p("n").alias("calls"),
        F.log1p("n_recent").alias("recent_calls"),
        F.log1p("n_last").alias("last_days"),
        F.log1p("active").alias("active_days"),
        F.log1p("quiet").alias("quiet_days"),
        F.log1p("age").alias("age_days"),
        F.log1p("callees").alias("callees"),
        "std_share",
        F.exp(-F.col("n") * 31 / F.greatest("age", F.lit(31.0))).alias("silence_odds"),
    )


def caller_churn(calls: DataFrame, is_holdout, cutoff: str, until: str, since: str, model_path: str) -> DataFrame:
    """Probability that a hold-out customer makes no call from ``cutoff`` up to
    ``until``: (caller, p_churn). Times are instants with a zone.

    A logistic regression learns from whether the other customers called in
    that time; the fitted pipeline is saved at ``model_path``. Hold-out
    customers' calls after the cutoff are never read. Without customers of
    both kinds to learn from, the smoothed share of those who left is returned.
    """
    customers = reliable_checkpoint(churn_features(calls, cutoff, since))
    later = calls.where((F.col("start_ts") >= F.lit(cutoff).cast("timestamp")) & (F.col("start_ts") < F.lit(until).cast("timestamp")))
    stayed = later.where(~is_holdout).select("caller").distinct().withColumn("stayed", F.lit(1))
    train = customers.where(~is_holdout).join(stayed, "caller", "left").withColumn("label", F.col("stayed").isNull().cast("double"))
    left, known = train.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count(F.lit(1))).first()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-3),
        ]
    )
    scored = customers.where(is_holdout)
    if not 0 < left < known:
        return scored.select("caller", F.lit((left + 1) / (known + 2)).alias("p_churn"))
    model = pipeline.fit(train)
    model.write().save(model_path)
    return model.transform(scored).select("caller", vector_to_array("probability")[1].alias("p_churn"))


# ------------------------------------------------------- recommendations


def recommend_tracks(plays: DataFrame, per_user: int = 10, rank: int = 16, seed: int = 11) -> DataFrame:
    """Ten (by default) unheard tracks per user from implicit feedback.

    Tracks and users are indexed by dense ranks, ALS is trained on
    log-scaled play counts as implicit confidence, and each user's candidate
    list excludes tracks they already played: (user_id, rank, track_id,
    score). Users who heard every track get no rows.
    """
    counts = plays.groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("plays"))
    track_ids = number_lines(counts.select("track_id").distinct().orderBy("track_id")).select(
        "track_id", (F.col("line_no") - 1).cast("int").alias("item")
    )
    data = counts.join(track_ids, "track_id").select(
        F.col("user_id").alias("user"), "item", F.log1p("plays").alias("rating"), "track_id"
    )
    als = ALS(
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        implicitPrefs=True,
        rank=rank,
        maxIter=10,
        regParam=0.05,
        alpha=10.0,
        seed=seed,
        coldStartStrategy="drop",
    )
    model = als.fit(data)
    best = best_unheard(model.userFactors, model.itemFactors, data.select("user", "item"), per_user)
    found = best.select("user", F.posexplode(F.arrays_zip("items", "scores")).alias("at", "rec"))
    recs = found.select("user", (F.col("at") + 1).alias("rank"), F.col("rec.items").alias("item"), F.col("rec.scores").alias("score"))
    return recs.join(track_ids, "item").select(F.col("user").alias("user_id"), "rank", "track_id", "score")


def best_unheard(users: DataFrame, items: DataFrame, heard: DataFrame, per_user: int, slice_items: int = 50_000) -> DataFrame:
    """The ``per_user`` items of each user with the highest products of factors,
    without those in ``heard`` (user, item): (user, items, scores).

    ``users`` and ``items`` hold (id, features). A product is at most the product
    of both lengths, so items are gone through from the longest on, and a user is
    done once no later item can be among their best. The answer is exact. Items
    travel in slices of ``slice_items``; later slices meet only the users who
    still need them.
    """
    spark = users.sparkSession
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    ordered = number_lines(items.withColumn("length", length).orderBy(F.desc("length"), "id")).withColumn("at", (F.col("line_no") - 1).cast("int"))
    n_items = ordered.count()
    lists = heard.join(ordered.select(F.col("id").alias("item"), "at"), "item").groupBy("user").agg(F.sort_array(F.collect_list("at")).alias("heard"))
    pending, _ = stored(
        users.select(F.col("id").alias("user"), "features").join(lists, "user").select(
            "*", F.array().cast("array<int>").alias("items"), F.array().cast("array<float>").alias("scores")
        ),
        "listeners",
    )
    answers = []
    for start in range(0, n_items, slice_items):
        part = ordered.where(F.col("at").between(start, start + slice_items)).orderBy("at").select("id", "features", "length").toArrow()
        factors = np.array(part["features"].to_pylist(), dtype=np.float32)
        shared = spark.sparkContext.broadcast((part["id"].to_numpy(), factors, part["length"].to_numpy()))

        def search(batches: Iterator[pa.RecordBatch], shared=shared, start=start) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 1024):
                    yield _search(batch.slice(at, 1024), *shared.value, start, slice_items, per_user)

        found, _ = stored(pending.mapInArrow(search, "user int, items array<int>, scores array<float>, done boolean"), "best-items")
        answers.append(found.where("done").drop("done"))
        open_users = found.where(~F.col("done")).drop("done")
        if open_users.isEmpty():
            break
        pending, _ = stored(pending.select("user", "features", "heard").join(open_users, "user"), "listeners")
    return reduce(DataFrame.unionByName, answers)


def _search(users: pa.RecordBatch, ids, factors, lengths, start: int, slice_items: int, per_user: int, step: int = 2048) -> pa.RecordBatch:
    """Go on with some users through one slice of items, until it ends or none of
    its items can be among their best. The row after the slice, if there is one,
    tells how long later items are."""
    own = np.array(users.column("features").to_pylist(), dtype=np.float32)
    reach = np.linalg.norm(own.astype(np.float64), axis=1) * (1 + 1e-5)  # scores are rounded
    n = len(own)
    scores, items = np.full((n, per_user), -np.inf, dtype=np.float32), np.full((n, per_user), -1, dtype=np.int64)
    for i, (known, values) in enumerate(zip(users.column("items").to_pylist(), users.column("scores").to_pylist())):
        items[i, : len(known)], scores[i, : len(known)] = known, values
    lists = users.column("heard")
    heard, owner = lists.flatten().to_numpy() - start, np.repeat(np.arange(n), lists.value_lengths().to_numpy())
    inside = (heard >= 0) & (heard < slice_items)
    order = np.argsort(heard[inside], kind="stable")
    heard, owner = heard[inside][order], owner[inside][order]
    size = min(slice_items, len(ids))
    for at in range(0, size, step):
        to = min(at + step, size)
        rows = np.flatnonzero(scores[:, -1] <= reach * lengths[at])
        if not len(rows):
            break
        place = np.full(n, -1)
        place[rows] = np.arange(len(rows))
        offers = own[rows] @ factors[at:to].T
        a, b = np.searchsorted(heard, [at, to])
        row = place[owner[a:b]]
        offers[row[row >= 0], heard[a:b][row >= 0] - at] = -np.inf
        offers = np.concatenate([scores[rows], offers], axis=1)
        names = np.concatenate([items[rows], np.broadcast_to(ids[at:to], (len(rows), to - at))], axis=1)
        best = np.argpartition(-offers, per_user - 1, axis=1)[:, :per_user]
        offers, names = np.take_along_axis(offers, best, axis=1), np.take_along_axis(names, best, axis=1)
        order = np.lexsort([names, -offers], axis=1)
        scores[rows], items[rows] = np.take_along_axis(offers, order, axis=1), np.take_along_axis(names, order, axis=1)
    done = np.full(n, True) if len(ids) <= slice_items else scores[:, -1] > reach * lengths[slice_items]
    there = np.isfinite(scores)
    offsets = pa.array(np.concatenate([[0], np.cumsum(there.sum(axis=1))]), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x[there], t)) for x, t in ((items, pa.int32()), (scores, pa.float32()))]
    return pa.RecordBatch.from_arrays([users.column("user"), *lists, pa.array(done)], names=["user", "items", "scores", "done"])


# --------------------------------------------------------------- clusters


def caller_profiles(calls: DataFrame) -> DataFrame:
    """Per caller: calls, total minutes, long-distance share, and the share
    of calls by part of day (night 0-5, morning 6-11, afternoon 12-17,
    evening 18-23, UTC)."""
    minutes = whole_minutes(F.col("start_ts"), F.col("end_ts"))
    hour = utc_hour_of_day(F.col("start_ts"))
    n = F.count(F.lit(1))
    return (
        calls.where(F.col("start_ts").isNotNull())
        .groupBy("caller")
        .agg(
            n.alias("calls"),
            F.coalesce(F.sum(F.when(minutes >= 0, minutes)), F.lit(0)).cast("double").alias("minutes"),
            (F.count_if(F.col("std_flag") == "1") / n).alias("std_share"),
            (F.count_if(hour < 6) / n).alias("night"),
            (F.count_if((hour >= 6) & (hour < 12)) / n).alias("morning"),
            (F.count_if((hour >= 12) & (hour < 18)) / n).alias("afternoon"),
            (F.count_if(hour >= 18) / n).alias("evening"),
        )
    )


def caller_segments(calls: DataFrame, k: int = 5, seed: int = 3) -> DataFrame:
    """Usage segments of callers by k-means on standardised profiles:
    (caller, segment, calls, minutes, std_share, night, morning, afternoon,
    evening). Counts and minutes enter on a log scale."""
    profiles = caller_profiles(calls).withColumn("log_calls", F.log1p("calls")).withColumn(
        "log_minutes", F.log1p("minutes")
    )
    cols = ["log_calls", "log_minutes", "std_share", "night", "morning", "afternoon", "evening"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(profiles)
    return model.transform(profiles).select(
        "caller", F.col("segment").cast("int"), "calls", "minutes", "std_share", "night", "morning", "afternoon", "evening"
    )


# --------------------------------------------------------------- forecast


def hourly_volume(calls: DataFrame) -> DataFrame:
    """Calls per UTC hour of start time: (hour_start, calls)."""
    return (
        calls.where(F.col("start_ts").isNotNull())
        .groupBy(utc_hour_start(F.col("start_ts")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )


def forecast_hourly_volume(calls: DataFrame, days: int = 7, recent_weeks: int = 4) -> DataFrame:
    """Hourly call volume for the ``days`` after the last observed hour.

    Seasonal profile model: the forecast for an hour is the mean volume of
    the same weekday and hour over the last ``recent_weeks`` weeks (hours
    without calls count as zero), or of the same hour on any day where that
    weekday was not observed. It is scaled by the ratio of the last week's
    mean hour to the mean hour of that window. Calls that start after they
    landed (``landed_at``, where there is one) have a wrong date and are left
    out. Output: (hour_start, forecast_calls, weekday, hour_of_day).
    """
    if "landed_at" in calls.columns:
        calls = calls.where(F.col("landed_at").isNull() | (F.col("start_ts") <= F.col("landed_at")))
    volume = reliable_checkpoint(hourly_volume(calls))
    window = F.expr(f"INTERVAL {recent_weeks * 7} DAYS")
    observed = attach_totals(volume, volume.agg(F.max("hour_start").alias("last"))).where(F.col("hour_start") > F.col("last") - window)
    span = observed.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last"))
    hours = span.select("last", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    recent = hours.join(volume, "hour_start", "left").select(
        "hour_start",
        F.coalesce("calls", F.lit(0)).cast("double").alias("calls"),
        (F.col("hour_start") > F.col("last") - F.expr("INTERVAL 7 DAYS")).alias("in_last_week"),
        F.dayofweek(utc_date(F.col("hour_start"))).alias("dow"),
        utc_hour_of_day(F.col("hour_start")).alias("hod"),
    )
    profile = recent.groupBy("dow", "hod").agg(F.avg("calls").alias("mean_calls"))
    any_day = recent.groupBy("hod").agg(F.avg("calls").alias("any_day_calls"))
    scale = recent.agg(
        F.coalesce(F.avg(F.when(F.col("in_last_week"), F.col("calls"))) / F.nullif(F.avg("calls"), F.lit(0.0)), F.lit(1.0)).alias("scale"),
        F.avg("calls").alias("any_hour_calls"),
    )
    future = span.select(
        F.explode(
            F.sequence(
                F.col("last") + F.expr("INTERVAL 1 HOUR"),
                F.col("last") + F.expr(f"INTERVAL {days * 24} HOURS"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("hour_start")
    ).withColumn("dow", F.dayofweek(utc_date(F.col("hour_start")))).withColumn("hod", utc_hour_of_day(F.col("hour_start")))
    return attach_totals(future.join(profile, ["dow", "hod"], "left").join(any_day, "hod", "left"), scale).select(
        "hour_start",
        (F.coalesce("mean_calls", "any_day_calls", "any_hour_calls") * F.col("scale")).alias("forecast_calls"),
        F.col("dow").alias("weekday"),
        F.col("hod").alias("hour_of_day"),
    )


# -------------------------------------------------------------- anomalies


def anomalous_caller_days(calls: DataFrame, threshold: float = 4.0, min_days: int = 7, min_calls: int = 10) -> DataFrame:
    """Caller days whose call count departs sharply from the caller's own
    history.

    Each day is judged against the caller's other days (days without calls
    count as zero between the first and last active day): its score is (calls -
    mean) / max(stddev, 1) of the other days. It is flagged when the score
    exceeds ``threshold`` and it has at least ``min_calls`` calls, or when the
    score is below -``threshold`` and the other days have as many on average.
    Callers need at least ``min_days`` days of history. Calls dated after
    their line landed are wrongly dated and left out, as one of them would
    stretch a history by years. Days without any call aren't reported. Output:
    caller, call_date, calls, minutes, mean_calls, stddev_calls, score.
    """
    daily = (
        calls.where(F.col("start_ts") <= F.col("landed_at"))
        .groupBy("caller", utc_date(F.col("start_ts")).alias("call_date"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.coalesce(F.sum(whole_minutes(F.col("start_ts"), F.col("end_ts"))), F.lit(0)).alias("minutes"),
        )
    )
    history = daily.groupBy("caller").agg(
        (F.datediff(F.max("call_date"), F.min("call_date")) + 1).alias("days"),
        F.sum("calls").alias("total"),
        F.sum(F.col("calls") * F.col("calls")).alias("sq"),
    )
    stats = history.where((F.col("days") >= min_days) & (F.col("days") > 1))
    others = F.col("days") - 1
    mean = (F.col("total") - F.col("calls")) / others
    var = F.greatest((F.col("sq") - F.col("calls") * F.col("calls")) / others - mean * mean, F.lit(0.0))
    score = (F.col("calls") - F.col("mean_calls")) / F.greatest(F.col("stddev_calls"), F.lit(1.0))
    return (
        daily.join(stats, "caller")
        .withColumns({"mean_calls": mean, "stddev_calls": F.sqrt(var)})
        .withColumn("score", score)
        .where(
            ((F.col("calls") >= min_calls) & (F.col("score") > threshold))
            | ((F.col("mean_calls") >= min_calls) & (F.col("score") < -threshold))
        )
        .select("caller", "call_date", "calls", "minutes", "mean_calls", "stddev_calls", "score")
    )
