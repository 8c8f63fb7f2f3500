"""Learned jobs judged on held-out data and simple invariants."""

import math

from compare import data_dir
from pyspark.sql import functions as F

from linelens.plans import jobs


def test_skip_model_beats_base_rate_on_holdout(spark, tmp_path):
    folder = data_dir("sf0.01")
    scores = jobs.skip_prediction_model(spark, folder, str(tmp_path / "model"))
    plays = jobs.plays(spark, folder)
    train_rate = plays.where(F.col("line_id") % 5 != 0).agg(F.avg((F.col("skipped") == 1).cast("double"))).first()[0]
    rows = scores.join(plays.select("line_id", "skipped"), "line_id").collect()
    assert len(rows) == plays.where(F.col("line_id") % 5 == 0).count()

    def loss(p, y):
        p = min(max(p, 1e-15), 1 - 1e-15)
        return -(math.log(p) if y == 1 else math.log(1 - p))

    model = sum(loss(r["p_skip"], r["skipped"]) for r in rows) / len(rows)
    base = sum(loss(train_rate, r["skipped"]) for r in rows) / len(rows)
    assert all(0.0 <= r["p_skip"] <= 1.0 for r in rows)
    assert model <= 0.97 * base
    assert (tmp_path / "model").exists()


def test_recommendations_are_unheard(spark):
    folder = data_dir("sf0.001")
    recs = jobs.track_recommendations(spark, folder)
    heard = jobs.plays(spark, folder).select("user_id", "track_id").distinct()
    assert recs.join(heard, ["user_id", "track_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("m")).collect()
    assert per_user and all(r["n"] == r["m"] <= 10 for r in per_user)


def test_caller_segments_cover_every_caller(spark):
    folder = data_dir("sf0.001")
    segs = jobs.caller_behavior_clusters(spark, folder)
    callers = jobs.calls(spark, folder).where(F.col("start_ts").isNotNull()).select("caller").distinct()
    assert segs.count() == callers.count()
    assert segs.select("segment").distinct().count() > 1


def test_forecast_covers_next_week(spark):
    folder = data_dir("sf0.001")
    rows = jobs.call_volume_forecast(spark, folder).orderBy("hour_start").collect()
    assert len(rows) == 168
    assert all(r["forecast_calls"] >= 0 for r in rows)


def test_gap_fill_only_fills_missing_values(spark):
    folder = data_dir("sf0.01")
    filled = jobs.weather_gap_fill(spark, folder)
    observed = filled.where(F.col("max_method") == "observed").count()
    assert filled.where(F.col("t_max").isNull() & F.col("max_method").isNotNull()).count() == 0
    assert observed > 0


def test_gap_fill_finds_hidden_values(spark):
    """Two stations whose climates differ by ten degrees, with a shared warm spell."""
    import datetime as dt

    from linelens.operators.weather import weather_gap_fill

    def actual(station, day):
        return (20.0 if station == "warm" else 10.0) + (6.0 if 12 <= day <= 17 else 0.0)

    hidden = {("warm", 3), *(("cold", day) for day in range(10, 22))}
    rows = [
        (s, dt.date(2025, 7, d).strftime("%Y%m%d"), None if (s, d) in hidden else actual(s, d), -1.0 if d == 5 else None)
        for s in ("warm", "cold")
        for d in range(1, 32)
    ]
    records = spark.createDataFrame(rows, "station_id string, obs_date string, t_max double, t_min double")
    filled = {(r["station_id"], int(r["obs_date"][6:])): r for r in weather_gap_fill(records).collect()}
    assert len(filled) == len(rows)
    assert (filled["warm", 3]["t_max"], filled["warm", 3]["max_method"]) == (20.0, "interpolated")
    for day in range(10, 22):
        row = filled["cold", day]
        assert row["max_method"] == "other_stations"
        assert abs(row["t_max"] - actual("cold", day)) < 1.5
    assert {r["t_min"] for r in filled.values()} == {-1.0}


def test_a_spike_after_quiet_days_is_flagged(spark):
    from pyspark.sql import functions as F

    from linelens.operators.models import anomalous_caller_days

    days = spark.range(14).select(F.col("id").alias("day"), F.when(F.col("id") == 13, 200).otherwise(2).alias("n"))
    start = F.expr("timestamp'2026-01-01 12:00:00' + make_interval(0, 0, 0, cast(day as int))")
    calls = days.select(F.lit("1").alias("caller"), start.alias("start_ts"), start.alias("end_ts"), start.alias("landed_at"), F.explode(F.expr("sequence(1, n)")))
    flagged = anomalous_caller_days(calls).collect()
    assert [(r["calls"], r["mean_calls"]) for r in flagged] == [(200, 2.0)]


def test_drops_are_flagged_and_wrongly_dated_calls_flag_nothing(spark):
    from pyspark.sql import functions as F

    from linelens.operators.models import anomalous_caller_days

    def calls(caller, last):
        days = spark.range(60).select(F.col("id").alias("day"), F.when(F.col("id") == 59, last).otherwise(40).alias("n"))
        start = F.expr("timestamp'2026-01-01 12:00:00' + make_interval(0, 0, 0, cast(day as int))")
        return days.select(F.lit(caller).alias("caller"), start.alias("start_ts"), start.alias("end_ts"), start.alias("landed_at"), F.explode(F.expr("sequence(1, n)")))

    far = spark.sql("SELECT 'steady' AS caller, timestamp'2030-01-01' AS start_ts, timestamp'2030-01-01' AS end_ts, timestamp'2026-01-02' AS landed_at, 1 AS col")
    flagged = anomalous_caller_days(calls("steady", 40).unionByName(far).unionByName(calls("dropped", 1))).collect()
    assert [(r["caller"], r["calls"], r["score"]) for r in flagged] == [("dropped", 1, -39.0)]


def _steady_calls(spark, weeks, per_hour=10):
    """Calls made up for the test: the same number in every hour."""
    from pyspark.sql import functions as F

    start = F.expr("timestamp'2026-01-05 00:00:00' + make_interval(0, 0, 0, 0, cast(id as int))")
    hours = spark.range(weeks * 168).select(start.alias("start_ts"), (start + F.expr("INTERVAL 1 HOUR")).alias("landed_at"))
    return hours.select("*", F.explode(F.sequence(F.lit(1), F.lit(per_hour))).alias("n")).drop("n")


def test_steady_calls_forecast_the_same_volume(spark):
    import datetime as dt

    from linelens.operators.models import forecast_hourly_volume

    for weeks in (1, 2, 8):
        calls = _steady_calls(spark, weeks)
        # One call with a wrong date, years after it landed.
        wrong = spark.createDataFrame([(dt.datetime(2030, 1, 1), dt.datetime(2026, 1, 6))], calls.schema)
        rows = forecast_hourly_volume(calls.union(wrong)).orderBy("hour_start").collect()
        assert len(rows) == 168
        assert rows[0]["hour_start"] == dt.datetime(2026, 1, 5) + dt.timedelta(weeks=weeks)
        assert all(abs(r["forecast_calls"] - 10) < 1e-9 for r in rows)


def test_gap_fill_goes_through_a_station_once(spark):
    from linelens.operators.weather import weather_gap_fill

    records = spark.createDataFrame([("a", "20250701", 1.0, None)], "station_id string, obs_date string, t_max double, t_min double")
    # A frame up to the last day is gone through again for every day.
    assert "unboundedfollowing" not in weather_gap_fill(records)._jdf.queryExecution().toString().lower()


def test_best_unheard_items_match_all_products(spark):
    import numpy as np

    from linelens.operators.models import best_unheard

    rng = np.random.default_rng(5)
    users, items = rng.normal(size=(30, 4)), rng.normal(size=(200, 4)) * rng.exponential(size=(200, 1))
    heard = {(u, i) for u in range(30) for i in rng.choice(200, size=195 if u == 7 else 20, replace=False)}
    frame = lambda x: spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id int, features array<float>")
    pairs = spark.createDataFrame([(int(u), int(i)) for u, i in heard], "user int, item int")
    for slice_items in (50, 1000):
        got = {r["user"]: r["items"] for r in best_unheard(frame(users), frame(items), pairs, 10, slice_items).collect()}
        for u in range(30):
            left = [i for i in np.argsort(-(items @ users[u])) if (u, i) not in heard]
            assert got[u] == left[:10]
