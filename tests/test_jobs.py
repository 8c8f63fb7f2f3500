"""The analytics jobs on small hand-built inputs, including odd rows."""

import datetime as dt

from rows import landing

from linelens.operators import calls as calls_ops
from linelens.operators import ingest
from linelens.operators import music, patents, salary, temperature, text, weather


def _dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_word_count_and_length_histogram(spark):
    lines = landing(spark, ["  red fox  red", "", 'Red fox. "hi" a😀', None])
    assert _dict(text.word_count(lines), "word", "occurrences") == {
        "red": 2, "fox": 1, "Red": 1, "fox.": 1, '"hi"': 1, "a😀": 1
    }
    assert _dict(text.word_length_histogram(lines), "word_length", "occurrences") == {3: 5, 4: 2}


def test_average_salary_is_true_mean_under_any_partitioning(spark):
    sal = ingest.ingest_salaries(landing(spark, ["eng 10", "eng 20 ignored", "eng 60", "ops 16777217"]))
    for parts in (1, 3):
        got = _dict(salary.average_salary(sal.repartition(parts)), "dept_id", "avg_salary")
        assert got == {"eng": 30.0, "ops": 16777217.0}


def test_max_temperature_is_true_maximum(spark):
    t = ingest.ingest_temperatures(landing(spark, ["1990, 12.5", " 1990 ,,31", "1991,-8", "1991,-3.5,ignored"]))
    assert _dict(temperature.max_temperature(t), "year", "max_temperature") == {"1990": 31.0, "1991": -3.5}
    assert [r["year"] for r in temperature.negative_only_years(t).collect()] == ["1991"]


def test_hot_cold_days_both_and_neither(spark):
    def line(date, hi, lo):
        return f"10001 {date}{'':24s}{hi:7.1f} {lo:7.1f}"

    w = ingest.ingest_weather(
        landing(
            spark,
            [
                line("20200101", 41.3, 5.0),
                "10002 20200101" + " " * 24 + f"{45.0:7.1f} {2.0:7.1f}",
                line("20200102", 40.0, 10.0),
                line("20200103", 3.0, -12.5),
                line("20200104", -9999.0, -9999.0),
            ],
        )
    )
    got = sorted(tuple(r) for r in weather.hot_cold_days(w).collect())
    assert got == [("Cold Day", "20200101", 5.0), ("Cold Day", "20200103", -12.5), ("Hot Day", "20200101", 45.0)]
    per_station = weather.station_hot_cold_days(w).collect()
    assert len(per_station) == 5


def test_patent_pair_count_counts_duplicates(spark):
    p = ingest.ingest_patent_pairs(landing(spark, ["p1 a p1 b  p2 c", "", "p1 a", "p1 a p2"]))
    assert _dict(patents.patent_pair_count(p), "patent_id", "pair_count") == {"p1": 3, "p2": 1}
    assert _dict(patents.patent_distinct_related(p), "patent_id", "distinct_related") == {"p1": 2, "p2": 1}


CALLS = [
    "A|Z|2020-01-01 10:00:00|2020-01-01 10:40:00|1",
    "A|Z|2020-01-01 23:40:00|2020-01-02 00:20:00|1",
    "B|Z|2020-01-01 10:00:00|2020-01-01 11:00:00|1",
    "C|Z|2020-01-01 10:00:00|2020-01-01 10:30:59|1",
    "C|Z|2020-01-01 12:00:00|2020-01-01 12:29:59|1",
    "D|Z|bad|bad|0",
    "D|Z|2020-01-01 10:00:00|2020-01-01 15:00:00|01",
    "E|Z|2020-01-01 10:00:00|2020-01-01 11:01:00|1",
    "E|Z|2020-01-01 12:01:30|2020-01-01 12:00:00|1",
    "A|Z|2020-02-30 10:00:00|2020-02-30 11:00:00|1",
]


def test_std_subscribers_threshold_on_final_total(spark):
    c = ingest.ingest_calls(landing(spark, CALLS))
    for parts in (1, 4):
        got = _dict(calls_ops.std_subscribers(c.repartition(parts)), "caller", "total_minutes")
        assert got == {"A": 80, "B": 60, "E": 60}
    daily = {(r["call_date"], r["caller"]): r["total_minutes"] for r in calls_ops.daily_std_subscribers(c).collect()}
    assert daily == {(dt.date(2020, 1, 1), "B"): 60, (dt.date(2020, 1, 1), "E"): 60, (dt.date(2020, 1, 1), "A"): 80}


def test_sessions_merge_across_day_buckets(spark):
    rows = [
        "S|Z|2020-01-01 23:50:00|2020-01-02 00:10:00|0",
        "S|Z|2020-01-02 00:30:00|2020-01-02 00:35:00|0",
        "S|Z|2020-01-02 01:10:00|2020-01-02 01:11:00|0",
        "S|Z|2020-01-02 00:00:00|2020-01-02 00:01:00|0",
        "T|Z|2020-01-02 00:00:00|2020-01-01 00:01:00|0",
    ]
    c = ingest.ingest_calls(landing(spark, rows))
    got = sorted((r["session_start"], r["session_end"], r["calls"]) for r in calls_ops.caller_call_sessions(c, bucket_minutes=60).collect())
    assert got == [
        (dt.datetime(2020, 1, 1, 23, 50), dt.datetime(2020, 1, 2, 0, 35), 3),
        (dt.datetime(2020, 1, 2, 1, 10), dt.datetime(2020, 1, 2, 1, 11), 1),
    ]


def test_overlapping_calls_band_join_matches_all_pairs(spark):
    rows = [
        "S|Z|2020-01-01 09:00:00|2020-01-01 12:00:00|0",
        "S|Z|2020-01-01 11:30:00|2020-01-01 11:40:00|0",
        "S|Z|2020-01-01 11:30:00|2020-01-01 11:40:00|0",
        "S|Z|2020-01-01 12:00:00|2020-01-01 12:10:00|0",
        "S|Z|2020-01-01 10:59:59|2020-01-01 11:00:01|0",
        "T|Z|2020-01-01 09:00:00|2020-01-01 12:00:00|0",
        "S|Z|2020-01-01 10:30:00|2020-01-01 10:30:00|0",
        "S|Z|2020-01-01 12:00:00|2020-01-01 12:00:00|0",
    ]
    c = ingest.ingest_calls(landing(spark, rows))
    got = sorted(tuple(r) for r in calls_ops.overlapping_calls(c, bucket_minutes=30).collect())
    # A zero-length call inside another call overlaps it by 0 seconds; one at
    # the instant another ends or starts touches it and does not overlap.
    assert got == [("S", 1, 2, 600), ("S", 1, 3, 600), ("S", 1, 5, 2), ("S", 1, 7, 0), ("S", 2, 3, 600)]


PLAYS = ["1,7,1,1,1", "01,7,0,0,1", "2, 7 ,2,1,0", "3,007,0,0,0", "3,,007,0,0,0"]


def test_track_jobs(spark):
    p = ingest.ingest_plays(landing(spark, PLAYS))
    summary = {r["track_id"]: tuple(r)[1:] for r in music.track_play_summary(p).collect()}
    assert summary == {"7": (3, 2, 3, 2, 2, 1), "007": (2, 1, 0, 0, 0, 0)}
    assert _dict(music.track_unique_listeners(p), "track_id", "unique_listeners") == {"7": 2, "007": 1}
    skips = {r["track_id"]: (r["total_plays"], r["skips"], r["radio_skips"]) for r in music.track_skips(p).collect()}
    assert skips == {"7": (3, 2, 1), "007": (2, 0, 0)}


def test_co_listening_pairs_count_distinct_users(spark):
    rows = [f"{u},{t},0,0,0" for u in range(1, 7) for t in ("a", "b")] + ["1,a,0,0,0", "7,a,0,0,0", "8,c,0,0,0"]
    p = ingest.ingest_plays(landing(spark, rows))
    got = [tuple(r) for r in music.track_co_listening_pairs(p).collect()]
    assert got == [("a", "b", 6, 6 / 7)]


def test_median_is_exact_for_even_and_odd_counts(spark):
    rows = [f"d {v}" for v in (1, 2, 3, 100)] + [f"e {v}" for v in (5, 1, 9)] + ["f 4"]
    s = ingest.ingest_salaries(landing(spark, rows))
    assert _dict(salary.median_salary_by_dept(s, ), "dept_id", "median_salary") == {"d": 2.5, "e": 5.0, "f": 4.0}


def test_median_band_agrees_with_sorting_on_a_large_skewed_group(spark):
    import random

    rng = random.Random(5)
    values = [round(rng.lognormvariate(10, 1), 2) for _ in range(20001)] + [1e9] * 50
    s = spark.createDataFrame([(i, "big", v) for i, v in enumerate(values)], "line_id long, dept_id string, salary double")
    got = salary.median_salary_by_dept(s).first()["median_salary"]
    ordered = sorted(values)
    assert got == ordered[len(ordered) // 2]


def test_split_join_cuts_hot_keys_and_keeps_every_pair(spark):
    from pyspark.sql import functions as F

    from linelens.functions.frames import split_join

    rows = [("hot", i) for i in range(300)] + [("cold", i) for i in range(5)] + [(None, 1)]
    df = spark.createDataFrame(rows, "k string, v long")
    left = df.select("k", F.col("v").alias("a"))
    right = df.select("k", F.col("v").alias("b"))
    expected = sorted((k, a, b) for k, n in (("hot", 300), ("cold", 5)) for a in range(n) for b in range(n))
    for part_rows in (50, 1000):
        got = split_join(left, right, "k", "a", "b", part_rows=part_rows)
        assert got.columns == ["k", "a", "b"]
        assert sorted(map(tuple, got.collect())) == expected


def test_sessions_do_not_depend_on_bucket_width(spark):
    import random

    rng = random.Random(3)
    lines = []
    for caller, n in (("BUSY", 400), ("QUIET", 20)):
        t = 1_767_225_600
        for _ in range(n):
            t += rng.choice([30, 200, 1500, 1900, 4000])
            length = rng.choice([0, 20, 300, 2500])
            start = dt.datetime.fromtimestamp(t, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
            end = dt.datetime.fromtimestamp(t + length, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
            lines.append(f"{caller}|Z|{start}|{end}|0")
    c = ingest.ingest_calls(landing(spark, lines))
    plain = sorted(tuple(r) for r in calls_ops.caller_call_sessions(c, bucket_minutes=100_000).collect())
    salted = sorted(tuple(r) for r in calls_ops.caller_call_sessions(c, bucket_minutes=1).collect())
    assert plain == salted
    assert sum(r[3] for r in plain) == 420


def test_medians_of_large_tied_and_small_groups(spark):
    import random
    from statistics import median

    from linelens.functions.quantiles import exact_median

    rng = random.Random(9)
    groups = {
        "wide": [float(rng.randint(0, 5000)) for _ in range(30001)],
        "tied": [7.5] * 20000 + [float(i) for i in range(100)],
        "even": [1.0, 2.0, 10.0, 20.0],
        "split": [1.0] * 5 + [3.0] * 5,
        "one": [4.0],
    }
    rows = [(k, v) for k, values in groups.items() for v in values] + [("one", None), ("none", None), (None, 2.0)]
    df = spark.createDataFrame(rows, "dept_id string, salary double").repartition(5)
    got = dict(map(tuple, exact_median(df, "dept_id", "salary").collect()))
    assert {k: v for k, v in got.items() if k} == {k: median(v) for k, v in groups.items()}


def test_co_listening_pairs_are_the_same_over_many_parts(spark):
    import random
    from collections import Counter
    from itertools import combinations

    rng = random.Random(3)
    heard = {(str(rng.randrange(40)), rng.randrange(30)) for _ in range(600)}
    plays = spark.createDataFrame(sorted(heard), "track_id string, user_id int")
    sizes = Counter(track for track, _ in heard)
    common = Counter(
        pair for user in range(30) for pair in combinations(sorted(track for track, who in heard if who == user), 2)
    )
    want = [(a, b, n, n / (sizes[a] + sizes[b] - n)) for (a, b), n in sorted(common.items()) if n >= 5]
    for part_listeners in (60, 10_000):
        got = sorted(tuple(r) for r in music.track_co_listening_pairs(plays, part_listeners=part_listeners).collect())
        assert got == want
