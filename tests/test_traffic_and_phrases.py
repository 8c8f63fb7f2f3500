"""Calls in progress, churn, retention and collocations on small made-up input."""

import datetime as dt
import math
import random

import pytest
from rows import landing

from linelens.functions.frames import running_total, split_join
from linelens.operators import calls, ingest, models, music, text

START = dt.datetime(2026, 1, 1)


def _calls(spark, spans):
    stamp = "%Y-%m-%d %H:%M:%S"
    lines = [f"{caller}|Z|{a.strftime(stamp)}|{b.strftime(stamp)}|0" for caller, a, b in spans]
    return ingest.ingest_calls(landing(spark, lines))


def test_peak_calls_equal_a_count_of_every_second(spark):
    rng = random.Random(4)
    spans = [("w", START, START + dt.timedelta(days=21))]  # in progress for weeks
    for _ in range(120):
        a = START + dt.timedelta(seconds=rng.choice([0, 600, 3599, 3600, rng.randrange(20_000)]))
        spans.append(("c", a, a + dt.timedelta(seconds=rng.choice([-5, 0, 1, 60, rng.randrange(6000)]))))
    spans += [("c", START + dt.timedelta(days=20, hours=2, minutes=30), START + dt.timedelta(days=20, hours=2, minutes=31))]
    got = {r["hour_start"]: (r["peak_calls"], r["busy_seconds"]) for r in calls.peak_concurrent_calls(_calls(spark, spans)).collect()}
    spans = [(a, b) for _, a, b in spans if b > a]
    want = {}
    for hour in {a.replace(minute=0, second=0) for a, _ in spans}:
        inside = [(max(0, int((a - hour).total_seconds())), min(3600, int((b - hour).total_seconds()))) for a, b in spans]
        level = [sum(a <= s < b for a, b in inside) for s in range(3600)]
        want[hour] = (max(level), sum(level))
    assert got == want


def test_running_total_carries_over_ranges(spark):
    frame = spark.range(1, 2001, numPartitions=6).selectExpr("id", "id % 7 - 3 AS step")
    total = 0
    for row in running_total(frame, "id", "step", "total").orderBy("id").collect():
        total += row["step"]
        assert row["total"] == total


def _churn(spark, later, tmp_path, name):
    """Callers 0 to 399: even tens call daily, the others once. ``later`` lists who calls in March."""
    rng = random.Random(1)
    spans = []
    for k in range(400):
        days = range(0, 59, 3) if k // 10 % 2 == 0 else [rng.randrange(40)]
        spans += [(str(k), START + dt.timedelta(days=d, hours=k % 24), START + dt.timedelta(days=d, hours=k % 24, minutes=2)) for d in days]
    spans += [(str(k), START + dt.timedelta(days=70), START + dt.timedelta(days=70, minutes=1)) for k in later]
    from pyspark.sql import functions as F

    times = dict(since="2026-01-01 00:00:00Z", cutoff="2026-03-01 00:00:00Z", until="2026-04-01 00:00:00Z")
    scored = models.caller_churn(_calls(spark, spans), F.col("caller").rlike("[05]\\z"), model_path=str(tmp_path / name), **times)
    return {r["caller"]: r["p_churn"] for r in scored.collect()}


def test_churn_scores_use_no_call_after_the_cutoff(spark, tmp_path):
    stay = [k for k in range(400) if k // 10 % 2 == 0]
    first = _churn(spark, stay, tmp_path, "a")
    assert set(first) == {str(k) for k in range(400) if k % 5 == 0}
    loss = -sum(math.log(1 - p if int(k) in stay else p) for k, p in first.items()) / len(first)
    assert loss < 0.5 * math.log(2)
    # Other calls of hold-out customers in March change no score.
    assert _churn(spark, [k for k in stay if k % 5] + [5, 15, 15, 900], tmp_path, "b") == pytest.approx(first, abs=1e-9)
    assert (tmp_path / "a" / "metadata").exists()


def test_churn_without_anyone_who_left_is_a_small_share(spark, tmp_path):
    scores = set(_churn(spark, range(400), tmp_path, "c").values())
    assert len(scores) == 1 and 0 < scores.pop() < 0.01


def test_retention_laws_hold_and_redeliveries_are_no_listening(spark):
    week = dt.timedelta(days=7)
    monday = dt.datetime(2026, 1, 5)
    lines = [
        (1, "f", 1, monday, "1,7,0,0,0"),
        (2, "f", 1, monday + week, "1,7,0,0,0"),  # the same file again
        (3, None, None, monday + week, "2,7,0,0,0"),
        (4, None, None, monday + 3 * week - dt.timedelta(seconds=1), "02,7,0,0,0"),
        (5, None, None, monday + 3 * week, "2,8,0,0,0"),
        (6, None, None, monday - dt.timedelta(seconds=1), "3,8,0,0,0"),
        (7, None, None, monday, "3,8,0,0,0"),
        (8, None, None, monday, "4,8,0,0,0"),
    ]
    plays = ingest.valid(ingest.parse_plays(landing(spark, lines), ("user_id", "track_id")))
    rows = music.listener_retention(plays).collect()
    got = sorted((str(r["cohort_week"]), r["weeks_later"], r["listeners"], r["retention"]) for r in rows)
    assert got == [
        ("2025-12-29", 0, 1, 1.0),
        ("2025-12-29", 1, 1, 1.0),
        ("2026-01-05", 0, 2, 1.0),
        ("2026-01-12", 0, 1, 1.0),
        ("2026-01-12", 1, 1, 1.0),
        ("2026-01-12", 2, 1, 1.0),
    ]
    assert sum(r["listeners"] for r in rows if r["weeks_later"] == 0) == 4


def test_collocation_scores_match_a_hand_worked_table(spark):
    # "new york" 6 times; "new" and "york" also stand once each in rare pairs.
    lines = ["new york"] * 6 + ["new car", "old york"] + [f"w{k} v{k}" for k in range(12)]
    rows = text.word_collocations(landing(spark, lines)).collect()
    (row,) = rows
    assert (row["first"], row["second"], row["occurrences"]) == ("new", "york", 6)
    n, table = 20, [(6, 7, 7), (1, 7, 13), (1, 13, 7), (12, 13, 13)]
    assert row["score"] == pytest.approx(2 * sum(k * math.log(k * n / (a * b)) for k, a, b in table))
    assert text.word_collocations(landing(spark, ["a b"] * 9)).count() == 0  # no chance to beat
    assert text.word_collocations(landing(spark, ["a b"]).limit(0)).count() == 0


@pytest.mark.parametrize("part_rows", [10_000, 3])
def test_overlaps_of_very_long_and_very_many_calls(spark, part_rows):
    rng = random.Random(6)
    spans = [("c", dt.datetime(1926, 1, 1), dt.datetime(2026, 6, 1)), ("c", START, START), ("c", START, START + dt.timedelta(seconds=64))]
    for _ in range(150):
        a = START + dt.timedelta(seconds=rng.randrange(4000))
        spans.append((rng.choice("ccd"), a, a + dt.timedelta(seconds=rng.choice([0, 1, 3, 64, 65, 900, 20_000, 2_000_000]))))
    got = calls.overlapping_calls(_calls(spark, spans), part_rows).collect()
    want = {}
    for i, (caller, a, b) in enumerate(spans, 1):
        for j, (other, c, d) in enumerate(spans, 1):
            if i < j and caller == other and a < d and c < b:
                want[i, j] = (caller, int((min(b, d) - max(a, c)).total_seconds()))
    assert {(r["line_a"], r["line_b"]): (r["caller"], r["overlap_seconds"]) for r in got} == want and len(got) == len(want)


def test_only_callers_with_many_calls_have_their_buckets_counted(spark, monkeypatch):
    counted = []

    def noted(left, right, *options):
        counted.extend({r["caller"] for r in side.collect()} for side in options[-1])
        return split_join(left, right, *options)

    monkeypatch.setattr(calls, "split_join", noted)
    minute = dt.timedelta(minutes=1)
    typed = _calls(spark, [("many", START, START + k * minute) for k in range(1, 6)] + [("few", START, START + k * minute) for k in (1, 90)])
    # Made up: calls without a caller or an end, and one whose row comes twice.
    odd = spark.createDataFrame([(8, None, START, START + minute), (10, "few", START, None), (9, "few", START, START + minute), (9, "few", START, START + minute)],
                                "line_id bigint, caller string, start_ts timestamp, end_ts timestamp")
    pairs = calls.overlapping_calls(typed.select(odd.columns).unionByName(odd), part_rows=4).collect()
    assert counted == [{"many"}, {"many"}]
    many = [("many", a, b, 60 * a) for a in range(1, 6) for b in range(a + 1, 6)]
    assert sorted(tuple(r) for r in pairs) == sorted([*many, ("few", 6, 7, 60), *2 * [("few", 6, 9, 60)], *2 * [("few", 7, 9, 60)]])
