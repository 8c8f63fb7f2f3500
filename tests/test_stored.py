"""Stored tables: resumable report runs, incremental merges, partitioned writes."""

import datetime as dt
import os

from compare import data_dir

from linelens.operators import ingest, music
from linelens.plans import incremental, run_all


def test_run_all_resumes_and_skips_completed_jobs(spark, tmp_path):
    folder = data_dir("sf0.001")
    root = str(tmp_path / "reports")
    first = run_all.run_all_jobs(spark, folder, root, only=("word_count", "max_temperature"))
    assert sorted(r["job"] for r in first.collect()) == ["max_temperature", "word_count"]
    before = os.path.getmtime(os.path.join(root, "word_count"))
    final = {r["job"]: r["rows_written"] for r in run_all.run_all_jobs(spark, folder, root).collect()}
    assert len(final) == 12
    assert os.path.getmtime(os.path.join(root, "word_count")) == before
    from linelens.plans import jobs

    assert final["word_count"] == jobs.word_count(spark, folder).count()
    assert final["track_skips"] == jobs.track_skips(spark, folder).count()
    again = {r["job"]: r["rows_written"] for r in run_all.run_all_jobs(spark, folder, root).collect()}
    assert again == final


def test_track_metrics_merge_is_idempotent_and_matches_summary(spark, tmp_path):
    from rows import landing

    t = dt.datetime(2026, 1, 1, 5)
    day1 = [(1, None, None, t, "1,7,1,1,1"), (2, None, None, t, "2,7,0,0,0"), (3, None, None, t, "bad")]
    day2 = [(4, None, None, t + dt.timedelta(days=1), "1,7,0,1,1"), (5, None, None, t + dt.timedelta(days=1), "3,8,2,0,0")]
    store = incremental.TrackMetricsStore(spark, str(tmp_path / "store"))
    assert store.apply("2026-01-01", ingest.ingest_plays(landing(spark, day1)))
    assert not store.apply("2026-01-01", ingest.ingest_plays(landing(spark, day1)))
    assert store.apply("2026-01-02", ingest.ingest_plays(landing(spark, day2)))
    got = sorted(tuple(r) for r in store.current().collect())
    everything = ingest.ingest_plays(landing(spark, day1 + day2))
    want = sorted(tuple(r) for r in music.track_play_summary(everything).drop("radio_skips").collect())
    assert got == want == [("7", 3, 2, 1, 2, 2), ("8", 1, 1, 2, 0, 0)]


def test_partitioned_daily_totals_overwrite_only_recomputed_dates(spark, tmp_path):
    from rows import landing

    lines = [
        "A|Z|2026-01-01 10:00:00|2026-01-01 10:40:00|1",
        "A|Z|2026-01-02 10:00:00|2026-01-02 10:10:00|0",
    ]
    path = str(tmp_path / "daily")
    calls = ingest.ingest_calls(landing(spark, lines))
    incremental.write_call_daily_totals(calls, path)
    changed = ingest.ingest_calls(landing(spark, lines + ["B|Z|2026-01-02 11:00:00|2026-01-02 11:05:00|1"]))
    incremental.write_call_daily_totals(changed, path, dates=["2026-01-02"])
    got = sorted(tuple(r) for r in incremental.read_call_daily_totals(spark, path).collect())
    assert got == [
        (dt.date(2026, 1, 1), "A", 1, 1, 40),
        (dt.date(2026, 1, 2), "A", 1, 0, 0),
        (dt.date(2026, 1, 2), "B", 1, 1, 5),
    ]
    assert sorted(d for d in os.listdir(path) if d.startswith("call_date=")) == [
        "call_date=2026-01-01",
        "call_date=2026-01-02",
    ]


def test_merging_days_one_or_seven_per_commit_agree(spark, tmp_path):
    from linelens.sources.landing import PLAYS, read_landing

    lines = read_landing(spark, data_dir("sf0.001"), PLAYS)
    daily = incremental.merge_daily_batches(incremental.TrackMetricsStore(spark, str(tmp_path / "a")), lines, 7)
    weekly_rows = sorted(tuple(r) for r in daily.collect())
    want = sorted(tuple(r) for r in music.track_play_summary(ingest.ingest_plays(lines)).drop("radio_skips").collect())
    assert weekly_rows == want


def test_quarantine_and_dedupe_tables_are_written(spark, tmp_path):
    from linelens.plans import jobs

    folder = data_dir("odd")
    qpath, dpath = str(tmp_path / "q"), str(tmp_path / "d")
    jobs.write_quarantine(spark, folder, qpath)
    jobs.write_deduplicated(spark, folder, "call_log_lines", dpath)
    summary = {r["source"]: r["malformed_lines"] for r in jobs.ingest_error_summary(spark, folder).collect()}
    stored = {r["source"]: r["count"] for r in spark.read.parquet(qpath).groupBy("source").count().collect()}
    assert stored == {k: v for k, v in summary.items() if v}
    assert spark.read.parquet(dpath).count() == jobs.dedupe_redelivered_lines(spark, folder).count()


def test_strict_summary_fails_on_malformed_lines(spark):
    import pytest

    from linelens.operators.ingest import MalformedLineError
    from linelens.plans import jobs

    with pytest.raises(MalformedLineError):
        jobs.ingest_error_summary(spark, data_dir("odd"), strict=True)


def test_days_that_land_later_are_merged_into_the_same_store(spark, tmp_path):
    from pyspark.sql import functions as F

    from linelens.sources.landing import PLAYS, read_landing

    lines = read_landing(spark, data_dir("sf0.001"), PLAYS)
    middle = lines.agg(F.expr("percentile_approx(landed_at, 0.5)")).first()[0]
    store = incremental.TrackMetricsStore(spark, str(tmp_path / "later"))
    day = F.date_trunc("day", F.col("landed_at"))
    early = lines.where(day <= F.lit(middle))
    incremental.merge_daily_batches(store, early, 50)
    merged = sorted(tuple(r) for r in incremental.merge_daily_batches(store, lines, 50).collect())
    want = sorted(tuple(r) for r in music.track_play_summary(ingest.ingest_plays(lines)).drop("radio_skips").collect())
    assert merged == want
    assert sorted(tuple(r) for r in incremental.merge_daily_batches(store, lines, 50).collect()) == want


def test_lines_that_land_on_a_merged_day_are_merged_later(spark, tmp_path):
    from rows import landing

    t = dt.datetime(2026, 1, 1, 5)
    first = [(1, None, None, t, "1,7,0,0,0"), (2, None, None, t + dt.timedelta(days=1), "1,7,1,0,0")]
    late = [(3, None, None, t, "1,7,0,1,0"), (4, None, None, t, "2,7,0,0,1")]
    later = [(5, None, None, t + dt.timedelta(days=1), "2,8,0,0,0"), (6, None, None, t + dt.timedelta(days=2), "3,7,0,0,0")]
    store = incremental.TrackMetricsStore(spark, str(tmp_path / "late"))
    for landed in (first, first + late, first + late, first + late + later):
        lines = landing(spark, landed)
        got = sorted(tuple(r) for r in incremental.merge_daily_batches(store, lines).collect())
        want = sorted(tuple(r) for r in music.track_play_summary(ingest.ingest_plays(lines)).drop("radio_skips").collect())
        assert got == want
    assert store.applied_through() == "2026-01-03"
    assert len(os.listdir(tmp_path / "late" / "state")) == 5


def test_a_commit_does_not_read_the_days_before(spark, tmp_path, monkeypatch):
    from rows import landing

    t = dt.datetime(2026, 1, 1, 5)
    lines = landing(spark, [(n, None, None, t + dt.timedelta(days=n), f"{n % 2},7,0,0,0") for n in range(4)])
    store, reads = incremental.TrackMetricsStore(spark, str(tmp_path / "days")), []
    plain = store._earlier_listeners
    monkeypatch.setattr(store, "_earlier_listeners", lambda buckets: reads.append(buckets) or plain(buckets))
    assert [tuple(r) for r in incremental.merge_daily_batches(store, lines).collect()] == [("7", 4, 2, 0, 0, 0)]
    assert len(store._commits()) == 4 and len(reads) == 1
