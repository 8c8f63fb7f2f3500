"""Laws that must hold on any input, checked on the odd sample."""

from compare import data_dir
from pyspark.sql import functions as F

from linelens.plans import jobs


def _folder():
    return data_dir("odd")


def test_word_totals_agree(spark):
    words = jobs.word_count(spark, _folder()).agg(F.sum("occurrences")).first()[0]
    lengths = jobs.word_length_histogram(spark, _folder()).agg(F.sum("occurrences")).first()[0]
    approx = jobs.approx_distinct_words(spark, _folder()).first()["tokens"]
    assert words == lengths == approx


def test_track_measures_are_ordered(spark):
    summary = jobs.track_play_summary(spark, _folder())
    bad = summary.where(
        (F.col("unique_listeners") > F.col("total_plays")) | (F.col("unique_listeners") < 1)
    ).count()
    assert bad == 0
    flags01 = jobs.plays(spark, _folder()).where((F.col("radio").isin(0, 1)) & F.col("skipped").isin(0, 1))
    from linelens.operators import music

    skips = music.track_skips(flags01)
    assert skips.where((F.col("radio_skips") > F.col("skips")) | (F.col("skips") > F.col("total_plays"))).count() == 0


def test_std_subscribers_is_thresholded_caller_minutes(spark):
    folder = _folder()
    subs = {tuple(r) for r in jobs.std_subscribers(spark, folder).collect()}
    minutes = {
        (r["caller"], r["total_minutes"])
        for r in jobs.caller_std_minutes(spark, folder).where(F.col("total_minutes") >= 60).collect()
    }
    assert subs == minutes


def test_hot_cold_days_is_max_over_stations(spark):
    folder = _folder()
    merged = {(r["label"], r["obs_date"]): r["temperature"] for r in jobs.hot_cold_days(spark, folder).collect()}
    per_station = (
        jobs.station_hot_cold_days(spark, folder).groupBy("label", "obs_date").agg(F.max("temperature").alias("t"))
    )
    assert merged == {(r["label"], r["obs_date"]): r["t"] for r in per_station.collect()}
    assert all(t > 40 for (label, _), t in merged.items() if label == "Hot Day")
    assert all(t < 10 for (label, _), t in merged.items() if label == "Cold Day")


def test_repartitioning_changes_no_result(spark):
    from linelens.operators import calls as calls_ops
    from linelens.operators import salary

    c = jobs.calls(spark, _folder())
    s = jobs.salaries(spark, _folder())
    base = sorted(tuple(r) for r in calls_ops.std_subscribers(c).collect())
    assert base == sorted(tuple(r) for r in calls_ops.std_subscribers(c.repartition(7)).collect())
    avg = {r[0]: r[1] for r in salary.average_salary(s).collect()}
    avg7 = {r[0]: r[1] for r in salary.average_salary(s.repartition(7, "line_id")).collect()}
    assert avg.keys() == avg7.keys() and all(abs(avg[k] - avg7[k]) <= 1e-9 * abs(avg[k]) for k in avg)


def test_ingest_summary_laws(spark):
    for r in jobs.ingest_error_summary(spark, _folder()).collect():
        assert r["valid_lines"] + r["malformed_lines"] == r["lines_read"]
        assert r["null_lines"] <= r["malformed_lines"]
    quarantined = jobs.quarantine_malformed_lines(spark, _folder()).groupBy("source").count().collect()
    summary = {r["source"]: r["malformed_lines"] for r in jobs.ingest_error_summary(spark, _folder()).collect()}
    assert {r["source"]: r["count"] for r in quarantined} == {k: v for k, v in summary.items() if v}
