"""Streaming jobs over small files the test writes, with restarts."""

import datetime as dt


from linelens.streaming import jobs as sj

SCHEMA = "line_id bigint, file_name string, line_no int, landed_at timestamp, line string"


def _write_batch(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _source(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_std_subscribers_stream_restarts_without_double_counting(spark, tmp_path):
    src, sink, ck = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ck")
    t = dt.datetime(2026, 1, 1, 12)
    _write_batch(spark, src, [(1, None, None, t, "A|Z|2026-01-01 10:00:00|2026-01-01 10:40:00|1"),
                              (2, None, None, t, "bad line")])
    sj.run_stream(sj.std_subscribers_stream(_source(spark, src)), sink, ck)
    _write_batch(spark, src, [(3, None, None, t, "A|Z|2026-01-01 11:00:00|2026-01-01 11:30:00|1"),
                              (4, None, None, t, "B|Z|2026-01-01 11:00:00|2026-01-01 12:30:00|1")])
    # A restart from the same checkpoint picks up only the new file.
    sj.run_stream(sj.std_subscribers_stream(_source(spark, src)), sink, ck)
    sj.run_stream(sj.std_subscribers_stream(_source(spark, src)), sink, ck)
    totals = {r["caller"]: r["total_minutes"] for r in sj.read_latest(spark, sink, ["caller"]).collect()}
    assert totals == {"A": 70, "B": 90}
    _write_batch(spark, src, [(5, None, None, t, "A|Z|2026-01-01 13:00:00|2026-01-01 12:00:00|1")])
    sj.run_stream(sj.std_subscribers_stream(_source(spark, src)), sink, ck)
    totals = {r["caller"]: r["total_minutes"] for r in sj.read_latest(spark, sink, ["caller"]).collect()}
    assert totals == {"A": 10, "B": 90}


def test_word_count_stream_equals_batch(spark, tmp_path):
    src, sink, ck = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ck")
    t = dt.datetime(2026, 1, 1)
    _write_batch(spark, src, [(1, "d", 1, t, "a b a"), (2, "d", 2, t, None)])
    _write_batch(spark, src, [(3, "d", 3, t, "b\tc")])
    sj.run_stream(sj.word_count_stream(_source(spark, src)), sink, ck)
    got = {r["word"]: r["occurrences"] for r in sj.read_latest(spark, sink, ["word"]).collect()}
    assert got == {"a": 2, "b": 2, "c": 1}


def test_hourly_plays_emit_closed_windows_once(spark, tmp_path):
    src, sink, ck = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ck")
    t = dt.datetime(2026, 1, 1, 10, 5)
    _write_batch(spark, src, [(1, None, None, t, "1,7,0,0,0"), (2, None, None, t + dt.timedelta(minutes=10), "2,7,0,0,0")])
    _write_batch(spark, src, [(3, None, None, t + dt.timedelta(hours=3), "3,8,0,0,0")])
    # A heartbeat row (null line) only moves event time forward.
    _write_batch(spark, src, [(4, None, None, t + dt.timedelta(hours=6), None)])
    _write_batch(spark, src, [(5, None, None, t + dt.timedelta(hours=7), None)])
    sj.run_stream(sj.track_plays_hourly_stream(_source(spark, src)), sink, ck, output_mode="append")
    got = sorted(tuple(r) for r in sj.read_appended(spark, sink).collect())
    assert got == [(dt.datetime(2026, 1, 1, 10), "7", 2), (dt.datetime(2026, 1, 1, 13), "8", 1)]


def test_late_aware_minutes_drop_late_lines(spark, tmp_path):
    src, sink, ck = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ck")
    t = dt.datetime(2026, 1, 1, 11)
    _write_batch(spark, src, [
        (1, None, None, t, "A|Z|2026-01-01 10:00:00|2026-01-01 10:40:00|1"),
        (2, None, None, t + dt.timedelta(hours=7), "A|Z|2026-01-01 10:10:00|2026-01-01 10:20:00|1"),
        (3, None, None, t, "A|Z|2026-01-01 10:30:00|2026-01-01 10:31:00|0"),
    ])
    sj.run_stream(sj.call_minutes_hourly_stream(_source(spark, src)), sink, ck)
    got = [tuple(r) for r in sj.read_latest(spark, sink, ["window_start"]).collect()]
    assert got == [(dt.datetime(2026, 1, 1, 10), 2, 40)]
    late = sj.late_call_stream(spark.read.schema(SCHEMA).parquet(src)).collect()
    assert [r["line_id"] for r in late] == [2]
